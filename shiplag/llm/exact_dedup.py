"""Exact deduplication using Grace hash partitioning.

Records are spilled to the shared scratch directory and hashed into buckets. A bucket that fits the
memory budget is deduplicated with an open-addressing hash table that compares full contents, so a
hash collision can never drop a document. Oversized buckets are recursively spilled and
repartitioned with a new seed until they all fit.

Duplicates hash to the same bucket under any seed. Each chunk is therefore combined map-side to one
representative (``leader``) per distinct text before spilling, which shrinks hot keys at each level.

Dropping duplicates shuffles entire rows, so a bitmap filter runs before the first spill. A text
with a unique hash has no duplicates, and its row does not need to be shuffled.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.llm.joins import split_by_hash_filter
from shiplag.operators.frames import union_all
from shiplag.operators.joins import lookup_join
from shiplag.sources.storage import materialize

BUCKET_BYTES = 32 << 20
RECORD_OVERHEAD = 128
# A bucket must fit this many records of any size, or very long duplicates would never be compared.
MIN_RECORDS = 16
RECORD_FIELDS = ("id", "copies", "text", "rest")


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    fold_case: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical, after lowercasing A-Z when ``fold_case`` is set.
    Null is treated as empty. Each group keeps the row with the largest id, with null ids ranked
    last. Exactly one row per group is kept, even if entire rows are duplicated.
    """
    table = ContentHashTable(fold_case, bucket_bytes)
    levels = list(_partition(_to_records(docs.select(key, text), key, text), table))
    result_cols = ("keep_id", "group_size", "kept", "text_sha256")
    overflow_results: list[DataFrame] = []
    for spill, bucketed in reversed(levels):
        schema = (
            f"leader long, keep_id {spill.schema['id'].dataType.simpleString()}, "
            "group_size long, kept boolean, text_sha256 string"
        )
        marked = bucketed.groupBy("bucket").applyInArrow(
            lambda rows: table.judge(rows), schema
        )
        result = spill.join(
            union_all([marked, *overflow_results]), "leader"
        ).withColumn("kept", F.col("kept") & _is_representative())
        overflow_results = [
            result.select(F.col("origin").alias("leader"), *result_cols)
        ]
    return result.select(F.col("id").alias(key), *result_cols)


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    fold_case: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged.

    Only candidate duplicates are spilled and shuffled. ``docs`` is scanned three times, so
    materialise it first if it is expensive to compute or nondeterministic.
    """
    table = ContentHashTable(fold_case, bucket_bytes)
    records = _to_records(docs, key, text)
    text_hash = F.xxhash64("text")
    unique, candidates = split_by_hash_filter(
        records, text_hash, _find_duplicate_hashes(records, text_hash, table)
    )
    deduplicated = union_all(
        bucketed.groupBy("bucket").applyInArrow(
            lambda rows: table.winners(rows), bucketed.schema
        )
        for _, bucketed in _partition(candidates, table)
    )
    result = union_all(df.select("text", "rest") for df in (unique, deduplicated))
    output_cols = (
        F.col("text") if name == text else F.col("rest")[name] for name in docs.columns
    )
    return result.select(*output_cols).toDF(*docs.columns)


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table."""
    slots = [-1] * (1 << (2 * len(contents)).bit_length())
    mask = len(slots) - 1
    first_indices = np.empty(len(contents), np.int64)
    for row, (content, hash_code) in enumerate(zip(contents, hashes)):
        slot = hash_code & mask
        while (entry := slots[slot]) >= 0 and (
            hashes[entry] != hash_code or contents[entry] != content
        ):
            slot = (slot + 1) & mask
        if entry < 0:
            slots[slot] = entry = row
        first_indices[row] = entry
    return first_indices


@dataclass(frozen=True)
class ContentHashTable:
    """Hashes and deduplicates sets of records that fit in a task's memory."""

    fold_case: bool
    bucket_bytes: int

    def __post_init__(self) -> None:
        if self.bucket_bytes < MIN_RECORDS:
            raise ValueError(f"bucket_bytes must be at least {MIN_RECORDS}.")

    def hash_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each record's ``code`` with the ``hash`` of its normalised text."""
        for batch in batches:
            hashes = map(xxhash.xxh3_64_intdigest, self._contents(batch))
            signed_hashes = np.fromiter(hashes, np.uint64).view(np.int64)
            yield pa.record_batch([batch["code"], signed_hashes], ["code", "hash"])

    def combine(
        self, batches: Iterator[pa.RecordBatch], seed: int
    ) -> Iterator[pa.RecordBatch]:
        """Add ``leader``, ``hash`` and ``weight``. Only a chunk's leaders keep their payload."""
        for chunk in self._chunks(batches):
            rows, contents, leaders = self._group(chunk)
            payload_indices = pa.array(leaders, mask=leaders != np.arange(len(rows)))
            hashes = [
                xxhash.xxh64_intdigest(content, seed) >> 1 for content in contents
            ]
            columns = dict(zip(rows.column_names, rows.columns)) | {
                "text": rows["text"].take(payload_indices),
                "rest": rows["rest"].take(payload_indices),
                "leader": rows["record"].take(leaders),
                "hash": pa.array(hashes, pa.int64()),
                "weight": self._weights(rows),
            }
            yield from pa.table(columns).to_batches()

    def judge(self, bucket: pa.Table) -> pa.Table:
        """Return the deduplication result for each record in a bucket."""
        rows, contents, leaders = self._group(bucket)
        return pa.table(
            {
                "leader": rows["record"],
                "keep_id": rows["id"].take(leaders),
                "group_size": rows["copies"].take(leaders),
                "kept": leaders == np.arange(len(rows)),
                "text_sha256": [
                    hashlib.sha256(content).hexdigest() for content in contents
                ],
            }
        )

    def winners(self, bucket: pa.Table) -> pa.Table:
        """Return the deduplicated records of a bucket."""
        rows, _, leaders = self._group(bucket)
        return rows.take(np.unique(leaders))

    def _group(self, rows: pa.Table) -> tuple[pa.Table, list[bytes], np.ndarray]:
        """Sort by id and text descending, find each group's leader and sum ``copies`` onto it."""
        rows = rows.sort_by([("id", "descending"), ("text", "descending")])
        contents = self._contents(rows)
        leaders = find_first_occurrences(
            contents, list(map(xxhash.xxh3_64_intdigest, contents))
        )
        copies = np.zeros(len(rows), np.int64)
        np.add.at(copies, leaders, rows["copies"].to_numpy())
        with_counts = rows.set_column(
            rows.column_names.index("copies"), "copies", pa.array(copies)
        )
        return with_counts, contents, leaders

    def _contents(self, rows: pa.Table | pa.RecordBatch) -> list[bytes]:
        texts = rows["text"].fill_null("")
        return (
            (pc.ascii_lower(texts) if self.fold_case else texts)
            .cast("binary")
            .to_pylist()
        )

    def _weights(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        lengths = (
            pc.binary_length(rows["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        overhead = RECORD_OVERHEAD + rows["rest"].nbytes // max(len(rows), 1)
        return np.minimum(lengths + overhead, self.bucket_bytes // MIN_RECORDS)

    def _chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += self._weights(batch).sum()
            if 4 * buffered_bytes >= self.bucket_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffered_bytes:
            yield pa.Table.from_batches(buffer)


def _to_records(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.struct("*").alias("row")).select(
        F.lit(None).cast("long").alias("origin"),
        F.col("row")[key].alias("id"),
        F.lit(1).cast("long").alias("copies"),
        F.col("row")[text].alias("text"),
        F.col("row").dropFields(text).alias("rest"),
    )


def _find_duplicate_hashes(
    records: DataFrame, hash_col: Column, table: ContentHashTable
) -> DataFrame:
    """Return ``hash_col`` as ``code`` for each record whose content hash occurs more than once."""
    hashed = records.select(hash_col.alias("code"), "text").mapInArrow(
        lambda batches: table.hash_texts(batches), "code long, hash long"
    )
    hashes = materialize(hashed, "hashes")
    duplicate_hashes = hashes.groupBy("hash").count().where(F.col("count") > 1)
    return lookup_join(hashes, duplicate_hashes, "hash", "left_semi").select("code")


def _partition(
    records: DataFrame, table: ContentHashTable, depth: int = 0
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each recursion level's spilled records and the leaders whose bucket fits in memory."""
    numbered = records.withColumn("record", F.monotonically_increasing_id())
    schema = numbered.schema.toNullable().add("leader", "long").add("hash", "long")
    combined = numbered.mapInArrow(
        lambda batches: table.combine(batches, depth), schema.add("weight", "long")
    )
    spill = materialize(combined, f"spill-{depth}")

    leaders = spill.where(_is_representative())
    total_bytes = leaders.agg(F.sum("weight")).first()[0] or 1
    # Target an average load factor of 25%, so that few buckets overflow by chance.
    num_buckets = math.ceil(4 * total_bytes / table.bucket_bytes)
    leaders = leaders.withColumn("bucket", F.col("hash") % num_buckets)
    bucket_sizes = leaders.groupBy("bucket").agg(F.sum("weight").alias("load"))
    oversized = materialize(
        bucket_sizes.where(F.col("load") > table.bucket_bytes), "oversized"
    )
    leaders = leaders.select("bucket", "record", *RECORD_FIELDS)
    if oversized.isEmpty():
        yield spill, leaders
        return

    yield spill, lookup_join(leaders, oversized, "bucket", "left_anti")
    num_salts = F.ceil(2 * F.col("load") / table.bucket_bytes)
    overflow = (
        lookup_join(leaders, oversized, "bucket")
        .repartition("bucket", F.pmod(F.xxhash64("record", F.lit(depth)), num_salts))
        .sortWithinPartitions("bucket")
        .select(F.col("record").alias("origin"), *RECORD_FIELDS)
    )
    yield from _partition(overflow, table, depth + 1)


def _is_representative() -> Column:
    return F.col("record") == F.col("leader")
