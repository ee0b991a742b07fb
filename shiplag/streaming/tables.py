"""Parquet tables with exactly-once upserts for streaming jobs.

Feed rows can arrive months late and none may be dropped, so no watermark could ever expire a key,
and a state store would have to hold the full history on the executors. The history is stored in
these tables instead. Each micro-batch writes only its own rows to a folder named after the batch,
and rows are merged by key on read. Writes are idempotent: a replayed batch skips the write if its
folder is already committed.
"""

import posixpath
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiplag.operators.frames import literal_frame
from shiplag.schema import INTEGER
from shiplag.sources import storage

COMMIT_MARKER = "_COMMITTED"
BATCH_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)")

# Number of folders merged into one at each compaction tier. With tiered compaction, both the
# folder count and the write amplification grow logarithmically with the number of batches.
COMPACTION_FAN_IN = 8

# The index maps each block of 2^10 consecutive IDs to the files that contain IDs from it.
INDEX_PATH = "_index/blocks.parquet"
BLOCK_BITS = 10

Filter = Callable[[DataFrame], DataFrame]


class UpsertSpec(NamedTuple):
    """The key and value columns of an ``UpsertTable``, as DDL, and its per-key merge function.

    ``collapse`` must return the same result regardless of how rows are split into batches, as the
    functions in ``shiplag.operators.collapse`` do.
    """

    keys: str
    values: str
    collapse: Callable[[DataFrame, Sequence[str]], DataFrame]


class _BatchFolder(NamedTuple):
    """A folder containing the rows of batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    path: str


class BatchTable:
    """A table stored as one folder per range of micro-batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._own_folders = storage.ManagedFolders(spark)
        self._superseded: list[_BatchFolder] = []

    def _current_folders(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the fewest committed folders covering all batches, or all prior to ``before``."""
        folders = [
            _BatchFolder(int(match[1]), int(match[2]), posixpath.join(self._path, name))
            for name in storage.list_names(self._spark, self._path)
            if (match := BATCH_FOLDER_PATTERN.fullmatch(name))
        ]
        active_folders = []
        for folder in sorted(folders, key=lambda f: (-f.last, f.first)):
            if (before is None or folder.last < before) and self._is_committed(folder):
                active_folders.append(folder)
                before = folder.first
        return active_folders

    def _scan(self, folders: Sequence[_BatchFolder]) -> DataFrame:
        return self._read([folder.path for folder in folders])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_frame(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, rows: DataFrame, first: int, last: int) -> DataFrame:
        folder = _BatchFolder(
            first, last, posixpath.join(self._path, f"batches-{first}-{last}")
        )
        if not self._is_committed(folder):
            self._own_folders.create(folder.path)
            self._store(rows.select(*self._schema.names), folder)
            storage.write_marker(
                self._spark, posixpath.join(folder.path, COMMIT_MARKER)
            )
        return self._scan([folder])

    def _store(self, rows: DataFrame, folder: _BatchFolder) -> None:
        rows.write.mode("overwrite").parquet(folder.path)

    def _supersede(self, folders: list[_BatchFolder]) -> None:
        """Delete the previously superseded folders and mark ``folders`` for deletion.

        Deferring the deletion gives in-flight readers one batch to finish.
        """
        for folder in self._superseded:
            self._own_folders.discard(folder.path)
        self._superseded = folders

    def _is_committed(self, folder: _BatchFolder) -> bool:
        return storage.exists(self._spark, posixpath.join(folder.path, COMMIT_MARKER))


class ReportTable(BatchTable):
    """A small table that is fully overwritten by every micro-batch."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the latest one prior to batch ``before``."""
        return self._scan(self._current_folders(before))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``rows``."""
        self._write(rows, 0, batch_id)
        self._supersede(self._current_folders(before=batch_id))


class UpsertTable(BatchTable):
    """A table with one row per key, into which every micro-batch merges its rows."""

    def __init__(self, spark: SparkSession, path: str, layout: UpsertSpec) -> None:
        super().__init__(
            spark, path, ", ".join(filter(None, [layout.keys, layout.values]))
        )
        self._keys = StructType.fromDDL(layout.keys).names
        self._collapse = layout.collapse

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._collapse(self._scan(self._current_folders()), self._keys)

    def upsert(
        self, rows: DataFrame, batch_id: int, retention_filter: Filter | None = None
    ) -> DataFrame:
        """Upsert a batch and return the rows written, one per key.

        If this triggers compaction of earlier batches, ``retention_filter`` selects the rows to keep.
        """
        self._compact(batch_id, retention_filter)
        return self._write(self._collapsed(rows), batch_id, batch_id)

    def _collapsed(self, rows: DataFrame) -> DataFrame:
        return self._collapse(rows.select(*self._schema.names), self._keys)

    def _compact(self, before: int, retention_filter: Filter | None) -> None:
        num_batches = 1
        while before and before % (num_batches * COMPACTION_FAN_IN) == 0:
            num_batches *= COMPACTION_FAN_IN
        if num_batches == 1:
            return
        first = before - num_batches
        folders = [
            folder for folder in self._current_folders(before) if folder.first >= first
        ]
        if len(folders) > 1:
            rows = self._scan(folders)
            self._write(
                self._collapsed(retention_filter(rows) if retention_filter else rows),
                first,
                before - 1,
            )
            self._supersede(folders)


class IndexedTable(UpsertTable):
    """An ``UpsertTable`` with a file-skipping index for key lookups without a full scan.

    Files hold disjoint key ranges, and each folder has an index mapping blocks of the first key
    column to its files. A lookup joins the requested blocks to the indexes and reads only the
    matching files. If that column is not an integer, the hash of each value is used as its block.
    """

    def earlier_rows(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Look up ``keys_df`` in batches prior to ``before``, without merging across folders.

        ``keys_df`` must contain the first key column and may contain additional key columns.
        """
        index_paths = [
            posixpath.join(folder.path, INDEX_PATH)
            for folder in self._current_folders(before)
        ]
        if not index_paths:
            return self._read([])
        index_df = self._spark.read.schema("block bigint, file string").parquet(
            *index_paths
        )
        matched_df = index_df.join(
            keys_df.select(self._block()).distinct(), "block", "left_semi"
        )
        files = matched_df.select("file").distinct().collect()
        rows = self._read([posixpath.join(self._path, row.file) for row in files])
        return rows.join(keys_df, keys_df.columns, "left_semi").select(*rows.columns)

    def current_rows(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the merged row for each key in ``keys_df`` as of ``batch_id``, inclusive."""
        return self._collapsed(self.earlier_rows(keys_df, before=batch_id + 1))

    def upsert_with_changes(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its changelog.

        Each affected key's old row has ``sign`` -1 and its new row +1. Applying the signed rows to
        an aggregate keeps it exact when a correction moves a key from one group to another.
        """
        upserted_df = self.upsert(rows, batch_id)
        new_df = upserted_df.withColumn("sign", F.lit(1))
        old_df = self.earlier_rows(upserted_df.select(*self._keys), batch_id)
        signed_old_df = old_df.withColumn("sign", F.explode(F.lit([-1, 1])))
        changes_df = self._collapse(
            new_df.unionByName(signed_old_df), [*self._keys, "sign"]
        )
        return changes_df.select(*new_df.columns)

    def _store(self, rows: DataFrame, folder: _BatchFolder) -> None:
        super()._store(rows.orderBy(*self._keys), folder)
        file_path = F.concat_ws(
            "/", F.lit(posixpath.basename(folder.path)), "_metadata.file_name"
        )
        index_df = (
            self._scan([folder])
            .select(self._block(), file_path.alias("file"))
            .distinct()
        )
        index_df.write.parquet(posixpath.join(folder.path, INDEX_PATH))

    def _block(self) -> Column:
        key = self._keys[0]
        is_integer = self._schema[key].dataType == INTEGER
        return (F.shiftright(key, BLOCK_BITS) if is_integer else F.xxhash64(key)).alias(
            "block"
        )
