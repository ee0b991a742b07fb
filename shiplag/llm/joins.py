"""Join helpers that handle null ids, duplicate ids and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.sources.storage import materialize

BITMAP_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` many-to-one on ``keys``, using null-safe equality.

    The keys are packed into one struct. No adjacent step is partitioned by that struct, so adaptive
    query execution is free to split skewed partitions.
    """
    join_key = F.struct(*keys)
    keyed_right = right.withColumn("_attach_key", join_key).drop(*keys)
    return left.join(keyed_right, join_key == F.col("_attach_key"), how).drop(
        "_attach_key"
    )


def split_by_hash_filter(
    rows: DataFrame, hash_col: Column, filter_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches by their 64-bit ``hash_col``.

    The ``code`` column of ``filter_hashes`` is broadcast as a bitmap of at most ``BITMAP_WORDS``
    longs, so ``rows`` is not shuffled. The false positive rate grows with the number of hashes, so
    candidates need an exact check. Each of the two results scans ``rows`` once.
    """
    word = F.pmod(F.shiftright("code", 6), F.lit(BITMAP_WORDS)).alias("word")
    bit = F.expr("shiftleft(1L, int(code & 63))")
    bitmap = materialize(
        filter_hashes.groupBy(word).agg(F.bit_or(bit).alias("bits")), "bitmap"
    )
    hashed = rows.select(hash_col.alias("code"), F.struct("*").alias("row")).withColumn(
        "word", word
    )
    probed = hashed.join(F.broadcast(bitmap), "word", "left")
    is_candidate = F.col("bits").bitwiseAND(bit).eqNullSafe(bit)
    return probed.where(~is_candidate).select("row.*"), probed.where(
        is_candidate
    ).select("row.*")


def document_key(key: str, text: str) -> Column:
    """Build a key that distinguishes different texts with the same id. Sorts by id, nulls last."""
    return F.struct(
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("id"),
        F.xxhash64(text).alias("hash"),
    ).alias("document")


def keep_documents(
    docs: DataFrame, keys_to_keep: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row of ``docs`` for each ``document_key`` in ``keys_to_keep.document``.

    Duplicates are dropped map-side before the shuffle, so they cannot skew a partition.
    """
    rows = docs.select(document_key(key, text), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    deduplicated = rows.withColumn("copy", row_number).where(F.col("copy") == 1)
    return deduplicated.join(keys_to_keep, "document", "left_semi").select("row.*")
