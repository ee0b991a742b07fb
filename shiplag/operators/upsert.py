"""Upsert source rows into a target table.

Parquet has no ``MERGE``, so these functions return the merged table with an ``action`` column
recording each row's change type. The source is materialized first so that Spark knows its size at
planning time: a small source is then broadcast, which avoids shuffling the target table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.conditions import all_of
from shiplag.sources.storage import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
ACTIONS = (INSERTED, UPDATED, UNCHANGED)


def upsert(
    target: DataFrame, source: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Update target rows that match a source row on ``key``, and insert unmatched source rows.

    Both sides have the same columns and one row per key, so no join can be skewed.
    Columns in ``keep`` retain their target values and are excluded from change detection.
    """
    source = materialize(source, "incoming")
    values_match = all_of(
        F.col(name).eqNullSafe(F.col("_new")[name])
        for name in target.columns
        if name not in keep
    )
    is_updated = F.col("_new").isNotNull() & ~values_match

    def merge_column(name: str) -> Column:
        updated = F.when(is_updated, F.col("_new")[name]).otherwise(F.col(name))
        return F.col(name) if name in keep else updated.alias(name)

    joined = target.join(source.select(key, F.struct("*").alias("_new")), key, "left")
    action = F.when(is_updated, UPDATED).otherwise(UNCHANGED).alias("action")
    updated_target = joined.select(*map(merge_column, target.columns), action)
    return updated_target.unionByName(_find_inserts(target, source, key))


def insert_new(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert the source rows whose key is not already in the target."""
    inserts = _find_inserts(target, materialize(source, "incoming"), key)
    return target.withColumn("action", F.lit(UNCHANGED)).unionByName(inserts)


def _find_inserts(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    matched_keys = target.select(key).join(source.select(key), key, "left_semi")
    return source.join(matched_keys, key, "left_anti").withColumn(
        "action", F.lit(INSERTED)
    )
