"""Deduplicate or aggregate to one row per key.

Each operator uses a single aggregation instead of a ranking window, so rows are partially
aggregated before the shuffle and a key with billions of duplicates costs no more than any other.
Results are independent of row order, and re-aggregating partial results is equivalent to
aggregating all rows at once, which the streaming tables rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each column's non-null minimum per key. Values may come from different rows."""
    agg_exprs = [F.min(name).alias(name) for name in _other_columns(rows, *keys)]
    return rows.groupBy(*keys).agg(*agg_exprs) if agg_exprs else rows.distinct()


def largest_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each column's non-null maximum per key."""
    agg_exprs = [F.max(name).alias(name) for name in _other_columns(rows, *keys)]
    return rows.groupBy(*keys).agg(*agg_exprs)


def summed_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each column's sum per key."""
    agg_exprs = [F.sum(name).alias(name) for name in _other_columns(rows, *keys)]
    return rows.groupBy(*keys).agg(*agg_exprs)


def min_row_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row per key, comparing columns left to right with nulls first.

    ``contested`` flags keys that had conflicting rows.
    """
    row_struct = F.struct(*_other_columns(rows, *keys))
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(row_struct).alias("kept"),
            (F.min(row_struct) != F.max(row_struct)).alias("contested"),
        )
        .select(*keys, "kept.*", "contested")
    )


def earliest_row(
    rows: DataFrame, keys: Sequence[str], time: str = "received_at"
) -> DataFrame:
    """Return the earliest row per key by ``time``. Ties resolve to the minimum row."""
    row_struct = F.struct(time, *_other_columns(rows, *keys, time))
    deduplicated = (
        rows.groupBy(*keys).agg(F.min(row_struct).alias("kept")).select(*keys, "kept.*")
    )
    return deduplicated.select(*rows.columns)


def latest_row(
    rows: DataFrame, keys: Sequence[str], time: str = "received_at"
) -> DataFrame:
    """Return the latest row per key by ``time``. Ties resolve to the minimum row."""
    row_struct = F.struct(_age(time), *_other_columns(rows, *keys))
    deduplicated = (
        rows.groupBy(*keys).agg(F.min(row_struct).alias("kept")).select(*keys, "kept.*")
    )
    return deduplicated.select(*rows.columns)


def latest_values(
    rows: DataFrame, keys: Sequence[str], time: str = "received_at"
) -> DataFrame:
    """Return each column's non-null minimum among a key's rows with the latest ``time``.

    A column that is null in all of those rows stays null, even if older rows have a value.
    """
    age = _age(time)
    agg_exprs = [
        F.min(F.struct(age, F.isnull(name), name))[name].alias(name)
        for name in _other_columns(rows, *keys, time)
    ]
    return rows.groupBy(*keys).agg(*agg_exprs, F.max(time).alias(time))


def find_duplicate_ids(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, in a column named ``id``."""
    return (
        rows.groupBy(F.col(key).alias("id"))
        .count()
        .where(F.col("count") > 1)
        .select("id")
    )


def _age(time: str) -> Column:
    """Return an interval that sorts later timestamps first."""
    return (F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col(time)).alias("_age")


def _other_columns(rows: DataFrame, *excluded: str) -> list[str]:
    return [name for name in rows.columns if name not in excluded]
