"""Top-k rankings and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked in ``place``. Each task emits only its local top ``k``."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``.

    Filtering directly on the row number lets Spark limit every group to ``k`` rows per task before
    the shuffle, so a large group is never sent to a single task in full.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("bigint")
    )


def percentiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact percentiles per group from a frequency table, using the nearest-rank method.

    Percentile p of m values is the value at ascending rank ceil(p * m / 100). The window runs over
    a group's distinct values, not its source rows. ``also`` lists additional aggregates per group.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = counts.withColumns(
        {
            "_reached": F.sum(weight).over(group_window.orderBy(value)),
            "_total": F.sum(weight).over(group_window),
        }
    )
    cumulative_weight = F.col("_reached")
    total_weight = F.col("_total")
    percentiles = [
        F.min(
            F.when(cumulative_weight * 100 >= total_weight * percent, F.col(value))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative_counts.groupBy(*group_cols).agg(*also, *percentiles)
