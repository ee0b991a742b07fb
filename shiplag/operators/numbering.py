"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned, sorted and then materialized, so that a task retry cannot move a row
to another partition. Each partition then only needs the totals of the preceding partitions as an
offset. That summary has one row per partition, which makes it safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.numbers import zero_if_null
from shiplag.sources.storage import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1 as ``output_col``. The ordering must have no ties."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    with_offsets = sorted_df.join(
        F.broadcast(_summarise_partitions(sorted_df)), "_slice"
    )
    return with_offsets.select(*df.columns, _global_row_number().alias(output_col))


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``place``, and the ``running_total`` and ``grand_total`` of ``amount_col``."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    partition_summary = _summarise_partitions(
        sorted_df, F.sum(amount_col).alias("_amount")
    ).withColumns(
        {
            "_carried": _sum_preceding_partitions("_amount"),
            "grand_total": F.sum("_amount").over(Window.partitionBy()),
        }
    )
    cumulative_window = (
        Window.partitionBy("_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.join(F.broadcast(partition_summary), "_slice").select(
        *df.columns,
        _global_row_number().alias("place"),
        (F.col("_carried") + F.sum(amount_col).over(cumulative_window)).alias(
            "running_total"
        ),
        "grand_total",
    )


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols), "slices")


def _summarise_partitions(sorted_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    return (
        sorted_df.groupBy("_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.min("_position").alias("_first_position"),
            *agg_exprs,
        )
        .withColumn("_rows_before", _sum_preceding_partitions("_rows"))
    )


def _sum_preceding_partitions(column: str) -> Column:
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return zero_if_null(F.sum(column).over(preceding_window))


def _global_row_number() -> Column:
    return F.col("_rows_before") + F.col("_position") - F.col("_first_position") + 1
