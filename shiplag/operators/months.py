"""Window functions over monthly aggregates.

A valid date has a four-digit year, so a table with one row per month has fewer than 120,000 rows
regardless of order volume. That bound makes it safe to use unpartitioned windows and to broadcast
monthly tables.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def all_months_window() -> WindowSpec:
    """Return an unpartitioned window for a table with one row per month."""
    return Window.partitionBy()


def with_month_index(months: DataFrame) -> DataFrame:
    """Add a zero-based chronological ``month_index`` that stays consecutive across calendar gaps.

    A row with a null ``order_month`` gets a null index.
    """
    row_number = F.row_number().over(
        all_months_window().orderBy(F.asc_nulls_last("order_month"))
    )
    index = F.when(F.col("order_month").isNotNull(), row_number - 1)
    return months.withColumn("month_index", index.cast("bigint"))


def with_median_baseline(months: DataFrame, column: str) -> DataFrame:
    """Add ``middle``, the mean of the sorted values at 1-based positions n // 2 and n // 2 + 1.

    For an even row count n this is the median. For an odd n it is biased low: 1, 3 and 5 give 2.
    """
    ranked = months.withColumns(
        {
            "_position": F.row_number().over(all_months_window().orderBy(column)),
            "_half": F.floor(F.count("*").over(all_months_window()) / 2),
        }
    )
    in_middle_pair = (F.col("_position") - F.col("_half")).between(0, 1)
    baseline = F.avg(F.when(in_middle_pair, F.col(column))).over(all_months_window())
    return ranked.select(*months.columns, baseline.alias("middle"))
