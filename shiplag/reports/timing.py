"""Delivery timing reports: lead times, achievable schedules, seasonality and volume correlation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.dates import parse_timestamp
from shiplag.functions.numbers import ratio_of_sums, sum_if, weighted_mean
from shiplag.operators.months import all_months_window
from shiplag.operators.ranking import percentiles_from_counts
from shiplag.reports import grains
from shiplag.schema import UNDELIVERED_STATUSES
from shiplag.sources.warehouse import Warehouse


def shipping_lead_time(warehouse: Warehouse) -> DataFrame:
    """Compute the mean, exact median and p95 of order-to-ship minutes by shipping mode and region.

    Orders with a missing or invalid date, or a negative lead time, are counted separately.
    Shipments are pre-aggregated into one-minute buckets, so the cost per group scales with the
    number of distinct lead times rather than the number of shipments.
    """
    group_cols = ["shipping_mode", "order_region"]
    lead_time = (
        (parse_timestamp("ship_date") - parse_timestamp("order_date"))
        .cast("interval minute")
        .cast("bigint")
    )
    counts = (
        grains.shipped_orders(warehouse)
        .groupBy(*group_cols, lead_time.alias("lead"))
        .count()
    )

    lead_time, count = F.col("lead"), F.col("count")
    histogram = counts.withColumns(
        {
            "minutes": F.when(lead_time >= 0, lead_time),
            "timed": F.when(lead_time >= 0, count),
        }
    )
    return percentiles_from_counts(
        histogram,
        group_cols,
        value="minutes",
        weight="timed",
        percents={"median_minutes": 50, "p95_minutes": 95},
        also=[
            F.sum(count).alias("shipments"),
            sum_if(lead_time.isNull(), count).alias("undated"),
            sum_if(lead_time < 0, count).alias("shipped_before_order"),
            weighted_mean(F.col("minutes").cast("double"), count).alias("mean_minutes"),
        ],
    )


def realistic_schedules(
    warehouse: Warehouse,
    percentile: int = 90,
    undelivered_statuses: Sequence[str] = UNDELIVERED_STATUSES,
) -> DataFrame:
    """Compute the on-time rate and a percentile of delivery days by shipping mode and region.

    ``days_to_promise`` is the fewest whole days covering ``percentile`` percent of past deliveries.
    Cancelled and in-transit shipments are excluded.
    """
    group_cols = ["shipping_mode", "order_region"]
    histogram = (
        grains.shipped_orders(warehouse)
        .where(~F.col("delivery_status").isin(list(undelivered_statuses)))
        .dropna(subset="delay_days")
        .groupBy(*group_cols, F.ceil("days_actual").alias("days"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("delay_days") <= 0).alias("kept"),
            F.sum("days_scheduled").alias("scheduled"),
        )
    )
    return percentiles_from_counts(
        histogram,
        group_cols,
        value="days",
        weight="count",
        percents={"days_to_promise": percentile},
        also=[
            F.sum("count").alias("shipments"),
            ratio_of_sums("scheduled", "count").alias("mean_days_scheduled"),
            ratio_of_sums("kept", "count").alias("share_within_schedule"),
        ],
    )


def late_risk_seasonality(warehouse: Warehouse) -> DataFrame:
    """Compute each calendar month's late share across years and its ratio to the overall share."""
    calendar_month_totals = (
        _count_monthly_orders(warehouse)
        .groupBy(F.substring("order_month", 6, 2).cast("bigint").alias("month_of_year"))
        .agg(
            F.count("*").alias("year_count"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("late_orders").alias("late_orders"),
        )
    )
    late_share = F.col("late_orders") / F.col("total_orders")
    overall_share = F.sum("late_orders").over(all_months_window()) / F.sum(
        "total_orders"
    ).over(all_months_window())
    return calendar_month_totals.withColumns(
        {
            "late_share": late_share,
            "seasonal_index": F.try_divide(late_share, overall_share),
        }
    )


def late_risk_volume_correlation(warehouse: Warehouse) -> DataFrame:
    """Compute the Pearson correlation of each mode's monthly late share with total order volume.

    The correlation is null if either series is constant.
    """
    monthly_stats = _count_monthly_orders(warehouse, "shipping_mode").select(
        "shipping_mode",
        F.sum("total_orders").over(Window.partitionBy("order_month")).alias("volume"),
        (F.col("late_orders") / F.col("total_orders")).alias("share"),
    )
    stddev_product = F.stddev_pop("volume") * F.stddev_pop("share")
    return monthly_stats.groupBy("shipping_mode").agg(
        F.count("*").alias("month_count"),
        F.avg("share").alias("mean_late_share"),
        F.when(
            (F.min("volume") < F.max("volume")) & (F.min("share") < F.max("share")),
            F.try_divide(F.covar_pop("volume", "share"), stddev_product),
        ).alias("correlation"),
    )


def _count_monthly_orders(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    """Count total and late-flagged shipped orders per month.

    Undated orders get a count of zero and are dropped after aggregation. A filter on the month
    would be pushed down to the scan and parse every date twice.
    """
    return (
        grains.shipped_orders(warehouse)
        .groupBy("order_month", *group_cols)
        .agg(
            F.count("order_month").alias("total_orders"),
            F.count_if(grains.is_flagged_late()).alias("late_orders"),
        )
        .where(F.col("total_orders") > 0)
    )
