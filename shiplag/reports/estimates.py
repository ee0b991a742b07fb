"""Approximate reports that trade a small, known error for fewer shuffles on very large datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.sketches import (
    approx_distinct,
    estimate_distinct_from_sketches,
    distinct_sketch,
)
from shiplag.functions.text import optional_id
from shiplag.reports import grains
from shiplag.reports.delivery import MIN_ORDERS
from shiplag.sources.warehouse import Warehouse

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Heavy hitter detection uses 2^14 hash buckets per column.
BUCKET_BITS = 14


def category_region_delay(
    warehouse: Warehouse, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the exact average delay and approximate order count per category and region."""
    return (
        grains.order_lines(warehouse, grains.products_with_category(warehouse))
        .groupBy("category_name", F.col("order_region").alias("region"))
        .agg(
            F.count("*").alias("line_count"),
            F.avg("delay_days").alias("avg_delay"),
            approx_distinct("order_id").alias("approx_orders"),
        )
        .withColumn("enough_orders", F.col("approx_orders") >= min_orders)
    )


def monthly_customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Return monthly shipped order counts and sketches of all and late-delivery customers."""
    late_customer_id = F.when(grains.has_late_status(), F.col("customer_id"))
    return (
        grains.shipped_orders(warehouse)
        .groupBy("order_month")
        .agg(
            F.count("order_month").alias("order_count"),
            distinct_sketch("customer_id").alias("customers"),
            distinct_sketch(late_customer_id).alias("late_customers"),
        )
        .where(F.col("order_count") > 0)
    )


def late_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate total and late-delivery customers per month, year and overall."""
    periods = F.array("order_month", F.substring("order_month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("order_count").alias("order_count"),
            estimate_distinct_from_sketches("customers").alias("approx_customers"),
            estimate_distinct_from_sketches("late_customers").alias(
                "approx_late_customers"
            ),
        )
    )


def order_revenue_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate order revenue percentiles per shipping mode and risk flag."""
    probabilities = [percentile / 100 for percentile in percentiles]
    group_stats = (
        grains.order_totals(warehouse)
        .groupBy("shipping_mode", "late_delivery_risk")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("revenue", probabilities, QUANTILE_ACCURACY).alias(
                "revenues"
            ),
        )
    )
    quantiles = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "revenues"
    )
    return group_stats.select(
        "*", F.explode(quantiles).alias("percentile", "approx_revenue")
    ).select(
        "shipping_mode",
        "late_delivery_risk",
        "percentile",
        "order_count",
        "approx_revenue",
    )


def late_heavy_hitters(
    feed: DataFrame,
    id_columns: Sequence[str] = ("item_product_id", "order_customer_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return the ids that appear in at least ``min_share`` of the feed's late-delivery lines.

    The first pass counts lines in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, and at most 1 / ``min_share`` buckets per column can do so. The second pass
    counts only the ids in those buckets, so the long tail of ids is never shuffled.
    """
    bucketed_ids = (
        feed.where(grains.has_late_status())
        .select(*(optional_id(name).alias(name) for name in id_columns))
        .unpivot([], list(id_columns), "id_column", "id")
        .dropna()
        .withColumn("bucket", F.shiftrightunsigned(F.xxhash64("id"), 64 - BUCKET_BITS))
    )
    line_count = F.count("*").alias("approx_lines")
    meets_threshold = F.col("approx_lines") / F.col("total_lines") >= min_share
    candidate_buckets = (
        bucketed_ids.groupBy("id_column", "bucket")
        .agg(line_count)
        .withColumn(
            "total_lines", F.sum("approx_lines").over(Window.partitionBy("id_column"))
        )
        .where(meets_threshold)
    )
    return (
        bucketed_ids.join(F.broadcast(candidate_buckets), ["id_column", "bucket"])
        .groupBy("id_column", "id")
        .agg(line_count, F.max("total_lines").alias("total_lines"))
        .where(meets_threshold)
    )
