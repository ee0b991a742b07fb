"""Delivery performance against schedule by order line, shipping mode, month, category and product.

``orders`` is always one of the order-level joins in ``grains``. It is passed in so that a job
building several reports can compute it once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.dates import parse_timestamp
from shiplag.functions.numbers import (
    mean_of_ratios,
    percent_where,
    ratio_of_sums,
    round_half_away,
    round_half_even,
    weighted_mean,
)
from shiplag.operators.joins import lookup_join
from shiplag.operators.ranking import top_k_rows, top_k_rows_per_group
from shiplag.reports import grains
from shiplag.schema import MAIN_MODES, PUNCTUAL_STATUSES
from shiplag.sources.warehouse import Warehouse

# An average delay is only reported for groups with at least this many orders.
MIN_ORDERS = 10


def top_quantity_items(
    warehouse: Warehouse, orders: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` lines by quantity, with actual days as a percentage of scheduled days.

    Ties are broken by ascending risk flag, then ascending item id.
    """
    items = warehouse.order_items.withColumnRenamed("id", "item_id")
    lines = lookup_join(items, orders, "order_id").select(
        "item_id", "quantity", "days_scheduled", "days_actual", "late_delivery_risk"
    )
    return (
        top_k_rows(lines, [F.desc("quantity"), "late_delivery_risk", "item_id"], k)
        .drop("late_delivery_risk")
        .withColumn(
            "late_risk_rate", F.try_divide("days_actual", "days_scheduled") * 100
        )
    )


def avg_late_risk_rate(orders: DataFrame) -> DataFrame:
    """Return actual days as a percentage of scheduled days, averaged over orders with a schedule."""
    rate = mean_of_ratios("days_actual", "days_scheduled") * 100
    return orders.agg(round_half_away(rate, 2).alias("avg_late_risk_rate"))


def shipping_mode_performance(orders: DataFrame) -> DataFrame:
    """Sum actual and scheduled days per mode, highest ratio first. Same Day has a null ratio."""
    ratio = round_half_away(ratio_of_sums("days_actual", "days_scheduled"), 4)
    return (
        orders.groupBy("shipping_mode")
        .agg(
            F.sum("days_actual").alias("total_days_actual"),
            F.sum("days_scheduled").alias("total_days_scheduled"),
            ratio.alias("actual_vs_scheduled_ratio"),
        )
        .orderBy(F.desc("actual_vs_scheduled_ratio"), "shipping_mode")
    )


def comparable_shipping_modes(performance: DataFrame) -> DataFrame:
    """Filter ``shipping_mode_performance`` to non-null ratios and add chart labels and bar heights."""
    modes = performance.where(
        F.col("actual_vs_scheduled_ratio").isNotNull()
    ).withColumns(
        {
            "ratio_label": F.format_string("%.2f×", "actual_vs_scheduled_ratio"),
            "peak_days": F.greatest("total_days_actual", "total_days_scheduled"),
        }
    )
    return modes.withColumn("overall_peak_days", modes.agg(F.max("peak_days")).scalar())


def monthly_late_risk(orders: DataFrame) -> DataFrame:
    """Return the order count and risk flag sum and mean per month. Undated orders form one row."""
    return (
        orders.groupBy(F.col("order_month").alias("year_month"))
        .agg(
            F.try_sum("late_delivery_risk").alias("late_orders"),
            F.count("*").alias("total_orders"),
        )
        .withColumn(
            "late_risk",
            round_half_away(F.col("late_orders") / F.col("total_orders"), 2),
        )
        .orderBy("year_month")
    )


def late_rate_by_mode(
    warehouse: Warehouse, modes: Sequence[str] = MAIN_MODES
) -> DataFrame:
    """Return the percentage of shipments with late status for each of ``modes`` in the data."""
    return (
        warehouse.shipping.where(F.col("shipping_mode").isin(list(modes)))
        .groupBy("shipping_mode")
        .agg(percent_where(grains.has_late_status()).alias("late_rate"))
    )


def retention_after_first_delivery(
    warehouse: Warehouse, on_time_statuses: Sequence[str] = PUNCTUAL_STATUSES
) -> DataFrame:
    """Return customer retention by segment and the delivery outcome of the first order.

    ``first_delivery`` is ``late``, ``punctual``, or ``other`` for any other status or an order
    without a shipment. A customer counts as returning if they placed an order strictly after their
    first, whether or not it was shipped. Undated orders are ignored.
    """
    first_orders = (
        grains.orders_with_month(warehouse)
        .withColumn("order_time", parse_timestamp("order_date"))
        .dropna(subset="order_time")
        .groupBy("customer_id")
        .agg(
            F.min(F.struct("order_time", "order_id"))["order_id"].alias("order_id"),
            (F.max("order_time") > F.min("order_time")).alias("returned"),
        )
    )
    is_on_time = F.col("delivery_status").isin(list(on_time_statuses))
    outcome = F.when(grains.has_late_status(), "late").when(is_on_time, "punctual")
    return (
        first_orders.join(grains.customer_profiles(warehouse), "customer_id")
        .join(grains.shipments(warehouse), "order_id", "left")
        .groupBy("segment", outcome.otherwise("other").alias("first_delivery"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if("returned").alias("returning_customers"),
            percent_where(F.col("returned")).alias("return_rate"),
        )
    )


def category_delays(
    warehouse: Warehouse, orders: DataFrame, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the unrounded average delay per category name and destination region."""
    items = grains.priced_items(warehouse, grains.products_with_category(warehouse))
    # An order has few categories, so a plain join is not skewed and reuses the orders' partitioning.
    line_counts = _count_lines_per_order(items, "category_name").join(
        orders, "order_id"
    )
    delays = _average_delay_by_group(
        line_counts, ["category_name", "order_region"], min_orders
    )
    return delays.withColumnRenamed("order_region", "region")


def category_region_delay(delays: DataFrame) -> DataFrame:
    """Sort ``category_delays`` by descending average delay, then round the delay."""
    sorted_delays = delays.orderBy(F.desc("avg_delay"), "category_name", "region")
    return sorted_delays.withColumn("avg_delay", round_half_even(F.col("avg_delay"), 2))


def worst_category_regions(delays: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows of ``category_delays`` by average delay, with a chart label."""
    return top_k_rows(
        delays, [F.desc("avg_delay"), "category_name", "region"], k
    ).withColumns(
        {
            "avg_delay": round_half_even(F.col("avg_delay"), 2),
            "combo": F.concat("category_name", F.lit(" - "), "region"),
        }
    )


def worst_products_per_market(
    warehouse: Warehouse, orders: DataFrame, k: int = 15, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return the top ``k`` products by average delay in each destination market."""
    line_counts = lookup_join(
        _count_lines_per_order(warehouse.order_items, "product_id"), orders, "order_id"
    )
    delays = _average_delay_by_group(line_counts, ["product_id", "market"], min_orders)
    product_delays = lookup_join(
        delays.dropna(subset="avg_delay"), grains.catalogue(warehouse), "product_id"
    )
    return top_k_rows_per_group(
        product_delays, ["market"], [F.desc("avg_delay"), "product_id"], k
    ).select(
        "market", "place", "product_id", "product_name", "avg_delay", "number_of_orders"
    )


def _count_lines_per_order(items: DataFrame, group_column: str) -> DataFrame:
    return items.groupBy("order_id", group_column).agg(F.count("*").alias("line_count"))


def _average_delay_by_group(
    line_counts: DataFrame, group_columns: Sequence[str], min_orders: int
) -> DataFrame:
    """Return the line-weighted mean delay for groups with at least ``min_orders`` distinct orders."""
    return (
        line_counts.groupBy(*group_columns)
        .agg(
            weighted_mean(F.col("delay_days"), F.col("line_count")).alias("avg_delay"),
            F.count("*").alias("number_of_orders"),
        )
        .where(F.col("number_of_orders") >= min_orders)
    )
