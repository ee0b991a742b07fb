"""Consistency checks between related warehouse values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.numbers import round_half_away
from shiplag.reports.grains import has_late_status, is_flagged_late
from shiplag.sources.warehouse import Warehouse

PROFIT_TOLERANCE = 0.005


def reconcile_order_profit(warehouse: Warehouse) -> DataFrame:
    """Compare each order's stored profit with the sum of its item profits and add a ``verdict``."""
    item_totals = warehouse.order_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count_if(F.isnull("item_profit")).alias("items_without_profit"),
        round_half_away(F.sum("item_profit"), 2).alias("items_profit"),
    )
    abs_diff = F.abs(F.col("profit_per_order") - F.col("items_profit"))
    match_status = (
        F.when(abs_diff.isNull() | (F.col("items_without_profit") > 0), "unknown")
        .when(abs_diff < PROFIT_TOLERANCE, "equal")
        .otherwise("different")
    )
    return (
        warehouse.order_headers.select(
            F.col("id").alias("order_id"), "profit_per_order"
        )
        .join(item_totals, "order_id", "left")
        .fillna(0, subset=["item_count", "items_without_profit"])
        .withColumn("verdict", match_status)
    )


def late_definition_agreement(warehouse: Warehouse) -> DataFrame:
    """Count shipments by shipping mode and the three late indicators: flag, status and days."""
    mode_total = F.sum("shipments").over(Window.partitionBy("shipping_mode"))
    return (
        warehouse.shipping.groupBy(
            "shipping_mode",
            is_flagged_late().alias("by_flag"),
            has_late_status().alias("by_status"),
            (F.col("days_actual") > F.col("days_scheduled")).alias("by_days"),
        )
        .agg(F.count("*").alias("shipments"))
        .withColumn("share_of_mode", F.col("shipments") / mode_total)
    )
