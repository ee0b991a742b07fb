"""Daily backlog of orders awaiting shipment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.dates import parse_timestamp
from shiplag.functions.numbers import zero_if_null
from shiplag.reports import grains
from shiplag.schema import CANCELLED_STATUSES
from shiplag.sources.warehouse import Warehouse

DELTA_COLUMNS = ("placed", "shipped", "overdue", "revenue")


def daily_backlog(
    warehouse: Warehouse, cancelled_statuses: Sequence[str] = CANCELLED_STATUSES
) -> DataFrame:
    """Return placed, shipped, open and overdue order counts and overdue revenue per mode and day.

    An order is open from its order date to the day before it ships, and overdue once its scheduled
    days have passed. Cancelled orders and those with missing or out-of-order dates are excluded.
    Each order emits three deltas regardless of how long it is open, and the backlog is their
    running sum per shipping mode. Days without deltas are gap-filled last.
    """
    mode_window = Window.partitionBy("shipping_mode").orderBy("day")
    day = F.col("day")
    running_totals = (
        _build_backlog_deltas(warehouse, cancelled_statuses)
        .groupBy("shipping_mode", day)
        .agg(*(F.sum(name).alias(name) for name in DELTA_COLUMNS))
        .withColumns(
            {
                "open_orders": F.sum(F.col("placed") - F.col("shipped")).over(
                    mode_window
                ),
                "overdue_orders": F.sum("overdue").over(mode_window),
                "overdue_revenue": F.sum("revenue").over(mode_window).cast("double"),
                "until": F.coalesce(F.lead(day).over(mode_window) - 1, day),
            }
        )
    )
    return running_totals.withColumn(
        "each", F.explode(F.sequence(day, "until"))
    ).select(
        "shipping_mode",
        F.date_from_unix_date("each").cast("string").alias("day"),
        zero_if_null(F.when(F.col("each") == day, F.col("placed"))).alias("placed"),
        zero_if_null(F.when(F.col("each") == day, F.col("shipped"))).alias("shipped"),
        "open_orders",
        "overdue_orders",
        "overdue_revenue",
    )


def _build_backlog_deltas(
    warehouse: Warehouse, cancelled_statuses: Sequence[str]
) -> DataFrame:
    def build_delta(day: Column, **amounts: Column | int) -> Column:
        fields = (F.lit(amounts.get(name, 0)).alias(name) for name in DELTA_COLUMNS)
        return F.struct(day.alias("day"), *fields)

    totals = (
        grains.priced_items(warehouse)
        .groupBy("order_id")
        .agg(F.sum("revenue").alias("total"))
    )
    orders = (
        grains.shipped_orders(warehouse)
        .where(~F.col("delivery_status").isin(list(cancelled_statuses)))
        .withColumns(
            {name: parse_timestamp(name) for name in ("order_date", "ship_date")}
        )
        .where(F.col("order_date") <= F.col("ship_date"))
        .join(totals, "order_id", "left")
    )
    order_day = F.unix_date(F.col("order_date").cast("date"))
    ship_day = F.unix_date(F.col("ship_date").cast("date"))
    days_scheduled = F.col("days_scheduled")
    is_overdue = days_scheduled <= ship_day - order_day - 1
    due_day = order_day + F.when(
        is_overdue & (days_scheduled > 0), F.ceil(days_scheduled)
    ).otherwise(0).cast("int")
    overdue_flag = F.when(is_overdue, 1).otherwise(0)
    # Use decimals to avoid floating-point drift, so the running sum is 0 when nothing is overdue.
    overdue_revenue = zero_if_null(F.when(is_overdue, F.col("total"))).try_cast(
        "decimal(38,12)"
    )
    deltas = F.array(
        build_delta(order_day, placed=1),
        build_delta(due_day, overdue=overdue_flag, revenue=overdue_revenue),
        build_delta(
            ship_day, shipped=1, overdue=-overdue_flag, revenue=-overdue_revenue
        ),
    )
    return orders.select("shipping_mode", F.inline(deltas))
