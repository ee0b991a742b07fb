"""Detect and purge months with incomplete data.

When an export loses order lines, the month's orders look far smaller than usual and its revenue
drops for no business reason. Such months are detected by their average items per order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.dates import to_year_month
from shiplag.operators.joins import find_orphans
from shiplag.operators.months import with_median_baseline
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import Tables, Warehouse

# A month is incomplete if its items per order are below this fraction of the monthly median.
COMPLETENESS_THRESHOLD = 0.6

PURGED_TABLES = ("order_headers", "order_items", "shipping")


def monthly_items_per_order(tables: Tables) -> DataFrame:
    """Return order count, item count and items per non-empty order for each month with items."""
    item_counts = tables["order_items"].groupBy(F.col("order_id").alias("id")).count()
    return (
        tables["order_headers"]
        .select("id", to_year_month("order_date").alias("year_month"))
        .join(item_counts, "id", "left")
        .groupBy("year_month")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("count").alias("item_count"),
            F.count("count").alias("orders_with_items"),
        )
        .dropna(subset=["year_month", "item_count"])
        .withColumn("items_per_order", F.try_divide("item_count", "orders_with_items"))
    )


def flag_incomplete(
    months: DataFrame, min_ratio: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Add the median (``middle``) and ``is_incomplete`` to a monthly ``items_per_order`` table."""
    return with_median_baseline(months, "items_per_order").withColumn(
        "is_incomplete", F.col("items_per_order") < F.col("middle") * min_ratio
    )


def preview_purge(
    tables: Tables, min_ratio: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Report each month's items per order, completeness and number of orders to purge."""
    return flag_incomplete(monthly_items_per_order(tables), min_ratio).select(
        "year_month",
        "item_count",
        "orders_with_items",
        "items_per_order",
        "middle",
        "is_incomplete",
        F.when(F.col("is_incomplete"), F.col("order_count"))
        .otherwise(0)
        .alias("orders_to_purge"),
    )


def find_incomplete_months(
    tables: Tables, min_ratio: float = COMPLETENESS_THRESHOLD
) -> list[str]:
    """Return the incomplete months as ``yyyy-MM``. One value per month is safe to collect."""
    flagged = preview_purge(tables, min_ratio).where("is_incomplete")
    return flagged.agg(F.sort_array(F.collect_list("year_month"))).first()[0]


def orders_in_months(tables: Tables, months: Sequence[str]) -> DataFrame:
    """Return the orders placed in the given months."""
    return tables["order_headers"].where(is_placed_in(months))


def is_placed_in(months: Sequence[str]) -> Column:
    """Return true for orders placed in the given months and false otherwise, never null."""
    return F.coalesce(to_year_month("order_date").isin(list(months)), F.lit(False))


def purge_months(warehouse: Warehouse, months: Sequence[str]) -> Warehouse:
    """Return the warehouse without the given months' orders and their items and shipments.

    Undated orders and orphaned items and shipments are retained. Ids are not renumbered.
    """
    if not months:
        return warehouse
    purged_orders = orders_in_months(warehouse, months)
    return warehouse.replace(
        order_headers=warehouse.order_headers.where(~is_placed_in(months)),
        order_items=find_orphans(warehouse.order_items, "order_id", purged_orders),
        shipping=find_orphans(warehouse.shipping, "order_id", purged_orders),
    )


def purge(warehouse: Warehouse, min_ratio: float = COMPLETENESS_THRESHOLD) -> Warehouse:
    """Return the warehouse without its incomplete months. The check is applied only once."""
    return purge_months(warehouse, find_incomplete_months(warehouse, min_ratio))


def simulate_repeated_purges(
    warehouse: Warehouse, min_ratio: float = COMPLETENESS_THRESHOLD
) -> DataFrame:
    """Report the round that would remove each month if purges were repeated until convergence.

    Removing incomplete months raises the median and therefore the next threshold. A month's own
    ratio never changes, so the orders are read once and only the monthly table is iterated on.
    """
    months = materialize(monthly_items_per_order(warehouse), "months")
    items_per_order = F.col("items_per_order")
    thresholds: list[float] = []
    remaining = months
    while True:
        flagged = flag_incomplete(remaining, min_ratio)
        threshold, has_incomplete = flagged.agg(
            F.max("middle") * min_ratio, F.max("is_incomplete")
        ).first()
        thresholds.append(threshold)
        if not has_incomplete:
            break
        remaining = months.where(items_per_order >= threshold)

    threshold_array = F.lit(thresholds).cast("array<double>")
    round_num = F.size(F.filter(threshold_array, lambda x: items_per_order >= x)) + 1
    return months.select(
        "year_month",
        "items_per_order",
        F.when(round_num <= len(thresholds), round_num)
        .cast("bigint")
        .alias("removed_in_round"),
        F.element_at(threshold_array, F.least(round_num, F.lit(len(thresholds)))).alias(
            "threshold"
        ),
        "order_count",
    )
