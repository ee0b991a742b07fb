"""Base joins for the reports, organised by grain.

An order has at most one shipment, so orders and shipments join one-to-one and cannot be skewed.
Where possible, lines are pre-aggregated per order before that join. This reduces shuffle size,
mitigates skew from very large orders and replaces a distinct order count with a plain count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.dates import to_year_month
from shiplag.operators.joins import lookup_join
from shiplag.schema import LATE_STATUS
from shiplag.sources.warehouse import Warehouse


def is_flagged_late() -> Column:
    """Check whether the stored late delivery risk flag is exactly 1."""
    return F.col("late_delivery_risk") == 1


def has_late_status() -> Column:
    """Check for late delivery status, which usually matches the risk flag but is not derived from it."""
    return F.col("delivery_status") == LATE_STATUS


def orders_with_month(warehouse: Warehouse) -> DataFrame:
    """Return one row per order, keyed by ``order_id``, with its ``order_month``."""
    orders = warehouse.order_headers.withColumnRenamed("id", "order_id")
    return orders.withColumn("order_month", to_year_month("order_date"))


def shipments(warehouse: Warehouse) -> DataFrame:
    """Return one row per shipment, keyed by ``order_id``, with ``delay_days`` (actual - scheduled)."""
    delay = F.col("days_actual") - F.col("days_scheduled")
    return warehouse.shipping.drop("id").withColumn("delay_days", delay)


def customer_profiles(warehouse: Warehouse) -> DataFrame:
    """Return one row per ``customer_id`` with the customer's segment and market."""
    return warehouse.customers.select(
        F.col("id").alias("customer_id"),
        "segment",
        F.col("market").alias("customer_market"),
    )


def catalogue(warehouse: Warehouse) -> DataFrame:
    """Return one row per product, keyed by ``product_id``."""
    return warehouse.products.withColumnRenamed("id", "product_id")


def products_with_category(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Return the catalogue with each product's ``category_name``."""
    categories = warehouse.categories.withColumnRenamed("id", "category_id")
    return lookup_join(catalogue(warehouse), categories, "category_id", how)


def shipped_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per order that has a shipment."""
    return orders_with_month(warehouse).join(shipments(warehouse), "order_id")


def customer_orders(warehouse: Warehouse) -> DataFrame:
    """Return one row per order that has a shipment and a matching customer."""
    return lookup_join(
        shipped_orders(warehouse), customer_profiles(warehouse), "customer_id"
    )


def priced_items(
    warehouse: Warehouse, products: DataFrame | None = None, how: str = "inner"
) -> DataFrame:
    """Return one row per ``item_id``, joined to ``products`` (the full catalogue by default).

    ``revenue`` is catalogue price times quantity, ignoring discounts and the amount charged.
    """
    products = catalogue(warehouse) if products is None else products
    items = warehouse.order_items.withColumnRenamed("id", "item_id")
    revenue = F.col("product_price") * F.col("quantity")
    return lookup_join(items, products, "product_id", how).withColumn(
        "revenue", revenue
    )


def order_lines(warehouse: Warehouse, products: DataFrame | None = None) -> DataFrame:
    """Return one row per item with a matching product, order and shipment."""
    return lookup_join(
        priced_items(warehouse, products), shipped_orders(warehouse), "order_id"
    )


def order_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per order in ``order_lines``, with its ``line_count`` and ``revenue``."""
    totals = (
        priced_items(warehouse)
        .groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
    return totals.join(shipped_orders(warehouse), "order_id")
