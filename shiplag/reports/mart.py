"""Denormalised order line mart that saves analysts from joining the seven warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.dates import parse_timestamp
from shiplag.operators.joins import lookup_join
from shiplag.reports import grains
from shiplag.sources.versions import open_draft_version
from shiplag.sources.warehouse import Warehouse

MART_COLUMNS = (
    "item_id",
    "order_id",
    "product_id",
    "quantity",
    "customer_id",
    "order_region",
    "order_time",
    "order_month",
    "segment",
    "category_name",
    "department_name",
    "shipping_mode",
    "late_delivery_risk",
    "ship_time",
    "delay_days",
    "revenue",
)


def order_line_mart(warehouse: Warehouse) -> DataFrame:
    """Return one row per item with a matching order. Other tables are left-joined and may yield nulls."""
    departments = warehouse.departments.withColumnRenamed("id", "department_id")
    products = grains.products_with_category(warehouse, "left")
    products = lookup_join(products, departments, "department_id", "left")

    shipments = grains.shipments(warehouse).withColumn(
        "ship_time", parse_timestamp("ship_date")
    )
    orders = grains.orders_with_month(warehouse).withColumn(
        "order_time", parse_timestamp("order_date")
    )
    orders = orders.join(shipments, "order_id", "left")
    orders = lookup_join(
        orders, grains.customer_profiles(warehouse), "customer_id", "left"
    )

    items = grains.priced_items(warehouse, products, "left")
    return lookup_join(items, orders, "order_id").select(*MART_COLUMNS)


def publish_mart(warehouse: Warehouse, output_dir: str | None) -> DataFrame:
    """Publish the mart partitioned by month and return it as read back from storage.

    The rebalance hint keeps files well sized: a small partition is written by one task and a
    large one is split across several.
    """
    lines = order_line_mart(warehouse).hint("rebalance", F.col("order_month"))
    draft = open_draft_version(lines.sparkSession, output_dir)
    written_df = draft.write("order_line_mart", lines, partition_by=["order_month"])
    draft.publish()
    return written_df
