"""Merge a new feed into the stored tables.

The most recently received version of each record wins, so address changes, price changes and status
corrections overwrite stored values. Order items are the exception: they are append-only.
Every result includes an ``action`` column, and merges are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.numbers import zero_if_null
from shiplag.load.rules import RULES, select_valid_rows
from shiplag.operators.collapse import earliest_row, latest_values
from shiplag.operators.joins import drop_orphans
from shiplag.operators.numbering import with_row_number
from shiplag.operators.upsert import insert_new, upsert
from shiplag.sources.storage import materialize


def merge_categories(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new categories and update the names of existing ones."""
    return upsert(stored, _get_latest_records(feed, "categories"), "id")


def merge_departments(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new departments and update the names of existing ones."""
    return upsert(stored, _get_latest_records(feed, "departments"), "id")


def merge_customers(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert new customers and update the location and segment of existing ones."""
    return upsert(stored, _get_latest_records(feed, "customers"), "id")


def merge_products(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert the catalogue. ``previous_price`` is the stored price, null for a new product."""
    return upsert(
        stored.withColumn("previous_price", F.col("product_price")),
        _get_latest_records(feed, "products").withColumn(
            "previous_price", F.lit(None).cast("double")
        ),
        "id",
        keep=["previous_price"],
    )


def merge_orders(feed: DataFrame, stored: DataFrame, customers: DataFrame) -> DataFrame:
    """Upsert the orders of known customers. A new version replaces the whole stored order."""
    valid = select_valid_rows(feed, "order_headers", "received_at")
    matched = drop_orphans(
        latest_values(valid, ["id", "customer_id"]), "customer_id", customers
    )
    return upsert(stored, latest_values(matched, ["id"]).drop("received_at"), "id")


def append_order_items(
    feed: DataFrame, stored: DataFrame, orders: DataFrame
) -> DataFrame:
    """Append the earliest received row for each new item id that belongs to a known order."""
    valid = select_valid_rows(feed, "order_items", "received_at", parents=orders)
    return insert_new(stored, earliest_row(valid, ["id"]).drop("received_at"), "id")


def merge_shipping(feed: DataFrame, stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Upsert shipments by order. Existing rows keep their id and new rows continue the sequence."""
    incoming = materialize(_latest_shipments(feed, orders), "shipments")
    inserts = incoming.select("order_id").join(stored, "order_id", "left_anti")
    max_id = stored.agg(zero_if_null(F.max("id"))).scalar()
    new_ids = with_row_number(inserts, ["order_id"], "id").withColumn(
        "id", F.col("id") + max_id
    )
    return upsert(
        stored, incoming.join(new_ids, "order_id", "left"), "order_id", keep=["id"]
    )


def preview_shipping(
    feed: DataFrame, stored: DataFrame, orders: DataFrame
) -> DataFrame:
    """Upsert like ``merge_shipping``, but leave new shipments' ids null to avoid a global sort."""
    incoming = _latest_shipments(feed, orders).withColumn(
        "id", F.lit(None).cast("bigint")
    )
    return upsert(stored, incoming, "order_id", keep=["id"])


MERGERS: dict[str, Callable[..., DataFrame]] = {
    "categories": merge_categories,
    "departments": merge_departments,
    "customers": merge_customers,
    "products": merge_products,
    "order_headers": merge_orders,
    "order_items": append_order_items,
    "shipping": merge_shipping,
}


def _latest_shipments(feed: DataFrame, orders: DataFrame) -> DataFrame:
    order_ids = orders.select(F.col("id").alias("order_id"))
    return _get_latest_records(feed, "shipping").join(
        order_ids, "order_id", "left_semi"
    )


def _get_latest_records(feed: DataFrame, table: str) -> DataFrame:
    valid = select_valid_rows(feed, table, "received_at")
    return latest_values(valid, [RULES[table].key]).drop("received_at")
