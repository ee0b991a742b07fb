"""Single-table loads, merges and purges, run on the tables in ``data_dir``.

Outputs are published to ``output_dir``, or to a scratch directory if none is given, and the result
is read back from there. The input tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.dates import to_year_month
from shiplag.load import merge, purge, tables
from shiplag.operators.frames import union_with_label
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import materialize, releasing_intermediates
from shiplag.sources.versions import open_draft_version, publish_table, publish_tables
from shiplag.sources.warehouse import Warehouse, open_warehouse, publish_warehouse


def load_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the categories from the feed and quarantine conflicting names for the same id."""
    feed = read_feed(spark, data_dir)
    categories = materialize(tables.build_categories(feed), "categories")
    outputs = {
        "categories": categories.drop("name_count"),
        "categories_quarantine": tables.find_discarded_category_names(feed, categories),
    }
    publish_tables(spark, output_dir, outputs)
    return categories


def load_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the departments from the feed."""
    departments = tables.build_departments(read_feed(spark, data_dir))
    return publish_table(departments, output_dir, "departments")


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to one row per customer, excluding PII."""
    customers = tables.build_customers(read_feed(spark, data_dir))
    return publish_table(customers, output_dir, "customers")


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to one row per product."""
    products = tables.build_products(read_feed(spark, data_dir))
    return publish_table(products, output_dir, "products")


def load_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one row per order of a known customer, including loss-making orders."""
    return publish_table(
        _build_orders_from_feed(read_feed(spark, data_dir)), output_dir, "order_headers"
    )


@releasing_intermediates()
def load_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one typed row per item id and quarantine conflicting versions of the same id."""
    feed = read_feed(spark, data_dir)
    orders = materialize(_build_orders_from_feed(feed).select("id"), "order_ids")
    draft = open_draft_version(spark, output_dir)
    items = draft.write("order_items", tables.build_order_items(feed, orders))
    discarded = tables.find_discarded_item_versions(
        feed, orders, items.where("contested")
    )
    draft.write("order_items_quarantine", discarded)
    draft.publish()
    return items.drop("contested")


@releasing_intermediates()
def load_shipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed to one shipment per loaded order and assign consecutive ids."""
    feed = read_feed(spark, data_dir)
    return publish_table(
        tables.build_shipping(feed, _build_orders_from_feed(feed)),
        output_dir,
        "shipping",
    )


@releasing_intermediates()
def merge_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's customers into the stored table."""
    feed = read_feed(spark, data_dir)
    stored = open_warehouse(spark, data_dir)
    return publish_table(
        merge.merge_customers(feed, stored.customers), output_dir, "customers"
    )


@releasing_intermediates()
def merge_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's products into the stored table, recording the previous prices."""
    feed = read_feed(spark, data_dir)
    stored = open_warehouse(spark, data_dir)
    return publish_table(
        merge.merge_products(feed, stored.products), output_dir, "products"
    )


@releasing_intermediates()
def merge_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's orders into the stored table, keeping the latest version of each."""
    feed = read_feed(spark, data_dir)
    stored = open_warehouse(spark, data_dir)
    return publish_table(
        _merge_orders_from_feed(feed, stored), output_dir, "order_headers"
    )


@releasing_intermediates()
def append_new_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's order items to a copy of the stored table, skipping existing ids."""
    feed = read_feed(spark, data_dir)
    stored = open_warehouse(spark, data_dir)
    items = merge.append_order_items(
        feed, stored.order_items, _merge_orders_from_feed(feed, stored)
    )
    return publish_table(items, output_dir, "order_items")


@releasing_intermediates()
def merge_shipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's shipments by order, continuing the stored id sequence for new rows."""
    feed = read_feed(spark, data_dir)
    stored = open_warehouse(spark, data_dir)
    shipping = merge.merge_shipping(
        feed, stored.shipping, _merge_orders_from_feed(feed, stored)
    )
    return publish_table(shipping, output_dir, "shipping")


def incomplete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the purge: items per order and the number of orders to delete, by month."""
    return purge.preview_purge(open_warehouse(spark, data_dir))


def orders_to_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that the purge would delete, so that they can be exported again."""
    stored = open_warehouse(spark, data_dir)
    return purge.orders_in_months(stored, purge.find_incomplete_months(stored)).select(
        F.col("id").alias("order_id"),
        "customer_id",
        to_year_month("order_date").alias("year_month"),
    )


def purge_incomplete_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish orders, items and shipments without incomplete months, and list the remaining ids."""
    purged = purge.purge(open_warehouse(spark, data_dir))
    published = publish_warehouse(spark, purged, output_dir, purge.PURGED_TABLES)
    remaining = {
        "order_headers": published.order_headers.select(
            "id", F.col("id").alias("order_id")
        ),
        "order_items": published.order_items.select("id", "order_id"),
        "shipping": published.shipping.select("id", "order_id"),
    }
    return union_with_label(remaining, "table_name")


def purge_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that repeated purges would remove, as each raises the next threshold."""
    return purge.simulate_repeated_purges(open_warehouse(spark, data_dir))


def _build_orders_from_feed(feed: DataFrame) -> DataFrame:
    return tables.build_orders(feed, tables.build_customers(feed))


def _merge_orders_from_feed(feed: DataFrame, stored: Warehouse) -> DataFrame:
    customers = merge.merge_customers(feed, stored.customers)
    return merge.merge_orders(feed, stored.order_headers, customers)
