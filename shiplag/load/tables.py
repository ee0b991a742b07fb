"""Build the seven warehouse tables from a denormalised feed of order lines.

Customer, product and order attributes are repeated across lines and can conflict. Conflicts
resolve to the minimum value, so a load is independent of row order and duplicate rows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.load.rules import RULES, select_valid_rows
from shiplag.operators.collapse import min_row_per_key, smallest_values
from shiplag.operators.joins import lookup_join, drop_orphans
from shiplag.operators.numbering import with_row_number
from shiplag.schema import SHIPPING, TABLES
from shiplag.session import map_concurrently
from shiplag.sources.storage import materialize


def build_categories(feed: DataFrame) -> DataFrame:
    """Return each category's minimum name and its number of distinct names, ``name_count``."""
    return (
        select_valid_rows(feed, "categories")
        .groupBy("id")
        .agg(
            F.min("category_name").alias("category_name"),
            F.count_distinct("category_name").alias("name_count"),
        )
    )


def build_departments(feed: DataFrame) -> DataFrame:
    """Return one row per department."""
    return smallest_values(select_valid_rows(feed, "departments"), ["id"])


def build_customers(feed: DataFrame) -> DataFrame:
    """Return one row per customer, excluding personal details."""
    return smallest_values(select_valid_rows(feed, "customers"), ["id"])


def build_products(feed: DataFrame) -> DataFrame:
    """Return one row per product, ignoring lines with a negative price."""
    return smallest_values(select_valid_rows(feed, "products"), ["id"])


def build_orders(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order of a known customer. Profit repeats per line, so is not summed."""
    customer_orders = smallest_values(
        select_valid_rows(feed, "order_headers"), ["id", "customer_id"]
    )
    return smallest_values(
        drop_orphans(customer_orders, "customer_id", customers), ["id"]
    )


def build_order_items(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate the lines of known orders by item id; ``contested`` flags conflicting rows."""
    return min_row_per_key(
        select_valid_rows(feed, "order_items", parents=orders), ["id"]
    )


def index_order_items(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``id`` and ``order_id`` of ``build_order_items``, plus a ``copies`` count."""
    return (
        select_valid_rows(feed, "order_items", parents=orders)
        .groupBy("id")
        .agg(F.min("order_id").alias("order_id"), F.count("*").alias("copies"))
    )


def deduplicate_shipments(feed: DataFrame) -> DataFrame:
    """Return one shipment per order id, with no shipment id assigned yet."""
    return smallest_values(select_valid_rows(feed, "shipping"), ["order_id"])


def assign_shipment_ids(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Keep shipments of known orders and add a sequential ``id`` from 1, by ascending order id."""
    matched_shipments = shipments.join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"
    )
    return with_row_number(matched_shipments, ["order_id"], "id")


def build_shipping(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one shipment per known order, with a surrogate key."""
    return assign_shipment_ids(deduplicate_shipments(feed), orders).select(
        *SHIPPING.columns
    )


BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "categories": build_categories,
    "departments": build_departments,
    "customers": build_customers,
    "products": build_products,
    "order_headers": build_orders,
    "order_items": build_order_items,
    "shipping": build_shipping,
}

# A strict load leaves duplicate ids unresolved so that the primary key check catches them.
STRICT_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    **BUILDERS,
    "categories": lambda feed: select_valid_rows(feed, "categories").distinct(),
    "order_items": lambda feed, orders: select_valid_rows(
        feed, "order_items", parents=orders
    ),
}


def find_discarded_category_names(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the names that ``build_categories`` discarded for each id."""
    return _find_discarded_versions(
        select_valid_rows(feed, "categories").distinct(), categories
    )


def find_discarded_item_versions(
    feed: DataFrame, orders: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Return the distinct lines that ``build_order_items`` discards for ``candidate_ids``.

    Few ids are duplicated, so Spark can usually broadcast them and shuffle only the matching lines.
    """
    ids = materialize(candidate_ids.select("id"), "suspect_ids")
    versions = drop_orphans(
        select_valid_rows(feed, "order_items"), "id", ids
    ).distinct()
    versions = materialize(drop_orphans(versions, "order_id", orders), "versions")
    return _find_discarded_versions(versions, min_row_per_key(versions, ["id"]))


def build_in_dependency_order(
    spark: SparkSession,
    build_table: Callable[..., DataFrame],
    names: Iterable[str] = tuple(TABLES),
) -> dict[str, DataFrame]:
    """Call ``build_table(name)``, or ``build_table(name, parent)`` once a table's parent is built.

    Orders depend on customers, and items and shipments on orders. The rest runs concurrently.
    """
    names = list(names)
    tables: dict[str, DataFrame] = {}

    def build_with_children(name: str) -> None:
        parent = RULES[name].parent
        tables[name] = (
            build_table(name, tables[parent]) if parent else build_table(name)
        )
        build_children(name)

    def build_children(parent: str | None) -> None:
        children = [name for name in names if RULES[name].parent == parent]
        map_concurrently(spark, build_with_children, children)

    build_children(None)
    return {name: tables[name] for name in names}


def _find_discarded_versions(candidates: DataFrame, retained: DataFrame) -> DataFrame:
    version = F.struct(*candidates.columns)
    joined = lookup_join(candidates, retained.select("id", version.alias("kept")), "id")
    return joined.where(version != F.col("kept")).drop("kept").distinct()
