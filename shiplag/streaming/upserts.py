"""Streaming upserts into the order items and orders tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.load.rules import feed_columns, select_valid_rows
from shiplag.operators.collapse import latest_row, smallest_values
from shiplag.operators.joins import drop_orphans, find_orphans
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize, releasing_intermediates
from shiplag.streaming.job import FeedJob
from shiplag.streaming.tables import IndexedTable, UpsertSpec, UpsertTable

ITEMS_SPEC = UpsertSpec(
    keys="id bigint",
    values="order_id bigint, product_id bigint, quantity bigint, order_item_total double,"
    " item_profit double, received_at timestamp_ntz",
    collapse=latest_row,
)

ORDER_DETAILS_DDL = (
    "order_date string, order_status string, order_region string, order_country string,"
    " market string, profit_per_order double"
)
ORDERS_SPEC = UpsertSpec(
    "id bigint", f"customer_id bigint, {ORDER_DETAILS_DDL}", smallest_values
)
PENDING_ORDERS_SPEC = UpsertSpec(
    "customer_id bigint, id bigint", ORDER_DETAILS_DDL, smallest_values
)
CUSTOMER_IDS_SPEC = UpsertSpec("id bigint", "", smallest_values)


class CurrentItems(FeedJob):
    """Maintains the latest version of each order item, ignoring duplicates and stale versions."""

    columns = (*feed_columns("order_items"), "received_at")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._items = UpsertTable(spark, self._path("order_items"), ITEMS_SPEC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._items.upsert(
            select_valid_rows(batch_df, "order_items", "received_at"), batch_id
        )

    def result(self) -> DataFrame:
        return self._items.read()


class CurrentOrders(FeedJob):
    """Maintains the orders table so that it always matches a full load of all data received.

    An order line is accepted once a complete record of its customer has arrived. Until then it is
    buffered in a pending table, and the first batch containing the customer releases it. Released
    rows are removed from the pending table at its next compaction. Each batch reads only the files
    that may contain its customers.
    """

    columns = feed_columns("customers", "order_headers")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._customers = IndexedTable(
            spark, self._path("customer_ids"), CUSTOMER_IDS_SPEC
        )
        self._held = IndexedTable(spark, self._path("held_orders"), PENDING_ORDERS_SPEC)
        self._orders = UpsertTable(spark, self._path("order_headers"), ORDERS_SPEC)

    @releasing_intermediates()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = smallest_values(
            select_valid_rows(batch_df, "order_headers"), ["id", "customer_id"]
        )
        orders_df, customers_df = run_concurrently(
            self.spark,
            lambda: materialize(orders_df, "orders"),
            lambda: materialize(
                select_valid_rows(batch_df, "customers").select("id").distinct(), "seen"
            ),
        )
        existing_customers_df = self._customers.earlier_rows(
            customers_df.union(_select_customer_ids(orders_df)), before=batch_id
        )
        existing_customers_df = materialize(existing_customers_df, "earlier")
        new_customers_df = self._customers.upsert(
            customers_df.join(existing_customers_df, "id", "left_anti"), batch_id
        )
        known_customers_df = existing_customers_df.union(new_customers_df)
        released_df = self._held.earlier_rows(
            new_customers_df.toDF("customer_id"), before=batch_id
        )

        def drop_released_orders(pending_df: DataFrame) -> DataFrame:
            matched_customers_df = self._customers.earlier_rows(
                _select_customer_ids(pending_df), before=batch_id
            )
            return find_orphans(pending_df, "customer_id", matched_customers_df)

        accepted_df = drop_orphans(
            orders_df, "customer_id", known_customers_df
        ).unionByName(released_df)
        self._orders.upsert(accepted_df, batch_id)
        self._held.upsert(
            find_orphans(orders_df, "customer_id", known_customers_df),
            batch_id,
            drop_released_orders,
        )

    def result(self) -> DataFrame:
        return self._orders.read()

    def waiting(self) -> DataFrame:
        """Return the pending orders whose customer has not arrived yet."""
        return find_orphans(self._held.read(), "customer_id", self._customers.read())


def _select_customer_ids(orders_df: DataFrame) -> DataFrame:
    return orders_df.select(F.col("customer_id").alias("id"))
