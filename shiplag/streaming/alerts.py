"""Score streaming order lines for late-delivery risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.classifier.lines import feed_lines
from shiplag.classifier.model import THRESHOLD, load_model
from shiplag.functions.text import all_non_empty, leading_integer
from shiplag.sources.warehouse import open_warehouse
from shiplag.streaming.job import FeedJob
from shiplag.streaming.tables import IndexedTable, UpsertSpec, UpsertTable


def _aggregate_item_scores(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first_received").alias("first_received"),
        F.max("max_probability").alias("max_probability"),
    )


def _aggregate_alert_state(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("item_count").alias("item_count"),
        F.min("first_received").alias("first_received"),
        F.max("max_probability").alias("max_probability"),
        F.max("alert").alias("alert"),
    )


SCORED_ITEMS_SPEC = UpsertSpec(
    keys="item_id bigint, order_id bigint",
    values="first_received timestamp_ntz, max_probability double",
    collapse=_aggregate_item_scores,
)
ALERTS_SPEC = UpsertSpec(
    keys="order_id bigint",
    values="item_count bigint, first_received timestamp_ntz, max_probability double, alert boolean",
    collapse=_aggregate_alert_state,
)


class LateRiskAlerts(FeedJob):
    """Tracks alert state per order, firing once any line's late probability exceeds ``THRESHOLD``.

    The model and the customers table are pinned to the versions published when the job is created.
    """

    columns = (
        "payment_type",
        "order_id",
        "item_id",
        "order_customer_id",
        "market",
        "shipping_mode",
        "days_scheduled",
        "category_name",
        "received_at",
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse_dir: str, model_dir: str
    ) -> None:
        super().__init__(spark, output_dir)
        self._warehouse = open_warehouse(spark, warehouse_dir)
        self._model = load_model(spark, model_dir)
        self._items = IndexedTable(spark, self._path("scored_items"), SCORED_ITEMS_SPEC)
        self._alerts = UpsertTable(spark, self._path("alerts"), ALERTS_SPEC)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where(all_non_empty("order_id"))
        lines_df = feed_lines(valid_df, self._warehouse, "order_id", "received_at")
        scored_df = self._model.predict(lines_df).select(
            "item_id",
            leading_integer("order_id").alias("order_id"),
            F.col("received_at").alias("first_received"),
            F.col("probability").alias("max_probability"),
        )
        # The -1 and +1 change rows of a rescored item cancel out, so it is not double-counted.
        changes_df = self._items.upsert_with_changes(scored_df, batch_id).withColumns(
            {"item_count": F.col("sign"), "alert": F.col("max_probability") > THRESHOLD}
        )
        self._alerts.upsert(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
