"""Streaming reports that stay exact with late-arriving, duplicate or corrected order lines.

Each monitor has three tables. *facts* holds one deduplicated row per key. *totals* is updated
incrementally from the facts each batch changes, so history is never re-aggregated. *report* is
rewritten from the totals after every batch.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.dates import to_year_month, parse_timestamp
from shiplag.functions.numbers import zero_if_null, sum_if
from shiplag.functions.text import all_non_empty, leading_integer
from shiplag.load.purge import flag_incomplete
from shiplag.operators.collapse import (
    largest_values,
    latest_row,
    latest_values,
    smallest_values,
    summed_values,
)
from shiplag.operators.joins import lookup_join
from shiplag.reports.grains import catalogue, has_late_status
from shiplag.schema import MAIN_MODES
from shiplag.sources.feed import drop_header_rows
from shiplag.sources.storage import fingerprint, table_path
from shiplag.sources.versions import current_tables
from shiplag.sources.warehouse import open_warehouse
from shiplag.streaming.job import FeedJob
from shiplag.streaming.tables import IndexedTable, UpsertSpec, ReportTable, UpsertTable


class Monitor(FeedJob):
    """Base class for streaming reports built from a fact table and running totals."""

    fact_layout: UpsertSpec
    total_layout: UpsertSpec
    report_schema: str

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._facts = IndexedTable(spark, self._path("facts"), self.fact_layout)
        self._totals = UpsertTable(spark, self._path("totals"), self.total_layout)
        self._report = ReportTable(spark, self._path("report"), self.report_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._facts.upsert_with_changes(self.facts(batch_df), batch_id)
        deltas_df = self._totals.upsert(self.contributions(changes_df), batch_id)
        self._report.replace(self._next_report(deltas_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._report.read()

    def _next_report(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Build the full report after a batch has applied ``deltas_df`` to the totals."""
        return self.report(self._totals.read())

    @abstractmethod
    def facts(self, df: DataFrame) -> DataFrame:
        """Extract fact rows from feed rows."""

    @abstractmethod
    def contributions(self, changes_df: DataFrame) -> DataFrame:
        """Compute each changed fact's delta to the totals. A ``sign`` of -1 is a retraction."""

    @abstractmethod
    def report(self, totals_df: DataFrame) -> DataFrame:
        """Build the report from the current totals."""


class LateRateByMode(Monitor):
    """Late percentage for the four main shipping modes, by each order's latest mode and status."""

    columns = (
        "payment_type",
        "order_id",
        "shipping_mode",
        "delivery_status",
        "received_at",
    )
    fact_layout = UpsertSpec(
        keys="order_id bigint",
        values="shipping_mode string, delivery_status string, received_at timestamp_ntz",
        collapse=latest_values,
    )
    total_layout = UpsertSpec(
        "shipping_mode string", "total_orders bigint, late_orders bigint", summed_values
    )
    report_schema = "shipping_mode string, total_orders bigint, late_orders bigint, late_rate double"

    def facts(self, df: DataFrame) -> DataFrame:
        return (
            drop_header_rows(df)
            .where(all_non_empty("order_id", "shipping_mode", "delivery_status"))
            .withColumn("order_id", leading_integer("order_id"))
        )

    def contributions(self, changes_df: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return changes_df.where(F.col("shipping_mode").isin(*MAIN_MODES)).withColumns(
            {"total_orders": sign, "late_orders": sign * has_late_status().cast("int")}
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        late_rate = F.try_divide(F.col("late_orders") * 100.0, "total_orders")
        return totals_df.where(F.col("total_orders") > 0).withColumn(
            "late_rate", late_rate
        )


class MonthlyRevenueAtRisk(Monitor):
    """Monthly revenue and revenue at risk, based on the latest version of each item.

    Totals are integer unit counts per month and product, so corrections cause no floating-point
    drift. Prices come from the warehouse catalogue published at the time of each report. A batch
    reprices only the months it affects and those priced with a stale catalogue fingerprint.
    """

    columns = (
        "order_date",
        "item_id",
        "item_product_id",
        "quantity",
        "late_delivery_risk",
        "received_at",
    )
    fact_layout = UpsertSpec(
        keys="item_id bigint",
        values="order_month string, product_id bigint, quantity bigint, flag bigint,"
        " received_at timestamp_ntz",
        collapse=latest_row,
    )
    total_layout = UpsertSpec(
        keys="order_month string, product_id bigint, flag bigint",
        values="line_count bigint, units decimal(38,0)",
        collapse=summed_values,
    )
    report_schema = (
        "order_month string, line_count bigint, unpriced_lines bigint, total_revenue double,"
        " revenue_at_risk double, catalogue_id string"
    )

    def __init__(
        self, spark: SparkSession, output_dir: str, warehouse_dir: str
    ) -> None:
        super().__init__(spark, output_dir)
        self._totals = IndexedTable(spark, self._path("totals"), self.total_layout)
        self._warehouse_dir = warehouse_dir
        self._tables = current_tables(spark, warehouse_dir)

    def result(self) -> DataFrame:
        return super().result().drop("catalogue_id")

    def _next_report(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        self._tables = current_tables(self.spark, self._warehouse_dir)
        catalogue_id = fingerprint(
            self.spark, table_path(self._tables.path, "products")
        )
        previous_df = self._report.read(before=batch_id)
        stale_df = previous_df.where(F.col("catalogue_id") != catalogue_id)
        months_df = (
            deltas_df.select("order_month")
            .union(stale_df.select("order_month"))
            .distinct()
        )
        # Safe to broadcast: there is at most one row per calendar month.
        repriced_df = self.report(
            self._totals.current_rows(F.broadcast(months_df), batch_id)
        )
        return previous_df.join(months_df, "order_month", "left_anti").unionByName(
            repriced_df.withColumn("catalogue_id", F.lit(catalogue_id))
        )

    def facts(self, df: DataFrame) -> DataFrame:
        return (
            df.where(
                all_non_empty(
                    "item_id", "item_product_id", "quantity", "late_delivery_risk"
                )
            )
            .select(
                leading_integer("item_id").alias("item_id"),
                to_year_month("order_date").alias("order_month"),
                leading_integer("item_product_id").alias("product_id"),
                leading_integer("quantity").alias("quantity"),
                leading_integer("late_delivery_risk").alias("flag"),
                "received_at",
            )
            .where(F.col("order_month").isNotNull() & (F.col("quantity") > 0))
        )

    def contributions(self, changes_df: DataFrame) -> DataFrame:
        units = F.col("quantity").cast("decimal(38,0)") * F.col("sign")
        return changes_df.withColumns({"line_count": F.col("sign"), "units": units})

    def report(self, totals_df: DataFrame) -> DataFrame:
        products_df = catalogue(open_warehouse(self.spark, self._tables.path))
        price = F.col("product_price")
        line_count = F.col("line_count")
        revenue = zero_if_null(price * F.col("units"))
        return (
            lookup_join(
                totals_df.where(line_count > 0), products_df, "product_id", "left"
            )
            .groupBy("order_month")
            .agg(
                F.sum(line_count).alias("line_count"),
                sum_if(price.isNull(), line_count).alias("unpriced_lines"),
                F.sum(revenue).alias("total_revenue"),
                F.sum(revenue * F.col("flag")).alias("revenue_at_risk"),
            )
        )


class IncompleteMonths(Monitor):
    """Flags months with too few items per order until late-arriving lines complete them."""

    columns = ("order_date", "order_id", "item_id")
    fact_layout = UpsertSpec(
        "id bigint, kind string, year_month string", "", smallest_values
    )
    total_layout = UpsertSpec(
        "year_month string", "item_count bigint, order_count bigint", summed_values
    )
    report_schema = (
        "year_month string, item_count bigint, order_count bigint, items_per_order double,"
        " is_incomplete boolean"
    )

    def facts(self, df: DataFrame) -> DataFrame:
        return (
            df.where(all_non_empty("order_id", "item_id"))
            .select(
                to_year_month("order_date").alias("year_month"),
                leading_integer("item_id").alias("item"),
                leading_integer("order_id").alias("order"),
            )
            .dropna(subset="year_month")
            .unpivot("year_month", ["item", "order"], "kind", "id")
        )

    def contributions(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.withColumns(
            {
                f"{kind}_count": F.col("sign") * (F.col("kind") == kind).cast("int")
                for kind in ("item", "order")
            }
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        items_per_order = F.try_divide("item_count", "order_count")
        return flag_incomplete(totals_df.withColumn("items_per_order", items_per_order))


class RollingLateRisk(Monitor):
    """Share of late-risk orders per shipping mode, in 28-day sliding windows starting Mondays."""

    columns = ("order_date", "order_id", "shipping_mode", "late_delivery_risk")
    fact_layout = UpsertSpec(
        keys="order_id bigint, shipping_mode string, window_start string",
        values="is_late boolean",
        collapse=largest_values,
    )
    total_layout = UpsertSpec(
        keys="window_start string, shipping_mode string",
        values="total_orders bigint, late_orders bigint",
        collapse=summed_values,
    )
    report_schema = (
        "window_start string, shipping_mode string, total_orders bigint, late_orders bigint,"
        " late_share double"
    )

    def facts(self, df: DataFrame) -> DataFrame:
        lines_df = df.where(
            all_non_empty("order_id", "shipping_mode", "late_delivery_risk")
        ).select(
            leading_integer("order_id").alias("order_id"),
            "shipping_mode",
            parse_timestamp("order_date").alias("order_time"),
            (leading_integer("late_delivery_risk") == 1).alias("is_late"),
        )
        # Windows align to the Unix epoch, a Thursday, so offset by four days to start on Monday.
        window = F.window("order_time", "28 days", "7 days", startTime="4 days")
        return lines_df.withColumn(
            "window_start", window["start"].cast("date").cast("string")
        )

    def contributions(self, changes_df: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return changes_df.withColumns(
            {"total_orders": sign, "late_orders": sign * F.col("is_late").cast("int")}
        )

    def report(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "late_share", F.try_divide("late_orders", "total_orders")
        )
