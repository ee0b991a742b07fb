"""Monitor feed data quality, so that a missing or corrupt daily file is detected the same day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shiplag.functions.dates import parse_timestamp
from shiplag.load.rules import RULES, feed_columns
from shiplag.sources.feed import drop_header_rows
from shiplag.streaming.job import FeedJob
from shiplag.streaming.tables import ReportTable


class FeedHealth(FeedJob):
    """Counts total rows, rows without a valid order date and invalid order lines per arrival date.

    State grows by only one row per day, so the counts are kept in Spark's built-in state store.
    """

    columns = (*feed_columns("order_items"), "order_date", "received_at")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._report = ReportTable(
            spark,
            self._path("report"),
            "received_on date, row_count bigint, undated_rows bigint, unusable_lines bigint",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts_df = batch_df.repartition(1).persist()
        try:
            # Force evaluation: Spark commits state only if the batch is computed. This is needed
            # even for a replayed batch whose report is already written.
            daily_counts_df.count()
            self._report.replace(daily_counts_df, batch_id)
        finally:
            daily_counts_df.unpersist()

    def result(self) -> DataFrame:
        return self._report.read()

    def _connect(self, reader: DataStreamReader, landing_dir: str) -> DataStreamWriter:
        rules = RULES["order_items"]
        daily_counts_df = (
            drop_header_rows(self._read_feed(reader, landing_dir))
            .groupBy(F.col("received_at").cast("date").alias("received_on"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(parse_timestamp("order_date").isNull()).alias(
                    "undated_rows"
                ),
                F.count_if(~(rules.is_complete() & rules.is_in_range())).alias(
                    "unusable_lines"
                ),
            )
        )
        return daily_counts_df.writeStream.outputMode("complete").foreachBatch(
            self.apply
        )
