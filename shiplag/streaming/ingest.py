"""Ingest CSV exports into the staging table as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shiplag.audits.exports import summarise_staging
from shiplag.sources.csv_export import (
    StagingTable,
    export_lines,
    open_staging,
    parse_lines,
    warn_of_unread_files,
)
from shiplag.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each export's records to the staging table and quarantines malformed lines.

    Both are written through a single file sink, whose commit log provides exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, encoding: str = "UTF-8"
    ) -> None:
        super().__init__(spark, output_dir)
        self._encoding = encoding

    def staging(self) -> StagingTable:
        """Return all rows staged or quarantined so far."""
        return open_staging(self.spark, self._path("staging"))

    def result(self) -> DataFrame:
        """Return a per-file summary of staged records, quarantined lines and orders."""
        return summarise_staging(self.staging())

    def _connect(self, reader: DataStreamReader, landing_dir: str) -> DataStreamWriter:
        warn_of_unread_files(self.spark, landing_dir)
        parsed_df = parse_lines(export_lines(reader.text(landing_dir), self._encoding))
        writer = parsed_df.writeStream.format("parquet").partitionBy("status")
        return writer.option("path", self._path("staging"))
