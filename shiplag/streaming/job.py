"""Base classes for streaming jobs: triggers, checkpointing and reading the feed as a stream."""

import posixpath
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shiplag.schema import FEED_SCHEMA


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query
            processes all available files and then stops.
        files_per_batch: Maximum files per micro-batch. The rest are deferred to later batches.
    """

    interval: str | None = None
    files_per_batch: int = 10_000


class StreamJob(ABC):
    """Streams from a landing directory and stores its tables and checkpoint in ``output_dir``.

    When restarted with the same two directories, the job resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir

    def start(
        self, landing_dir: str, trigger: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Start a streaming query over the files in ``landing_dir``."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=trigger.files_per_batch,
            recursiveFileLookup=True,
            # By default Spark ignores files over a week older than the newest it has seen.
            maxFileAge="36500d",
        )
        writer = self._connect(reader, landing_dir).option(
            "checkpointLocation", self._path("checkpoint")
        )
        if trigger.interval:
            return writer.trigger(processingTime=trigger.interval).start()
        return writer.trigger(availableNow=True).start()

    def catch_up(self, landing_dir: str) -> DataFrame:
        """Process all available files, then stop and return the result."""
        self.start(landing_dir).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's most recently written output."""

    @abstractmethod
    def _connect(self, reader: DataStreamReader, landing_dir: str) -> DataStreamWriter:
        """Read the landing directory and return a stream writer for the job's tables."""

    def _path(self, name: str) -> str:
        return posixpath.join(self.output_dir, name)


class FeedJob(StreamJob):
    """A streaming job that reads only its declared ``columns`` from Parquet feed files."""

    columns: tuple[str, ...]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, so that replaying it has no further effect."""

    def _connect(self, reader: DataStreamReader, landing_dir: str) -> DataStreamWriter:
        return self._read_feed(reader, landing_dir).writeStream.foreachBatch(self.apply)

    def _read_feed(self, reader: DataStreamReader, landing_dir: str) -> DataFrame:
        return reader.schema(FEED_SCHEMA).parquet(landing_dir).select(*self.columns)
