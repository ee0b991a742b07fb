"""Backfill a new streaming job from historical data.

History is written to the landing directory in chunks, and the job runs once per chunk. Each chunk
is committed to the job's checkpoint before the next is written. Afterwards, the job can continue
streaming from the same directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.numbers import uniform_draw
from shiplag.sources.archive import restore_exports
from shiplag.streaming.ingest import CsvIngest
from shiplag.streaming.job import FeedJob


def backfill_feed(
    job: FeedJob, df: DataFrame, landing_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Replay a stored feed through a job in equal-width date ranges, oldest first.

    Only the columns the job reads are written, which keeps PII out of the landing directory.
    """
    epoch_day = F.unix_date(F.col("received_at").cast("date"))
    min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).first()
    chunk_col = F.width_bucket(
        epoch_day, F.lit(min_day), F.lit(max_day + 1), num_chunks
    )
    for chunk_id in range(1, num_chunks + 1):
        chunk_df = df.where(chunk_col == chunk_id).select(*job.columns)
        chunk_df.write.mode("append").parquet(landing_dir)
        job.start(landing_dir).awaitTermination()
    return job.result()


def backfill_exports(
    job: CsvIngest, archive_df: DataFrame, landing_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Replay archived exports through the ingest job, randomly assigning whole files to chunks."""
    chunk_col = F.floor(uniform_draw("file_name", seed=0) * num_chunks)
    for chunk_id in range(num_chunks):
        restore_exports(archive_df.where(chunk_col == chunk_id), landing_dir)
        job.start(landing_dir).awaitTermination()
    return job.result()
