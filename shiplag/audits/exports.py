"""Line-level data-quality checks for CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.text import optional_id
from shiplag.schema import FEED_COLUMNS
from shiplag.sources.csv_export import (
    QUARANTINED,
    STAGED,
    StagingTable,
    is_header_line,
    split_fields,
)

LINE_STATUSES = ("empty", "broken", "header", "short", "long", "sound")


def audit_files(lines: DataFrame) -> DataFrame:
    """Count empty, malformed, header, short, long and valid lines per ``file_name``."""
    line = F.col("line_text")
    field_count = F.col("width")
    line_status = (
        F.when(line == "", "empty")
        .when(field_count.isNull(), "broken")
        .when(is_header_line(line), "header")
        .when(field_count < len(FEED_COLUMNS), "short")
        .when(field_count > len(FEED_COLUMNS), "long")
        .otherwise("sound")
    )
    counts = [
        F.count_if(F.col("kind") == name).alias(f"{name}_lines")
        for name in LINE_STATUSES
    ]
    return (
        lines.withColumn("width", F.array_size(split_fields(line)))
        .withColumn("kind", line_status)
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"), *counts)
    )


def summarise_staging(staging: StagingTable) -> DataFrame:
    """Count staged records, quarantined lines and distinct orders per ``file_name``."""
    return staging.rows.groupBy("file_name").agg(
        F.count_if(F.col("status") == STAGED).alias("staged_records"),
        F.count_if(F.col("status") == QUARANTINED).alias("quarantined_lines"),
        F.count_distinct(optional_id("order_id")).alias("order_count"),
    )
