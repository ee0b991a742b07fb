"""Read and restore archived CSV exports, stored as one row per physical line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.sources.storage import scratch_dir, table_path

ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"
BYTE_ORDER_MARK = "\ufeff"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``export_lines`` table from ``data_dir``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        table_path(data_dir, "export_lines")
    )


def restore_exports(lines: DataFrame, export_dir: str | None = None) -> str:
    """Append archived lines as CSV files to a directory (scratch by default) and return its path.

    Any line can end up first in a part file, where a reader would strip its byte order mark (BOM).
    Lines starting with a BOM are therefore preceded by an empty line, which the parser skips.
    """
    export_dir = export_dir or scratch_dir(lines.sparkSession)
    newline_prefix = F.when(
        F.col("line_text").startswith(BYTE_ORDER_MARK), "\n"
    ).otherwise("")
    write_parts(
        lines.withColumn("line_text", F.concat(newline_prefix, "line_text")), export_dir
    )
    return export_dir


def write_parts(lines: DataFrame, export_dir: str) -> None:
    """Append lines to ``export_dir``, with one ``file_name=NAME.parts`` partition per export.

    Each task writes its own part files, avoiding a shuffle and single-task writes of large exports.
    """
    renamed = lines.withColumn("file_name", F.concat("file_name", F.lit(".parts")))
    sorted_lines = renamed.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_lines.write.mode("append").partitionBy("file_name").text(export_dir)
