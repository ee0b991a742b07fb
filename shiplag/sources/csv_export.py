"""Parse CSV exports of order lines by position into the 53 string columns.

Exports are read as text and parsed here because Spark's CSV reader silently repairs malformed
quoting, cannot distinguish empty from missing fields, and needs one task per file for multi-line
records. Text files are splittable, so a large export can be read in parallel.
"""

import codecs
import logging
import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shiplag.functions.dates import to_utc_ntz
from shiplag.operators.frames import literal_frame
from shiplag.schema import FEED_COLUMNS, FEED_SCHEMA, INTEGER, TEXT
from shiplag.sources import storage
from shiplag.sources.csv_records import (
    FIELD_PATTERN,
    REMAINING_FIELDS_PATTERN,
    join_quoted_lines,
)
from shiplag.sources.feed import HEADER_TITLES

logger = logging.getLogger(__name__)

STAGED = "staged"
QUARANTINED = "quarantined"
HEADER = "header"
EMPTY = "empty"

PART_PATH_PATTERN = r"/file_name=([^/]*)\.parts/[^/]+\z"
# Paths that Spark's file readers ignore.
HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:_[^/=]*|\.[^/]*|[^/]*\._COPYING_)(?:/|$)")


class LineCountMismatchError(RuntimeError):
    """Raised when an export's staged line count does not match its source files."""


@dataclass(frozen=True)
class ExportFormat:
    """File format options for a CSV export.

    Attributes:
        encoding: UTF-8, or a single-byte encoding such as ISO-8859-1 or windows-1252.
        multi_line: Whether quoted fields can contain line breaks.
        line_ending: Record terminator for multi-line files. By default, both LF and CRLF are
            accepted.
    """

    encoding: str = "UTF-8"
    multi_line: bool = False
    line_ending: str | None = None

    @property
    def separator(self) -> str:
        """The line separator character used to read multi-line files."""
        return (self.line_ending or "\n")[-1]


@dataclass(frozen=True)
class StagingTable:
    """A staging table with parsed records and quarantined lines in separate partitions."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The successfully parsed records as feed rows, each with its ``file_name``."""
        return self.rows.where(F.col("status") == STAGED).drop(
            *_parse_metadata_schema().names
        )

    @property
    def quarantine(self) -> DataFrame:
        """The lines with malformed quoting or invalid bytes, as ``file_name`` and ``line_text``."""
        return self.rows.where(F.col("status") == QUARANTINED).select(
            "file_name", "line_text"
        )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if a quoted field is unclosed or followed by text."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )
    is_well_formed = line.rlike(f"^{FIELD_PATTERN}{REMAINING_FIELDS_PATTERN}")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(fields, unquote)
    )


def is_header_line(line: Column) -> Column:
    """Return true for a well-formed header line. The regex fails fast on data lines."""
    titles = {FEED_COLUMNS.index(name): title for name, title in HEADER_TITLES.items()}
    field_patterns = [
        (
            f'(?:{titles[position]}|"{titles[position]}")'
            if position in titles
            else FIELD_PATTERN
        )
        for position in range(max(titles) + 1)
    ]
    return line.rlike(f"^{','.join(field_patterns)}{REMAINING_FIELDS_PATTERN}")


def export_lines(raw_df: DataFrame, encoding: str = "UTF-8") -> DataFrame:
    """Decode a batch or streaming text scan, adding file metadata and an encoding validity flag.

    Part files of a large export under ``file_name=NAME.parts`` get NAME as their ``file_name``.
    """

    def percent_decode(text: Column) -> Column:
        return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = F.col("_metadata.file_path")
    # Decode NAME twice: it is escaped once as a partition value and again as part of the URI.
    partition_name = percent_decode(
        percent_decode(F.regexp_extract(path, PART_PATH_PATTERN, 1))
    )
    basename = percent_decode(F.substring_index(path, "/", -1))
    text, is_valid = _decode_line(F.col("value"), encoding)
    return raw_df.select(
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.coalesce(
            F.when(path.rlike(PART_PATH_PATTERN), partition_name), basename
        ).alias("file_name"),
        _received_at(),
        text.alias("line_text"),
        is_valid.alias("is_valid"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse raw records into staging table rows, each with a ``status``.

    Empty fields become ``''``, missing trailing fields become null and extra fields are dropped.
    Only staged records have parsed fields, and only quarantined records keep their raw text.
    """
    line, status = F.col("line_text"), F.col("status")
    pre_parse_status = (
        F.when(line == "", EMPTY)
        .when(~F.col("is_valid"), QUARANTINED)
        .when(is_header_line(line), HEADER)
    )
    parse_status = F.when(F.col("fields").isNull(), QUARANTINED).otherwise(STAGED)
    return (
        records.withColumn("status", pre_parse_status)
        .withColumn("fields", F.when(status.isNull(), split_fields(line)))
        .withColumn("status", F.coalesce(status, parse_status))
        .select(
            "file_name",
            *(
                F.get("fields", position).alias(name)
                for position, name in enumerate(FEED_COLUMNS)
            ),
            "received_at",
            "first_line",
            "line_count",
            F.when(status == QUARANTINED, line).alias("line_text"),
            status,
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as one record, skipping empty and header lines. ``first_line`` is null."""
    line = F.col("line_text")
    metadata = {
        "first_line": F.lit(None).cast("bigint"),
        "line_count": F.lit(1).cast("bigint"),
    }
    return parse_records(
        lines.where((line != "") & ~is_header_line(line)).withColumns(metadata)
    )


def read_export(
    spark: SparkSession, export_dir: str, export_format: ExportFormat = ExportFormat()
) -> StagingTable:
    """Read all CSV files under ``export_dir``, warning about non-empty files that Spark ignores."""
    warn_of_unread_files(spark, export_dir)
    lines = _scan(spark, export_dir, export_format)
    if not export_format.multi_line:
        return StagingTable(parse_lines(lines))
    strip_trailing_cr = export_format.line_ending in (None, "\r\n")
    records = join_quoted_lines(lines, export_format.separator, strip_trailing_cr)
    return StagingTable(parse_records(records))


def warn_of_unread_files(spark: SparkSession, export_dir: str) -> None:
    """Log a warning for each non-empty file that Spark ignores (see ``unread_files``)."""
    for path, size in _list_hidden_files(spark, export_dir):
        if size:
            logger.warning(
                "%s in %s is not read because of its name.", path, export_dir
            )


def unread_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the ``path`` and ``bytes`` of each file that Spark ignores, such as ``_b.csv``."""
    schema = StructType().add("path", TEXT).add("bytes", INTEGER)
    return literal_frame(spark, _list_hidden_files(spark, export_dir), schema)


def validate_line_counts(
    staging: StagingTable, export_dir: str, export_format: ExportFormat
) -> None:
    """Rescan a multi-line export and raise if its source and staged line counts differ."""
    lines = _scan(staging.rows.sparkSession, export_dir, export_format)
    signed_counts = staging.rows.select("file_name", "line_count").union(
        lines.select("file_name", F.lit(-1))
    )
    count_diffs = signed_counts.groupBy("file_name").agg(
        F.sum("line_count").alias("lines")
    )
    if mismatch := count_diffs.where(F.col("lines") != 0).first():
        raise LineCountMismatchError(
            f"{mismatch.file_name} is off by {mismatch.lines} lines."
        )


@storage.releasing_intermediates()
def stage_export(
    spark: SparkSession,
    export_dir: str,
    staging_dir: str,
    export_format: ExportFormat = ExportFormat(),
    columns: Sequence[str] = FEED_COLUMNS,
    export_id: str | None = None,
) -> StagingTable:
    """Write an export's records and quarantined lines to a table in ``staging_dir`` in one pass.

    An export that was already staged under the same ``export_id`` is not parsed again.
    """
    path = storage.table_path(staging_dir, f"export-{export_id or uuid.uuid4().hex}")
    if not storage.exists(spark, posixpath.join(path, "_SUCCESS")):
        parsed_df = read_export(spark, export_dir, export_format).rows
        storage.write_table(
            parsed_df.select(*_staging_schema(columns).names), path, ["status"]
        )
    staging = open_staging(spark, path, columns)
    if export_format.multi_line:
        validate_line_counts(staging, export_dir, export_format)
    quarantine_path = posixpath.join(path, f"status={QUARANTINED}")
    if storage.exists(spark, quarantine_path):
        logger.warning(
            "Unreadable lines were left out. They are in %s.", quarantine_path
        )
    return staging


def open_staging(
    spark: SparkSession, path: str, columns: Sequence[str] = FEED_COLUMNS
) -> StagingTable:
    """Open an existing staging table."""
    return StagingTable(spark.read.schema(_staging_schema(columns)).parquet(path))


def _staging_schema(columns: Sequence[str]) -> StructType:
    record_fields = [FEED_SCHEMA[name] for name in (*columns, "received_at")]
    return StructType(
        [StructField("file_name", TEXT), *record_fields, *_parse_metadata_schema()]
    )


def _parse_metadata_schema() -> StructType:
    line_range_schema = (
        StructType().add("first_line", INTEGER).add("line_count", INTEGER)
    )
    return line_range_schema.add("line_text", TEXT).add("status", TEXT)


def _scan(
    spark: SparkSession, export_dir: str, export_format: ExportFormat
) -> DataFrame:
    separator = export_format.separator if export_format.multi_line else None
    raw_df = spark.read.text(export_dir, lineSep=separator, recursiveFileLookup=True)
    return export_lines(raw_df, export_format.encoding)


def _list_hidden_files(spark: SparkSession, export_dir: str) -> list[tuple[str, int]]:
    return [
        file
        for file in storage.list_files(spark, export_dir)
        if HIDDEN_PATH_PATTERN.search(file[0])
    ]


def _decode_line(raw: Column, encoding: str) -> tuple[Column, Column]:
    """Return the decoded line, with invalid bytes replaced by U+FFFD, and a validity flag."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(raw), F.is_valid_utf8(raw)
    decoder = codecs.getincrementaldecoder(encoding)
    charset = "".join(decoder("replace").decode(bytes([byte])) for byte in range(256))
    latin1_charset = bytes(range(256)).decode("latin-1")
    if len(charset) != len(latin1_charset) or charset[:128] != latin1_charset[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII."
        )
    text = F.decode(raw.cast("binary"), "ISO-8859-1")
    if charset == latin1_charset:
        return text, F.lit(True)
    text = F.translate(text, latin1_charset[128:], charset[128:])
    return text, ~text.contains("\ufffd")


def _received_at() -> Column:
    """Return the source file's modification time in UTC as ``received_at``."""
    return to_utc_ntz(F.col("_metadata.file_modification_time")).alias("received_at")
