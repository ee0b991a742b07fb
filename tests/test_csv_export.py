import csv
import gzip
import itertools
import os
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag import open_warehouse
from shiplag.plans.refresh import refresh_from_csv
from shiplag.plans.staging import recover_export
from shiplag.schema import FEED_COLUMNS
from shiplag.sources import csv_export
from shiplag.sources.archive import restore_exports
from shiplag.sources.csv_export import (
    ExportFormat,
    read_export,
    split_fields,
    stage_export,
)
from shiplag.sources.versions import get_published_version, read_published
from tests.builders import csv_line, header_row, line
from tests.compare import collect_sorted_rows
from tests.plain_csv import parse_csv_sequentially


def split(spark, lines):
    df = spark.createDataFrame(pa.table({"line": lines}))
    return dict(df.select("line", split_fields(F.col("line"))).collect())


def strict_split(text):
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def test_split_fields_matches_strict_csv_parser_on_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in itertools.product('a,"\\ ', repeat=length)
    ]
    assert split(spark, lines) == {text: strict_split(text) for text in lines}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text(), min_size=1), min_size=1))
def test_quoted_fields_round_trip(spark, records):
    def quote_field(field):
        return '"' + field.replace('"', '""') + '"'

    expected = {",".join(map(quote_field, fields)): fields for fields in records}
    assert split(spark, list(expected)) == expected


def test_long_fields_and_lines_are_split_without_truncation(spark):
    many_quotes = '"' + 'x"",' * 100_000 + '"'
    many_fields = '"x",' * 100_000
    assert split(spark, [many_quotes, many_quotes[:-1], many_fields]) == {
        many_quotes: ['x",' * 100_000],
        many_quotes[:-1]: None,
        many_fields: ["x"] * 100_000 + [""],
    }


def test_staging_maps_columns_by_position_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # These two malformed lines are synthetic test data.
    malformed_lines = ['CARD,"never closed', 'CARD,"text" after']
    lines = [
        csv_line(header_row()),
        csv_line(line(item_id=1, product_name='12" wheel, \\red')),
        malformed_lines[0],
        csv_line(line(item_id=2, payment_type="Type"), quote_all=True),
        "",
        csv_line(header_row(), quote_all=True),
        ",".join(csv_line(line(item_id=3)).split(",")[:35]),
        csv_line(line(item_id=4)) + ",extra",
        malformed_lines[1],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "day 1+2.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig"
    )

    staging = stage_export(spark, str(tmp_path / "in"), str(tmp_path / "staging"))

    assert staging.records.columns == ["file_name", *FEED_COLUMNS, "received_at"]
    assert collect_sorted_rows(
        staging.records, "item_id", "item_price", "product_name", "shipping_mode"
    ) == [
        ("1", "", '12" wheel, \\red', "Second Class"),
        ("2", "", "Trainer", "Second Class"),
        ("3", "", None, None),
        ("4", "", "Trainer", "Second Class"),
    ]
    assert collect_sorted_rows(staging.quarantine) == [
        ("day 1+2.csv", text) for text in malformed_lines
    ]


def test_reads_gzipped_latin1_exports_in_subdirectories(spark, tmp_path):
    nested_dir = tmp_path / "2024" / "file_name=100%.parts"
    nested_dir.mkdir(parents=True)
    csv_bytes = csv_line(line(customer_city="México, D.F.")).encode("latin-1")
    (nested_dir / "old.csv.gz").write_bytes(gzip.compress(csv_bytes))
    records = read_export(spark, str(tmp_path), ExportFormat("ISO-8859-1")).records
    assert collect_sorted_rows(records, "customer_city", "file_name") == [
        ("México, D.F.", "old.csv.gz")
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multi_line_mode_preserves_newlines_in_quoted_fields(spark, tmp_path, ending):
    description = ' Café\n"Größe" \\ '
    rows = [header_row(), line(product_description=description), line(item_id=2)]
    text = "".join(csv_line(row) + ending for row in rows)
    (tmp_path / "old.csv").write_bytes(text.encode("latin-1"))
    records = read_export(
        spark, str(tmp_path), ExportFormat("ISO-8859-1", multi_line=True)
    ).records
    assert collect_sorted_rows(
        records, "item_id", "product_description", "shipping_mode", "file_name"
    ) == [
        ("1", description, "Second Class", "old.csv"),
        ("2", "", "Second Class", "old.csv"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_received_at_is_file_modification_time_in_utc(spark, tmp_path, multi_line):
    modified_at = datetime(2024, 11, 3, 6, 30)
    (tmp_path / "orders.csv").write_text(csv_line(line()))
    os.utime(tmp_path / "orders.csv", (0, modified_at.replace(tzinfo=UTC).timestamp()))
    records = read_export(
        spark, str(tmp_path), ExportFormat(multi_line=multi_line)
    ).records
    assert collect_sorted_rows(records, "received_at") == [(modified_at,)]


def test_large_export_is_read_in_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20k"})
    (tmp_path / "big.csv").write_text(
        "\n".join(csv_line(line(item_id=n)) for n in range(500))
    )
    records = read_export(spark, str(tmp_path)).records
    with_partition_id = records.withColumn("task", F.spark_partition_id())
    item_count, partition_count = with_partition_id.agg(
        F.count_distinct("item_id"), F.count_distinct("task")
    ).first()
    assert item_count == 500
    assert partition_count > 4


@pytest.mark.parametrize("multi_line", [False, True])
def test_only_line_with_unclosed_quote_is_quarantined(spark, tmp_path, multi_line):
    lines = [csv_line(line(item_id=item_id)) for item_id in range(1000)]
    # This line is intentionally malformed.
    lines.insert(10, 'CARD,"never closed')
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_text("\n".join(lines))
    warehouse_dir = str(tmp_path / "warehouse")
    refresh_from_csv(
        spark, str(tmp_path / "in"), warehouse_dir, ExportFormat(multi_line=multi_line)
    )
    assert open_warehouse(spark, warehouse_dir).order_items.count() == 1000
    (staging_dir,) = (tmp_path / "warehouse-staging").iterdir()
    quarantine = csv_export.open_staging(spark, str(staging_dir)).quarantine
    assert collect_sorted_rows(quarantine) == [("orders.csv", lines[10])]


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_parsing_across_input_splits_matches_sequential_parser(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(5)
    # Synthetic lines that open, continue, close and corrupt quoted fields in arbitrary order.
    line_patterns = [
        "a",
        "a",
        "",
        '"',
        '"a',
        'a"',
        '",a',
        '","',
        'a,"',
        '""',
        '"a"b',
        '"a",b',
    ]
    file_contents = {
        "mixed.csv": "\n".join(rng.choices(line_patterns, k=700)) + "\n",
        "flips.csv": '"\n' * 201,
        "long.csv": 'a,"' + "text\n" * 100 + '"\n"never closed\n' + "text\n" * 100,
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    raw_df = spark.read.text(str(tmp_path), lineSep="\n")
    lines_df = csv_export.export_lines(raw_df).checkpoint()
    assert lines_df.select("file", "split").distinct().count() >= (
        30 if split_bytes == "97" else 3
    )
    configure({"spark.sql.files.maxPartitionBytes": "128m"})

    parsed_df = csv_export.parse_records(
        csv_export.join_quoted_lines(lines_df, "\n", optional_return=True)
    )
    expected = [
        (name, first_line, line_count, status, *(fields + [None] * 2)[:2])
        for name, text in file_contents.items()
        for first_line, line_count, status, fields in parse_csv_sequentially(text)
    ]
    columns = ("file_name", "first_line", "line_count", "status", *FEED_COLUMNS[:2])
    assert collect_sorted_rows(parsed_df, *columns) == sorted(expected)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "encoding, invalid", [("UTF-8", b"M\xe9xico"), ("windows-1252", b"\x81")]
)
def test_invalid_bytes_are_quarantined(spark, tmp_path, multi_line, encoding, invalid):
    (tmp_path / "a.csv").write_bytes("5 €\n".encode(encoding) + invalid)
    staging = read_export(spark, str(tmp_path), ExportFormat(encoding, multi_line))
    assert collect_sorted_rows(staging.records, "payment_type", "days_actual") == [
        ("5 €", None)
    ]
    assert collect_sorted_rows(staging.quarantine) == [
        ("a.csv", invalid.decode(encoding, "replace"))
    ]


def test_recovery_reports_unread_files(spark, tmp_path, caplog, new_scratch):
    export_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    (export_dir / ".old").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".old/c.csv"):
        (export_dir / name).write_text("CARD")
    staged_df = recover_export(spark, str(export_dir), output_dir=output_dir)
    assert collect_sorted_rows(staged_df, "file_name", "first_line", "status") == [
        ("a.csv", 1, "staged")
    ]
    unread_files = read_published(spark, output_dir, "unread_files")
    assert collect_sorted_rows(unread_files) == [(".old/c.csv", 4), ("_b.csv", 4)]
    assert "_b.csv" in caplog.text and new_scratch() == []


def test_file_that_grows_during_staging_is_not_published(spark, tmp_path, monkeypatch):
    def read_then_append(*args):
        staging = read_export(*args)
        export_path.write_text("CARD\nCASH")
        return staging

    export_path = tmp_path / "a.csv"
    output_dir = str(tmp_path / "out")
    export_path.write_text("CARD")
    monkeypatch.setattr(csv_export, "read_export", read_then_append)
    with pytest.raises(csv_export.LineCountMismatchError, match="a.csv"):
        recover_export(spark, str(export_path), output_dir=output_dir)
    assert get_published_version(spark, output_dir) is None


def test_archived_line_preserves_byte_order_mark(spark):
    archive = pa.table(
        {"file_name": ["a.csv"], "line_no": [1], "line_text": ["\ufeffCARD"]}
    )
    records = read_export(
        spark, restore_exports(spark.createDataFrame(archive))
    ).records
    assert collect_sorted_rows(records, "payment_type") == [("\ufeffCARD",)]
