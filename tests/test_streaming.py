import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shiplag.crosscheck import duckdb_sql
from shiplag.operators.collapse import largest_values, summed_values
from shiplag.sources.warehouse import publish_warehouse
from shiplag.streaming import monitors, tables
from shiplag.streaming.health import FeedHealth
from shiplag.streaming.ingest import CsvIngest
from shiplag.streaming.job import TriggerConfig
from shiplag.streaming.tables import IndexedTable, UpsertSpec, ReportTable, UpsertTable
from shiplag.streaming.upserts import CurrentItems, CurrentOrders
from tests.builders import (
    csv_line,
    header_row,
    line,
    make_feed,
    make_warehouse,
    write_feed,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

JOBS = {
    "stream_order_items": CurrentItems,
    "load_orders": CurrentOrders,
    "stream_late_rate_by_mode": monitors.LateRateByMode,
    "stream_monthly_revenue_at_risk": monitors.MonthlyRevenueAtRisk,
    "stream_incomplete_month_monitor": monitors.IncompleteMonths,
    "stream_rolling_late_risk": monitors.RollingLateRisk,
}


def make_pairs_df(spark, *rows):
    values = ", ".join(f"({key}L, {value}L)" for key, value in rows)
    return spark.sql(f"VALUES {values} AS rows (id, n)")


@pytest.mark.parametrize("statement", JOBS)
def test_result_is_independent_of_row_order_batching_and_duplicates(
    spark, odd_dir, tmp_path, statement
):
    rows = pq.read_table(f"{odd_dir}/order_feed.parquet").to_pylist()
    random.Random(statement).shuffle(rows)
    for index, chunk in enumerate([rows[:40], rows[40:400], rows[300:]]):
        write_feed(tmp_path / "landing" / f"{index}.parquet", chunk)
    extra_args = [odd_dir] if JOBS[statement] is monitors.MonthlyRevenueAtRisk else []
    job = JOBS[statement](spark, str(tmp_path / "out"), *extra_args)

    query = job.start(str(tmp_path / "landing"), TriggerConfig(files_per_batch=1))
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    assert_matches_sql(job.result(), duckdb_sql(statement), odd_dir)


def test_retry_after_partial_batch_failure_does_not_double_count(spark, tmp_path):
    class FailsBeforeReporting(monitors.LateRateByMode):
        def report(self, totals):
            raise RuntimeError("stopped")

    landing = str(tmp_path / "landing")
    output = str(tmp_path / "out")
    write_feed(tmp_path / "landing" / "1.parquet", [line(day=1, order_id=1)])
    initial_rows = collect_sorted_rows(
        monitors.LateRateByMode(spark, output).catch_up(landing)
    )
    corrected_row = line(
        day=2, order_id=1, shipping_mode="Same Day", delivery_status="On time"
    )
    new_row = line(day=2, order_id=2, shipping_mode="Same Day")
    write_feed(tmp_path / "landing" / "2.parquet", [corrected_row, new_row])

    failing_job = FailsBeforeReporting(spark, output)
    with pytest.raises(StreamingQueryException, match="stopped"):
        failing_job.catch_up(landing)
    assert (
        collect_sorted_rows(failing_job.result())
        == initial_rows
        == [("Second Class", 1, 1, 100.0)]
    )

    recovered_df = monitors.LateRateByMode(spark, output).catch_up(landing)
    assert collect_sorted_rows(recovered_df) == [("Same Day", 2, 1, 50.0)]


def test_daily_counts_recover_from_failure_between_report_and_checkpoint(
    spark, tmp_path
):
    class FailsAfterReporting(FeedHealth):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped")

    landing = str(tmp_path / "landing")
    output = str(tmp_path / "out")
    write_feed(tmp_path / "landing" / "1.parquet", [line(quantity=None), header_row()])
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailsAfterReporting(spark, output).catch_up(landing)
    write_feed(tmp_path / "landing" / "2.parquet", [line(order_date="soon")])
    assert collect_sorted_rows(FeedHealth(spark, output).catch_up(landing)) == [
        (date(2024, 2, 1), 2, 1, 1)
    ]


def test_order_is_buffered_until_customer_arrives(spark, tmp_path):
    job = CurrentOrders(spark, str(tmp_path))
    job.apply(
        make_feed(spark, [line(order_id=1, customer=5, customer_city="")]), batch_id=0
    )
    assert collect_sorted_rows(job.result()) == []
    assert collect_sorted_rows(job.waiting(), "id", "customer_id") == [(1, 5)]

    job.apply(make_feed(spark, [line(order_id=2, customer=5)]), batch_id=1)
    assert collect_sorted_rows(job.result(), "id") == [(1,), (2,)]
    assert collect_sorted_rows(job.waiting()) == []


def test_revenue_is_exact_after_correcting_oversized_quantities(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    publish_warehouse(spark, make_warehouse(spark), warehouse_dir, ["products"])
    job = monitors.MonthlyRevenueAtRisk(spark, str(tmp_path / "out"), warehouse_dir)
    for day, value in [(1, "9" * 21), (2, "1")]:
        fields = {"item_product_id": 1, "quantity": value, "late_delivery_risk": value}
        job.apply(
            make_feed(spark, [line(day, item_id=n, **fields) for n in range(3)]),
            day - 1,
        )
    assert collect_sorted_rows(job.result()) == [("2024-01", 3, 0, 30.0, 30.0)]


def test_late_arriving_rows_clear_incomplete_month_flag(spark, tmp_path):
    job = monitors.IncompleteMonths(spark, str(tmp_path))
    january = [
        line(order_id=1, item_id=n, order_date="1/1/2020 0:00") for n in range(4)
    ]
    march = [
        line(order_id=2, item_id=n, order_date="3/1/2020 0:00") for n in range(4, 8)
    ]
    job.apply(make_feed(spark, january[:1] + march), batch_id=0)
    assert collect_sorted_rows(job.result().where("is_incomplete"), "year_month") == [
        ("2020-01",)
    ]
    job.apply(make_feed(spark, january), batch_id=1)
    assert collect_sorted_rows(job.result().where("is_incomplete")) == []


def test_exports_are_staged_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    landing.mkdir()
    # The last line is intentionally malformed.
    lines = [csv_line(header_row()), csv_line(line()), csv_line(line()), '"open']
    (landing / "a.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(CsvIngest(spark, output).catch_up(str(landing))) == [
        ("a.csv", 2, 1, 1)
    ]

    (landing / "b.csv").write_text(csv_line(line(order_id="")))
    job = CsvIngest(spark, output)
    assert collect_sorted_rows(job.catch_up(str(landing))) == [
        ("a.csv", 2, 1, 1),
        ("b.csv", 1, 0, 0),
    ]
    assert collect_sorted_rows(job.staging().quarantine) == [("a.csv", '"open')]


def test_running_monitor_reads_staging_table_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    landing = tmp_path / "landing"
    landing.mkdir()
    ingest = CsvIngest(spark, str(tmp_path / "ingest"))
    monitor = monitors.IncompleteMonths(spark, str(tmp_path / "monitor"))
    queries = [
        ingest.start(str(landing), TriggerConfig("100 milliseconds")),
        monitor.start(
            str(tmp_path / "ingest" / "staging"), TriggerConfig("100 milliseconds")
        ),
    ]
    try:
        for item_count in range(1, 6):
            export = tmp_path / f"{item_count}.csv"
            export.write_text(
                "\n".join(csv_line(line(item_id=n)) for n in range(item_count))
            )
            export.rename(landing / export.name)
            for query in queries:
                query.processAllAvailable()
            assert collect_sorted_rows(
                monitor.result(), "item_count", "order_count"
            ) == [(item_count, 1)]
    finally:
        for query in queries:
            query.stop()


def test_compaction_merges_directories_and_counts_each_batch_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    table = UpsertTable(
        spark, str(tmp_path), UpsertSpec("id bigint", "n bigint", summed_values)
    )
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        table.upsert(
            make_pairs_df(spark, (0, 10**batch_id), (batch_id + 1, 1)), batch_id
        )

    assert collect_sorted_rows(table.read()) == [
        (0, 1_111_111),
        *((key, 1) for key in range(1, 8)),
    ]
    input_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert input_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}
    assert {path.name for path in tmp_path.iterdir()} == input_dirs | {
        "batches-4-4",
        "batches-5-5",
    }


def test_sparse_key_lookup_with_one_match_reads_one_file(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 4)
    table = IndexedTable(
        spark, str(tmp_path), UpsertSpec("id bigint", "n bigint", largest_values)
    )
    step = 2**30
    for batch_id in range(6):
        ids_df = spark.range(batch_id * 1000 * step, (batch_id + 1) * 1000 * step, step)
        table.upsert(ids_df.selectExpr("id", "1L AS n"), batch_id)

    keys_df = spark.range(step // 2, 7000 * step, 7 * step).union(
        spark.range(step, step + 1)
    )
    matched_df = table.earlier_rows(keys_df, before=6)
    assert collect_sorted_rows(matched_df) == [(step, 1)]
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (1, 24)


def test_compaction_removes_released_orders_from_buffer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    job = CurrentOrders(spark, str(tmp_path))
    orphan_orders = [
        line(order_id=key, customer=key, customer_city="") for key in (5, 6)
    ]
    for batch_id, rows in enumerate(
        [orphan_orders, [line(customer=5)], [line(customer=7)]]
    ):
        job.apply(make_feed(spark, rows), batch_id)
    assert pq.read_table(tmp_path / "held_orders" / "batches-0-1")[
        "id"
    ].to_pylist() == [6]
    job.apply(make_feed(spark, [line(customer=6)]), batch_id=3)
    assert collect_sorted_rows(job.result(), "id") == [(1,), (5,), (6,)]


def test_unchanged_months_are_repriced_only_when_catalog_changes(spark, tmp_path):
    class RevenueMonitorSpy(monitors.MonthlyRevenueAtRisk):
        def report(self, totals):
            priced_months.append(
                [month for (month,) in collect_sorted_rows(totals, "order_month")]
            )
            return super().report(totals)

    priced_months = []
    warehouse_dir = str(tmp_path / "warehouse")
    job = RevenueMonitorSpy(spark, str(tmp_path / "out"), warehouse_dir)
    for month, price in [(1, 10.0), (2, None), (3, 20.0)]:
        if price:
            warehouse = make_warehouse(spark, products=[{"product_price": price}])
            publish_warehouse(spark, warehouse, warehouse_dir, ["products"])
        sale = line(item_id=month, item_product_id=1, order_date=f"{month}/1/2024 0:00")
        job.apply(make_feed(spark, [sale]), batch_id=month - 1)
    assert priced_months == [
        ["2024-01"],
        ["2024-02"],
        ["2024-01", "2024-02", "2024-03"],
    ]
    assert collect_sorted_rows(job.result(), "total_revenue") == [(20.0,)] * 3


def test_upsert_with_changes_retracts_previous_rows(spark, tmp_path):
    table = IndexedTable(
        spark, str(tmp_path), UpsertSpec("id bigint", "n bigint", largest_values)
    )
    large_id = 2**40
    table.upsert(make_pairs_df(spark, (-1, 1), (2, 1), (large_id, 5)), batch_id=0)
    table.upsert(make_pairs_df(spark, (-1, 2)), batch_id=1)
    changes_df = table.upsert_with_changes(
        make_pairs_df(spark, (-1, 3), (7, 1), (large_id, 4)), batch_id=2
    )
    assert collect_sorted_rows(changes_df) == [
        (-1, 2, -1),
        (-1, 3, 1),
        (7, 1, 1),
        (large_id, 5, -1),
        (large_id, 5, 1),
    ]


def test_report_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    ReportTable(spark, str(tmp_path), "id bigint").replace(spark.range(1), batch_id=0)
    report = ReportTable(spark, str(tmp_path), "id bigint")
    for batch_id in (1, 2, 3):
        report.replace(spark.range(batch_id), batch_id)
    assert report.read().count() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batches-0-0",
        "batches-0-2",
        "batches-0-3",
    ]
