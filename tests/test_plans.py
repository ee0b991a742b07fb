import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shiplag import open_warehouse
from shiplag.audits.constraints import ConstraintError
from shiplag.plans import analysis
from shiplag.plans.end_to_end import run_all
from shiplag.plans.incremental import load_increment, load_increment_from_csv
from shiplag.plans.refresh import (
    refresh_from_csv,
    refresh_from_feed,
    refresh_warehouse,
    strict_refresh,
)
from shiplag.plans.restatement import restate_monthly_revenue
from shiplag.reports import queries as reports
from shiplag.schema import TABLES
from shiplag.sources.versions import get_published_version, read_published
from shiplag.sources.warehouse import publish_warehouse
from tests.builders import (
    csv_line,
    line,
    make_feed,
    make_warehouse,
    worked_example,
    write_feed,
)
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_records


class SimulatedFailure(Exception):
    pass


def fail_after(step):
    def callback(completed_step):
        if completed_step == step:
            raise SimulatedFailure

    return callback


def test_refresh_replaces_warehouse_and_excludes_pii(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    publish_warehouse(
        spark, make_warehouse(spark, customers=[{"id": 77}]), warehouse_dir
    )
    # The last line is intentionally malformed.
    lines = [
        csv_line(line(quantity=1)),
        csv_line(line(quantity=2)),
        '"' + csv_line(line()),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_text("\n".join(lines))

    refresh_from_csv(spark, str(tmp_path / "in"), warehouse_dir)

    assert collect_sorted_rows(
        open_warehouse(spark, warehouse_dir).customers, "id"
    ) == [(1,)]
    quarantined_items = read_published(spark, warehouse_dir, "order_items_quarantine")
    assert collect_sorted_rows(quarantined_items, "id", "quantity") == [(1, 2)]
    for path in (tmp_path / "warehouse").rglob("part-*.parquet"):
        assert "private" not in str(pq.read_table(path).to_pylist())
    (quarantine_dir,) = tmp_path.glob("warehouse-staging/*/status=quarantined")
    assert pq.read_table(quarantine_dir)["line_text"].to_pylist() == lines[2:]


def test_resumed_refresh_keeps_completed_tables_and_rewrites_partial_ones(
    spark, tmp_path, new_scratch
):
    feed_path = write_feed(tmp_path / "feed.parquet", worked_example())
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(SimulatedFailure):
        refresh_from_feed(spark, feed_path, warehouse_dir, fail_after("products"))
    assert get_published_version(spark, warehouse_dir) is None
    (draft_dir,) = (tmp_path / "warehouse").iterdir()
    product_files = set((draft_dir / "products.parquet").iterdir())
    assert not (draft_dir / "order_items.parquet").exists()
    # Simulate a truncated Parquet file left by a killed task.
    (draft_dir / "order_items.parquet").mkdir()
    (draft_dir / "order_items.parquet" / "part-0.parquet").write_bytes(b"PAR1")

    refresh_from_feed(spark, feed_path, warehouse_dir)

    assert get_published_version(spark, warehouse_dir).path == str(draft_dir)
    assert set((draft_dir / "products.parquet").iterdir()) == product_files
    assert open_warehouse(spark, warehouse_dir).order_items.count() == 11
    audit_tables = {"categories_quarantine", "order_items_quarantine", "load_summary"}
    assert {path.stem for path in draft_dir.iterdir() if path.is_dir()} == {
        *TABLES,
        *audit_tables,
    }
    assert new_scratch() == []


def test_failed_refresh_is_not_resumed_when_feed_changes(spark, tmp_path):
    feed_path = write_feed(tmp_path / "feed.parquet", [line(product_id=1)])
    warehouse_dir = str(tmp_path / "warehouse")
    with pytest.raises(SimulatedFailure):
        refresh_from_feed(spark, feed_path, warehouse_dir, fail_after("products"))
    write_feed(tmp_path / "feed.parquet", [line(product_id=2)])
    refresh_from_feed(spark, feed_path, warehouse_dir)
    assert collect_sorted_rows(open_warehouse(spark, warehouse_dir).products, "id") == [
        (2,)
    ]


def test_strict_refresh_publishes_valid_feed_and_rejects_duplicates(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    rows = [*worked_example(), line(item_id=13, item_product_id=404)]
    rows[-1] |= {"order_date": rows[0]["order_date"]}
    accepted = strict_refresh(make_feed(spark, rows), warehouse_dir)
    assert collect_sorted_rows(accepted.where("violations > 0")) == [
        ("order_items", "foreign_key", 1, True)
    ]
    version = get_published_version(spark, warehouse_dir)
    assert open_warehouse(spark, warehouse_dir).order_headers.count() == 4

    rejected = strict_refresh(make_feed(spark, [line(), line()]), warehouse_dir)
    assert collect_sorted_rows(rejected.where("violations > 0")) == [
        ("order_items", "unique", 2, False)
    ]
    assert get_published_version(spark, warehouse_dir) == version
    report = read_published(spark, str(tmp_path / "constraint_reports"), "violations")
    assert collect_sorted_rows(report) == collect_sorted_rows(
        rejected.drop("published")
    )


def test_incremental_load_is_idempotent(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    publish_warehouse(spark, make_warehouse(spark), warehouse_dir)
    feed = make_feed(spark, [line(order_id=2, item_id=2, customer_city="Southby")])

    first_run = {
        name: counts for name, *counts in load_increment(feed, warehouse_dir).collect()
    }
    assert first_run["customers"] == [0, 1, 0]
    assert first_run["order_items"] == first_run["shipping"] == [1, 0, 1]

    second_run = {
        name: counts for name, *counts in load_increment(feed, warehouse_dir).collect()
    }
    assert second_run == {
        name: [0, 0, sum(counts)] for name, counts in first_run.items()
    }
    assert collect_sorted_rows(
        open_warehouse(spark, warehouse_dir).shipping, "id", "order_id"
    ) == [(1, 1), (2, 2)]


def test_merges_write_only_new_items_and_keep_warehouse_relocatable(
    spark, tmp_path, new_scratch
):
    warehouse_dir = tmp_path / "warehouse"
    publish_warehouse(spark, make_warehouse(spark), str(warehouse_dir))
    for item_id in (2, 3):
        load_increment(
            make_feed(spark, [line(item_id=1), line(item_id=item_id)]),
            str(warehouse_dir),
        )

    files = [
        path
        for path in warehouse_dir.glob("v*/order_items*/*.parquet")
        if "parts" not in str(path)
    ]
    written_ids = [
        key for path in files for key in pq.read_table(path)["id"].to_pylist()
    ]
    assert sorted(written_ids) == [1, 2, 3]
    assert new_scratch() == []
    moved_dir = str(warehouse_dir.rename(tmp_path / "moved"))
    assert collect_sorted_rows(open_warehouse(spark, moved_dir).order_items, "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_merge_prefers_most_recently_modified_export(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    export_dir = tmp_path / "in"
    publish_warehouse(spark, make_warehouse(spark), warehouse_dir)
    export_dir.mkdir()
    for filename, city, mtime in [
        ("b.csv", "Eastby", 1_000),
        ("a.csv", "Westby", 2_000),
    ]:
        (export_dir / filename).write_text(csv_line(line(customer_city=city)))
        os.utime(export_dir / filename, (mtime, mtime))
    load_increment_from_csv(spark, str(export_dir), warehouse_dir)
    assert collect_sorted_rows(
        open_warehouse(spark, warehouse_dir).customers, "city"
    ) == [("Westby",)]


def test_merge_does_not_reuse_tables_from_failed_refresh(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    feed = make_feed(spark, [line(product_id=2)])
    publish_warehouse(spark, make_warehouse(spark), warehouse_dir)
    with pytest.raises(SimulatedFailure):
        refresh_warehouse(feed, warehouse_dir, "monday", fail_after("products"))
    load_increment(feed, warehouse_dir, run_id="monday")
    assert collect_sorted_rows(open_warehouse(spark, warehouse_dir).products, "id") == [
        (1,),
        (2,),
    ]


def test_incremental_load_is_not_published_on_constraint_violation(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    publish_warehouse(
        spark, make_warehouse(spark, order_items=[{"quantity": 0}]), warehouse_dir
    )
    with pytest.raises(ConstraintError, match="order_items"):
        load_increment(make_feed(spark, [line(order_id=2)]), warehouse_dir)
    assert get_published_version(spark, warehouse_dir).number == 1


@pytest.mark.parametrize("has_forecast", [False, True])
def test_restatement_moves_revenue_to_corrected_month(spark, tmp_path, has_forecast):
    output_dir = str(tmp_path / "out")
    warehouse = make_warehouse(spark)
    feed = make_feed(
        spark, [line(order_date="2/1/2024 0:00", product_id=1, product_price=12)]
    )
    if has_forecast:
        publish_warehouse(spark, warehouse, str(tmp_path / "warehouse"))
        analysis.run_revenue_forecast(spark, str(tmp_path / "warehouse"), output_dir)

    for _ in range(2):
        assert collect_sorted_rows(
            restate_monthly_revenue(feed, warehouse, output_dir)
        ) == [
            ("2024-01", 1, 0, 10.0, 0.0, 10.0, 0.0),
            ("2024-02", 0, 1, 0.0, 12.0, 0.0, 12.0),
        ]
        published = read_published(spark, output_dir, "monthly_revenue")
        assert collect_sorted_rows(published) == [("2024-02", 12.0, 12.0, 0)]


def test_rerun_overwrites_all_reports_even_with_empty_results(
    spark, small_data_dir, empty_dir, tmp_path
):
    for data_dir in (small_data_dir, empty_dir):
        analysis.run_delivery_reports(spark, data_dir, str(tmp_path))
        for name in analysis.HEADLINE_EXPRESSIONS:
            published = read_published(spark, str(tmp_path), name)
            expected = getattr(reports, name)(spark, data_dir)
            assert published.dtypes == expected.dtypes
            assert_same_rows(
                collect_sorted_rows(published), collect_sorted_rows(expected)
            )


def test_mart_is_partitioned_by_month_including_null(spark, odd_dir, tmp_path):
    months = collect_sorted_rows(
        reports.order_line_mart(spark, odd_dir, str(tmp_path)), "order_month"
    )
    table_dir = (
        Path(get_published_version(spark, str(tmp_path)).path)
        / "order_line_mart.parquet"
    )
    assert (None,) in months
    assert len(list(table_dir.glob("order_month=*/*.parquet"))) == len(set(months))


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, small_data_dir, tmp_path
):
    feed_path = f"{small_data_dir}/order_feed.parquet"
    completed_stages = []
    with pytest.raises(SimulatedFailure):
        run_all(spark, feed_path, str(tmp_path), fail_after("reports"))
    assert get_published_version(spark, str(tmp_path)) is None

    (summary,) = collect_sorted_rows(
        run_all(spark, feed_path, str(tmp_path), completed_stages.append)
    )

    assert completed_stages == ["forecast", "classifier"]
    (expected,) = fetch_sql_records("run_headlines", small_data_dir)
    version = get_published_version(spark, str(tmp_path))
    test_predictions = read_published(
        spark, f"{version.path}/classifier", "predictions"
    ).where("split = 'test'")
    accuracy = (
        test_predictions.where("actual = predicted").count() / test_predictions.count()
    )
    assert_same_rows([summary], [(*expected.values(), accuracy)])


def test_run_rejects_invalid_feed_schema(spark, small_data_dir, tmp_path):
    with pytest.raises(ValueError, match="payment_type"):
        run_all(spark, f"{small_data_dir}/customers.parquet", str(tmp_path))
    assert not list(tmp_path.iterdir())
