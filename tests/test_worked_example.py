"""End-to-end load, report and forecast tests on twelve CSV rows with hand-computed results."""

import pytest

from shiplag import open_warehouse
from shiplag.forecast import queries as forecast
from shiplag.plans.refresh import refresh_from_csv
from shiplag.reports import delivery, grains
from shiplag.reports import queries as reports
from shiplag.sources.versions import read_published
from tests.builders import csv_line, header_row, worked_example
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("in")
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    (csv_dir / "orders.csv").write_text(
        "\n".join(map(csv_line, [header_row(), *worked_example()]))
    )
    refresh_from_csv(spark, str(csv_dir), str(warehouse_dir))
    return str(warehouse_dir)


def collect_tuples(df):
    return list(map(tuple, df.collect()))


def test_load_purges_incomplete_month_but_keeps_its_customer(spark, folder):
    assert collect_sorted_rows(read_published(spark, folder, "load_summary")) == [
        ("categories", 2, 2, 3),
        ("customers", 3, 3, 6),
        ("departments", 1, 1, 1),
        ("order_headers", 5, 4, 10),
        ("order_items", 12, 11, 66),
        ("products", 2, 2, 30),
        ("shipping", 5, 4, 10),
    ]


def test_top_items_are_ranked_by_quantity(spark, folder):
    assert collect_tuples(reports.top_quantity_items(spark, folder))[:6] == [
        (1, 4, 5, 4.0, 3.0, 75.0),
        (2, 7, 4, 0.0, 1.0, None),
        (3, 8, 3, 2.0, 5.0, 250.0),
        (4, 9, 3, 2.0, 5.0, 250.0),
        (5, 10, 2, 2.0, 5.0, 250.0),
        (6, 11, 2, 2.0, 5.0, 250.0),
    ]


def test_avg_late_risk_rate_excludes_same_day_shipping(spark, folder):
    assert collect_tuples(reports.avg_late_risk_rate(spark, folder)) == [(175.0,)]


def test_shipping_modes_sort_by_ratio_descending_with_nulls_last(spark, folder):
    assert collect_tuples(reports.shipping_mode_performance(spark, folder)) == [
        ("Second Class", 5.0, 2.0, 2.5),
        ("First Class", 2.0, 1.0, 2.0),
        ("Standard Class", 3.0, 4.0, 0.75),
        ("Same Day", 1.0, 0.0, None),
    ]
    chart_df = reports.comparable_shipping_modes(spark, folder)
    assert collect_sorted_rows(
        chart_df, "ratio_label", "peak_days", "overall_peak_days"
    ) == [
        ("0.75×", 4.0, 5.0),
        ("2.00×", 2.0, 5.0),
        ("2.50×", 5.0, 5.0),
    ]


def test_monthly_late_risk(spark, folder):
    assert collect_tuples(reports.monthly_late_risk(spark, folder)) == [
        ("2015-01", 1, 2, 0.5),
        ("2015-02", 1, 1, 1.0),
        ("2015-04", 0, 1, 0.0),
    ]


def test_category_delays_average_over_line_items_and_count_distinct_orders(
    spark, folder
):
    warehouse = open_warehouse(spark, folder)
    delays_df = delivery.category_delays(
        warehouse, grains.shipped_orders(warehouse), min_orders=2
    )
    assert collect_tuples(delivery.category_region_delay(delays_df)) == [
        ("Shoes", "East", 2.33, 2),
        ("Golf", "East", 2.0, 2),
        ("Shoes", "West", 0.33, 2),
    ]
    assert collect_tuples(delivery.worst_category_regions(delays_df, k=1)) == [
        (1, "Shoes", "East", 2.33, 2, "Shoes - East")
    ]


def test_late_rate_uses_delivery_status_not_shipping_days(spark, folder):
    assert collect_sorted_rows(reports.late_rate_by_mode(spark, folder)) == [
        ("First Class", 100.0),
        ("Same Day", 100.0),
        ("Second Class", 0.0),
        ("Standard Class", 0.0),
    ]


def test_revenue_at_risk_and_monthly_revenue(spark, folder):
    assert collect_tuples(reports.revenue_at_risk(spark, folder)) == [
        (440.0, 215.0, 48.86)
    ]
    assert collect_sorted_rows(reports.monthly_revenue(spark, folder)) == [
        ("2015-01", 105.0, 55.0, 0),
        ("2015-02", 160.0, 160.0, 1),
        ("2015-04", 175.0, 0.0, 2),
    ]


def test_forecast_uses_rounded_rate(spark, folder):
    assert_same_rows(
        collect_tuples(forecast.forecast_summary(spark, folder)),
        [(3, 35.0, 335 / 3, 147 / 163, 0.4886, 4910.0, 4910 * 0.4886, "$2,399")],
    )
