"""Check that approximate reports match exact results within their documented error bounds."""

import math

from shiplag.audits.queries import approx_feed_profile
from shiplag.reports import queries
from tests.compare import assert_same_rows, fetch_sql_records


def pair_with_exact_records(df, records, *keys):
    """Pair each result row with the exact record that has the same key values."""
    rows = df.collect()
    exact_by_key = {tuple(record[key] for key in keys): record for record in records}
    assert len(rows) == len(exact_by_key) > 0
    return [(row, exact_by_key.pop(tuple(row[key] for key in keys))) for row in rows]


def assert_within_tolerance(estimate, exact_count):
    assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_orders_per_category_and_region(spark, any_dir):
    estimates = queries.approx_category_region_delay(spark, any_dir)
    delays = fetch_sql_records("category_delays", any_dir)
    for row, exact in pair_with_exact_records(
        estimates, delays, "category_name", "region"
    ):
        assert_same_rows(
            [(row.line_count, row.avg_delay)], [(exact["line_count"], exact["delay"])]
        )
        assert_within_tolerance(row.approx_orders, exact["number_of_orders"])
        assert row.enough_orders == (row.approx_orders >= 10)


def test_customers_per_period(spark, any_dir):
    estimates = queries.approx_late_customers(spark, any_dir)
    for row, exact in pair_with_exact_records(
        estimates, fetch_sql_records("exact_late_customers", any_dir), "period"
    ):
        assert row.order_count == exact["order_count"]
        assert_within_tolerance(row.approx_customers, exact["customers"])
        assert_within_tolerance(row.approx_late_customers, exact["late_customers"])


def test_order_revenue_quantiles(spark, any_dir):
    estimates = queries.approx_order_revenue_quantiles(spark, any_dir)
    groups = fetch_sql_records("sorted_order_revenues", any_dir)
    records = [
        {**group, "percentile": percentile}
        for group in groups
        for percentile in (50, 90, 99)
    ]
    keys = ("shipping_mode", "late_delivery_risk", "percentile")
    for row, exact in pair_with_exact_records(estimates, records, *keys):
        revenues = exact["revenues"]
        order_count = len(exact["revenues"])
        min_rank = max(math.floor((row.percentile - 1) * order_count / 100), 1)
        max_rank = min(math.ceil((row.percentile + 1) * order_count / 100), order_count)
        assert row.order_count == order_count
        assert (
            revenues[min_rank - 1] - 1e-6
            <= row.approx_revenue
            <= revenues[max_rank - 1] + 1e-6
        )


def test_heavy_hitters_match_ids_with_at_least_one_percent_of_lines(spark, any_dir):
    estimates = queries.approx_late_heavy_hitters(spark, any_dir)
    counts = fetch_sql_records("late_lines_by_id", any_dir)
    heavy_hitters = [
        record for record in counts if record["lines"] * 100 >= record["total_lines"]
    ]
    for row, exact in pair_with_exact_records(
        estimates, heavy_hitters, "id_column", "id"
    ):
        assert (row.approx_lines, row.total_lines) == (
            exact["lines"],
            exact["total_lines"],
        )


def test_feed_profile(spark, any_dir):
    profile = approx_feed_profile(spark, any_dir)
    for row, exact in pair_with_exact_records(
        profile, fetch_sql_records("exact_feed_profile", any_dir), "column_name"
    ):
        assert row[:-1] == tuple(exact.values())[:-1]
        assert_within_tolerance(row.approx_distinct, exact["distinct_values"])
