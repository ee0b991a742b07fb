"""Report and audit tests on small tables with manually calculated expected values."""

import math
from datetime import datetime

import pyarrow as pa
import pytest

from shiplag.audits import consistency, constraints, exports, feed
from shiplag.classifier import drift
from shiplag.forecast import trend
from shiplag.load.history import customer_history
from shiplag.load.purge import find_incomplete_months
from shiplag.reports import backlog, delivery, grains, mart, revenue, timing
from tests.builders import (
    csv_line,
    header_row,
    line,
    make_feed,
    make_warehouse,
    orders_with_items,
)
from tests.compare import assert_same_rows, collect_sorted_rows

MODE = "Second Class"


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(df, *expected):
    assert_same_rows(collect_sorted_rows(df), list(expected))


@pytest.fixture(scope="module")
def shop(spark):
    """Sample warehouse: orders 1 to 4 have revenue 45, 10, 100 and 30 and a two-day shipping schedule."""
    return make_warehouse(
        spark,
        customers=table("segment", ["Consumer"], ["Corporate"], ["Consumer"]),
        departments=table("department_name", ["Sport"], ["Home"], ["Idle"]),
        products=table(
            "product_name product_price department_id category_id",
            ("Trainer", 10.0, 1, 1),
            ("Lamp", 25.0, 2, 9),
        ),
        order_headers=table(
            "customer_id order_date order_region order_country profit_per_order",
            (1, "1/5/2024 9:00", "West", "Farland", 5.0),
            (1, "2/1/2024 9:00", "West", "Farland", -2.0),
            (2, "2/2/2024 9:00", "East", "Farland", None),
            (3, "1/1/2025 9:00", "West", None, 1.0),
            (2, "1/1/2024 9:00", "West", "Farland", None),
        ),
        shipping=table(
            "order_id ship_date days_actual delivery_status late_delivery_risk",
            (1, "1/8/2024 9:00", 3.0, "Late delivery", 1),
            (2, "2/2/2024 9:00", 1.0, "Early delivery", 0),
            (3, "2/7/2024 9:00", 5.0, "Late delivery", 1),
            (4, None, 0.0, "Called off", 0),
        ),
        order_items=table(
            "order_id product_id quantity order_item_total item_profit",
            (1, 1, 2, 18.0, 2.0),
            (1, 2, 1, 25.0, 3.0),
            (2, 1, 1, 9.0, 1.0),
            (3, 2, 4, 90.0, None),
            (4, 1, 3, None, 1.0),
            (9, 1, 1, 10.0, 1.0),
        ),
    )


def test_retention_does_not_count_undelivered_first_order_as_punctual(shop):
    assert_rows(
        delivery.retention_after_first_delivery(shop),
        ("Consumer", "late", 1, 1, 100.0),
        ("Consumer", "other", 1, 0, 0.0),
        ("Corporate", "other", 1, 1, 100.0),
    )


def test_retention_counts_unshipped_order_as_repeat_purchase(spark):
    orders = [{}, {"customer_id": 2}, {"order_date": "6/1/2024 0:00"}]
    shipping = table("order_id delivery_status", (1, "On time"), (2, "Early delivery"))
    warehouse = make_warehouse(
        spark, customers=[{}, {}], order_headers=orders, shipping=shipping
    )
    assert_rows(
        delivery.retention_after_first_delivery(warehouse),
        ("Consumer", "punctual", 2, 1, 50.0),
    )


def test_realistic_schedules_exclude_cancelled_shipments(shop):
    assert_rows(
        timing.realistic_schedules(shop),
        (MODE, "East", 1, 2.0, 0.0, 5),
        (MODE, "West", 2, 2.0, 0.5, 3),
    )


def test_lead_times(shop):
    assert_rows(
        timing.shipping_lead_time(shop),
        (MODE, "East", 1, 0, 0, 7200.0, 7200, 7200),
        (MODE, "West", 3, 1, 0, 2880.0, 1440, 4320),
    )


def test_customers_are_ranked_by_revenue_at_risk(shop):
    assert_rows(
        revenue.customer_risk_ranking(shop),
        (2, "Corporate", 1, 1, 100.0, 100.0, 1, 100 / 145),
        (1, "Consumer", 2, 1, 55.0, 45.0, 2, 1.0),
        (3, "Consumer", 1, 0, 30.0, 0.0, 3, 1.0),
    )


def test_scorecard_includes_every_department(shop):
    assert_rows(
        revenue.department_scorecard(shop),
        (1, "Sport", 3, 3, 1, 60.0, 20.0, 27.0, 4.0),
        (2, "Home", 2, 2, 2, 125.0, 125.0, 115.0, 3.0),
        (3, "Idle", 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    )


def test_rollup_distinguishes_null_country_from_subtotal(shop):
    assert_rows(
        revenue.revenue_at_risk_by_destination(shop),
        (0, None, None, None, 4, 185.0, 145.0, 145 / 185),
        (1, "Isles", None, None, 4, 185.0, 145.0, 145 / 185),
        (2, "Isles", "East", None, 1, 100.0, 100.0, 1.0),
        (2, "Isles", "West", None, 3, 85.0, 45.0, 45 / 85),
        (3, "Isles", "East", "Farland", 1, 100.0, 100.0, 1.0),
        (3, "Isles", "West", "Farland", 2, 55.0, 45.0, 45 / 55),
        (3, "Isles", "West", None, 1, 30.0, 0.0, 0.0),
    )


def test_profits_and_losses_by_status(shop):
    assert_rows(
        revenue.profit_by_delivery_status(shop),
        ("Consumer", "Called off", 1, 1, 0, 1.0, 0.0),
        ("Consumer", "Early delivery", 1, 1, 1, -2.0, -2.0),
        ("Consumer", "Late delivery", 1, 1, 0, 5.0, 0.0),
        ("Corporate", "Late delivery", 1, 0, 0, 0.0, 0.0),
    )


def test_products_are_ranked_by_mean_delay(shop):
    assert_rows(
        delivery.worst_products_per_market(
            shop, grains.shipped_orders(shop), min_orders=2
        ),
        ("Isles", 1, 2, "Lamp", 2.0, 2),
        ("Isles", 2, 1, "Trainer", -2 / 3, 3),
    )


def test_line_revenue(shop):
    assert_rows(
        revenue.line_revenue(shop),
        (1, datetime(2024, 1, 5, 9), "2024-01", 20.0, 1, 20.0),
        (2, datetime(2024, 1, 5, 9), "2024-01", 25.0, 1, 25.0),
        (3, datetime(2024, 2, 1, 9), "2024-02", 10.0, 0, 0.0),
        (4, datetime(2024, 2, 2, 9), "2024-02", 100.0, 1, 100.0),
        (5, datetime(2025, 1, 1, 9), "2025-01", 30.0, 0, 0.0),
    )


def test_mart_keeps_lines_without_category_and_drops_lines_without_order(shop):
    columns = (
        "item_id",
        "segment",
        "category_name",
        "department_name",
        "delay_days",
        "revenue",
    )
    assert_rows(
        mart.order_line_mart(shop).select(*columns),
        (1, "Consumer", "Shoes", "Sport", 1.0, 20.0),
        (2, "Consumer", None, "Home", 1.0, 25.0),
        (3, "Consumer", "Shoes", "Sport", -1.0, 10.0),
        (4, "Corporate", None, "Home", 3.0, 100.0),
        (5, "Consumer", "Shoes", "Sport", -2.0, 30.0),
    )


def test_foreign_key_orphans(shop):
    orphans = constraints.foreign_key_orphans(shop)
    assert_rows(
        orphans, ("order_items", "order_id", 6, 9), ("products", "category_id", 2, 9)
    )


def test_order_profits_are_reconciled(shop):
    assert_rows(
        consistency.reconcile_order_profit(shop),
        (1, 5.0, 2, 0, 5.0, "equal"),
        (2, -2.0, 1, 0, 1.0, "different"),
        (3, None, 1, 1, None, "unknown"),
        (4, 1.0, 1, 0, 1.0, "equal"),
        (5, None, 0, 0, None, "unknown"),
    )


def test_late_delivery_definitions_can_disagree(spark):
    inconsistent_rows = [
        {"late_delivery_risk": 2},
        {"delivery_status": "late delivery", "days_actual": None},
    ]
    assert_rows(
        consistency.late_definition_agreement(
            make_warehouse(spark, shipping=[{}, {}, *inconsistent_rows])
        ),
        (MODE, True, True, True, 2, 0.5),
        (MODE, False, True, True, 1, 0.25),
        (MODE, True, False, None, 1, 0.25),
    )


def test_late_risk_seasonality_and_volume_correlation(spark):
    """Months with 1, 2 and 3 orders have late rates of 0, 1 and 1."""
    dates = ["1/1/2023 0:00", *["2/1/2023 0:00"] * 2, *["1/1/2024 0:00"] * 3, "soon"]
    tables = orders_with_items(*((date, 1) for date in dates))
    tables["shipping"][0]["late_delivery_risk"] = 0
    warehouse = make_warehouse(spark, **tables)
    assert_rows(
        timing.late_risk_seasonality(warehouse),
        (1, 2, 4, 3, 0.75, 0.9),
        (2, 1, 2, 2, 1.0, 1.2),
    )
    assert_rows(
        timing.late_risk_volume_correlation(warehouse),
        (MODE, 3, 2 / 3, math.sqrt(3) / 2),
    )


def test_incomplete_month_skews_trend_and_inflates_backtest_error(spark):
    """Monthly revenue is 40, 50, 60 and 10, all of it at risk."""
    orders = [
        (f"{month}/1/2024 0:00", item_count)
        for month, item_count in enumerate([4, 5, 6, 1], start=1)
    ]
    warehouse = make_warehouse(spark, **orders_with_items(*orders))
    by_month = revenue.revenue_by_month(warehouse)
    assert_rows(
        trend.purge_effect(by_month, find_incomplete_months(warehouse), horizon=2),
        ("stored", 160.0, 100.0, 4, -8.0, 320 / 1400, 20.0 + 12.0),
        ("purged", 150.0, 100.0, 3, 10.0, 1.0, 70.0 + 80.0),
    )
    errors = trend.errors_by_horizon(trend.backtest(by_month))
    assert_rows(errors, (1, 2, 30.0, 30.0, 60 / 70), (2, 1, 60.0, 60.0, 6.0))


def test_daily_backlog(spark):
    orders = [
        ("3/9/2024 23:00", "3/13/2024 1:00", 1.5, "Late delivery"),
        ("3/10/2024 2:30", "3/10/2024 2:30", 0.0, "On time"),
        ("3/10/2024 9:00", "3/12/2024 9:00", None, "On time"),
        ("3/15/2024 9:00", "3/16/2024 9:00", -1.0, "In transit"),
        ("3/1/2024 9:00", "3/20/2024 9:00", 1.0, "Called off"),
        ("3/10/2024 9:00", "3/10/2024 8:59", 1.0, "On time"),
        ("soon", "3/10/2024 9:00", 1.0, "On time"),
    ]
    tables = orders_with_items(
        *zip((order[0] for order in orders), [2, 1, 1, 0, 1, 1, 1])
    )
    for shipment, (_, *details) in zip(tables["shipping"], orders):
        shipment |= table("ship_date days_scheduled delivery_status", details)[0]
    assert_rows(
        backlog.daily_backlog(make_warehouse(spark, **tables)).drop("shipping_mode"),
        ("2024-03-09", 1, 0, 1, 0, 0.0),
        ("2024-03-10", 2, 1, 2, 0, 0.0),
        ("2024-03-11", 0, 0, 2, 1, 20.0),
        ("2024-03-12", 0, 1, 1, 1, 20.0),
        ("2024-03-13", 0, 1, 0, 0, 0.0),
        ("2024-03-14", 0, 0, 0, 0, 0.0),
        ("2024-03-15", 1, 0, 1, 1, 0.0),
        ("2024-03-16", 0, 1, 0, 0, 0.0),
    )


def test_arrival_lag_excludes_resent_items(spark):
    """The order date is 5 January, and item 1 is already in the warehouse."""
    arrivals = [(1, 2), (3, 3), (9, 4), (28, 2), (29, 1)]
    feed_df = make_feed(
        spark, [line(day, item_id=item_id) for day, item_id in arrivals]
    )
    assert_rows(
        feed.compute_arrival_lag(feed_df, make_warehouse(spark)),
        ("2024-01", 3, 2, 29, 35, 35),
    )


def test_attribute_conflicts_ignore_blanks_and_id_formatting(spark):
    cities = [("1", "Northby"), ("01", "northby"), ("1", ""), ("2", "Southby")]
    feed_df = make_feed(
        spark, [line(customer_id=key, customer_city=city) for key, city in cities]
    )
    conflicts = feed.find_attribute_conflicts(feed_df)
    assert_rows(conflicts, ("customer_id", 1, "customer_city", 2, "Northby", "northby"))


def test_resent_orders_are_reconciled_with_stored_items(spark, shop):
    feed_keys = [(1, 2), (1, 2), (1, 7), (1, 8), (5, 9), (9, 6)]
    feed_df = make_feed(
        spark,
        [line(order_id=order_id, item_id=item_id) for order_id, item_id in feed_keys],
    )
    assert_rows(
        feed.reconcile_resent_orders(feed_df, shop), (1, 2, 3, 1, 2), (5, 0, 1, 0, 1)
    )


def test_file_audit_counts_each_line_in_exactly_one_category(spark):
    valid = csv_line(line())
    # Some lines are intentionally malformed.
    texts = [
        "",
        '"open',
        '"a"b',
        csv_line(header_row()),
        " ",
        f"{valid},",
        valid,
        valid,
        valid,
    ]
    lines_df = spark.createDataFrame(
        pa.table({"file_name": ["a.csv"] * 9, "line_text": texts})
    )
    assert_rows(exports.audit_files(lines_df), ("a.csv", 9, 1, 2, 1, 1, 1, 3))


def test_reverting_to_previous_city_creates_new_customer_version(spark):
    city_updates = [
        (1, "Northby"),
        (2, "Westby"),
        (2, "Southby"),
        (3, "Southby"),
        (4, "Northby"),
    ]
    rows = [line(day, customer_city=city, market=day) for day, city in city_updates]
    rows.append(line(5, customer=2))
    history = customer_history(
        make_feed(spark, rows * 2), make_warehouse(spark).customers
    )
    assert_rows(
        history.drop("segment", "state", "country"),
        (1, 1, "Northby", None, datetime(2024, 2, 2), False),
        (1, 2, "Southby", datetime(2024, 2, 2), datetime(2024, 2, 4), False),
        (1, 3, "Northby", datetime(2024, 2, 4), None, True),
        (2, 1, "Northby", datetime(2024, 2, 5), None, True),
    )


def test_drift_is_flagged_only_for_feature_with_unseen_level(spark):
    """The shares of the two shipping modes change from (3/4, 1/4) to (1/4, 3/4)."""
    feed_df = make_feed(
        spark, [line(shipping_mode="Drone", days_scheduled="2.0 days")] * 2
    )
    assert_rows(
        drift.detect_drift(drift.level_shares(feed_df, make_warehouse(spark))),
        ("shipping_mode", 2, 1, 1, 1, math.log(3), True),
        *(
            (name, 1, 1, 1, 0, 0.0, False)
            for name in ("days_scheduled", "region", "category_name")
        ),
    )
