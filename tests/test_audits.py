import pytest

from shiplag.audits.constraints import (
    ConstraintError,
    count_violations,
    enforce_constraints,
)
from shiplag.audits.feed import audit_numeric_columns, find_duplicate_items
from shiplag.audits.rejects import find_rejected_rows
from tests.builders import line, make_feed, make_warehouse
from tests.compare import collect_sorted_rows


def test_each_row_counts_once_per_violated_constraint(spark):
    warehouse = make_warehouse(
        spark,
        customers=[{}, {"city": None, "state": None}, {"id": None}, {"id": None}],
        products=[{}, {"product_price": -0.01, "category_id": 9, "department_id": 9}],
        order_headers=[{}, {}, {}, {"id": 3}],
        order_items=[{"quantity": 0, "order_id": 3}],
        shipping=[
            {"id": 1},
            {"id": 1, "order_id": 2},
            {"order_id": 2},
            {"order_id": 3},
        ],
    )
    assert collect_sorted_rows(count_violations(warehouse).where("violations > 0")) == [
        ("customers", "not_null", 3),
        ("order_headers", "unique", 2),
        ("order_items", "range", 1),
        ("products", "foreign_key", 1),
        ("products", "range", 1),
        ("shipping", "unique", 3),
    ]


def test_enforce_constraints_allows_orphans_and_rejects_duplicate_keys(spark):
    enforce_constraints(make_warehouse(spark, order_items=[{"product_id": 404}]))
    with pytest.raises(ConstraintError, match="order_items: 2 rows break 'unique'"):
        enforce_constraints(make_warehouse(spark, order_items=[{"id": 1}, {"id": 1}]))


def test_rejected_row_is_quarantined_with_first_reason_and_no_pii(spark):
    rows = [
        line(item_id=1),
        line(item_id=2, order_id=2, order_customer_id=404, quantity=0),
    ]
    rejected_df = find_rejected_rows(make_feed(spark, rows))
    assert collect_sorted_rows(rejected_df, "item_id", "table_name", "reason") == [
        ("2", "order_headers", "no_parent"),
        ("2", "order_items", "out_of_range"),
        ("2", "shipping", "no_parent"),
    ]
    assert "private" not in str(rejected_df.collect())


def test_numeric_audit_counts_fractions_as_truncated_only_for_integer_columns(spark):
    texts = [None, "", " ", "NaN", "3.7", "1e3", "1e", "2 pcs", " 007\n", "9" * 21]
    feed = make_feed(spark, [line(quantity=text, sales=text) for text in texts])
    audit_df = audit_numeric_columns(feed).where("column_name IN ('quantity', 'sales')")
    assert collect_sorted_rows(audit_df) == [
        ("quantity", 2, 2, 4, 2),
        ("sales", 2, 2, 2, 4),
    ]


def test_version_count_compares_all_text_fields_and_ignores_arrival_time(spark):
    rows = [
        line(day=1, item_id=1),
        line(day=9, item_id=1),
        line(item_id=2, latitude=None, longitude=""),
        line(item_id=2, latitude="", longitude=None),
        line(item_id=2, latitude="", longitude=""),
        line(item_id=3),
    ]
    duplicates_df = find_duplicate_items(make_feed(spark, rows))
    assert collect_sorted_rows(
        duplicates_df, "item_id", "row_count", "version_count"
    ) == [(1, 2, 1), (2, 3, 3)]
