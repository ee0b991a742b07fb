import pytest

from shiplag import Warehouse, open_warehouse
from shiplag.load import merge, purge, tables
from shiplag.load.rules import LOADED_COLUMNS, RULES
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import materialize
from tests.builders import (
    header_row,
    line,
    make_feed,
    make_warehouse,
    orders_with_items,
)
from tests.compare import collect_sorted_rows


def load(spark, *rows):
    feed = make_feed(spark, rows)

    def build_table(name):
        parent = RULES[name].parent
        return tables.BUILDERS[name](feed, *([warehouse[parent]] if parent else []))

    warehouse = Warehouse(build_table)
    return warehouse


def make_monthly_warehouse(spark, *items_per_order):
    orders = [
        (f"{month}/1/2024 0:00", item_count)
        for month, item_count in enumerate(items_per_order, 1)
    ]
    return make_warehouse(spark, **orders_with_items(*orders))


def test_header_detection_requires_both_column_titles(spark):
    warehouse = load(
        spark,
        header_row(),
        line(payment_type="Type", category_id=5),
        line(payment_type=None, order_id="Order Id", category_id=6),
    )
    assert collect_sorted_rows(warehouse.categories, "id") == [(5,), (6,)]


def test_pii_columns_are_not_loaded():
    pii_columns = {
        f"customer_{name}" for name in ("fname", "lname", "email", "password", "street")
    }
    assert not pii_columns & set(LOADED_COLUMNS)


def test_empty_city_drops_customer_and_orders_but_keeps_products(spark):
    warehouse = load(
        spark,
        line(customer=1, customer_city="", order_id=1, item_id=1, product_id=10),
        line(customer=2, customer_city=" ", order_id=2, item_id=2, product_id=20),
    )
    assert collect_sorted_rows(warehouse.customers, "id", "city") == [(2, " ")]
    assert collect_sorted_rows(warehouse.order_items, "id") == [(2,)]
    assert collect_sorted_rows(warehouse.shipping, "id", "order_id") == [(1, 2)]
    assert collect_sorted_rows(warehouse.products, "id") == [(10,), (20,)]


def test_prices_and_quantities_are_validated_before_grouping(spark):
    warehouse = load(
        spark,
        line(item_id=1, quantity=0, product_price=-1, product_name="A"),
        line(item_id=2, quantity="1 pc", product_price="ask", product_name="B"),
    )
    assert collect_sorted_rows(warehouse.products, "product_name", "product_price") == [
        ("B", 0.0)
    ]
    assert collect_sorted_rows(warehouse.order_items, "id", "quantity") == [(2, 1)]


def test_order_deduplication_takes_minimum_of_each_column(spark):
    warehouse = load(
        spark,
        line(
            order_id="07",
            order_date="9/30/2017 0:00",
            profit_per_order=9,
            order_region="",
        ),
        line(
            order_id="7",
            order_date="10/1/2017 0:00",
            profit_per_order=10,
            order_country=None,
        ),
    )
    columns = ("id", "order_date", "profit_per_order", "order_region", "order_country")
    assert collect_sorted_rows(warehouse.order_headers, *columns) == [
        (7, "10/1/2017 0:00", 9.0, "", "Farland")
    ]


def test_empty_amount_loads_as_zero_and_null_is_preserved(spark):
    warehouse = load(spark, line(sales="", discount=None, item_profit=-2.5))
    assert collect_sorted_rows(
        warehouse.order_items, "sales", "discount", "item_profit"
    ) == [(0.0, None, -2.5)]


def test_quarantines_only_conflicting_duplicates_of_known_orders(spark):
    feed = make_feed(
        spark,
        [
            *[line(item_id=1, quantity=1, sales=9)] * 2,
            *[line(item_id=1, quantity=2, sales=1, category_name="Sandals")] * 2,
            line(item_id=1, order_id=99, order_status=""),
            *[line(item_id=2)] * 2,
        ],
    )
    orders = tables.build_orders(feed, tables.build_customers(feed))
    items = tables.build_order_items(feed, orders)
    assert collect_sorted_rows(items, "id", "quantity", "sales") == [
        (1, 1, 9.0),
        (2, 1, 0.0),
    ]
    discarded_items = tables.find_discarded_item_versions(
        feed, orders, items.where("contested")
    )
    assert collect_sorted_rows(discarded_items, "id", "quantity", "sales") == [
        (1, 2, 1.0)
    ]
    discarded_names = tables.find_discarded_category_names(
        feed, tables.build_categories(feed)
    )
    assert collect_sorted_rows(discarded_names) == [(1, "Shoes")]


def test_merge_overwrites_order_with_latest_version_including_nulls(spark):
    warehouse = make_warehouse(spark)
    feed = make_feed(
        spark,
        [
            line(day=1, order_status="ACCEPTED", order_region="East"),
            line(day=2, order_status="SHIPPED", order_region=None),
            line(day=3, order_status="LOST", order_customer_id=404),
        ],
    )
    merged = merge.merge_orders(feed, warehouse.order_headers, warehouse.customers)
    assert collect_sorted_rows(merged, "order_status", "order_region", "action") == [
        ("SHIPPED", None, "updated")
    ]


def test_new_shipment_ids_continue_from_existing_ids(spark):
    warehouse = make_warehouse(
        spark, order_headers=[{}] * 3, shipping=[{"id": 40, "order_id": 2}]
    )
    feed = make_feed(
        spark, [line(order_id=order_id, days_actual=9) for order_id in (4, 3, 2, 1)]
    )
    merged = merge.merge_shipping(feed, warehouse.shipping, warehouse.order_headers)
    assert collect_sorted_rows(merged, "order_id", "id", "action") == [
        (1, 41, "inserted"),
        (2, 40, "updated"),
        (3, 42, "inserted"),
    ]


@pytest.mark.parametrize("name", merge.MERGERS)
def test_merge_is_idempotent(spark, odd_dir, name):
    feed = read_feed(spark, odd_dir)
    warehouse = open_warehouse(spark, odd_dir)
    parents = [warehouse[RULES[name].parent]] if RULES[name].parent else []
    columns = warehouse[name].columns
    first_merge = materialize(
        merge.MERGERS[name](feed, warehouse[name], *parents), name
    ).select(*columns)
    second_merge = merge.MERGERS[name](feed.repartition(3), first_merge, *parents)
    assert collect_sorted_rows(second_merge, *columns, "action") == [
        (*row, "unchanged") for row in collect_sorted_rows(first_merge)
    ]


@pytest.mark.parametrize(
    "items_per_order, incomplete",
    [
        ([3, 1, 3, 3], ["2024-02"]),
        ([3, 5, 5, 5], []),
        ([3, 6, 10], []),
        ([1], []),
        ([0, 0, 4], []),
    ],
    ids=[
        "not only trailing",
        "at the threshold",
        "low middle",
        "one month",
        "no items",
    ],
)
def test_finds_incomplete_months(spark, items_per_order, incomplete):
    assert (
        purge.find_incomplete_months(make_monthly_warehouse(spark, *items_per_order))
        == incomplete
    )


def test_purge_removes_whole_months_and_keeps_undated_and_orphan_rows(spark):
    rows_by_table = orders_with_items(
        ("1/1/2024 0:00", 1), ("1/2/2024 0:00", 0), ("2/1/2024 0:00", 3), ("soon", 1)
    )
    rows_by_table["order_items"].append({"order_id": 99})
    rows_by_table["shipping"].append({"order_id": 99})
    purged = purge.purge(make_warehouse(spark, **rows_by_table))
    assert collect_sorted_rows(purged.order_headers, "id") == [(3,), (4,)]
    assert collect_sorted_rows(purged.order_items, "order_id") == [
        (3,),
        (3,),
        (3,),
        (4,),
        (99,),
    ]
    assert collect_sorted_rows(purged.shipping, "id", "order_id") == [
        (3, 3),
        (4, 4),
        (5, 99),
    ]


def test_repeated_purges_increase_threshold(spark):
    result = purge.simulate_repeated_purges(
        make_monthly_warehouse(spark, 1, 4, 6, 10, 10)
    )
    assert collect_sorted_rows(
        result, "items_per_order", "removed_in_round", "threshold"
    ) == [
        (1.0, 1, 3.0),
        (4.0, 2, 4.8),
        (6.0, None, 4.8),
        (10.0, None, 4.8),
        (10.0, None, 4.8),
    ]
