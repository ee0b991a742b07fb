"""Builders for small test feeds, exports and warehouses. All people and places are fictional."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiplag import Warehouse
from shiplag.schema import FEED_COLUMNS, FEED_SCHEMA, TABLES

FEED_DEFAULTS = {
    **dict.fromkeys(FEED_COLUMNS, ""),
    "payment_type": "CARD",
    "days_actual": "3",
    "days_scheduled": "2",
    "delivery_status": "Late delivery",
    "late_delivery_risk": "1",
    "category_id": "1",
    "category_name": "Shoes",
    "customer_city": "Northby",
    "customer_country": "Farland",
    # Synthetic PII, used to verify that it never reaches the warehouse.
    "customer_email": "private-mail@example.org",
    "customer_fname": "private-first-name",
    "customer_lname": "private-last-name",
    "customer_password": "private-password",
    "customer_street": "private-street",
    "customer_id": "1",
    "customer_segment": "Consumer",
    "customer_state": "Upper",
    "department_id": "1",
    "department_name": "Sport",
    "market": "Isles",
    "order_country": "Farland",
    "order_customer_id": "1",
    "order_date": "1/5/2024 9:00",
    "order_id": "1",
    "item_product_id": "10",
    "item_id": "1",
    "quantity": "1",
    "order_region": "West",
    "order_status": "OPEN",
    "product_id": "10",
    "product_category_id": "1",
    "product_name": "Trainer",
    "product_price": "10",
    "shipping_mode": "Second Class",
    "received_at": datetime(2024, 2, 1),
}

ROW_DEFAULTS = {
    "category_name": "Shoes",
    "department_name": "Sport",
    "segment": "Consumer",
    "city": "Northby",
    "state": "Upper",
    "country": "Farland",
    "market": "Isles",
    "category_id": 1,
    "department_id": 1,
    "product_name": "Trainer",
    "product_price": 10.0,
    "customer_id": 1,
    "order_date": "1/5/2024 9:00",
    "order_status": "OPEN",
    "order_region": "West",
    "order_id": 1,
    "product_id": 1,
    "quantity": 1,
    "shipping_mode": "Second Class",
    "days_scheduled": 2.0,
    "days_actual": 3.0,
    "delivery_status": "Late delivery",
    "late_delivery_risk": 1,
}


def line(day: int | None = None, customer: object = None, **overrides: object) -> dict:
    """Build a valid feed row with the given overrides, received on ``day`` of February 2024."""
    if customer is not None:
        overrides = {
            "customer_id": customer,
            "order_customer_id": customer,
            **overrides,
        }
    string_fields = {
        name: None if value is None else str(value) for name, value in overrides.items()
    }
    timestamp_field = {"received_at": datetime(2024, 2, day)} if day else {}
    assert set(string_fields) <= set(FEED_COLUMNS)
    return {**FEED_DEFAULTS, **string_fields, **timestamp_field}


def header_row() -> dict:
    """Build a feed row containing the column headers."""
    headers = {name: name.replace("_", " ").title() for name in FEED_COLUMNS}
    return line(**{**headers, "payment_type": "Type"})


def csv_line(row: Mapping, quote_all: bool = False) -> str:
    """Serialize a feed row as a CSV record without a line terminator."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    )
    writer.writerow([row[name] for name in FEED_COLUMNS])
    return buffer.getvalue().removesuffix("\r\n")


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def make_feed(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def write_feed(path: Path, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, FEED_SCHEMA), path)
    return str(path)


def stored_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a warehouse table. By default, IDs increment from 1 and foreign keys are 1."""
    records = [
        {**ROW_DEFAULTS, "id": row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return arrow_table(records, TABLES[table_name].schema)


def make_warehouse(spark: SparkSession, **tables: Iterable[Mapping]) -> Warehouse:
    """Build a warehouse from the given rows. Each omitted table gets one default row."""
    return Warehouse(
        lambda name: spark.createDataFrame(stored_table(name, tables.get(name, [{}])))
    )


def orders_with_items(*orders: tuple[str, int]) -> dict[str, list[dict]]:
    """Build header, item and shipping rows from ``(order date, item count)`` pairs."""
    indexed_orders = list(enumerate(orders, start=1))
    return {
        "order_headers": [{"order_date": date} for date, _ in orders],
        "order_items": [
            {"order_id": order_id}
            for order_id, (_, num_items) in indexed_orders
            for _ in range(num_items)
        ],
        "shipping": [{"order_id": order_id} for order_id, _ in indexed_orders],
    }


def worked_example() -> list[dict]:
    """Build twelve lines across five orders, few enough to verify every result by hand."""
    fields = "customer order_date order_region shipping_mode days_scheduled days_actual".split()
    orders = {
        1: (1, "1/5/2015 9:00", "West", "First Class", 1, 2),
        2: (2, "1/20/2015 14:30", "West", "Standard Class", 4, 3),
        3: (1, "2/3/2015 0:05", "East", "Same Day", 0, 1),
        4: (2, "4/11/2015 23:59", "East", "Second Class", 2, 5),
        5: (3, "10/1/2015 8:00", "West", "Standard Class", 4, 4),
    }
    statuses = {
        1: "Late delivery",
        2: "Early",
        3: "Late delivery",
        4: "Called off",
        5: "On time",
    }
    items_by_order = {
        1: [(10, 1), (10, 2), (20, 1)],
        2: [(10, 5)],
        3: [(10, 1), (20, 2), (20, 4)],
        4: [(10, 3), (20, 3), (20, 2), (10, 2)],
        5: [(20, 1)],
    }
    products = {10: (1, "Shoes", 10.0), 20: (2, "Golf", 25.0)}
    rows = []
    for order_id, items in items_by_order.items():
        for product_id, quantity in items:
            category_id, category_name, price = products[product_id]
            row = line(
                **dict(zip(fields, orders[order_id])),
                order_id=order_id,
                delivery_status=statuses[order_id],
                late_delivery_risk=int(statuses[order_id] == "Late delivery"),
                item_id=len(rows) + 1,
                item_product_id=product_id,
                quantity=quantity,
                product_id=product_id,
                product_price=price,
                product_category_id=category_id,
                category_id=category_id,
                category_name=category_name,
            )
            rows.append(row)
    return rows
