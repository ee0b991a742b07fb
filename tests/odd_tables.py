"""Generate small input tables with a high rate of edge-case values and key collisions.

All values are synthetic test data, and any corruption is intentional.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from shiplag.schema import (
    FEED_COLUMNS,
    INTEGER,
    ITEM_AMOUNT_COLUMNS,
    MAIN_MODES,
    TABLES,
    TEXT,
)
from tests.builders import arrow_table, csv_line, header_row, stored_table, write_feed

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "a",
    "A",
    "a ",
    " ",
    "é",
    "é",
    'say "x", y',
    "back\\slash",
    "～",
    "\U0001f69a",
]
MODES = [*MAIN_MODES, "first class", "Drone"]
STATUSES = ["Late delivery", "Late delivery", "late delivery", "On time"]
DATES = [
    *(f"{month}/{day}/2024 9:05" for month in (1, 2, 5, 6) for day in (1, 28)),
    "03/10/2024 02:30",
    "2/29/2024 0:00",
    "12/31/2023 23:59",
    "10/10/1582 1:00",
    "1/1/9999 0:00",
]
MALFORMED_DATES = [
    "2/29/2023 1:00",
    "1/2/2024",
    "1/2/2024 24:00",
    "1/2/2024 1:00\n",
    " 1/2/2024 1:00",
]
EDGE_CASE_NUMBERS = [
    "007",
    " 3",
    "\t+2 ",
    "2 pcs",
    "3.7",
    "1e1",
    "-1",
    "two",
    ".5",
    "NaN",
    "0x1p3",
    "٣",
]
RECEIVED_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
]

ARCHIVE_SCHEMA = (
    StructType().add("file_name", TEXT).add("line_no", INTEGER).add("line_text", TEXT)
)
FILE_NAMES = ["a.csv", "b 1+1=2%20.csv", "c/{d}*.csv", "_e._COPYING_", ""]

# Maximum ID per entity. Stored tables omit some IDs, which creates orphaned foreign keys.
ID_RANGES = {
    "category": 6,
    "department": 4,
    "customer": 40,
    "product": 14,
    "order": 160,
}


def write_edge_case_tables(output_dir: Path, seed: int = 0, lines: int = 500) -> str:
    """Write the nine input tables and return their directory. All are empty if ``lines`` is 0."""
    rng = random.Random(seed)
    write_feed(output_dir / "order_feed.parquet", _generate_feed_rows(rng, lines))
    archive_rows = [
        {
            "file_name": rng.choice(FILE_NAMES),
            "line_no": line_no,
            "line_text": _generate_export_line(rng, row),
        }
        for line_no, row in enumerate(_generate_feed_rows(rng, lines), start=1)
    ]
    pq.write_table(
        arrow_table(archive_rows, ARCHIVE_SCHEMA), output_dir / "export_lines.parquet"
    )
    for table_name in TABLES:
        rows = _generate_table_rows(rng, table_name, lines) if lines else []
        pq.write_table(
            stored_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def _random_value(rng: random.Random, column: str) -> object:
    """Return a random value of the correct type for a feed or table column."""
    if column == "item_id":
        return rng.randint(300, 800)
    if column.endswith("_id"):
        return rng.randint(-1, ID_RANGES[column.split("_")[-2]])
    if column.endswith("_date"):
        return rng.choice(DATES * 3 + MALFORMED_DATES)
    if column in (*ITEM_AMOUNT_COLUMNS, "profit_per_order"):
        return rng.choice([0.0, -1.25, 2.5, 19.99])
    choices = {
        "quantity": [1, 2, 3, 60],
        "late_delivery_risk": [0, 0, 0, 1, 1, 1, 2, -1],
        "days_scheduled": [0.0, 1.0, 2.0, 4.5],
        "days_actual": [0.0, 1.5, 2.0, 6.0],
        "product_price": [0.0, 9.99, 250.0],
        "shipping_mode": MODES,
        "delivery_status": STATUSES,
        "order_region": ["West", "west", ""],
        "market": ["Isles", "～", "\U0001f69a"],
    }
    return rng.choice(choices.get(column, NAMES))


def _generate_feed_rows(rng: random.Random, lines: int) -> list[dict]:
    def generate_field(column: str) -> str | None:
        if rng.random() < 0.1:
            return rng.choice([None, None, "", "", *EDGE_CASE_NUMBERS])
        if column.endswith("_id") and rng.random() < 0.01:
            return rng.choice(["9" * 21, "-" + "9" * 21])
        return str(_random_value(rng, column))

    rows = [
        {column: generate_field(column) for column in FEED_COLUMNS}
        for _ in range(lines)
    ]
    rows += rng.sample(rows, lines // 10) + [header_row()] * (lines // 100)
    return [{**row, "received_at": rng.choice(RECEIVED_TIMESTAMPS)} for row in rows]


def _generate_export_line(rng: random.Random, row: dict) -> str:
    text = csv_line(row, quote_all=rng.random() < 0.3).replace("\n", " ")
    malformed = [
        "",
        " ",
        text[: rng.randrange(len(text))],
        f"{text},x,",
        f'{text},"x',
        f'"a"{text}',
    ]
    return rng.choice(malformed) if rng.random() < 0.15 else text


def _generate_table_rows(rng: random.Random, table_name: str, lines: int) -> list[dict]:
    table = TABLES[table_name]
    max_id = {
        "categories": ID_RANGES["category"],
        "departments": ID_RANGES["department"],
        "customers": ID_RANGES["customer"],
        "products": ID_RANGES["product"],
        "order_items": lines,
    }.get(table_name, ID_RANGES["order"])

    def generate_value(column: str) -> object:
        return (
            None
            if column in table.optional and rng.random() < 0.1
            else _random_value(rng, column)
        )

    def generate_row(key: int) -> dict:
        values = {column: generate_value(column) for column in table.columns}
        return {**values, "id": key, **dict.fromkeys(table.unique, max_id - key)}

    return [
        generate_row(key)
        for key in rng.sample(range(-1, max_id + 1), max_id * 19 // 20 + 1)
    ]
