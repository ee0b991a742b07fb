"""Schemas and constraints for the order feed and the seven warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
REAL = DoubleType()
TEXT = StringType()

# Delivery statuses and the four main shipping modes, as they appear in exports.
LATE_STATUS = "Late delivery"
PUNCTUAL_STATUSES = ("Early delivery", "On time")
CANCELLED_STATUSES = ("Called off",)
UNDELIVERED_STATUSES = (*CANCELLED_STATUSES, "In transit")
MAIN_MODES = ("First Class", "Same Day", "Second Class", "Standard Class")

# The 53 fields of an exported order line, in file order.
FEED_COLUMNS = tuple("""
    payment_type days_actual days_scheduled item_profit sales_per_customer delivery_status
    late_delivery_risk category_id category_name customer_city customer_country customer_email
    customer_fname customer_id customer_lname customer_password customer_segment customer_state
    customer_street customer_zipcode department_id department_name latitude longitude market
    order_city order_country order_customer_id order_date order_id item_product_id discount
    discount_rate item_id item_price profit_ratio quantity sales order_item_total
    profit_per_order order_region order_state order_status order_zipcode product_id
    product_category_id product_description product_image product_name product_price
    product_status ship_date shipping_mode
    """.split())

EXPORT_SCHEMA = StructType([StructField(name, TEXT) for name in FEED_COLUMNS])
FEED_SCHEMA = StructType(
    [*EXPORT_SCHEMA, StructField("received_at", TimestampNTZType())]
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The primary key is always ``id``.

    Attributes:
        optional: Nullable columns.
        unique: Columns with a unique constraint, in addition to the primary key.
        minimums: Minimum allowed value per column.
        parents: Maps each foreign key column to the table whose ``id`` it references. Foreign
            key violations are reported but do not fail a load.
    """

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    minimums: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, dtype, name in self.optional)
                for name, dtype in self.columns.items()
            ]
        )


CATEGORIES = Table("categories", {"id": INTEGER, "category_name": TEXT})

DEPARTMENTS = Table("departments", {"id": INTEGER, "department_name": TEXT})

CUSTOMERS = Table(
    "customers",
    {
        "id": INTEGER,
        "segment": TEXT,
        "city": TEXT,
        "state": TEXT,
        "country": TEXT,
        "market": TEXT,
    },
)

PRODUCTS = Table(
    "products",
    {
        "id": INTEGER,
        "category_id": INTEGER,
        "department_id": INTEGER,
        "product_name": TEXT,
        "product_price": REAL,
    },
    minimums={"product_price": 0},
    parents={"category_id": "categories", "department_id": "departments"},
)

ORDER_HEADERS = Table(
    "order_headers",
    {
        "id": INTEGER,
        "customer_id": INTEGER,
        "order_date": TEXT,
        "order_status": TEXT,
        "order_region": TEXT,
        "order_country": TEXT,
        "market": TEXT,
        "profit_per_order": REAL,
    },
    optional=("order_region", "order_country", "market", "profit_per_order"),
    parents={"customer_id": "customers"},
)

ITEM_AMOUNT_COLUMNS = (
    "item_price",
    "discount",
    "discount_rate",
    "sales",
    "item_profit",
    "profit_ratio",
    "order_item_total",
)

ORDER_ITEMS = Table(
    "order_items",
    {
        "id": INTEGER,
        "order_id": INTEGER,
        "product_id": INTEGER,
        "quantity": INTEGER,
        **dict.fromkeys(ITEM_AMOUNT_COLUMNS, REAL),
    },
    optional=ITEM_AMOUNT_COLUMNS,
    minimums={"quantity": 1},
    parents={"order_id": "order_headers", "product_id": "products"},
)

SHIPPING = Table(
    "shipping",
    {
        "id": INTEGER,
        "order_id": INTEGER,
        "shipping_mode": TEXT,
        "ship_date": TEXT,
        "days_scheduled": REAL,
        "days_actual": REAL,
        "delivery_status": TEXT,
        "late_delivery_risk": INTEGER,
    },
    optional=("ship_date", "days_scheduled", "days_actual"),
    unique=("order_id",),
    parents={"order_id": "order_headers"},
)

TABLES = {
    table.name: table
    for table in (
        CATEGORIES,
        DEPARTMENTS,
        CUSTOMERS,
        PRODUCTS,
        ORDER_HEADERS,
        ORDER_ITEMS,
        SHIPPING,
    )
}
