"""Row validation rules and feed column mappings for each warehouse table.

Each table validates rows independently, so a row rejected as an order can still supply a product.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag import schema
from shiplag.functions.text import all_of, all_non_empty, leading_integer, leading_real
from shiplag.operators.joins import drop_orphans
from shiplag.sources.feed import HEADER_TITLES, is_header_row

PARSERS = {
    schema.INTEGER: leading_integer,
    schema.REAL: leading_real,
    schema.TEXT: F.col,
}


@dataclass(frozen=True)
class LoadRule:
    """Column mapping and validation rules for loading one table from the feed.

    Attributes:
        renamed: Maps table columns to feed columns where their names differ.
        key: The natural key used to deduplicate feed rows. If it is not ``id``, the table's ids
            are generated surrogate keys.
        also_required: Columns that are nullable in the table but must be non-blank in the feed.
        parent_key: The foreign key that must reference a loaded parent for a row to be accepted.
    """

    table: schema.Table
    renamed: Mapping[str, str] = field(default_factory=dict)
    key: str = "id"
    also_required: tuple[str, ...] = ()
    parent_key: str | None = None

    @property
    def sources(self) -> dict[str, str]:
        """The source feed column for each table column that is not generated."""
        columns = [
            name for name in self.table.columns if name != "id" or self.key == "id"
        ]
        return {name: self.renamed.get(name, name) for name in columns}

    @property
    def parent(self) -> str | None:
        """The parent table that must be loaded before this one, if any."""
        return self.table.parents[self.parent_key] if self.parent_key else None

    def value(self, column: str) -> Column:
        """Parse a table column from its source feed column."""
        return PARSERS[self.table.columns[column]](self.sources[column])

    def is_complete(self) -> Column:
        """Return true for feed rows in which all required columns are non-blank."""
        required = {*self.table.required, *self.also_required}
        return all_non_empty(
            *(source for name, source in self.sources.items() if name in required)
        )

    def is_in_range(self) -> Column:
        """Return true for feed rows whose price or quantity meets the table's minimum."""
        return all_of(
            self.value(name) >= minimum for name, minimum in self.table.minimums.items()
        )


RULES = {
    rule.table.name: rule
    for rule in (
        LoadRule(schema.CATEGORIES, {"id": "category_id"}),
        LoadRule(schema.DEPARTMENTS, {"id": "department_id"}),
        LoadRule(
            schema.CUSTOMERS,
            {
                name: f"customer_{name}"
                for name in ("id", "segment", "city", "state", "country")
            },
        ),
        LoadRule(
            schema.PRODUCTS, {"id": "product_id", "category_id": "product_category_id"}
        ),
        LoadRule(
            schema.ORDER_HEADERS,
            {"id": "order_id", "customer_id": "order_customer_id"},
            parent_key="customer_id",
        ),
        LoadRule(
            schema.ORDER_ITEMS,
            {"id": "item_id", "product_id": "item_product_id"},
            parent_key="order_id",
        ),
        LoadRule(
            schema.SHIPPING,
            key="order_id",
            also_required=("days_scheduled", "days_actual"),
            parent_key="order_id",
        ),
    )
}


def feed_columns(*tables: str) -> tuple[str, ...]:
    """Return the feed columns needed to load the given tables, in feed order."""
    used = {source for name in tables for source in RULES[name].sources.values()}
    return tuple(
        name for name in schema.FEED_COLUMNS if name in used or name in HEADER_TITLES
    )


# Excludes customer PII: names, e-mail, password and street.
LOADED_COLUMNS = feed_columns(*RULES)


def select_valid_rows(
    feed: DataFrame, table: str, *extra_cols: str, parents: DataFrame | None = None
) -> DataFrame:
    """Return a table's valid feed rows, parsed and renamed to its schema but not deduplicated.

    ``extra_cols`` names feed columns to pass through. If the ``parents`` table is given, rows with
    no matching parent are dropped.
    """
    rule = RULES[table]
    valid = feed.where(
        ~is_header_row() & rule.is_complete() & rule.is_in_range()
    ).select(*(rule.value(name).alias(name) for name in rule.sources), *extra_cols)
    return valid if parents is None else drop_orphans(valid, rule.parent_key, parents)
