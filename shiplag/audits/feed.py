"""Pre-load feed audits: missing values, numeric parsing, conflicts, duplicates and arrival lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.constants import constant
from shiplag.functions.dates import to_year_month, parse_timestamp
from shiplag.functions.sketches import approx_distinct
from shiplag.functions.text import (
    INTEGER_DIGITS,
    REAL_DIGITS,
    SIGN,
    all_non_empty,
    leading_integer,
)
from shiplag.load.rules import RULES
from shiplag.operators.collapse import find_duplicate_ids
from shiplag.operators.frames import fill_missing_keys
from shiplag.operators.joins import flag_parent_exists, drop_orphans
from shiplag.operators.ranking import percentiles_from_counts
from shiplag.schema import FEED_COLUMNS, INTEGER, TEXT
from shiplag.sources.feed import drop_header_rows
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import Warehouse

# Feed columns that at least one table parses as numeric, mapped to their target type.
NUMERIC_COLUMNS = {
    source: rule.table.columns[name]
    for rule in RULES.values()
    for name, source in rule.sources.items()
    if rule.table.columns[name] != TEXT
}

# The attributes that should have a single value per id.
SINGLE_VALUED_ATTRIBUTES = {
    "category_id": ("category_name",),
    "department_id": ("department_name",),
    "customer_id": (
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_country",
        "market",
    ),
    "product_id": ("product_category_id", "product_name", "product_price"),
    "order_id": (
        "order_customer_id",
        "order_date",
        "order_status",
        "order_region",
        "profit_per_order",
        "shipping_mode",
        "days_actual",
        "delivery_status",
        "late_delivery_risk",
    ),
}


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile missing values, max length and approximate cardinality of all 53 columns in one pass.

    The result contains no raw values, so it can be shared even though the feed contains PII.
    """
    value = F.col("value")
    # Sketch aggregation runs outside whole-stage codegen, so compute lengths and hashes first.
    value_metrics = _values(feed, FEED_COLUMNS).select(
        "column_name",
        F.length(value).alias("length"),
        F.when(value != "", F.xxhash64(value)).alias("hash"),
    )
    profile = value_metrics.groupBy("column_name").agg(
        (F.count("*") - F.count("length")).alias("null_values"),
        (F.count("length") - F.count("hash")).alias("empty_values"),
        F.count("hash").alias("filled_values"),
        F.max("length").cast("bigint").alias("max_length"),
        approx_distinct("hash").alias("approx_distinct"),
    )
    return fill_missing_keys(profile, column_name=FEED_COLUMNS)


def audit_numeric_columns(feed: DataFrame) -> DataFrame:
    """Count values per numeric column that are blank, coerced to 0, truncated or fully parsed."""
    value = F.col("value")

    def classify_parse_outcome(digits_pattern: str) -> Column:
        return (
            F.when(value.rlike(rf"{SIGN}(?>{digits_pattern})\s*\z"), "whole")
            .when(value.rlike(f"{SIGN}{digits_pattern}"), "cut")
            .otherwise("zeroed")
        )

    integer_columns = [
        name for name, data_type in NUMERIC_COLUMNS.items() if data_type == INTEGER
    ]
    outcome = (
        F.when(~all_non_empty("value"), "blank")
        .when(
            F.col("column_name").isin(integer_columns),
            classify_parse_outcome(INTEGER_DIGITS),
        )
        .otherwise(classify_parse_outcome(REAL_DIGITS))
    )
    counts = [
        F.count_if(F.col("outcome") == name).alias(f"{name}_values")
        for name in ("blank", "zeroed", "cut", "whole")
    ]
    values = _values(feed, list(NUMERIC_COLUMNS)).withColumn("outcome", outcome)
    return fill_missing_keys(
        values.groupBy("column_name").agg(*counts), column_name=NUMERIC_COLUMNS
    )


def find_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Find ids with conflicting values for an attribute. The load keeps the smallest value.

    Rows are first deduplicated to the distinct versions of each id. Most ids have one version, and
    only those with several are exploded into one row per attribute.
    """
    entity_structs = [
        F.struct(
            F.lit(id_column).alias("id_column"),
            F.col(id_column).alias("id"),
            F.array(*attributes).alias("values"),
        )
        for id_column, attributes in SINGLE_VALUED_ATTRIBUTES.items()
    ]
    versions = (
        drop_header_rows(feed)
        .select(F.inline(F.array(*entity_structs)))
        .where(all_non_empty("id"))
        .withColumn("id", leading_integer("id"))
        .distinct()
    )
    # A hash collision makes both ids pass the multi-version prefilter, which is harmless.
    versions = materialize(versions, "versions").withColumn(
        "hash", F.xxhash64("id_column", "id")
    )
    attributes = constant(SINGLE_VALUED_ATTRIBUTES, "map<string, array<string>>")[
        F.col("id_column")
    ]
    attribute_values = F.arrays_zip(
        attributes.alias("attribute"), F.col("values").alias("value")
    )
    return (
        drop_orphans(versions, "hash", find_duplicate_ids(versions, "hash"))
        .select("id_column", "id", F.inline(attribute_values))
        .where(all_non_empty("value"))
        .distinct()
        .groupBy("id_column", "id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("smallest"),
            F.max("value").alias("largest"),
        )
        .where(F.col("value_count") > 1)
    )


def find_duplicate_items(feed: DataFrame) -> DataFrame:
    """Find duplicate item ids. One version means an identical resend; several mean changes.

    Rows are compared by a SHA-256 digest of all 53 fields, so long strings are never shuffled.
    """
    digest = F.unhex(F.sha2(F.to_json(F.array(*FEED_COLUMNS)), 256))
    return (
        drop_header_rows(feed)
        .where(all_non_empty("item_id"))
        .select(
            leading_integer("item_id").alias("item_id"),
            digest.alias("digest"),
            "received_at",
        )
        .groupBy("item_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("digest").alias("version_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("row_count") > 1)
    )


def compute_arrival_lag(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute median, p99 and max days from order to first arrival of new items, by order month.

    This shows how long to wait before treating a month's figures as final. An item's subsequent
    rows, and all rows of an item that is already stored, are only counted as ``resent_rows``.
    """
    lag_days = (
        F.datediff("received_at", parse_timestamp("order_date"))
        .cast("bigint")
        .alias("days")
    )
    items = (
        feed.where(all_non_empty("item_id"))
        .withColumn("order_month", to_year_month("order_date"))
        .dropna(subset="order_month")
        .groupBy(leading_integer("item_id").alias("item"))
        .agg(
            F.min(F.struct("received_at", lag_days, "order_month")).alias("first"),
            F.count("*"),
        )
        .toDF("item", "first", "rows")
    )
    new_item_lag = F.when(~F.col("is_stored"), F.col("first.days")).alias("days")
    counts = (
        flag_parent_exists(items, "item", warehouse.order_items, "is_stored")
        .groupBy(F.col("first.order_month").alias("order_month"), new_item_lag)
        .agg(
            F.count_if(~F.col("is_stored")).alias("items"), F.sum("rows").alias("rows")
        )
    )
    new_items = F.sum("items")
    return percentiles_from_counts(
        counts,
        ["order_month"],
        value="days",
        weight="items",
        percents={"median_days": 50, "p99_days": 99, "max_days": 100},
        also=[
            new_items.alias("new_items"),
            (F.sum("rows") - new_items).alias("resent_rows"),
        ],
    )


def reconcile_resent_orders(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """For each stored order resent in the feed, count the feed-only and warehouse-only item ids."""
    in_feed = F.col("in_feed")
    in_warehouse = F.col("in_store")
    feed_items = (
        drop_header_rows(feed)
        .where(all_non_empty("order_id", "item_id"))
        .select(
            leading_integer("order_id").alias("order_id"),
            leading_integer("item_id").alias("id"),
            F.lit(True).alias("in_feed"),
        )
    )
    stored_items = warehouse.order_items.select(
        "order_id", "id", F.lit(False).alias("in_feed")
    )
    stored_orders = warehouse.order_headers.select(F.col("id").alias("order_id"))
    return (
        feed_items.unionByName(stored_items)
        .groupBy("order_id", "id")
        .agg(F.bool_or(in_feed).alias("in_feed"), F.bool_or(~in_feed).alias("in_store"))
        .groupBy("order_id")
        .agg(
            F.count_if(in_warehouse).alias("stored_items"),
            F.count_if(in_feed).alias("feed_items"),
            F.count_if(~in_feed).alias("only_stored"),
            F.count_if(~in_warehouse).alias("only_feed"),
        )
        .where(F.col("feed_items") > 0)
        .join(stored_orders, "order_id")
    )


def _values(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` of the feed's data rows into ``column_name`` and ``value``."""
    return drop_header_rows(feed).unpivot([], list(columns), "column_name", "value")
