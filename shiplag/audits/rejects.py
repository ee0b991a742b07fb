"""Rejected feed rows and their reject reasons, per target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.load.rules import LOADED_COLUMNS, RULES, LoadRule
from shiplag.load.tables import build_customers, build_orders
from shiplag.operators.frames import fill_missing_keys
from shiplag.operators.joins import flag_parent_exists
from shiplag.session import run_concurrently
from shiplag.sources.feed import is_header_row
from shiplag.sources.storage import materialize

REJECT_REASONS = ("header", "blank_field", "out_of_range", "no_parent")


def find_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return each feed row once per rejecting table, with ``table_name`` and the first ``reason``.

    PII columns are excluded. Missing parent ids are found first, using only the id columns. They
    are usually few enough to broadcast, which avoids shuffling the wide rows.
    """
    customer_id = RULES["order_headers"].value("customer_id")
    order_id = RULES["order_headers"].value("id")
    customers = materialize(build_customers(feed).select("id"), "customer_ids")
    missing_customers, missing_orders = run_concurrently(
        feed.sparkSession,
        lambda: _find_missing_ids(feed, customer_id, customers),
        lambda: _find_missing_ids(feed, order_id, build_orders(feed, customers)),
    )
    df = feed.withColumns({"_customer": customer_id, "_order": order_id})
    df = flag_parent_exists(df, "_customer", missing_customers, "_not_in_customers")
    df = flag_parent_exists(df, "_order", missing_orders, "_not_in_order_headers")

    output_columns = [
        name for name in feed.columns if name in (*LOADED_COLUMNS, "received_at")
    ]
    reject_reasons = F.inline(F.array(*map(_reject_reason, RULES.values())))
    return df.select(reject_reasons, *output_columns).dropna(subset="reason")


def count_outcomes(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count each table's rejected rows by reason, and the remaining ``usable`` feed rows."""
    reject_counts = rejected.groupBy("table_name").agg(
        F.count("*").alias("dropped"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ),
    )
    return (
        fill_missing_keys(reject_counts, table_name=RULES)
        .withColumn("usable", feed.count() - F.col("dropped"))
        .unpivot("table_name", [*REJECT_REASONS, "usable"], "outcome", "row_count")
    )


def _find_missing_ids(feed: DataFrame, key: Column, parent_df: DataFrame) -> DataFrame:
    referenced_ids = feed.select(key.alias("id")).distinct()
    return materialize(
        referenced_ids.join(parent_df.select("id"), "id", "left_anti"), "missing_ids"
    )


def _reject_reason(rule: LoadRule) -> Column:
    reason = (
        F.when(is_header_row(), "header")
        .when(~rule.is_complete(), "blank_field")
        .when(~rule.is_in_range(), "out_of_range")
    )
    if rule.parent:
        reason = reason.when(F.col(f"_not_in_{rule.parent}"), "no_parent")
    return F.struct(F.lit(rule.table.name).alias("table_name"), reason.alias("reason"))
