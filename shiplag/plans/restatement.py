"""Restate published monthly revenue for late-arriving lines, corrections and price changes.

Revenue is valued at the current catalogue price, so one price change can affect every month. All
months are therefore recomputed, and only those that changed are replaced in the published table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.functions.conditions import all_of
from shiplag.functions.numbers import zero_if_null, sums_are_close
from shiplag.load import merge
from shiplag.reports.revenue import monthly_revenue, revenue_by_month
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize, releasing_intermediates
from shiplag.sources.versions import (
    publish_table,
    publish_tables,
    get_published_version,
)
from shiplag.sources.warehouse import Warehouse

MONTHLY_TABLE = "monthly_revenue"
AMOUNT_COLUMNS = ("total_revenue", "revenue_at_risk")
MEASURES = {
    "lines": "line_count",
    "revenue": "total_revenue",
    "at_risk": "revenue_at_risk",
}


@releasing_intermediates()
def restate_monthly_revenue(
    feed: DataFrame, stored: Warehouse, output_dir: str
) -> DataFrame:
    """Publish restated revenue and return each month's measures before and after merging a feed.

    The target is the forecast job's ``monthly_revenue`` table in ``output_dir``; if missing, it is
    initialised from the stored warehouse. Changed and new months are upserted and months with no
    lines are deleted. Idempotent: rerunning the same feed changes nothing and returns the same rows.
    """
    spark = feed.sparkSession
    before, after = run_concurrently(
        spark,
        lambda: _compute_monthly_revenue(stored),
        lambda: _compute_monthly_revenue(_merge_feed(feed, stored)),
    )
    published = _get_or_publish_monthly_revenue(before, output_dir)
    comparison = before.alias("before").join(
        after.alias("after"), "order_month", "full"
    )
    measure_columns = [
        zero_if_null(f"{side}.{column}").alias(f"{measure}_{side}")
        for measure, column in MEASURES.items()
        for side in ("before", "after")
    ]
    outputs = {
        "movements": comparison.select("order_month", *measure_columns),
        MONTHLY_TABLE: _restate_months(published, after),
    }
    return publish_tables(spark, output_dir, outputs)["movements"]


def _merge_feed(feed: DataFrame, stored: Warehouse) -> Warehouse:
    """Merge the feed without writing, so Spark can prune columns not needed for revenue."""
    customers = merge.merge_customers(feed, stored.customers)
    orders = merge.merge_orders(feed, stored.order_headers, customers)
    order_ids = materialize(orders.select("id"), "order_ids")
    return stored.replace(
        products=merge.merge_products(feed, stored.products),
        order_headers=orders,
        order_items=merge.append_order_items(feed, stored.order_items, order_ids),
        shipping=merge.preview_shipping(feed, stored.shipping, order_ids),
    )


def _compute_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    monthly_totals = materialize(revenue_by_month(warehouse), "revenue_by_month")
    return monthly_totals.dropna(subset="order_month")


def _get_or_publish_monthly_revenue(baseline: DataFrame, output_dir: str) -> DataFrame:
    version = get_published_version(baseline.sparkSession, output_dir)
    if version and version.holds(MONTHLY_TABLE):
        return version.read(MONTHLY_TABLE)
    return publish_table(monthly_revenue(baseline), output_dir, MONTHLY_TABLE)


def _restate_months(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the recomputed months, keeping published amounts where all match within tolerance."""
    is_unchanged = all_of(
        sums_are_close(F.col(f"old.{name}"), F.col(f"new.{name}"))
        for name in AMOUNT_COLUMNS
    )

    def resolve_amount(name: str) -> Column:
        return (
            F.when(is_unchanged, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
        )

    comparison = recomputed.alias("new").join(
        published.alias("old"), "order_month", "left"
    )
    return monthly_revenue(
        comparison.select("order_month", *map(resolve_amount, AMOUNT_COLUMNS))
    )
