"""Audit queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shiplag.audits import consistency, constraints, exports, feed, rejects
from shiplag.sources.archive import read_archive
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import releasing_intermediates
from shiplag.sources.versions import publish_table
from shiplag.sources.warehouse import open_warehouse


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, short, long and malformed lines in each archived export."""
    return exports.audit_files(read_archive(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and approximate cardinality of the feed's 53 columns."""
    return feed.profile_columns(read_feed(spark, data_dir))


@releasing_intermediates()
def feed_reject_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the feed rows that each table rejects, and count all rows by outcome."""
    feed_df = read_feed(spark, data_dir)
    quarantined = publish_table(
        rejects.find_rejected_rows(feed_df), output_dir, "feed_quarantine"
    )
    return rejects.count_outcomes(feed_df, quarantined)


def feed_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient numeric parsing truncates or coerces to zero."""
    return feed.audit_numeric_columns(read_feed(spark, data_dir))


def feed_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose feed rows have conflicting values for a single-valued attribute."""
    return feed.find_attribute_conflicts(read_feed(spark, data_dir))


def feed_repeated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate item ids in the feed, distinguishing identical resends from changed rows."""
    return feed.find_duplicate_items(read_feed(spark, data_dir))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from order to first arrival of new items, by order month."""
    return feed.compute_arrival_lag(
        read_feed(spark, data_dir), open_warehouse(spark, data_dir)
    )


def feed_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile re-exported orders against their stored order lines."""
    return feed.reconcile_resent_orders(
        read_feed(spark, data_dir), open_warehouse(spark, data_dir)
    )


def warehouse_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate unique, not-null, range or foreign key constraints."""
    return constraints.count_violations(open_warehouse(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that have no parent and are therefore excluded from reports."""
    return constraints.foreign_key_orphans(open_warehouse(spark, data_dir))


def order_profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order's stored profit equals the sum of its item profits."""
    return consistency.reconcile_order_profit(open_warehouse(spark, data_dir))


def late_definition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the late indicators: risk flag, delivery status and day counts."""
    return consistency.late_definition_agreement(open_warehouse(spark, data_dir))
