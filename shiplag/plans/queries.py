"""Entry points that run the batch jobs on the tables in ``data_dir``.

Jobs publish to ``output_dir``, or to a scratch directory if none is given, and never modify their
input.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shiplag.plans import analysis
from shiplag.plans.end_to_end import run_all
from shiplag.plans.incremental import load_increment, publish_customer_history
from shiplag.plans.recovery import simulate_restart
from shiplag.plans.refresh import refresh_from_csv, strict_refresh
from shiplag.plans.restatement import restate_monthly_revenue
from shiplag.sources.archive import read_archive, restore_exports
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import scratch_dir, table_path
from shiplag.sources.warehouse import open_warehouse


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived exports as CSV files, then load, validate and purge the warehouse."""
    export_dir = restore_exports(read_archive(spark, data_dir))
    warehouse_dir = output_dir or posixpath.join(scratch_dir(spark), "warehouse")
    return refresh_from_csv(spark, export_dir, warehouse_dir)


def refresh_constraint_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a strict load, publishing nothing if a key, not-null or range constraint is violated."""
    return strict_refresh(read_feed(spark, data_dir), output_dir or scratch_dir(spark))


def refresh_restart_after_stop(
    spark: SparkSession, data_dir: str, first_load_until: str = "2025-01-01"
) -> DataFrame:
    """Interrupt and resume a refresh in a scratch warehouse to show reader isolation."""
    feed_path = table_path(data_dir, "order_feed")
    return simulate_restart(spark, feed_path, scratch_dir(spark), first_load_until)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the warehouse with the feed merged in, and return the change counts."""
    return load_increment(
        read_feed(spark, data_dir), data_dir, output_dir or scratch_dir(spark)
    )


def customer_history_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each customer with its validity period (SCD Type 2)."""
    customers = open_warehouse(spark, data_dir).customers
    return publish_customer_history(read_feed(spark, data_dir), customers, output_dir)


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the published monthly revenue using the feed, and return the change per month."""
    feed = read_feed(spark, data_dir)
    warehouse = open_warehouse(spark, data_dir)
    return restate_monthly_revenue(feed, warehouse, output_dir or scratch_dir(spark))


def delivery_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all eight delivery reports, and return the label and value of each of their rows."""
    return analysis.run_delivery_reports(spark, data_dir, output_dir)


def revenue_forecast_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue at risk and its trend, and return the trend with a twelve-month forecast."""
    return analysis.run_revenue_forecast(spark, data_dir, output_dir)


def late_risk_classifier_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and publish the classifier, and return its prediction for every line."""
    return analysis.run_classifier(spark, data_dir, output_dir)


def late_risk_drift_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the drift of each classifier feature between the training data and the feed."""
    return analysis.run_drift_check(read_feed(spark, data_dir), data_dir, output_dir)


def feed_to_results_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and purge the feed, then run the reports, the forecast and the classifier on it."""
    return run_all(spark, table_path(data_dir, "order_feed"), output_dir)
