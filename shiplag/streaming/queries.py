"""Streaming queries, each backfilled in a scratch directory from the tables in ``data_dir``.

Each job is stopped after the first set of files and resumed from its checkpoint for the second.
"""

from pyspark.sql import DataFrame, SparkSession

from shiplag.classifier.model import save_model
from shiplag.classifier.scoring import fit_final_model
from shiplag.sources.archive import read_archive
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import scratch_dir
from shiplag.sources.warehouse import open_warehouse
from shiplag.streaming import monitors
from shiplag.streaming.alerts import LateRiskAlerts
from shiplag.streaming.backfill import backfill_exports, backfill_feed
from shiplag.streaming.health import FeedHealth
from shiplag.streaming.ingest import CsvIngest
from shiplag.streaming.job import FeedJob
from shiplag.streaming.upserts import CurrentItems, CurrentOrders


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming CSV exports exactly once and return the counts per file."""
    job = CsvIngest(spark, scratch_dir(spark))
    return backfill_exports(job, read_archive(spark, data_dir), scratch_dir(spark))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malformed rows received per day."""
    return _backfill(FeedHealth(spark, scratch_dir(spark)), data_dir)


def stream_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order items, deduplicating resent rows and applying corrections."""
    return _backfill(CurrentItems(spark, scratch_dir(spark)), data_dir)


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders, buffering each one until its customer has arrived."""
    return _backfill(CurrentOrders(spark, scratch_dir(spark)), data_dir)


def stream_late_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the late percentage per mode, counting each order once and applying corrections."""
    return _backfill(monitors.LateRateByMode(spark, scratch_dir(spark)), data_dir)


def stream_monthly_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly revenue at risk, restating a month when its order lines arrive late."""
    return _backfill(
        monitors.MonthlyRevenueAtRisk(spark, scratch_dir(spark), data_dir), data_dir
    )


def stream_incomplete_month_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months with too few lines per order, clearing the alert once enough lines arrive."""
    return _backfill(monitors.IncompleteMonths(spark, scratch_dir(spark)), data_dir)


def stream_rolling_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track late risk per shipping mode over four-week sliding windows on order time."""
    return _backfill(monitors.RollingLateRisk(spark, scratch_dir(spark)), data_dir)


def stream_late_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model, then score incoming lines and keep one alert per order."""
    model_dir = scratch_dir(spark)
    save_model(spark, fit_final_model(open_warehouse(spark, data_dir)), model_dir)
    return _backfill(
        LateRiskAlerts(spark, scratch_dir(spark), data_dir, model_dir), data_dir
    )


def _backfill(job: FeedJob, data_dir: str) -> DataFrame:
    return backfill_feed(job, read_feed(job.spark, data_dir), scratch_dir(job.spark))
