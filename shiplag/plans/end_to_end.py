"""End-to-end pipeline: load and purge, reports, forecast and classifier, in that order."""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.plans import analysis
from shiplag.plans.refresh import refresh_warehouse
from shiplag.sources.feed import open_feed
from shiplag.sources.storage import fingerprint
from shiplag.sources.versions import (
    Version,
    open_draft_version,
    get_published_version,
    require_published,
)

logger = logging.getLogger(__name__)


def run_all(
    spark: SparkSession,
    feed_path: str,
    output_dir: str | None = None,
    on_finished: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run all stages on a Parquet feed and return one row of summary metrics.

    Each stage publishes to its own subdirectory of the run, which marks the stage as complete.
    An interrupted run resumes from the first incomplete stage when called again, unless the feed's
    files have changed. ``on_finished`` is called with the name of each stage that was executed.
    """
    feed = open_feed(spark, feed_path)
    run_id = fingerprint(spark, feed_path)
    draft = open_draft_version(spark, output_dir, run_id)
    warehouse_dir = posixpath.join(draft.path, "warehouse")
    stages = {
        "warehouse": lambda stage_dir: refresh_warehouse(feed, stage_dir, run_id),
        "reports": lambda stage_dir: analysis.run_delivery_reports(
            spark, warehouse_dir, stage_dir
        ),
        "forecast": lambda stage_dir: analysis.run_revenue_forecast(
            spark, warehouse_dir, stage_dir
        ),
        "classifier": lambda stage_dir: analysis.run_classifier(
            spark, warehouse_dir, stage_dir
        ),
    }
    outputs = {}
    for name, run_stage in stages.items():
        stage_dir = posixpath.join(draft.path, name)
        if get_published_version(spark, stage_dir):
            logger.info("Stage %s finished earlier and is skipped.", name)
        else:
            run_stage(stage_dir)
            if on_finished:
                on_finished(name)
        outputs[name] = require_published(spark, stage_dir)

    summary = draft.write("summary", _summarise(**outputs))
    draft.publish()
    return summary


def _summarise(
    warehouse: Version, reports: Version, forecast: Version, classifier: Version
) -> DataFrame:
    revenue = forecast.read("revenue_at_risk")
    trend = forecast.read("forecast_summary")
    metrics = {
        "orders_kept": warehouse.read("order_headers").agg(F.count("*")),
        "items_kept": warehouse.read("order_items").agg(F.count("*")),
        "shipments_kept": warehouse.read("shipping").agg(F.count("*")),
        "avg_late_risk_rate": reports.read("avg_late_risk_rate"),
        "total_revenue": revenue.select("total_revenue"),
        "pct_at_risk": revenue.select("pct_at_risk"),
        "r2": trend.select("r2"),
        "projected_at_risk": trend.select("projected_at_risk"),
        "model_lines": classifier.read("split_sizes").agg(F.sum("line_count")),
        "test_accuracy": classifier.read("accuracy").select("accuracy"),
    }
    one_row = warehouse.spark.range(0, 1, numPartitions=1)
    return one_row.select(
        *(metric.scalar().alias(name) for name, metric in metrics.items())
    )
