"""Analysis jobs: delivery reports, revenue forecast, late-risk classifier and drift detection.

Each job reads the warehouse as is, without purging, and publishes all its outputs together as the
next version of ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.classifier import drift, metrics
from shiplag.classifier.evaluation import fit_on_training_split
from shiplag.classifier.features import count_patterns, line_count
from shiplag.classifier.lines import (
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    labelled_lines,
    with_split,
)
from shiplag.forecast import trend
from shiplag.operators.frames import union_with_label, fill_missing_keys
from shiplag.operators.joins import flag_parent_exists
from shiplag.reports import delivery, grains, revenue
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize, releasing_intermediates
from shiplag.sources.versions import TableFolder, open_draft_version, publish_tables
from shiplag.sources.warehouse import open_warehouse

# SQL expressions for the chart label and value of each delivery report.
HEADLINE_EXPRESSIONS = {
    "top_quantity_items": ("CAST(item_id AS string)", "late_risk_rate"),
    "avg_late_risk_rate": ("'all'", "avg_late_risk_rate"),
    "shipping_mode_performance": ("shipping_mode", "actual_vs_scheduled_ratio"),
    "comparable_shipping_modes": ("shipping_mode", "actual_vs_scheduled_ratio"),
    "monthly_late_risk": ("year_month", "late_risk"),
    "category_region_delay": ("category_name", "avg_delay"),
    "worst_category_regions": ("category_name", "avg_delay"),
    "late_rate_by_mode": ("shipping_mode", "late_rate"),
}
PREDICTION_COLUMNS = ("item_id", "split", "actual", "probability", "predicted")


@releasing_intermediates()
def run_delivery_reports(
    spark: SparkSession, warehouse_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the eight delivery reports, and return the label and value of each written row.

    Orders are joined to shipments and customers once, and the result is reused across reports.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    shipped_orders = grains.shipped_orders(warehouse)
    orders = flag_parent_exists(
        shipped_orders, "customer_id", warehouse.customers, "has_customer"
    ).select(
        "order_id",
        "has_customer",
        "order_month",
        "order_region",
        "shipping_mode",
        "days_scheduled",
        "days_actual",
        "delay_days",
        "late_delivery_risk",
    )
    orders = materialize(orders, "orders")
    customer_orders = orders.where("has_customer")
    delays, performance = run_concurrently(
        spark,
        lambda: materialize(delivery.category_delays(warehouse, orders), "delays"),
        lambda: materialize(
            delivery.shipping_mode_performance(customer_orders), "performance"
        ),
    )
    reports = {
        "top_quantity_items": delivery.top_quantity_items(warehouse, customer_orders),
        "avg_late_risk_rate": delivery.avg_late_risk_rate(customer_orders),
        "shipping_mode_performance": performance,
        "comparable_shipping_modes": delivery.comparable_shipping_modes(performance),
        "monthly_late_risk": delivery.monthly_late_risk(orders),
        "category_region_delay": delivery.category_region_delay(delays),
        "worst_category_regions": delivery.worst_category_regions(delays),
        "late_rate_by_mode": delivery.late_rate_by_mode(warehouse),
    }
    published = publish_tables(spark, output_dir, reports)
    return union_with_label(
        {name: _select_headline_metrics(name, df) for name, df in published.items()},
        "report",
    )


@releasing_intermediates()
def run_revenue_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    horizon: int = trend.HORIZON,
) -> DataFrame:
    """Publish revenue at risk, its monthly series, its trend and a summary; return the trend."""
    trend.validate_horizon(horizon)
    warehouse = open_warehouse(spark, warehouse_dir)
    revenue_by_month = materialize(
        revenue.revenue_by_month(warehouse), "revenue_by_month"
    )
    outputs = {
        "revenue_at_risk": revenue.revenue_at_risk(revenue_by_month),
        "monthly_revenue": revenue.monthly_revenue(revenue_by_month),
        "revenue_trend": trend.trend_series(revenue_by_month, horizon),
        "forecast_summary": trend.summarise(revenue_by_month, horizon),
    }
    return publish_tables(spark, output_dir, outputs)["revenue_trend"]


@releasing_intermediates()
def run_classifier(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train the classifier, publish it with its test metrics, and return predictions for all lines.

    The ``predictions`` table is partitioned by train/test split. Use ``load_model`` to read the
    model back from ``output_dir``.
    """
    lines = with_split(
        labelled_lines(open_warehouse(spark, warehouse_dir)), test_share, seed
    )
    lines = materialize(lines, "lines")
    pattern_counts = count_patterns(lines, "split")
    draft = open_draft_version(spark, output_dir)
    model, _ = run_concurrently(
        spark,
        lambda: fit_on_training_split(pattern_counts),
        lambda: draft.write("split_sizes", _count_lines_by_split(pattern_counts)),
    )
    predictions, *_ = run_concurrently(
        spark,
        lambda: draft.write(
            "predictions", model.predict(lines).select(*PREDICTION_COLUMNS), ["split"]
        ),
        lambda: _write_metrics(
            draft, model.predict(pattern_counts.where(F.col("split") == TEST))
        ),
        lambda: draft.write_all(model.tables),
    )
    draft.publish()
    return predictions


@releasing_intermediates()
def run_drift_check(
    feed: DataFrame,
    warehouse_dir: str,
    output_dir: str | None = None,
    limit: float = drift.PSI_THRESHOLD,
) -> DataFrame:
    """Publish feature distributions for the training data and a feed; return drift per feature."""
    draft = open_draft_version(feed.sparkSession, output_dir)
    warehouse = open_warehouse(feed.sparkSession, warehouse_dir)
    distributions = draft.write("level_shares", drift.level_shares(feed, warehouse))
    drift_results = draft.write("drift", drift.detect_drift(distributions, limit))
    draft.publish()
    return drift_results


def _count_lines_by_split(pattern_counts: DataFrame) -> DataFrame:
    return fill_missing_keys(
        pattern_counts.groupBy("split").agg(line_count(pattern_counts)),
        split=(TRAIN, TEST),
    )


def _write_metrics(draft: TableFolder, predictions: DataFrame) -> None:
    matrix = draft.write("confusion_matrix", metrics.confusion_matrix(predictions))
    run_concurrently(
        draft.spark,
        lambda: draft.write("accuracy", metrics.accuracy(matrix)),
        lambda: draft.write(
            "classification_report", metrics.classification_report(matrix)
        ),
    )


def _select_headline_metrics(report_name: str, df: DataFrame) -> DataFrame:
    label, value = map(F.expr, HEADLINE_EXPRESSIONS[report_name])
    region = F.col("region") if "region" in df.columns else F.lit(None).cast("string")
    return df.select(label.alias("label"), region.alias("region"), value.alias("value"))
