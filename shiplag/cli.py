"""Load order exports into a warehouse, and report on and predict late deliveries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shiplag.audits.constraints import ConstraintError, raise_on_blocking_violations
from shiplag.catalog import named_queries
from shiplag.classifier.drift import PSI_THRESHOLD
from shiplag.classifier.lines import SEED, TEST_FRACTION
from shiplag.classifier.model import load_model
from shiplag.classifier.scoring import score_feed
from shiplag.forecast.trend import HORIZON
from shiplag.load.purge import COMPLETENESS_THRESHOLD
from shiplag.plans import analysis, incremental, refresh
from shiplag.plans.end_to_end import run_all
from shiplag.plans.staging import recover_export
from shiplag.session import get_spark
from shiplag.sources.csv_export import ExportFormat, LineCountMismatchError
from shiplag.sources.feed import open_feed
from shiplag.sources.scripts import run_script
from shiplag.sources.storage import fingerprint
from shiplag.sources.versions import publish_table, read_published
from shiplag.sources.warehouse import (
    describe_warehouse,
    open_warehouse,
    reset_warehouse,
)
from shiplag.streaming import monitors, upserts
from shiplag.streaming.alerts import LateRiskAlerts
from shiplag.streaming.health import FeedHealth
from shiplag.streaming.ingest import CsvIngest
from shiplag.streaming.job import TriggerConfig

logger = logging.getLogger(__name__)

LOCATIONS = {
    "exports": "folder of CSV exports",
    "feed": "Parquet table of feed rows",
    "warehouse": "warehouse folder",
    "model": "folder in which a model was published",
    "landing": "folder to watch for new files",
    "data": "folder of input tables, each as <table>.parquet",
    "output": "folder to publish the results in",
}

# Streaming job name -> (job class, locations required in addition to landing and output).
STREAMS = {
    "csv-ingest": (CsvIngest, ()),
    "feed-health": (FeedHealth, ()),
    "items": (upserts.CurrentItems, ()),
    "orders": (upserts.CurrentOrders, ()),
    "late-rate": (monitors.LateRateByMode, ()),
    "revenue-at-risk": (monitors.MonthlyRevenueAtRisk, ("warehouse",)),
    "incomplete-months": (monitors.IncompleteMonths, ()),
    "rolling-risk": (monitors.RollingLateRisk, ()),
    "alerts": (LateRiskAlerts, ("warehouse", "model")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiplag").setLevel(logging.INFO)
    spark = get_spark(f"shiplag {args.command}", conf=dict(args.conf))
    try:
        result = args.run(spark, args)
    except (ConstraintError, LineCountMismatchError) as error:
        logger.error("Nothing was published. %s", error)
        return 1
    result.show(args.rows, truncate=False)
    return 0


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fully refresh the warehouse from CSV exports, validating and purging the data."""
    export_format = ExportFormat(args.encoding, args.multi_line)
    return refresh.refresh_from_csv(
        spark, args.exports, args.warehouse, export_format, args.staging
    )


def _load_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fully refresh the warehouse from a Parquet feed, validating and purging the data."""
    if not args.strict:
        return refresh.refresh_from_feed(spark, args.feed, args.warehouse)
    violations = refresh.strict_refresh(open_feed(spark, args.feed), args.warehouse)
    raise_on_blocking_violations(violations)
    return violations


def _merge_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge CSV exports into the warehouse."""
    export_format = ExportFormat(args.encoding, args.multi_line)
    merge = incremental.load_increment_from_csv
    return merge(spark, args.exports, args.warehouse, export_format, args.staging)


def _merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet feed into the warehouse."""
    run_id = fingerprint(spark, args.feed)
    return incremental.load_increment(
        open_feed(spark, args.feed), args.warehouse, run_id=run_id
    )


def _recover_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage malformed CSV exports and report line counts by file and status."""
    staged = recover_export(spark, args.exports, args.encoding, args.output)
    return staged.groupBy("file_name", "status").sum("line_count")


def _history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the customer change history derived from the warehouse and a feed."""
    feed = open_feed(spark, args.feed)
    warehouse = open_warehouse(spark, args.warehouse)
    return incremental.publish_customer_history(feed, warehouse.customers, args.output)


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove incomplete months from the warehouse."""
    return refresh.purge_warehouse(spark, args.warehouse, args.below)


def _reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset the warehouse to seven empty tables."""
    reset_warehouse(spark, args.warehouse)
    return describe_warehouse(spark, args.warehouse)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a read-only SQL query or script against the warehouse."""
    warehouse = open_warehouse(spark, args.warehouse)
    return _publish_if_requested(
        run_script(spark, warehouse, args.text, args.zero_divisor_is_null), args
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the eight delivery reports."""
    return analysis.run_delivery_reports(spark, args.warehouse, args.output)


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish revenue at risk and its forecast."""
    return analysis.run_revenue_forecast(
        spark, args.warehouse, args.output, args.horizon
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the late-risk classifier and publish it with its evaluation metrics."""
    analysis.run_classifier(
        spark, args.warehouse, args.output, args.test_share, args.seed
    )
    return read_published(spark, args.output, "classification_report")


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a feed's lines with their predicted late risk."""
    feed = open_feed(spark, args.feed)
    warehouse = open_warehouse(spark, args.warehouse)
    scored = score_feed(feed, warehouse, load_model(spark, args.model))
    return publish_table(scored, args.output, "scored_lines")


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a feature drift report comparing a feed with the warehouse."""
    feed = open_feed(spark, args.feed)
    return analysis.run_drift_check(feed, args.warehouse, args.output, args.limit)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a feed, then run the reports, forecast and classifier. Resumes an interrupted run."""
    return run_all(spark, args.feed, args.output)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of tables."""
    return _publish_if_requested(named_queries()[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job_type, locations = STREAMS[args.job]
    options = {"encoding": args.encoding} if job_type is CsvIngest else {}
    job = job_type(
        spark, args.output, *(getattr(args, name) for name in locations), **options
    )
    job.start(
        args.landing, TriggerConfig(args.interval, args.files_per_batch)
    ).awaitTermination()
    return job.result()


def _publish_if_requested(result: DataFrame, args: Namespace) -> DataFrame:
    return publish_table(result, args.output, "result") if args.output else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shiplag", description=__doc__)
    parser.add_argument("--rows", type=int, default=50, help="result rows to show")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *locations: str) -> ArgumentParser:
        return _add_location_args(
            commands.add_parser(name, help=handler.__doc__), handler, locations
        )

    for name, handler in (("load-csv", _load_csv), ("merge-csv", _merge_csv)):
        subparser = add_command(name, handler, "exports", "warehouse")
        subparser.add_argument("--encoding", default="UTF-8")
        subparser.add_argument(
            "--multi-line", action="store_true", help="fields hold line breaks"
        )
        subparser.add_argument(
            "--staging", help="folder for parsed records and quarantined lines"
        )

    subparser = add_command("load-feed", _load_feed, "feed", "warehouse")
    subparser.add_argument(
        "--strict", action="store_true", help="refuse a feed that repeats an id"
    )

    add_command("merge-feed", _merge_feed, "feed", "warehouse")
    add_command("history", _history, "feed", "warehouse", "output")

    subparser = add_command("recover-csv", _recover_csv, "exports", "output")
    subparser.add_argument("--encoding", default="UTF-8")

    subparser = add_command("purge", _purge, "warehouse")
    subparser.add_argument(
        "--below",
        type=float,
        default=COMPLETENESS_THRESHOLD,
        help="share of the usual items per order",
    )

    add_command("reset", _reset, "warehouse")
    add_command("report", _report, "warehouse", "output")

    subparser = add_command("forecast", _forecast, "warehouse", "output")
    subparser.add_argument(
        "--horizon", type=int, default=HORIZON, help="months to project"
    )

    subparser = add_command("train", _train, "warehouse", "output")
    subparser.add_argument("--test-share", type=float, default=TEST_FRACTION)
    subparser.add_argument("--seed", type=int, default=SEED)

    add_command("score", _score, "feed", "warehouse", "model", "output")
    add_command("run", _run, "feed", "output")

    subparser = add_command("drift", _drift, "feed", "warehouse", "output")
    subparser.add_argument(
        "--limit", type=float, default=PSI_THRESHOLD, help="highest stable index"
    )

    subparser = add_command("sql", _sql, "warehouse")
    subparser.add_argument(
        "text", help="a Spark SQL query, or a script of several statements"
    )
    subparser.add_argument(
        "--zero-divisor-is-null", action="store_true", help="instead of an error"
    )
    subparser.add_argument("--output", help=LOCATIONS["output"])

    subparser = add_command("query", _query, "data")
    query_names = sorted(named_queries())
    subparser.add_argument(
        "name", choices=query_names, metavar="NAME", help="one of %(choices)s"
    )
    subparser.add_argument("--output", help=LOCATIONS["output"])

    stream_parser = commands.add_parser(
        "stream", help="Keep a table or report current as files land."
    )
    jobs = stream_parser.add_subparsers(dest="job", required=True)
    for name, (job_type, locations) in STREAMS.items():
        subparser = jobs.add_parser(name, help=job_type.__doc__.splitlines()[0])
        _add_location_args(subparser, _stream, ("landing", "output", *locations))
        subparser.add_argument(
            "--interval", help="keep running, look this often, e.g. '5 minutes'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        if job_type is CsvIngest:
            subparser.add_argument("--encoding", default="UTF-8")
    return parser


def _add_location_args(
    parser: ArgumentParser, handler: Callable, locations: Sequence[str]
) -> ArgumentParser:
    for name in locations:
        parser.add_argument(f"--{name}", required=True, help=LOCATIONS[name])
    parser.set_defaults(run=handler)
    return parser
