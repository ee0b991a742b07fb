"""Full refresh: build, purge, validate and publish the seven warehouse tables from a feed.

Readers see the previous warehouse version until the new one is published. Each step writes its
table to the draft version, so a refresh restarted with the same run id skips completed tables.
"""

import posixpath
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.audits.constraints import (
    blocking_violations,
    count_violations,
    enforce_constraints,
)
from shiplag.load import purge, tables
from shiplag.operators.frames import union_with_label, fill_missing_keys
from shiplag.operators.joins import find_orphans
from shiplag.plans.staging import stage_for_load
from shiplag.schema import TABLES
from shiplag.session import map_concurrently, run_concurrently
from shiplag.sources.csv_export import ExportFormat
from shiplag.sources.feed import open_feed
from shiplag.sources.storage import fingerprint, materialize, releasing_intermediates
from shiplag.sources.versions import open_draft_version, publish_table
from shiplag.sources.warehouse import Tables, open_warehouse

ProgressCallback = Callable[[str], None]


def refresh_from_csv(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    export_format: ExportFormat = ExportFormat(),
    staging_dir: str | None = None,
) -> DataFrame:
    """Run a full refresh from a directory of CSV exports and return the load summary.

    Lines with malformed quoting are quarantined in ``staging_dir``. Rerunning with the same
    arguments resumes an interrupted refresh.
    """
    feed, run_id = stage_for_load(
        spark, export_dir, warehouse_dir, export_format, staging_dir
    )
    return refresh_warehouse(feed, warehouse_dir, run_id)


def refresh_from_feed(
    spark: SparkSession,
    feed_path: str,
    warehouse_dir: str,
    on_written: ProgressCallback | None = None,
) -> DataFrame:
    """Run a full refresh from a Parquet feed. Rerunning resumes an interrupted refresh."""
    run_id = fingerprint(spark, feed_path)
    return refresh_warehouse(
        open_feed(spark, feed_path), warehouse_dir, run_id, on_written
    )


@releasing_intermediates()
def refresh_warehouse(
    feed: DataFrame,
    warehouse_dir: str,
    run_id: str | None = None,
    on_written: ProgressCallback | None = None,
) -> DataFrame:
    """Rebuild the warehouse from a feed and return the load summary.

    Items and categories are deduplicated by id, and the discarded rows are published to
    ``order_items_quarantine`` and ``categories_quarantine``. Incomplete months are detected from
    ids and dates only, so each table is written once, already purged.

    Args:
        run_id: Identifies the feed's content. If omitted, an interrupted refresh cannot resume.
        on_written: Callback invoked with each table's name after it is written.

    Raises:
        ConstraintError: A table violates a constraint. The published warehouse is unchanged.
    """
    spark = feed.sparkSession
    draft = open_draft_version(spark, warehouse_dir, run_id)

    def write_table(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        written_df = draft.write_once(name, builder)
        if on_written:
            on_written(name)
        return written_df

    def load_table(name: str, *parents: DataFrame) -> DataFrame:
        if name in purge.PURGED_TABLES:
            return _build_table_index(feed, name, *parents)
        return write_table(
            name, lambda: tables.BUILDERS[name](feed).select(*TABLES[name].columns)
        )

    def write_purged_and_validate() -> DataFrame:
        builders = _purged_table_builders(feed, loaded_tables)
        final_tables = loaded_tables | map_concurrently(
            spark, lambda name: write_table(name, builders[name]), builders
        )
        return run_concurrently(
            spark,
            lambda: draft.write(
                "load_summary", _summarise(loaded_tables, final_tables)
            ),
            lambda: enforce_constraints(final_tables),
        )[0]

    loaded_tables = tables.build_in_dependency_order(spark, load_table)
    quarantine_tasks = (
        partial(write_table, *entry)
        for entry in _quarantine_builders(feed, loaded_tables).items()
    )
    summary, *_ = run_concurrently(spark, write_purged_and_validate, *quarantine_tasks)
    draft.publish()
    return summary


def strict_refresh(feed: DataFrame, warehouse_dir: str) -> DataFrame:
    """Refresh only if the feed passes validation as is, without resolving duplicate ids.

    Returns violation counts per table and rule, with a ``published`` flag. The violation counts
    are also saved under ``constraint_reports`` in the warehouse directory.
    """

    def materialize_required_columns(name: str, *parents: DataFrame) -> DataFrame:
        df = tables.STRICT_BUILDERS[name](feed, *parents)
        return materialize(df.select(*TABLES[name].required), name)

    report_dir = posixpath.join(warehouse_dir, "constraint_reports")
    with releasing_intermediates():
        strict_tables = tables.build_in_dependency_order(
            feed.sparkSession, materialize_required_columns
        )
        violations = publish_table(
            count_violations(strict_tables), report_dir, "violations"
        )
    is_valid = blocking_violations(violations).isEmpty()
    if is_valid:
        refresh_warehouse(feed, warehouse_dir)
    return violations.withColumn("published", F.lit(is_valid))


def purge_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    threshold: float = purge.COMPLETENESS_THRESHOLD,
) -> DataFrame:
    """Republish the warehouse without incomplete months and return the new table totals."""
    draft = open_draft_version(spark, warehouse_dir)
    purged_tables = purge.purge(open_warehouse(spark, warehouse_dir), threshold)
    final_tables = draft.write_all({name: purged_tables[name] for name in TABLES})
    draft.publish()
    return table_totals(final_tables)


def table_totals(warehouse: Tables) -> DataFrame:
    """Return each table's ``row_count`` and ``id_total``, a checksum for comparing two loads."""
    ids = union_with_label(
        {name: warehouse[name].select("id") for name in TABLES}, "table_name"
    )
    totals = ids.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("id").cast("decimal(38,0)")).alias("id_total"),
    )
    return fill_missing_keys(totals, table_name=TABLES)


def _build_table_index(feed: DataFrame, name: str, parent_df: DataFrame) -> DataFrame:
    """Build an unpurged table with only the columns needed for the purge and load summary."""
    if name == "order_headers":
        return materialize(
            tables.build_orders(feed, parent_df).select("id", "order_date"), name
        )
    if name == "order_items":
        return materialize(tables.index_order_items(feed, parent_df), name)
    return tables.assign_shipment_ids(
        tables.deduplicate_shipments(feed).select("order_id"), parent_df
    )


def _purged_table_builders(
    feed: DataFrame, loaded_tables: Tables
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the three purged tables, using the indexes in ``loaded_tables``."""
    incomplete_months = purge.find_incomplete_months(loaded_tables)
    orders = loaded_tables["order_headers"]
    purged_ids = materialize(
        purge.orders_in_months(loaded_tables, incomplete_months).select("id"),
        "purged_ids",
    )
    return {
        "order_headers": lambda: tables.build_orders(
            feed, loaded_tables["customers"]
        ).where(~purge.is_placed_in(incomplete_months)),
        "order_items": lambda: find_orphans(
            tables.build_order_items(feed, orders).drop("contested"),
            "order_id",
            purged_ids,
        ),
        "shipping": lambda: (
            find_orphans(loaded_tables["shipping"], "order_id", purged_ids)
            .join(tables.deduplicate_shipments(feed), "order_id")
            .select(*TABLES["shipping"].columns)
        ),
    }


def _quarantine_builders(
    feed: DataFrame, loaded_tables: Tables
) -> dict[str, Callable[[], DataFrame]]:
    orders = loaded_tables["order_headers"]
    duplicates = loaded_tables["order_items"].where(F.col("copies") > 1)
    return {
        "categories_quarantine": lambda: tables.find_discarded_category_names(
            feed, loaded_tables["categories"]
        ),
        "order_items_quarantine": lambda: tables.find_discarded_item_versions(
            feed, orders, duplicates
        ),
    }


def _summarise(loaded_tables: Tables, kept: Tables) -> DataFrame:
    loaded_counts = table_totals(loaded_tables).select(
        "table_name", F.col("row_count").alias("rows_loaded")
    )
    return loaded_counts.join(
        table_totals(kept).withColumnRenamed("row_count", "rows_kept"), "table_name"
    )
