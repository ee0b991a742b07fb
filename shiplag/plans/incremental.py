"""Incremental loads that merge a new export into the warehouse without a full refresh."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.audits.constraints import enforce_constraints
from shiplag.load.history import customer_history
from shiplag.load.merge import MERGERS
from shiplag.load.tables import build_in_dependency_order
from shiplag.operators.frames import union_with_label, fill_missing_keys
from shiplag.operators.upsert import ACTIONS, INSERTED, UNCHANGED
from shiplag.plans.staging import stage_for_load
from shiplag.session import run_concurrently
from shiplag.sources.csv_export import ExportFormat
from shiplag.sources.storage import releasing_intermediates
from shiplag.sources.versions import current_tables, open_draft_version, publish_table
from shiplag.sources.warehouse import open_warehouse


def load_increment_from_csv(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    export_format: ExportFormat = ExportFormat(),
    staging_dir: str | None = None,
) -> DataFrame:
    """Merge a directory of CSV exports into the warehouse. Newer files take precedence."""
    feed, run_id = stage_for_load(
        spark, export_dir, warehouse_dir, export_format, staging_dir
    )
    return load_increment(feed, warehouse_dir, run_id=run_id)


@releasing_intermediates()
def load_increment(
    feed: DataFrame,
    warehouse_dir: str,
    target_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge a feed into the warehouse, publish the result, and return change counts per table.

    Nothing is deleted or purged. An interrupted run publishes nothing and is safe to retry, and
    the merge is idempotent. The published files store each row's ``action`` alongside the declared
    columns, as an audit trail for this load.

    Existing items are immutable, so the new version references their files and writes only inserts.

    Args:
        target_dir: Directory to publish a full copy to, instead of updating the warehouse itself.
        run_id: Identifies the feed's content, so that a retry reuses completed tables.

    Raises:
        ConstraintError: The merged tables violate a constraint. Nothing is published.
    """
    spark = feed.sparkSession
    # The prefix prevents resuming the draft of an interrupted full refresh of the same feed.
    # Open the draft before reading, so that it goes stale if another run publishes in between.
    draft = open_draft_version(
        spark, target_dir or warehouse_dir, run_id and f"merge-{run_id}"
    )
    base_version = current_tables(spark, warehouse_dir)
    warehouse = open_warehouse(spark, base_version.path)

    def merge_table(name: str, *parent: DataFrame) -> DataFrame:
        merge = partial(MERGERS[name], feed, warehouse[name], *parent)
        if target_dir or name != "order_items":
            return draft.write_once(name, merge)
        inserts = draft.extend(
            name, base_version, lambda: merge().where(F.col("action") == INSERTED)
        )
        return (
            warehouse[name].withColumn("action", F.lit(UNCHANGED)).unionByName(inserts)
        )

    merged_tables = build_in_dependency_order(spark, merge_table)
    merge_summary, _ = run_concurrently(
        spark,
        lambda: draft.write("merge_summary", _count_actions(merged_tables)),
        lambda: enforce_constraints(merged_tables),
    )
    draft.publish()
    return merge_summary


def publish_customer_history(
    feed: DataFrame, customers: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Publish ``customer_history``, the versions derived from the stored customers and a feed.

    The table depends only on the two inputs, so rerunning with the same feed changes nothing.
    """
    return publish_table(
        customer_history(feed, customers), output_dir, "customer_history"
    )


def _count_actions(merged_tables: dict[str, DataFrame]) -> DataFrame:
    actions = union_with_label(
        {name: df.select("action") for name, df in merged_tables.items()}, "table_name"
    )
    counts = [
        F.count_if(F.col("action") == action).alias(f"{action}_rows")
        for action in ACTIONS
    ]
    return fill_missing_keys(
        actions.groupBy("table_name").agg(*counts), table_name=merged_tables
    )
