"""Simulate an interrupted refresh to verify safe recovery on a cluster's own storage."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.operators.frames import union_with_label
from shiplag.plans.refresh import refresh_from_feed, refresh_warehouse, table_totals
from shiplag.sources.feed import open_feed
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import open_warehouse


class RefreshInterrupted(Exception):
    """Raised to deliberately interrupt a refresh."""


def simulate_restart(
    spark: SparkSession, feed_path: str, warehouse_dir: str, first_load_until: str
) -> DataFrame:
    """Return the table totals readers see after a refresh is ``stopped`` and then ``resumed``.

    An initial warehouse is published from the rows received before ``first_load_until``. A refresh
    from the full feed is then interrupted after writing some of its tables, and restarted.
    """

    def interrupt_refresh(table: str) -> None:
        raise RefreshInterrupted(f"Stopped after writing {table}.")

    is_before_cutoff = F.col("received_at") < F.lit(first_load_until).cast(
        "timestamp_ntz"
    )
    refresh_warehouse(
        open_feed(spark, feed_path).where(is_before_cutoff), warehouse_dir
    )

    with suppress(RefreshInterrupted):
        refresh_from_feed(spark, feed_path, warehouse_dir, on_written=interrupt_refresh)
    stopped_totals = materialize(
        table_totals(open_warehouse(spark, warehouse_dir)), "stopped"
    )

    refresh_from_feed(spark, feed_path, warehouse_dir)
    resumed_totals = table_totals(open_warehouse(spark, warehouse_dir))
    return union_with_label(
        {"stopped": stopped_totals, "resumed": resumed_totals}, "moment"
    )
