"""The staged order feed: one row of string columns per order line, plus ``received_at``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.schema import FEED_COLUMNS, FEED_SCHEMA
from shiplag.sources.storage import table_path

# Column values that identify a header row. A row matching only one of them is treated as data.
HEADER_TITLES = {"payment_type": "Type", "order_id": "Order Id"}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``order_feed`` table from ``data_dir`` using ``FEED_SCHEMA``."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "order_feed"))


def open_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feed from ``path`` and validate that it has all export columns."""
    feed = spark.read.parquet(path)
    require_feed_columns(feed)
    return feed


def require_feed_columns(feed: DataFrame) -> None:
    """Raise ``ValueError`` if any of the 53 export columns is missing or is not a string."""
    dtypes = dict(feed.dtypes)
    invalid_cols = [name for name in FEED_COLUMNS if dtypes.get(name) != "string"]
    if invalid_cols:
        raise ValueError(
            f"The feed lacks these text columns: {', '.join(invalid_cols)}"
        )


def is_header_row() -> Column:
    """Return a null-safe predicate that matches header rows."""
    type_matches, id_matches = (
        F.col(name).eqNullSafe(title) for name, title in HEADER_TITLES.items()
    )
    return type_matches & id_matches


def drop_header_rows(feed: DataFrame) -> DataFrame:
    """Remove header rows wherever they occur in the feed."""
    return feed.where(~is_header_row())
