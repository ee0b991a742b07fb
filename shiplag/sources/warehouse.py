"""Open, publish and reset the seven warehouse tables, and register them as SQL views."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.operators.frames import literal_frame, union_with_label
from shiplag.schema import TABLES
from shiplag.sources.versions import current_tables, publish_tables

# Maps each SQL view name to its table name.
VIEW_NAMES = {name: name for name in TABLES} | {"orders": "order_headers"}


class Warehouse:
    """The seven tables as DataFrames with exactly their declared columns.

    Tables are loaded lazily, so a report avoids file listing for tables it does not read.
    """

    categories: DataFrame
    departments: DataFrame
    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    shipping: DataFrame

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._table = cache(lambda name: load_table(name).select(*TABLES[name].columns))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse from the given DataFrames."""
        return cls(tables.__getitem__)

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """Return a new warehouse with the named tables replaced by the given DataFrames."""
        return Warehouse(lambda name: tables[name] if name in tables else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"The warehouse has no table {name!r}.")
        return self[name]


# DataFrames keyed by table name, for steps that need only some of the tables or columns.
Tables = Warehouse | Mapping[str, DataFrame]


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open a warehouse's published version, or an unversioned directory of ``<table>.parquet``.

    The version is pinned on open, so all tables stay consistent even if a refresh publishes later.
    """
    snapshot = current_tables(spark, warehouse_dir)
    return Warehouse(
        lambda name: spark.read.schema(TABLES[name].schema).parquet(
            *snapshot.paths(name)
        )
    )


def publish_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    warehouse_dir: str | None,
    table_names: Iterable[str] = tuple(TABLES),
) -> Warehouse:
    """Publish the tables as the next warehouse version and read them back."""
    tables = {name: warehouse[name] for name in table_names}
    return Warehouse.of(**publish_tables(spark, warehouse_dir, tables))


def reset_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Create or replace all seven tables as empty tables with their declared schemas.

    The reset atomically publishes an empty version, so readers never see a missing table. The
    session's views are pointed at the new tables, and other files in the directory are preserved.
    """
    empty_warehouse = Warehouse(
        lambda name: literal_frame(spark, [], TABLES[name].schema)
    )
    publish_warehouse(spark, empty_warehouse, warehouse_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    register_views(warehouse)
    return warehouse


def describe_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each published table's Parquet schema and row count, with one row per column."""
    snapshot = current_tables(spark, warehouse_dir)

    def describe_table(name: str) -> DataFrame:
        df = snapshot.read(name)
        columns = F.posexplode(F.lit([list(column) for column in df.dtypes]))
        return df.agg(F.count("*").alias("row_count")).select("row_count", columns)

    return union_with_label(
        {name: describe_table(name) for name in TABLES}, "table_name"
    ).select(
        "table_name",
        (F.col("pos") + 1).cast("bigint").alias("ordinal"),
        F.col("col")[0].alias("column_name"),
        F.col("col")[1].alias("data_type"),
        "row_count",
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the seven tables as temp views under their ``VIEW_NAMES``."""
    for view_name, table_name in VIEW_NAMES.items():
        warehouse[table_name].createOrReplaceTempView(view_name)
