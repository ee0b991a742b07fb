"""Union DataFrames and build small literal DataFrames for a report's fixed rows."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiplag.functions.conditions import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid Python worker tasks."""
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def fill_missing_keys(counts: DataFrame, **keys: Collection[Any]) -> DataFrame:
    """Return one row per combination of the given key values, filling missing counts with 0.

    ``counts`` has one row per key, so the given values bound the size of the broadcast.
    """
    combinations = [dict(zip(keys, values)) for values in product(*keys.values())]
    key_grid = counts.sparkSession.createDataFrame(pa.Table.from_pylist(combinations))
    filtered_counts = counts.where(
        all_of(F.col(name).isin(*values) for name, values in keys.items())
    )
    return (
        key_grid.coalesce(1)
        .join(F.broadcast(filtered_counts), list(keys), "left")
        .fillna(0)
    )
