"""Many-to-one joins that tolerate skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row of ``df`` to the row of ``lookup`` with the same integer or string ``key``.

    ``df`` can be skewed towards one customer, product or order. Adaptive query execution splits a
    skewed partition across tasks, but only if both inputs come directly from a shuffle and no
    downstream step relies on the join's partitioning. Joining on the key's bitwise complement, or
    a string's bytes, matches the same rows and ensures both, as no other step partitions that way.

    No join hint is used: Spark broadcasts a side only if its size is below the threshold.
    """
    if lookup.schema[key].dataType == StringType():
        join_condition = F.col(key).cast("binary") == F.col("_lookup_key").cast(
            "binary"
        )
    else:
        join_condition = F.bitwise_not(key) == F.bitwise_not("_lookup_key")
    return df.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, how
    ).drop("_lookup_key")


def drop_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches an ``id`` in ``parents``."""
    return lookup_join(
        children,
        parents.select(F.col("id").alias(foreign_key)),
        foreign_key,
        "left_semi",
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Return the rows whose ``foreign_key`` matches no ``id`` in ``parents``."""
    return lookup_join(
        children,
        parents.select(F.col("id").alias(foreign_key)),
        foreign_key,
        "left_anti",
    )


def flag_parent_exists(
    children: DataFrame, foreign_key: str, parents: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``foreign_key`` matches a parent. Parent ids must be unique."""
    parent_keys = parents.select(
        F.col("id").alias(foreign_key), F.lit(True).alias(flag_col)
    )
    return lookup_join(children, parent_keys, foreign_key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
