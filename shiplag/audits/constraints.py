"""Validate schema constraints with queries, since Parquet tables cannot enforce them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.functions.conditions import any_of
from shiplag.operators.collapse import find_duplicate_ids
from shiplag.operators.frames import union_with_label, union_all, fill_missing_keys
from shiplag.operators.joins import flag_parent_exists, find_orphans
from shiplag.schema import TABLES, Table
from shiplag.sources.warehouse import Tables, Warehouse

BLOCKING_RULES = ("unique", "not_null", "range")


class ConstraintError(RuntimeError):
    """Tables violate a unique, not-null or range constraint and were not published."""


def count_violations(warehouse: Tables, foreign_keys: bool = True) -> DataFrame:
    """Count violating rows per table and ``rule``, for all tables in one query."""
    rules = [*BLOCKING_RULES, "foreign_key"] if foreign_keys else list(BLOCKING_RULES)
    flags_by_table = {
        name: _flag_violations(warehouse, table, foreign_keys)
        for name, table in TABLES.items()
    }
    is_duplicate_id = F.col("id").isNotNull() & (F.col("copies") > 1)
    totals = (
        union_with_label(flags_by_table, "table_name")
        .groupBy("table_name", "id")
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(rule).alias(rule) for rule in rules),
        )
        .withColumn(
            "unique",
            F.when(is_duplicate_id, F.col("copies")).otherwise(F.col("unique")),
        )
        .groupBy("table_name")
        .agg(*(F.sum(rule).alias(rule) for rule in rules))
    )
    all_table_totals = fill_missing_keys(totals, table_name=TABLES)
    return all_table_totals.unpivot("table_name", rules, "rule", "violations")


def blocking_violations(violations: DataFrame) -> DataFrame:
    """Return the ``count_violations`` rows that block publishing. Foreign keys never block it."""
    return violations.where(
        F.col("rule").isin(*BLOCKING_RULES) & (F.col("violations") > 0)
    )


def raise_on_blocking_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintError`` with the blocking violations, if there are any."""
    message = F.format_string(
        "%s: %d rows break '%s'", "table_name", "violations", "rule"
    )
    messages = blocking_violations(violations).agg(F.collect_list(message)).first()[0]
    if messages:
        raise ConstraintError("; ".join(sorted(messages)))


def enforce_constraints(warehouse: Tables) -> None:
    """Raise ``ConstraintError`` if any table violates a unique, not-null or range constraint."""
    raise_on_blocking_violations(count_violations(warehouse, foreign_keys=False))


def foreign_key_orphans(warehouse: Warehouse) -> DataFrame:
    """Return rows that reference a missing parent, once per violated foreign key."""
    return union_all(
        find_orphans(warehouse[table.name], column, warehouse[parent]).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("id").alias("row_id"),
            F.col(column).alias("missing_id"),
        )
        for table in TABLES.values()
        for column, parent in table.parents.items()
    )


def _flag_violations(warehouse: Tables, table: Table, foreign_keys: bool) -> DataFrame:
    """Return each row's id and one flag per rule. ``unique`` does not yet cover duplicate ids."""
    df = warehouse[table.name]
    for column in table.unique:
        duplicates = find_duplicate_ids(warehouse[table.name], column)
        df = flag_parent_exists(df, column, duplicates, f"_repeats_{column}")
    parents = table.parents if foreign_keys else {}
    for column, parent in parents.items():
        parent_ids = warehouse[parent].select("id").distinct()
        df = flag_parent_exists(df, column, parent_ids, f"_found_{column}")
    below_minimum = (F.col(name) < minimum for name, minimum in table.minimums.items())
    return df.select(
        "id",
        any_of(F.col(f"_repeats_{column}") for column in table.unique).alias("unique"),
        any_of(map(F.isnull, table.required)).alias("not_null"),
        any_of(below_minimum).alias("range"),
        any_of(~F.col(f"_found_{column}") for column in parents).alias("foreign_key"),
    )
