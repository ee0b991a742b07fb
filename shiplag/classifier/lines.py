"""Prepare order lines for classifier training and scoring, and assign splits and folds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiplag.functions.numbers import uniform_draw
from shiplag.functions.text import (
    all_non_empty,
    leading_integer,
    leading_real,
    optional_id,
)
from shiplag.operators.joins import lookup_join
from shiplag.reports import grains
from shiplag.sources.feed import drop_header_rows
from shiplag.sources.warehouse import Warehouse

TEST_FRACTION = 0.2
SEED = 42

TRAIN = "train"
TEST = "test"


def training_lines(warehouse: Warehouse, *carried: str) -> DataFrame:
    """Return the four model inputs and the risk flag for each line whose parent rows all exist.

    ``region`` is the customer's market, not the order's destination. ``carried`` lists extra line
    or order columns to pass through, such as ``order_month`` or ``revenue``.
    """
    items = grains.priced_items(warehouse, grains.products_with_category(warehouse))
    return lookup_join(items, grains.customer_orders(warehouse), "order_id").select(
        "item_id",
        "shipping_mode",
        "days_scheduled",
        F.col("customer_market").alias("region"),
        "category_name",
        "late_delivery_risk",
        *carried,
    )


def labelled_lines(warehouse: Warehouse, *carried: str) -> DataFrame:
    """The training lines that have a schedule and a flag of 0 or 1, which is named ``actual``."""
    return (
        training_lines(warehouse, *carried)
        .withColumnRenamed("late_delivery_risk", "actual")
        .where(F.col("days_scheduled").isNotNull() & F.col("actual").isin(0, 1))
    )


def feed_lines(feed: DataFrame, warehouse: Warehouse, *carried: str) -> DataFrame:
    """Return the model inputs and ``carried`` columns for feed rows with no missing inputs.

    If the customer is not in the warehouse yet, ``region`` falls back to the feed row's market.
    """
    complete_rows = (
        drop_header_rows(feed)
        .where(
            all_non_empty(
                "item_id", "shipping_mode", "days_scheduled", "market", "category_name"
            )
        )
        .withColumn("customer_id", optional_id("order_customer_id"))
    )
    return lookup_join(
        complete_rows, grains.customer_profiles(warehouse), "customer_id", "left"
    ).select(
        leading_integer("item_id").alias("item_id"),
        "shipping_mode",
        leading_real("days_scheduled").alias("days_scheduled"),
        F.coalesce("customer_market", "market").alias("region"),
        "category_name",
        *carried,
    )


def with_split(
    lines: DataFrame,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    key: str = "item_id",
) -> DataFrame:
    """Add a deterministic ``split`` by ``key``: ``test`` for ``test_fraction``, else ``train``.

    Splitting by line can put an order in both sets, which leaks its label and inflates the
    metrics. Splitting by ``order_id`` avoids this.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"The test share must be at least 0 and below 1, not {test_fraction}."
        )
    is_test = uniform_draw(key, seed) < test_fraction
    return lines.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def with_fold(lines: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a deterministic, zero-based ``fold`` shared by all lines of an order."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}.")
    return lines.withColumn("fold", F.floor(uniform_draw("order_id", seed) * num_folds))


def with_class_weights(lines: DataFrame) -> DataFrame:
    """Add a ``weight`` to the training lines that gives each class the same total and averages 1.

    The lines are read twice. The table of weights has one row for each of the two classes.
    """
    global_window = Window.partitionBy()
    weight = F.sum("count").over(global_window) / (
        F.count("*").over(global_window) * F.col("count")
    )
    counts = lines.where(F.col("split") == TRAIN).groupBy("split", "actual").count()
    weights = counts.select("split", "actual", weight.alias("weight"))
    weighted_lines = lines.join(F.broadcast(weights), ["split", "actual"], "left")
    return weighted_lines.select(*lines.columns, "weight")
