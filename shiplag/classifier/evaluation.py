"""Classifier evaluation: random holdout, grouped k-fold, temporal holdout and revenue at risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.classifier.features import count_patterns, fit_encoding
from shiplag.classifier.lines import (
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    labelled_lines,
    with_fold,
    with_split,
)
from shiplag.classifier.metrics import weighted_accuracy
from shiplag.classifier.model import LateRiskModel, fit_model
from shiplag.functions.numbers import sum_if, weighted_mean
from shiplag.operators.frames import union_all
from shiplag.operators.months import all_months_window, with_month_index
from shiplag.session import map_concurrently
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import Warehouse


def fit_on_training_split(patterns: DataFrame) -> LateRiskModel:
    """Fit the model on the ``train`` split. Only the encoding levels come from all splits."""
    return fit_model(patterns.where(F.col("split") == TRAIN), fit_encoding(patterns))


def predict_holdout(
    warehouse: Warehouse, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return predictions for a random holdout set, as patterns with a ``line_count``."""
    patterns = count_patterns(
        with_split(labelled_lines(warehouse), test_fraction, seed), "split"
    )
    return fit_on_training_split(patterns).predict(
        patterns.where(F.col("split") == TEST)
    )


def cross_validate(
    warehouse: Warehouse, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return out-of-fold predictions per line. Folds are grouped by order and fit concurrently."""
    lines = with_fold(labelled_lines(warehouse, "order_id"), num_folds, seed)
    lines = materialize(lines, "lines", partition_by=["fold"])
    patterns = count_patterns(lines, "fold")
    encoding = fit_encoding(patterns)
    fold = F.col("fold")
    models = map_concurrently(
        lines.sparkSession,
        lambda test_fold: fit_model(patterns.where(fold != test_fold), encoding),
        range(num_folds),
    )
    scored = union_all(
        model.predict(lines.where(fold == test_fold))
        for test_fold, model in models.items()
    )
    return scored.select(
        "item_id", "order_id", "actual", "fold", "probability", "predicted"
    )


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the line count and accuracy for each fold of ``cross_validate``."""
    return (
        predictions.withColumn("line_count", F.lit(1))
        .groupBy("fold")
        .agg(F.count("*").alias("line_count"), weighted_accuracy().alias("accuracy"))
    )


def time_holdout(warehouse: Warehouse, training_percent: int = 80) -> DataFrame:
    """Train on the earliest ``training_percent`` of the months and score each later month."""
    month = F.col("order_month")
    count = F.col("line_count")
    patterns = count_patterns(labelled_lines(warehouse, "order_month"), "order_month")
    patterns = patterns.where(month.isNotNull())

    is_test_month = (F.col("month_index") + 1) * 100 > F.count("*").over(
        all_months_window()
    ) * training_percent
    test_months = with_month_index(patterns.select(month).distinct()).select(
        F.when(is_test_month, month).alias("month")
    )
    first_test_month = test_months.agg(F.min("month")).first()[0]
    patterns = patterns.withColumn(
        "split", F.when(month >= first_test_month, TEST).otherwise(TRAIN)
    )

    predictions = fit_on_training_split(patterns).predict(
        patterns.where(F.col("split") == TEST)
    )
    return predictions.groupBy(month).agg(
        F.sum(count).alias("line_count"),
        sum_if(F.col("actual") == 1, count).alias("late_lines"),
        weighted_mean(F.col("probability"), count).alias("mean_probability"),
        weighted_accuracy().alias("accuracy"),
    )


def predicted_revenue_at_risk(warehouse: Warehouse) -> DataFrame:
    """Sum monthly revenue for lines that are flagged late, predicted late, and both."""
    revenue = F.col("revenue")
    actual = F.col("actual")
    predicted = F.col("predicted")
    lines = labelled_lines(warehouse, "order_month", "revenue")
    patterns = count_patterns(
        lines, "order_month", totals=(F.sum(revenue).alias("revenue"),)
    )
    model = fit_model(count_patterns(patterns), fit_encoding(patterns))
    return (
        model.predict(patterns)
        .groupBy("order_month")
        .agg(
            F.sum(revenue).alias("total_revenue"),
            F.sum(revenue * actual).alias("revenue_at_risk"),
            F.sum(revenue * predicted).alias("predicted_at_risk"),
            F.sum(revenue * actual * predicted).alias("caught_at_risk"),
        )
    )
