"""Evaluation metrics for the classifier's predictions against the true labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.classifier.features import line_count
from shiplag.functions.numbers import zero_if_null, sum_if, weighted_mean
from shiplag.operators.frames import fill_missing_keys

CLASSES = (0, 1)
COUNTS = ("support", "predicted_lines", "correct_lines")
SCORES = ("precision", "recall", "f1")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count order lines for all four (``actual``, ``predicted``) pairs, including empty ones."""
    counts = predictions.groupBy("actual", "predicted").agg(line_count(predictions))
    return fill_missing_keys(counts, actual=CLASSES, predicted=CLASSES)


def weighted_accuracy() -> Column:
    """Return an aggregate expression for accuracy, weighted by ``line_count``."""
    is_correct = (F.col("predicted") == F.col("actual")).cast("bigint")
    return weighted_mean(is_correct, F.col("line_count"))


def accuracy(matrix: DataFrame) -> DataFrame:
    """Return a confusion matrix's total line count and accuracy (null if there are no lines)."""
    return matrix.agg(
        F.sum("line_count").alias("line_count"), weighted_accuracy().alias("accuracy")
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, then accuracy and macro and weighted averages.

    A metric with a zero denominator is reported as 0.
    """
    label = F.col("label")
    num_lines = F.col("line_count")
    is_actual = F.col("actual") == label
    is_predicted = F.col("predicted") == label
    support, predicted, correct = map(F.col, COUNTS)
    class_metrics = (
        matrix.withColumn("label", F.explode(F.lit(list(CLASSES))))
        .groupBy("label")
        .agg(
            F.sum(F.when(is_actual, num_lines)).alias("support"),
            F.sum(F.when(is_predicted, num_lines)).alias("predicted_lines"),
            F.sum(F.when(is_actual & is_predicted, num_lines)).alias("correct_lines"),
        )
        .withColumns(
            {
                "label": label.cast("string"),
                "precision": zero_if_null(F.try_divide(correct, predicted)),
                "recall": zero_if_null(F.try_divide(correct, support)),
                "f1": zero_if_null(F.try_divide(2 * correct, support + predicted)),
            }
        )
    )

    def build_summary_row(name: str, scores: list[Column]) -> Column:
        return F.struct(
            F.lit(name).alias("label"),
            *(F.sum(count).alias(count) for count in COUNTS),
            *(zero_if_null(value).alias(score) for score, value in zip(SCORES, scores)),
        )

    summaries = F.array(
        build_summary_row(
            "accuracy", [F.try_divide(F.sum(correct), F.sum(support))] * len(SCORES)
        ),
        build_summary_row("macro avg", [F.avg(score) for score in SCORES]),
        build_summary_row(
            "weighted avg", [weighted_mean(F.col(score), support) for score in SCORES]
        ),
    )
    per_class = F.sort_array(F.collect_list(F.struct("label", *COUNTS, *SCORES)))
    return class_metrics.agg(F.concat(per_class, summaries).alias("rows")).select(
        F.inline("rows")
    )


def threshold_curve(predictions: DataFrame, steps: int = 20) -> DataFrame:
    """Compute precision and recall at decision thresholds spaced 1 / ``steps`` apart.

    ``predictions`` must have ``actual``, ``probability`` and ``line_count`` columns.
    """
    thresholds = F.lit([step / steps for step in range(1, steps)])
    late_count = F.col("line_count") * F.col("actual")
    is_flagged = F.col("probability") > F.col("threshold")
    flagged = sum_if(is_flagged, F.col("line_count"))
    true_positives = sum_if(is_flagged, late_count)
    return (
        predictions.withColumn("threshold", F.explode(thresholds))
        .groupBy("threshold")
        .agg(
            flagged.alias("flagged_lines"),
            true_positives.alias("caught_lines"),
            zero_if_null(F.try_divide(true_positives, flagged)).alias("precision"),
            zero_if_null(F.try_divide(true_positives, F.sum(late_count))).alias(
                "recall"
            ),
        )
    )
