"""Classifier training, scoring and evaluation queries over the tables in ``data_dir``.

Outputs are published to ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.classifier import evaluation, features, lines, metrics, scoring
from shiplag.classifier.model import load_model, save_model
from shiplag.operators.frames import literal_frame
from shiplag.sources.feed import read_feed
from shiplag.sources.storage import materialize, releasing_intermediates, scratch_dir
from shiplag.sources.versions import open_draft_version, publish_table
from shiplag.sources.warehouse import open_warehouse


def late_risk_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join six tables to build the classifier's inputs and label for each order line."""
    return lines.training_lines(open_warehouse(spark, data_dir))


def late_risk_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode each order line and publish the feature names in vector order."""
    labelled = _materialize_labelled_lines(spark, data_dir)
    encoding = features.fit_encoding(labelled)
    publish_table(encoding.describe(), output_dir, "feature_names")
    return encoding.with_features(labelled).select("item_id", "actual", "features")


def late_risk_split_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split with balanced class weights for training."""
    split_lines = lines.with_split(
        lines.labelled_lines(open_warehouse(spark, data_dir))
    )
    labels = materialize(split_lines.select("item_id", "actual", "split"), "labels")
    return lines.with_class_weights(labels)


def late_risk_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Every line's features, standardised by the published statistics of the training lines."""
    split_lines = lines.with_split(_materialize_labelled_lines(spark, data_dir))
    pattern_counts = features.count_patterns(split_lines, "split")
    encoding = features.fit_encoding(pattern_counts)
    scaling = features.fit_scaling(
        pattern_counts.where(F.col("split") == lines.TRAIN), encoding
    )
    if scaling:
        statistics = scaling.describe()
        scaled = scaling.apply(encoding.with_features(split_lines))
    else:
        statistics = literal_frame(spark, [], features.SCALING_SCHEMA)
        scaled = split_lines.withColumn("features", F.lit(None).cast("array<double>"))
    publish_table(statistics, output_dir, "scaling")
    return scaled.select("item_id", "actual", "split", "features")


@releasing_intermediates()
def late_risk_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and publish the final model, and return its coefficients."""
    model = scoring.fit_final_model(open_warehouse(spark, data_dir))
    return save_model(spark, model, output_dir).drop("position")


def late_risk_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the holdout set."""
    return metrics.confusion_matrix(
        evaluation.predict_holdout(open_warehouse(spark, data_dir))
    )


def late_risk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy on the holdout set."""
    return metrics.accuracy(late_risk_confusion_matrix(spark, data_dir))


def late_risk_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, plus per-class and averaged precision, recall and F1, on the holdout set."""
    return metrics.classification_report(late_risk_confusion_matrix(spark, data_dir))


def late_risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve on the holdout set, for choosing an alert threshold."""
    return metrics.threshold_curve(
        evaluation.predict_holdout(open_warehouse(spark, data_dir))
    )


@releasing_intermediates()
def late_risk_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the final model, then score the feed and publish the predictions."""
    warehouse = open_warehouse(spark, data_dir)
    model_dir = scratch_dir(spark)
    save_model(spark, scoring.fit_final_model(warehouse), model_dir)
    scored = scoring.score_feed(
        read_feed(spark, data_dir), warehouse, load_model(spark, model_dir)
    )
    return publish_table(scored, output_dir, "scored_lines")


@releasing_intermediates()
def late_risk_order_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish five-fold predictions and per-fold accuracy, grouping by order to avoid leakage."""
    draft = open_draft_version(spark, output_dir)
    predictions = evaluation.cross_validate(open_warehouse(spark, data_dir))
    predictions = draft.write("predictions", predictions)
    draft.write("fold_accuracy", evaluation.fold_accuracy(predictions))
    draft.publish()
    return predictions


def late_risk_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation: train on earlier months and evaluate on each later month."""
    return evaluation.time_holdout(open_warehouse(spark, data_dir))


def predicted_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue at risk that the classifier would have flagged in advance."""
    return evaluation.predicted_revenue_at_risk(open_warehouse(spark, data_dir))


def _materialize_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the labelled lines so that the six-table join runs only once."""
    return materialize(lines.labelled_lines(open_warehouse(spark, data_dir)), "lines")
