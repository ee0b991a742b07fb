"""Final model training and batch scoring of newly exported order lines."""

from pyspark.sql import DataFrame

from shiplag.classifier.features import count_patterns, fit_encoding
from shiplag.classifier.lines import feed_lines, labelled_lines
from shiplag.classifier.model import LateRiskModel, fit_model
from shiplag.sources.warehouse import Warehouse


def fit_final_model(warehouse: Warehouse) -> LateRiskModel:
    """Fit the model on all labelled order lines in the warehouse, with no holdout set."""
    pattern_counts = count_patterns(labelled_lines(warehouse))
    return fit_model(pattern_counts, fit_encoding(pattern_counts))


def score_feed(
    feed: DataFrame, warehouse: Warehouse, model: LateRiskModel
) -> DataFrame:
    """Score the feed's lines, dropping exact duplicates and flagging unseen categorical levels."""
    return model.predict(feed_lines(feed, warehouse).distinct())
