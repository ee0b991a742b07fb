"""Feature drift detection between the classifier's training data and a feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.classifier.features import INPUT_COLUMNS
from shiplag.classifier.lines import feed_lines, labelled_lines
from shiplag.functions.numbers import sum_if
from shiplag.operators.frames import union_with_label, fill_missing_keys
from shiplag.sources.storage import materialize
from shiplag.sources.warehouse import Warehouse

# By a common rule of thumb, a population stability index (PSI) above this calls for retraining.
PSI_THRESHOLD = 0.2

DATASETS = ("training", "feed")


def level_shares(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute line counts and shares per ``feature`` and ``level`` in the training data and feed.

    Additive smoothing of 0.5 per level keeps the PSI finite when a level is missing from one
    dataset. Duplicate feed lines are counted once.
    """
    dataset_dfs = (labelled_lines(warehouse), feed_lines(feed, warehouse).distinct())
    counts = [
        F.count_if(F.col("side") == dataset).alias(f"{dataset}_lines")
        for dataset in DATASETS
    ]
    levels = (
        union_with_label(
            {
                dataset: df.select(*INPUT_COLUMNS)
                for dataset, df in zip(DATASETS, dataset_dfs)
            },
            "side",
        )
        # Adding zero normalises -0.0 to 0.0.
        .withColumn("days_scheduled", (F.col("days_scheduled") + 0.0).cast("string"))
        .unpivot("side", list(INPUT_COLUMNS), "feature", "level")
        .groupBy("feature", "level")
        .agg(*counts)
    )
    levels = materialize(levels, "levels")

    def smooth_count(dataset: str) -> Column:
        return F.col(f"{dataset}_lines") + 0.5

    totals = levels.groupBy("feature").agg(
        *(F.sum(smooth_count(dataset)).alias(dataset) for dataset in DATASETS)
    )
    shares = (
        (smooth_count(dataset) / F.col(dataset)).alias(f"{dataset}_share")
        for dataset in DATASETS
    )
    return levels.join(F.broadcast(totals), "feature").select(*levels.columns, *shares)


def detect_drift(shares: DataFrame, threshold: float = PSI_THRESHOLD) -> DataFrame:
    """Compute each feature's PSI from ``level_shares`` and flag values above the threshold.

    Both are null if either dataset is empty. ``unseen_lines`` counts feed lines whose level does
    not occur in the training data.
    """
    training_share = F.col("training_share")
    feed_share = F.col("feed_share")
    feature_stats = shares.groupBy("feature").agg(
        F.count("*").alias("level_count"),
        F.sum("training_lines").alias("training_lines"),
        F.sum("feed_lines").alias("feed_lines"),
        sum_if(F.col("training_lines") == 0, F.col("feed_lines")).alias("unseen_lines"),
        F.sum((feed_share - training_share) * F.log(feed_share / training_share)).alias(
            "stability_index"
        ),
    )
    psi = F.when(F.least("training_lines", "feed_lines") > 0, F.col("stability_index"))
    all_feature_stats = fill_missing_keys(feature_stats, feature=INPUT_COLUMNS)
    return all_feature_stats.withColumns(
        {"stability_index": psi, "drifted": psi > threshold}
    )
