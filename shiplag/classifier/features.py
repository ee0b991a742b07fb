"""Encode an order line's four input columns as standardised numeric features.

The inputs have low cardinality, so billions of lines aggregate into relatively few distinct
combinations, called *patterns*. The encoding, scaling and model are fitted on patterns weighted by
line count, which gives the same result as fitting on the lines and scans them only once.

Levels and scaling statistics remain DataFrames joined to the rows, regardless of cardinality.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiplag.functions.numbers import zero_if_null, weighted_mean
from shiplag.operators.frames import literal_frame
from shiplag.operators.joins import lookup_join
from shiplag.operators.numbering import with_row_number
from shiplag.schema import INTEGER, REAL, TEXT
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize

DAYS = "days_scheduled"
CATEGORICAL_COLUMNS = ("shipping_mode", "region", "category_name")
INPUT_COLUMNS = (DAYS, *CATEGORICAL_COLUMNS)

FEATURE_NAMES_SCHEMA = StructType().add("position", INTEGER).add("feature", TEXT)
SCALING_SCHEMA = (
    StructType([*FEATURE_NAMES_SCHEMA]).add("mean", REAL).add("scale", REAL)
)


@dataclass(frozen=True)
class Encoding:
    """One-hot encoding into ``width`` features, the first of which is the scheduled days.

    ``levels`` holds every ``input`` and ``level`` with its indicator's ``position`` and ``feature``
    name. Each input's first level is the reference category, for which both are null.
    """

    levels: DataFrame
    width: int

    def describe(self) -> DataFrame:
        """Return the feature name at each position."""
        days_feature = literal_frame(
            self.levels.sparkSession, [(0, DAYS)], FEATURE_NAMES_SCHEMA
        )
        return days_feature.union(
            self.levels.select(*FEATURE_NAMES_SCHEMA.names).dropna()
        )

    def with_features(self, lines: DataFrame) -> DataFrame:
        """Add the ``features`` array column. An unseen level sets no indicator."""
        positions = F.col("levels.position")
        features = F.transform(
            F.array_repeat(DAYS, self.width),
            lambda days, index: F.when(index == 0, days).otherwise(
                zero_if_null(F.array_contains(positions, index).cast("double"))
            ),
        )
        indexed_lines = with_levels(lines, self.levels, "position")
        return indexed_lines.withColumn("features", features).drop("levels")


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean, and its population standard deviation or 1 if it is constant.

    ``levels`` is the encoding's table with each indicator's ``mean`` and ``scale``.
    """

    days_mean: float
    days_scale: float
    levels: DataFrame

    def describe(self) -> DataFrame:
        """Return each feature's position, name, mean and scale."""
        days_stats = [(0, DAYS, self.days_mean, self.days_scale)]
        indicators = self.levels.select(*SCALING_SCHEMA.names).dropna()
        return literal_frame(
            self.levels.sparkSession, days_stats, SCALING_SCHEMA
        ).union(indicators)

    def apply(self, lines: DataFrame) -> DataFrame:
        """Standardise the ``features`` array. Tasks share one statistics array of equal length."""
        statistics = F.sort_array(F.collect_list(F.struct("position", "mean", "scale")))
        scaled = F.zip_with(
            "features", "_by", lambda value, stats: (value - stats.mean) / stats.scale
        )
        lines = lines.withColumn("_by", self.describe().agg(statistics).scalar())
        return lines.withColumn("features", scaled).drop("_by")


def with_levels(lines: DataFrame, levels: DataFrame, *columns: str) -> DataFrame:
    """Add a ``levels`` array with the ``columns`` of each categorical level, or null if unseen."""
    temp_columns = [f"_{name}" for name in CATEGORICAL_COLUMNS]
    for name, alias in zip(CATEGORICAL_COLUMNS, temp_columns):
        lookup_df = levels.where(F.col("input") == name)
        lookup_df = lookup_df.select(
            F.col("level").alias(name), F.struct(*columns).alias(alias)
        )
        lines = lookup_join(lines, lookup_df, name, "left")
    return lines.withColumn("levels", F.array(*temp_columns)).drop(*temp_columns)


def line_count(df: DataFrame) -> Column:
    """Return an aggregate that counts lines in either raw lines or pre-aggregated patterns."""
    count_expr = F.sum("line_count") if "line_count" in df.columns else F.count("*")
    return count_expr.alias("line_count")


def count_patterns(
    lines: DataFrame, *group_columns: str, totals: tuple[Column, ...] = ()
) -> DataFrame:
    """Aggregate ``line_count`` and any ``totals`` by inputs, ``actual`` and ``group_columns``."""
    keys = [*INPUT_COLUMNS, "actual", *group_columns]
    counts = lines.groupBy(*keys).agg(line_count(lines), *totals)
    # Sort so that the solver's floating-point sums do not depend on input row order.
    return materialize(counts.sortWithinPartitions(*keys), "patterns")


def fit_encoding(df: DataFrame) -> Encoding:
    """Fit a one-hot encoding on lines or patterns, with levels ordered by code point."""
    input_position = F.array_position(F.lit(list(CATEGORICAL_COLUMNS)), F.col("input"))
    distinct_levels = df.unpivot(
        [], list(CATEGORICAL_COLUMNS), "input", "level"
    ).distinct()
    numbered_levels, cardinalities = run_concurrently(
        df.sparkSession,
        lambda: with_row_number(distinct_levels, [input_position, "level"], "number"),
        lambda: [
            count
            for _, count in sorted(
                distinct_levels.groupBy(input_position).count().collect()
            )
        ],
    )
    is_indicator = ~F.col("number").isin(*accumulate(cardinalities, initial=1))
    levels = numbered_levels.select(
        "input",
        "level",
        F.when(is_indicator, F.col("number") - input_position).alias("position"),
        F.when(is_indicator, F.concat_ws("_", "input", "level")).alias("feature"),
    )
    return Encoding(levels, 1 + sum(count - 1 for count in cardinalities))


def fit_scaling(patterns: DataFrame, encoding: Encoding) -> Scaling | None:
    """Fit the scaling on patterns weighted by line count. Return ``None`` for empty input."""
    days, count = F.col(DAYS), F.col("line_count")
    total, mean, min_days, max_days = patterns.agg(
        F.sum(count), weighted_mean(days, count), F.min(days), F.max(days)
    ).first()
    if total is None:
        return None
    mean = mean if min_days < max_days else min_days

    shares = (
        patterns.unpivot("line_count", list(CATEGORICAL_COLUMNS), "input", "level")
        .groupBy("input", "level")
        .agg((F.sum(count) / total).alias("mean"))
    )
    share = zero_if_null("mean")
    indicator_scale = F.when(
        (share > 0) & (share < 1), F.sqrt(share * (1 - share))
    ).otherwise(1.0)
    levels = encoding.levels.join(shares, ["input", "level"], "left")
    days_stddev, levels = run_concurrently(
        patterns.sparkSession,
        lambda: patterns.agg(F.sqrt(weighted_mean((days - mean) ** 2, count))).first()[
            0
        ],
        lambda: materialize(
            levels.withColumns({"mean": share, "scale": indicator_scale}), "scales"
        ),
    )
    return Scaling(mean, days_stddev or 1.0, levels)
