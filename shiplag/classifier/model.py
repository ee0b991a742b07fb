"""Fitting, applying, saving and loading the late-risk model.

The model is a logistic regression on standardised features. It minimises class-balanced log loss
plus an L2 penalty of half the sum of the squared coefficients.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiplag.classifier import features
from shiplag.classifier.features import DAYS, Encoding, Scaling, with_levels
from shiplag.functions.numbers import zero_if_null, sum_if
from shiplag.operators.frames import literal_frame
from shiplag.schema import REAL
from shiplag.session import run_concurrently
from shiplag.sources.storage import materialize
from shiplag.sources.versions import publish_tables, require_published

MAX_ITERATIONS = 1000
# Tolerance on the predicted probability of a categorical level with a single order line. After
# standardisation, such a level contributes error / sqrt(total lines) to the mean loss gradient.
TOLERANCE = 1e-4
THRESHOLD = 0.5

INTERCEPT = "intercept"
COEFFICIENTS_SCHEMA = StructType([*features.SCALING_SCHEMA]).add("coefficient", REAL)


@dataclass(frozen=True)
class LateRiskModel:
    """A fitted model whose log odds are ``base + per_day * days + sum(level effects)``.

    If the training data is missing a class, the model has no coefficients and predicts null.

    Attributes:
        levels: The ``effect`` (unscaled coefficient) of each ``input`` and ``level``.
        coefficients: Each feature's position, name, scaling and coefficient; the intercept is last.
    """

    levels: DataFrame
    coefficients: DataFrame
    base: float | None = None
    per_day: float | None = None

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The model as the two tables that ``load_model`` reads."""
        return {"model_levels": self.levels, "model_coefficients": self.coefficients}

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``has_new_level``, the late-risk ``probability`` and ``predicted`` (1 if above 0.5).

        A mode, region or category not seen in training is treated as the baseline level.
        """
        initial_log_odds = F.col(DAYS) * self.per_day + self.base
        log_odds = F.aggregate(
            "levels",
            initial_log_odds,
            lambda acc, level: acc + zero_if_null(level.effect),
        )
        scored = with_levels(lines, self.levels, "effect").select(
            *lines.columns,
            F.exists("levels", F.isnull).alias("has_new_level"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )
        return scored.withColumn(
            "predicted", (F.col("probability") > THRESHOLD).cast("bigint")
        )


def fit_model(pattern_counts: DataFrame, encoding: Encoding) -> LateRiskModel:
    """Fit the model on the aggregated training data from ``features.count_patterns``."""
    count = F.col("line_count")
    is_late = F.col("actual") == 1
    (num_late, num_on_time), scaling = run_concurrently(
        pattern_counts.sparkSession,
        pattern_counts.agg(sum_if(is_late, count), sum_if(~is_late, count)).first,
        lambda: features.fit_scaling(pattern_counts, encoding),
    )
    if not num_late or not num_on_time:
        levels = encoding.levels.select("input", "level", F.lit(0.0).alias("effect"))
        return LateRiskModel(
            levels, literal_frame(pattern_counts.sparkSession, [], COEFFICIENTS_SCHEMA)
        )

    num_lines = num_late + num_on_time
    class_weight = F.when(is_late, num_lines / (2 * num_late)).otherwise(
        num_lines / (2 * num_on_time)
    )
    training_data = with_levels(
        pattern_counts, scaling.levels, "position", "mean", "scale"
    ).select(
        F.col("actual").alias("label"),
        (count * class_weight).alias("weight"),
        _sparse_features(scaling, encoding.width).alias("features"),
    )
    # MLlib averages the loss over the weights, which sum to the number of lines, so the penalty
    # is divided by the same number.
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_lines,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE / num_lines**0.5,
    ).fit(training_data)
    return _build_model(lr_model, scaling)


def save_model(
    spark: SparkSession, model: LateRiskModel, model_dir: str | None
) -> DataFrame:
    """Publish the model with its levels and scaling, and return the persisted coefficients."""
    return publish_tables(spark, model_dir, model.tables)["model_coefficients"]


def load_model(spark: SparkSession, model_dir: str) -> LateRiskModel:
    """Load the latest model published in ``model_dir``."""
    version = require_published(spark, model_dir)
    coefficients = version.read("model_coefficients")
    centred_zero = F.when(F.col("feature") == INTERCEPT, 1).otherwise(-F.col("mean"))
    base, per_day = coefficients.agg(
        F.sum(_unscaled_coefficient() * centred_zero),
        sum_if(F.col("feature") == DAYS, _unscaled_coefficient()),
    ).first()
    return LateRiskModel(version.read("model_levels"), coefficients, base, per_day)


def _sparse_features(scaling: Scaling, num_features: int) -> Column:
    """Build a sparse feature vector with at most four active entries.

    Indicators are scaled but not centred, which only shifts the unpenalised intercept. A JSON
    round trip is the only way to build a sparse vector from columns without a Python UDF.
    """
    scaled_days = (F.col(DAYS) - scaling.days_mean) / scaling.days_scale
    active_levels = F.filter(
        "levels", lambda level: level.position.isNotNull() & (level.mean < 1)
    )
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_features).alias("size"),
        F.array_prepend(active_levels["position"], F.lit(0).cast("bigint")).alias(
            "indices"
        ),
        F.array_prepend(
            F.transform(active_levels, lambda level: 1 / level.scale), scaled_days
        ).alias("values"),
    )
    wrapper_schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), wrapper_schema)[
        "vector"
    ]


def _build_model(lr_model: LogisticRegressionModel, scaling: Scaling) -> LateRiskModel:
    spark = scaling.levels.sparkSession
    weights = lr_model.coefficients.toArray()
    weights_table = pa.table(
        {"position": np.arange(len(weights)), "coefficient": weights}
    )
    levels = scaling.levels.join(
        spark.createDataFrame(weights_table), "position", "left"
    )
    levels = materialize(
        levels.withColumn("effect", zero_if_null(_unscaled_coefficient())), "effects"
    )

    days_rows = [(0, DAYS, scaling.days_mean, scaling.days_scale, weights[0])]
    indicators = levels.select(*COEFFICIENTS_SCHEMA.names).dropna()
    centred_intercept = lr_model.intercept + F.sum(F.col("effect") * F.col("mean"))
    intercept = levels.agg(
        *map(F.lit, (len(weights), INTERCEPT, 0.0, 1.0)), centred_intercept
    )
    coefficients = (
        literal_frame(spark, days_rows, COEFFICIENTS_SCHEMA)
        .union(indicators)
        .union(intercept)
    )
    per_day = float(weights[0]) / scaling.days_scale
    base = lr_model.intercept - per_day * scaling.days_mean
    return LateRiskModel(
        levels.select("input", "level", "effect"), coefficients, base, per_day
    )


def _unscaled_coefficient() -> Column:
    return F.col("coefficient") / F.col("scale")
