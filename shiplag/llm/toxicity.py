"""Train a toxicity classifier on labelled documents and use it to score a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.llm import subwords
from shiplag.llm.columns import map_slices, text_or_empty
from shiplag.llm.subwords import Scorer, SubwordHasher, SubwordModel
from shiplag.operators.frames import union_all
from shiplag.sources.storage import materialize
from shiplag.sources.versions import publish_table, read_published

THRESHOLD = 0.5
MODEL_TABLE = "toxicity_model"


def is_held_out(key: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether an id is in the held-out evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows_per_class: int = 5_000,
    vocabulary_size: int = 4_096,
) -> SubwordModel:
    """Fit a model on the full text of at most ``rows_per_class`` labelled ids per class.

    Ids are sampled by hash. Executors convert the texts to bags of n-grams and select the
    ``vocabulary_size`` most discriminative n-grams. Only those features are collected to the
    driver, so the two parameters bound the memory used for training.

    Labels other than 0 and 1, and labels with no matching document, are ignored. An id or text with
    conflicting labels is treated as toxic, and identical texts are deduplicated. If either class is
    missing, the model predicts a constant score, which exceeds the threshold only if all examples
    are toxic.
    """
    examples = _sample_training_examples(docs, labels, key, text, label, rows_per_class)
    bags = materialize(
        examples.select("order", "label", _bag_of_ngrams("text").alias("bag")), "bags"
    )
    num_examples, num_toxic = bags.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_toxic in (0, num_examples):
        bias = np.log([num_examples - num_toxic + 1, num_toxic + 0.5])
        return SubwordModel(
            np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros((1, 2)), bias
        )

    ngrams = bags.select("order", "label", F.inline("bag"))
    vocabulary = _rank_buckets_by_gain(ngrams, num_examples, num_toxic).limit(
        vocabulary_size
    )
    features = ngrams.drop("label").join(F.broadcast(vocabulary), "bucket").toArrow()
    features = features.sort_by([("order", "ascending"), ("bucket", "ascending")])
    targets = bags.select("order", "label").toArrow().sort_by("order")
    row_indices = pc.index_in(features["order"], targets["order"].combine_chunks())
    coo_arrays = tuple(
        column.to_numpy()
        for column in (row_indices, features["bucket"], features["share"])
    )
    return subwords.train(coo_arrays, targets["label"].to_numpy())


def with_toxicity(
    docs: DataFrame, model: SubwordModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add the probability that each document's full text is toxic, without a shuffle.

    Text that is null or has no words gets the same score as text with no known n-grams.
    """

    def build_scorer() -> Callable[[pa.Array], pa.Array]:
        scorer = Scorer(model)
        return lambda texts: pa.array(scorer(texts.to_pylist()))

    return docs.withColumn(
        output, map_slices(text_or_empty(text), build_scorer, "double")
    )


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all input columns unchanged."""
    scored = with_toxicity(
        docs.select(F.struct("*").alias("row")), model, f"row.`{text}`"
    )
    return scored.where(F.col("score") < threshold).select("row.*")


def save_model(spark: SparkSession, model: SubwordModel, model_dir: str) -> None:
    """Publish the model as the next version in ``model_dir``."""
    arrays = {name: [values.ravel()] for name, values in vars(model).items()}
    publish_table(spark.createDataFrame(pa.table(arrays)), model_dir, MODEL_TABLE)


def load_model(spark: SparkSession, model_dir: str) -> SubwordModel:
    """Load the latest published model from ``model_dir``."""
    row = read_published(spark, model_dir, MODEL_TABLE).first()
    weights = np.reshape(row.weights, (-1, 2))
    embeddings = np.reshape(row.embeddings, (-1, len(weights)))
    return SubwordModel(
        np.array(row.buckets, np.int64), embeddings, weights, np.array(row.bias)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    label: str,
    rows_per_class: int,
) -> DataFrame:
    """Sample distinct labelled texts, with an ``order`` sort key independent of partitioning."""
    texts = docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text"))
    valid_labels = (
        labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = union_all(
        valid_labels.where(F.col("label") == value)
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows_per_class)
        for value in (0, 1)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("id").alias("order"))
    )


def _bag_of_ngrams(text: str) -> Column:
    def build_featurizer() -> Callable[[pa.Array], pa.Array]:
        hasher = SubwordHasher()

        def featurize(texts: pa.Array) -> pa.Array:
            rows, buckets, term_freqs = hasher.bags(texts.to_pylist())
            entries = pa.StructArray.from_arrays(
                [buckets.astype(np.int32), term_freqs.astype(np.float32)],
                ["bucket", "share"],
            )
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, entries)

        return featurize

    return map_slices(
        F.col(text), build_featurizer, "array<struct<bucket: int, share: float>>"
    )


def _rank_buckets_by_gain(
    ngrams: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Sort buckets by descending gain, the feature weight that ``subwords.train`` applies.

    A significance test would instead favour common n-grams that are only weakly discriminative.
    """
    toxic_doc_freq = F.count_if(F.col("label") == 1) / num_toxic + 1 / num_examples
    clean_doc_freq = (
        F.count_if(F.col("label") == 0) / (num_examples - num_toxic) + 1 / num_examples
    )
    gain = F.log(toxic_doc_freq / clean_doc_freq) ** 2 * F.abs(
        toxic_doc_freq - clean_doc_freq
    )
    bucket_gains = ngrams.groupBy("bucket").agg(gain.alias("gain"))
    return bucket_gains.orderBy(F.desc("gain"), "bucket").select("bucket")
