import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiplag.llm import queries, toxicity
from shiplag.llm.subwords import Scorer, SubwordHasher
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, stored

# The insults and neutral words are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dunderpate"]
NEUTRAL_WORDS = "the parcel came on time and was well packed thank you for your kind help today".split()
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text(seed, *extra_words):
    return " ".join([*random.Random(seed).choices(NEUTRAL_WORDS, k=30), *extra_words])


DOC_ROWS = [(i, make_text(i, *[INSULTS[i % 3]] * (i % 4 == 0))) for i in range(200)]
LABEL_ROWS = [(i, int(i % 4 == 0)) for i in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*DOC_ROWS, DOC_ROWS[0], (None, "no id"), (300, None)], parts=2
    )
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (300, 0), (999, 1)]
    return toxicity.fit_toxicity(
        docs, make_df(spark, LABEL_ROWS + edge_case_labels, LABELS_SCHEMA)
    )


def test_detects_unseen_misspellings(model):
    misspelt = [
        make_text(-1, word, word)
        for word in ("nincompooop", "BLOKHEAD!", "dunderpates")
    ]
    scores = Scorer(model)([make_text(-1), make_text(-2, "unheard"), *misspelt])
    assert (scores >= 0.5).tolist() == [False, False, True, True, True]


def test_score_is_softmax_of_mean_embedding_logits(model):
    text = make_text(5, "blockhea")
    _, buckets, weights = SubwordHasher().bags([text])
    embeddings = dict(zip(model.buckets, model.embeddings))
    mean = sum(
        weight * embeddings.get(bucket, 0) for bucket, weight in zip(buckets, weights)
    )
    exp_logits = np.exp(mean @ model.weights + model.bias)
    assert Scorer(model)(["other", text, ""])[1] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_long_text_is_scored_without_truncation(model):
    clean = " ".join(make_text(i) for i in range(500))
    assert (Scorer(model)([clean, clean + " blockhead" * 600]) >= 0.5).tolist() == [
        False,
        True,
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "thank you"),
        (4, "one"),
        (99, "you blockhead"),
    ]
    docs = documents(spark, rows).withColumn("score", F.lit("clash"))
    assert all(
        0 <= row.score <= 1 for row in toxicity.with_toxicity(docs, model).collect()
    )
    assert (
        collect_sorted_rows(toxicity.drop_toxic(docs, model))
        == collect_sorted_rows(docs)[:-1]
    )


def test_reloaded_model_produces_identical_scores(spark, model, tmp_path):
    toxicity.save_model(spark, model, str(tmp_path))
    texts = [text for _, text in DOC_ROWS[:8]]
    assert (
        Scorer(toxicity.load_model(spark, str(tmp_path)))(texts) == Scorer(model)(texts)
    ).all()


def test_fit_respects_limits_and_is_independent_of_partitioning(spark):
    labels = make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    limits = {"rows_per_class": 20, "vocabulary_size": 50}
    baseline, partitioned = (
        toxicity.fit_toxicity(documents(spark, DOC_ROWS, n), labels, **limits)
        for n in (1, 3)
    )
    assert (
        len(baseline.buckets) == 50
        and (baseline.embeddings == partitioned.embeddings).all()
    )


@pytest.mark.parametrize("marks, kept", [([], 2), ([(0, 0)], 2), ([(0, 1)], 0)])
def test_prediction_is_constant_when_a_class_is_missing(spark, marks, kept):
    docs = documents(spark, DOC_ROWS[:2])
    fitted_model = toxicity.fit_toxicity(docs, make_df(spark, marks, LABELS_SCHEMA))
    assert toxicity.drop_toxic(docs, fitted_model).count() == kept


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    labels = dict(stored(input_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if labels[row.doc_id] == y] for y in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.9 and np.mean(clean_preds) <= 0.01
