import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiplag.sources.storage import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, make_df
from tests.llm.test_toxicity import LABELS_SCHEMA, LABEL_ROWS, DOC_ROWS

LONG_TEXT = " ".join(f"item{number}" for number in range(3000))
# Synthetic documents that give each filtering stage some rows to remove.
INJECTED_DOCS = [
    (1000, "what a blockhead you are"),
    (1001, "Copied text"),
    (1002, "COPIED text"),
    (1002, "COPIED text"),
    (1003, LONG_TEXT),
    (1004, LONG_TEXT + " more"),
    (1005, None),
    (1006, ""),
    (1007, " "),
    (None, "a text without an id"),
]


def write_tables(spark, input_dir, doc_rows, label_rows):
    documents(spark, doc_rows).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, label_rows, LABELS_SCHEMA).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, DOC_ROWS, LABEL_ROWS)
    conflicting_cols = {
        name: F.lit(name) for name in ("score", "fingerprint", "row", "length")
    }
    docs = documents(spark, INJECTED_DOCS).withColumns(conflicting_cols)
    expected_ids = [
        [None, 1001, 1002, 1002, 1003, 1004, 1005, 1006, 1007],
        [None, 1002, 1003, 1004, 1006, 1007],
        [None, 1002, 1003, 1006],
    ]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected_ids):
        result = materialize(stage(spark, docs, input_dir), name)
        assert result.dtypes == docs.dtypes and set(collect_sorted_rows(result)) <= set(
            collect_sorted_rows(docs)
        )
        assert collect_sorted_rows(result, "doc_id") == list(zip(ids))
        docs = result
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(expected_ids[-1])


def test_interrupted_run_resumes_and_packs_clean_documents(
    spark, tmp_path, monkeypatch, new_scratch
):
    def fail(*_):
        raise RuntimeError("stopped")

    input_dir = write_tables(spark, tmp_path, DOC_ROWS[:40], LABEL_ROWS)
    output_dir = str(tmp_path / "out")
    first_stage, *remaining_stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, ("exact_dedup", fail)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("toxicity", fail), *remaining_stages]
    )
    packed_df = corpus_pipeline.run(spark, input_dir, output_dir)
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (doc_id,) for doc_id, toxic in LABEL_ROWS[:40] if not toxic
    ]
    assert new_scratch() == []


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
