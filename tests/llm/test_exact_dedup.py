import hashlib
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiplag.llm import exact_dedup, joins, queries
from shiplag.llm.exact_dedup import (
    drop_exact_duplicates,
    find_first_occurrences,
    mark_exact_duplicates,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100 + doc_id, text and text.upper())
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(200, "repeated row")] * 3,
    (None, "REPEATED row"),
    (None, "without an id"),
    (200, "same id, other text"),
]


def reference_dedup(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    expected = []
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        ]
    return expected


def test_hash_collisions_are_not_treated_as_duplicates():
    contents = [b"a", b"b", b"a", b"", b"c", b"b"]
    assert find_first_occurrences(contents, [15] * 6).tolist() == [0, 1, 0, 3, 4, 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_mark_duplicates_matches_reference(spark, rows):
    docs_df = documents(spark, rows, parts=2).withColumn("kept", F.lit("clash"))
    assert_same_rows(
        collect_sorted_rows(mark_exact_duplicates(docs_df)), reference_dedup(rows)
    )


def test_recursively_repartitions_oversized_buckets(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    original_partition = exact_dedup._partition
    max_bucket_sizes = []

    def partition_spy(records, table, depth=0):
        for spill, buckets_df in original_partition(records, table, depth):
            if depth == 0:
                sizes_df = buckets_df.groupBy("bucket").count()
                max_bucket_sizes.append(sizes_df.agg(F.max("count")).first()[0] or 0)
            yield spill, buckets_df

    rows = [(i, "Hot text" if i % 3 == 0 else f"text {i % 250}") for i in range(600)]
    docs_df = documents(spark, rows)
    expected = reference_dedup(rows)
    deduped_df = drop_exact_duplicates(docs_df, bucket_bytes=2048)
    assert collect_sorted_rows(deduped_df, "doc_id") == sorted(
        row[:1] for row in expected if row[3]
    )

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    assert_same_rows(
        collect_sorted_rows(mark_exact_duplicates(docs_df, bucket_bytes=2048)), expected
    )
    assert (
        len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= exact_dedup.MIN_RECORDS
    )


def test_dedup_preserves_columns_and_original_text(spark):
    rows = [
        (1, "Same"),
        (2, "SAME"),
        (2, "SAME"),
        (3, ""),
        (4, None),
        (5, "É"),
        (6, "é"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"bucket": F.lit("mine"), "row": -F.col("doc_id")}
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(2, "SAME"), (4, None), (5, "É"), (6, "é")]
    assert collect_sorted_rows(deduped_df) == [
        (doc_id, text, "mine", -doc_id) for doc_id, text in expected
    ]
    assert drop_exact_duplicates(docs_df, fold_case=False).count() == 5


def test_unique_texts_are_not_spilled(spark):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_folders = set(scratch_root.glob("shiplag-*"))
    # Random texts compress poorly, so the file sizes reflect how many texts were spilled.
    rows = [(i, "text " + random.Random(i).randbytes(1000).hex()) for i in range(1000)]
    deduped_df = drop_exact_duplicates(
        documents(spark, [*rows, (-1, rows[0][1].upper())], parts=2)
    )
    assert collect_sorted_rows(deduped_df) == rows
    new_folders = set(scratch_root.glob("shiplag-*")) - existing_folders
    spilled_bytes = sum(
        file.stat().st_size for folder in new_folders for file in folder.rglob("part-*")
    )
    assert 0 < spilled_bytes < sum(len(text) for _, text in rows) / 20


@pytest.mark.parametrize("words", [1, 1 << 20], ids=["crowded", "sparse"])
def test_dedup_is_independent_of_bitmap_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    rows = [*EDGE_CASE_ROWS, *((1000 + i, f"text {i % 200}") for i in range(260))]
    deduped_rows = collect_sorted_rows(
        drop_exact_duplicates(documents(spark, rows, parts=2))
    )
    expected = [(row[0], row[4]) for row in reference_dedup(rows) if row[3]]
    assert_same_rows(
        [(row[0], row[4]) for row in reference_dedup(deduped_rows)], expected
    )
    assert set(deduped_rows) <= set(rows)


def test_exact_duplicates_query_matches_sql(spark, data_dir):
    marked_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(marked_df, queries.EXACT_DUPLICATES_SQL, data_dir)
