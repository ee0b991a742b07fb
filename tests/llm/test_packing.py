import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag.llm import queries
from shiplag.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_chunks,
)
from shiplag.llm.pieces import chunk_documents, build_text_encoder
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TEXT_STRATEGY, EDGE_CASE_TEXTS, documents, make_df, stored


def encode_to_bytes(tokenizer, text, end=(0,)):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4").tobytes()


def reference_best_fit(lengths, capacity):
    """Run brute-force best-fit bin packing, checking every bin for each chunk."""
    residuals, placements = [], []
    scale = np.array(capacity.weights) / capacity.limits
    for size in lengths:
        demand = np.array([size, 1, size * size])
        candidate_bins = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if not candidate_bins:
            candidate_bins = [len(residuals)]
            residuals.append(capacity.limits)
        best_bin = min(
            candidate_bins,
            key=lambda i: np.linalg.norm((residuals[i] - demand) * scale),
        )
        placements.append((best_bin, capacity.tokens - residuals[best_bin][0]))
        residuals[best_bin] = residuals[best_bin] - demand
    return placements


def sequence_sizes(rows):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length or 0
    return list(token_counts.values())


@pytest.fixture(scope="module")
def encode(word_tokenizer):
    return build_text_encoder(Path(word_tokenizer).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(TEXT_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(encode, word_library, text):
    assert encode(text) == encode_to_bytes(word_library, text, end=())


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 35), max_size=60), st.integers(1, 6), st.integers(50, 1000)
)
def test_best_fit_matches_reference(lengths, max_documents, attention_budget):
    capacity = SequenceCapacity(
        31, max_documents, attention_budget, weights=(1.0, 0.37, 0.21)
    )
    lengths = sorted(lengths, reverse=True)
    assert list(zip(*best_fit(np.array(lengths), capacity))) == reference_best_fit(
        lengths, capacity
    )


@pytest.mark.parametrize(
    "capacity, bins",
    [
        (SequenceCapacity(12), 1),
        (SequenceCapacity(12, documents=1), 3),
        (SequenceCapacity(12, attention=32), 2),
    ],
)
def test_best_fit_enforces_each_capacity_limit(capacity, bins):
    assert len(set(best_fit(np.array([4, 4, 4]), capacity)[0])) == bins


@pytest.mark.parametrize("kind", ["word", "byte"])
def test_edge_case_documents_round_trip_through_packing(spark, request, kind):
    tokenizer_path, tokenizer = map(
        request.getfixturevalue, (f"{kind}_tokenizer", f"{kind}_library")
    )
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).withColumn(
        "piece", F.lit("clash")
    )
    packed_df = pack_chunks(
        chunk_documents(docs_df, tokenizer_path, max_tokens=64), SequenceCapacity(64)
    )
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        assert len(sequence.ids) <= 4 * 64
        for offset, length, doc_id, chunk_index in sequence.segments:
            chunks_by_doc[doc_id][chunk_index] = bytes(
                sequence.ids[4 * offset : 4 * (offset + length)]
            )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        chunks = [
            chunks_by_doc[doc_id][chunk_index]
            for chunk_index in range(len(chunks_by_doc[doc_id]))
        ]
        assert b"".join(chunks) == encode_to_bytes(tokenizer, text)
        assert all(len(chunk) == 4 * 64 for chunk in chunks[:-1])


def test_grouped_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(doc_id, 0, rng.randint(1, 60), "clash") for doc_id in range(800)]
    rows += [(None, 0, 7, "clash")] * 400 + [(5, None, None, "clash")]
    schema = "doc_id long, piece int, length long, offset string"
    input_dfs = (
        make_df(spark, rows, schema, num_partitions) for num_partitions in (1, 3)
    )
    baseline_df, repartitioned_df = (
        pack_chunks(df, SequenceCapacity(100), group_pieces=300) for df in input_dfs
    )
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(repartitioned_df)
    sizes = sequence_sizes(baseline_df.collect())
    assert sum(sizes) == sum(row[2] or 0 for row in rows) and max(sizes) <= 100
    assert len(sizes) <= sum(sizes) / 100 + 6


def test_empty_input_produces_no_chunks(spark):
    assert (
        pack_chunks(queries.chunk_with_checksums(documents(spark, []))).collect() == []
    )


def test_query_packs_all_chunks_into_nearly_full_sequences(
    spark, small_data_dir, word_library
):
    expected = []
    for doc_id, text in stored(small_data_dir, "documents", "doc_id", "text"):
        token_bytes = encode_to_bytes(word_library, text)
        for chunk_index, start in enumerate(range(0, len(token_bytes), 4 * 2048)):
            chunk = token_bytes[start : start + 4 * 2048]
            expected.append(
                (doc_id, chunk_index, start // 4, len(chunk) // 4, zlib.crc32(chunk))
            )
    rows = queries.packed_pieces(spark, small_data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sizes = sequence_sizes(rows)
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
