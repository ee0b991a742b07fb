import hashlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag.llm import bpe, queries
from shiplag.llm.columns import BoundedCache
from shiplag.llm.token_counts import with_token_counts
from shiplag.llm.vocabulary import read_byte_bpe
from shiplag.llm.words import WordSplitter
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    get_physical_plan,
    stored,
)


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return bpe.Encoder(read_byte_bpe(byte_tokenizer))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_encoder_matches_reference_tokenizer(encoder, byte_library, texts):
    assert encoder(texts).to_pylist() == [
        encode_token_ids(byte_library, text) for text in texts
    ]


def test_word_splitter_matches_reference_pre_tokenizer_on_short_texts(byte_library):
    alphabet = " \n\xa0'sreél1!"
    texts = [
        "".join(chars) for size in range(5) for chars in product(alphabet, repeat=size)
    ]
    words, offsets = WordSplitter(special=())(texts)
    words = words.to_pylist()
    for text, (word_start, word_end) in zip(texts, pairwise(offsets), strict=True):
        spans = byte_library.pre_tokenizer.pre_tokenize_str(text)
        assert words[word_start:word_end] == [
            text[start:end] for _, (start, end) in spans
        ]


def test_words_are_split_only_at_unmergeable_byte_boundaries(encoder):
    assert encoder.forced_cuts(np.frombuffer(b" the", np.uint8)).tolist() == []
    assert encoder.forced_cuts(np.frombuffer(b"theQZend", np.uint8)).tolist() == [3, 4]


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", "é", "the"])
def test_tied_pairs_merge_leftmost_first_in_fragments_of_any_length(
    encoder, byte_library, unit
):
    texts = [unit * repeats for repeats in range(2 * bpe.MAX_LOCKSTEP_LENGTH)]
    assert encoder(texts).to_pylist() == [
        encode_token_ids(byte_library, text) for text in texts
    ]


def test_edge_case_texts_are_counted_encoded_and_decoded(
    spark, byte_tokenizer, byte_library
):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")])
    docs = docs.withColumns({"n_tokens": F.lit("clash"), "ids": F.lit("clash")})
    encoded_df = bpe.encode(with_token_counts(docs, byte_tokenizer), byte_tokenizer)
    result = bpe.decode(encoded_df, byte_tokenizer, output="decoded")
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        assert row.ids == encode_token_ids(byte_library, row.text)
        assert (row.n_tokens, row.decoded) == (len(row.ids), row.text or "")
    assert "Exchange" not in get_physical_plan(result)


def test_invalid_utf8_is_read_as_replacement_characters(
    spark, byte_tokenizer, byte_library
):
    docs = spark.range(0, 1, 1, 1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert bpe.encode(docs, byte_tokenizer).first().ids == encode_token_ids(
        byte_library, "a\ufffdb"
    )


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(
    spark, byte_tokenizer, byte_library
):
    truncated_ids = encode_token_ids(byte_library, "🙂")[:1]
    edge_cases = [None, [], [64, None, -1, 99_999], truncated_ids]
    ids_df = make_df(spark, enumerate(edge_cases), "n int, ids array<int>")
    decoded = [
        text
        for _, text in collect_sorted_rows(
            bpe.decode(ids_df, byte_tokenizer), "n", "text"
        )
    ]
    assert decoded == ["", "", "a", byte_library.decode(truncated_ids)]


def test_empty_input_produces_no_tokens(spark, byte_tokenizer):
    counts_df = with_token_counts(documents(spark, []), byte_tokenizer)
    assert (
        bpe.decode(bpe.encode(counts_df, byte_tokenizer), byte_tokenizer).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(word_tokenizer)


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(len, capacity=3)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3


def test_token_queries_match_reference_tokenizer(spark, small_data_dir, byte_library):
    counts, digests = [], []
    for doc_id, text in stored(small_data_dir, "documents", "doc_id", "text"):
        ids = encode_token_ids(byte_library, text)
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        hashes = (
            hashlib.sha256(part.encode()) for part in (",".join(map(str, ids)), text)
        )
        digests.append((doc_id, len(ids), *(digest.hexdigest() for digest in hashes)))
    assert collect_sorted_rows(queries.token_counts(spark, small_data_dir)) == sorted(
        counts
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_data_dir)) == sorted(
        digests
    )
