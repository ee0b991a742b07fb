import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from shiplag.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    find_duplicate_passages,
    winnow,
    with_fingerprints,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, get_physical_plan


def reference_winnow(text, ngram_size, window_size):
    """Winnow by brute force, hashing each n-gram from scratch and scanning every window."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) for word in text.lower().split()
    ]
    ngrams = [
        word_hashes[i : i + ngram_size]
        for i in range(max(len(word_hashes) - ngram_size + 1, bool(word_hashes)))
    ]
    hashes = [
        reduce(
            lambda h, word_hash: (h << 1 | h >> 63) % 2**64 ^ word_hash,
            (ngram + [0] * ngram_size)[:ngram_size],
        )
        for ngram in ngrams
    ]
    hashes = [value - 2**64 * (value >> 63) for value in hashes]
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    positions = range(len(hashes))
    selected = {
        min(positions[i : i + window_size], key=lambda pos: (hashes[pos], -pos))
        for i in starts
    }
    return [(pos, hashes[pos]) for pos in sorted(selected)]


def random_words(rng, count, vocab_size=10**9):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


@pytest.mark.parametrize("gram, window", [(5, 4), (1, 1), (2, 9)])
def test_fingerprints_match_brute_force_including_ties(spark, gram, window):
    rng = random.Random(gram)
    texts = [
        " ".join(random_words(rng, n, vocab_size))
        for n in range(60)
        for vocab_size in (1, 2, 1000)
    ]
    fingerprints_df = with_fingerprints(
        documents(spark, enumerate(texts)), gram=gram, window=window
    )
    for row in fingerprints_df.collect():
        assert list(map(tuple, row.fingerprint)) == reference_winnow(
            row.text, gram, window
        )


def test_finds_every_shared_eight_word_passage_at_correct_position(spark):
    rng, rows = random.Random(0), []
    for pair_id in range(50):
        passage = random_words(rng, 8)
        for doc_id, prefix_length in ((pair_id, pair_id), (100 + pair_id, 7)):
            words = random_words(rng, prefix_length) + passage + random_words(rng, 9)
            rows.append((doc_id, " ".join(words)))
    matches = find_duplicate_passages(
        with_fingerprints(documents(spark, rows))
    ).collect()
    assert {(row.source_id, row.doc_id) for row in matches} == {
        (i, 100 + i) for i in range(50)
    }
    assert all(
        row.position - 7 == row.source_position - row.source_id for row in matches
    )


def test_jaccard_similarity(spark):
    words = random_words(random.Random(1), 1200)
    pairs = [
        (None, " ", 1.0),
        ("", "word", 0.0),
        ("One  TWO\nthree", "one two three", 1.0),
        ("one two three", "three two one", 0.0),
        ("春夏秋冬東西南北上下", "春 夏 秋 冬 東 西 南 北 上 下", 1.0),
        (" ".join(words[:900]), " ".join(words[300:]), 0.5),
    ]
    pairs_df = make_df(spark, pairs, "one string, other string, expected double")
    similarity_df = pairs_df.select(
        "expected", jaccard_similarity(winnow("one"), winnow("other"))
    )
    assert all(
        actual == pytest.approx(expected, abs=0.03)
        for expected, actual in similarity_df.collect()
    )


def test_edge_case_rows_are_fingerprinted_without_python_udfs_or_shuffles(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")])
    fingerprints_df = with_fingerprints(docs.withColumn("fingerprint", F.lit("clash")))
    formatted_df = fingerprints_df.select(
        "doc_id", format_fingerprint(F.col("fingerprint"))
    )
    fingerprints = [value for _, value in collect_sorted_rows(formatted_df)]
    assert (
        fingerprints[1:5] == [""] * 4
        and fingerprints[0] == fingerprints[5] == fingerprints[6]
    )
    assert len(set(fingerprints[6:])) == len(EDGE_CASE_TEXTS) - 4
    assert not any(
        node in get_physical_plan(formatted_df) for node in ("EvalPython", "Exchange")
    )
    assert with_fingerprints(documents(spark, [])).collect() == []
