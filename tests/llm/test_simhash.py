import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag.llm import joins, queries, simhash
from shiplag.llm.components import connected_components, build_spanning_forest
from shiplag.llm.hamming import find_near_duplicate_edges, choose_segment_widths
from shiplag.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, stored


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }


def reference_near_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(reference_near_pairs(set(fingerprints), 2))
    grouped_rows = [
        (row[0], value, roots.get(value, value))
        for row, value in zip(rows, fingerprints)
    ]
    rows_with_id = sorted(
        (row for row in grouped_rows if row[0] is not None), reverse=True
    )
    min_id_by_root = {root: doc_id for doc_id, _, root in rows_with_id}
    return [
        (doc_id, value, min_id_by_root.get(root))
        for doc_id, value, root in grouped_rows
    ]


@pytest.mark.parametrize("radius, tile_size", [(0, 16), (2, 1024), (2, 2), (5, 8)])
def test_tiled_search_finds_same_components_as_brute_force(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = sorted({value - 2**64 * (value >> 63) for value in fingerprints})
    edges = find_near_duplicate_edges(
        make_df(spark, zip(signed), "fingerprint long"), radius, tile_size
    )
    assert reference_component_roots(edges.collect()) == reference_component_roots(
        reference_near_pairs(signed, radius)
    )


def test_segment_count_grows_with_table_size():
    splits = [
        choose_segment_widths(10**power, radius=2, tile_size=1024)
        for power in (2, 5, 8, 11)
    ]
    assert all(sum(widths) == 64 for widths in splits)
    assert all(len(previous) < len(current) for previous, current in pairwise(splits))


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_spanning_forest_preserves_components(edges):
    assert dict(
        build_spanning_forest(np.array(edges).T).T.tolist()
    ) == reference_component_roots(edges)


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = list(pairwise(random.Random(0).sample(range(100), 100)))
    edges = (
        chain
        + [(999, leaf) for leaf in range(200, 500)]
        + [(-1, -2), (-2, -1), (7000, 7000)]
    )
    roots = connected_components(
        make_df(spark, [*edges, (None, 8000)], "one long, other long")
    )
    assert collect_sorted_rows(roots) == sorted(
        reference_component_roots(edges).items()
    )


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, base),
        (51, base + " more"),
        (None, base),
        (None, "no id"),
    ]
    rows += [(60, "a repeated row")] * 3 + [
        (60, "the same id with another text"),
        (60, base),
    ]
    docs = documents(spark, rows, parts=2).withColumn("document", F.lit("clash"))
    expected = reference_duplicate_groups(rows)
    groups = collect_sorted_rows(near_duplicate_groups(docs))
    assert_same_rows(
        [(i, value % 2**64, group_id) for i, value, group_id in groups], expected
    )
    assert (51, reference_simhash(base + " more"), 50) in expected

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, 0, *range(4, len(EDGE_CASE_TEXTS)), 50, 60, 60]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == list(zip(expected_ids))


def test_only_removal_candidates_are_shuffled(spark, monkeypatch):
    shuffled = []

    def spy_keep_documents(docs, *args):
        shuffled.extend(collect_sorted_rows(docs))
        return joins.keep_documents(docs, *args)

    monkeypatch.setattr(simhash, "keep_documents", spy_keep_documents)
    rows = [(i, f"text number {i}") for i in range(200)]
    duplicates = [rows[0], (500, "TEXT  number 1"), (None, "text number 2")]
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows + duplicates, parts=2))
        )
        == rows
    )
    assert_same_rows(shuffled, [rows[0], *duplicates])


def test_bitmap_false_positives_do_not_drop_extra_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    rows = [(i, f"text number {i % 200}") for i in range(260)]
    assert (
        collect_sorted_rows(drop_near_duplicates(documents(spark, rows + rows[:5])))
        == rows[:200]
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, small_data_dir):
    expected = reference_duplicate_groups(
        stored(small_data_dir, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.simhash_groups(spark, small_data_dir))
    assert actual == sorted(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
