import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiplag.llm import queries, sharding
from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, stored


def get_shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return [totals[shard] for shard in range(max(totals) + 1)]


def assert_contiguous_positions(rows):
    shard_positions = defaultdict(list)
    for row in rows:
        shard_positions[row.shard].append(row.slot)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in shard_positions.values()
    )


@pytest.mark.parametrize("shards", [7, 8, 9])
def test_rebalance_equalizes_shards_with_near_minimal_data_movement(shards):
    sizes = np.random.default_rng(0).integers(0, 1000, 4096)
    before = sharding.rebalance_slots(np.full(4096, -1), sizes, 8, 0.001)
    after = sharding.rebalance_slots(before, sizes, shards, 0.01)
    totals = np.bincount(after, sizes)
    assert len(totals) == shards and np.ptp(totals) <= 0.01 * totals.mean()
    assert sizes[before != after].sum() / sizes.sum() <= 1.05 * abs(shards - 8) / max(
        shards, 8
    )


def test_hot_key_is_spread_across_shards_and_slot_map_is_versioned(spark, tmp_path):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i % 1000}") for i in range(3000)]
    records = sharding.with_size_and_hash(documents(spark, rows))
    map_dir = str(tmp_path / "map")
    map_v1 = sharding.rebalance_shards(records, 8, map_dir, slots=2048)
    map_v2 = sharding.rebalance_shards(records, 9, map_dir, tolerance=0.02)
    assert (map_v1.version, map_v2.version, len(map_v2.shard_of)) == (1, 2, 2048)
    assert len(map_v1.spread) == 1 and sharding.load_slot_map(spark, map_dir) == map_v2

    before, after = (
        sharding.assign_shards(records, slot_map) for slot_map in (map_v1, map_v2)
    )
    assert min(get_shard_totals(before.collect())) > 0.99 * max(
        get_shard_totals(before.collect())
    )
    assert after.subtract(before).count() < 0.15 * len(rows)
    sharding.write_shards(after, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, *after.columns) == collect_sorted_rows(after)


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one")], []],
    ids=["odd", "empty"],
)
def test_every_row_is_assigned_a_shard_position(spark, rows):
    docs = documents(spark, rows).withColumns(
        {name: F.lit("clash") for name in ("size", "slot")}
    )
    records = sharding.with_size_and_hash(docs)
    sharded_rows = sharding.with_shard_positions(
        sharding.assign_shards(records, sharding.rebalance_shards(records, 3))
    ).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)
    assert_contiguous_positions(sharded_rows)


def test_document_shards_query_balances_bytes_and_colocates_duplicates(spark, data_dir):
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))
    rows = queries.document_shards(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    assert len(get_shard_totals(rows)) == 8 and min(
        get_shard_totals(rows)
    ) > 0.99 * max(get_shard_totals(rows))
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(rows)
