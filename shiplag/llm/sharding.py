"""Hash sharding with a fixed number of virtual slots.

Each record's text hashes to one of thousands of slots, and a slot map assigns slots to shards so
that shards are balanced by byte size. When the corpus or the shard count changes, only a few slots
are reassigned and only their records move. Every update is published as a new version of the map,
so older shard sets stay readable.

Identical texts share a slot, and therefore a shard, unless their total size would overflow a shard.
These skewed texts are listed in the map and salted to distribute their copies across all slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplag.functions.constants import constant
from shiplag.llm.columns import text_or_empty
from shiplag.operators.numbering import with_row_number
from shiplag.sources.storage import materialize
from shiplag.sources.versions import open_draft_version, get_published_version

MAP_TABLE = "slot_map"


@dataclass(frozen=True)
class SlotMap:
    """Each slot's shard and byte size, plus the skewed text hashes to salt (``spread``)."""

    version: int
    shard_of: list[int]
    slot_bytes: list[int]
    spread: list[int]


def with_size_and_hash(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (the text's byte length plus one for a separator) and ``text_hash`` columns."""
    content = text_or_empty(text)
    return docs.withColumns(
        {
            "size": F.octet_length(content).cast("long") + 1,
            "text_hash": F.xxhash64(content),
        }
    )


def rebalance_shards(
    records: DataFrame,
    num_shards: int,
    map_dir: str | None = None,
    slots: int = 8192,
    tolerance: float = 0.001,
    key: str = "doc_id",
) -> SlotMap:
    """Rebalance slots across ``num_shards`` shards and publish the next version of the slot map.

    ``records`` must have the columns added by ``with_size_and_hash``. The first version fixes the
    number of slots. Later versions update the current map until shard sizes differ by at most
    ``tolerance`` times their mean, or no slot move improves the balance. Only one total per slot
    and fewer than ``num_shards`` text hashes are collected to the driver.
    """
    spark = records.sparkSession
    previous = load_slot_map(spark, map_dir) if map_dir else None
    shard_of = np.array(previous.shard_of if previous else [-1] * slots)
    if not 1 <= num_shards <= len(shard_of):
        raise ValueError(f"shards must lie between 1 and the {len(shard_of)} slots.")

    skewed_hashes = sorted(
        {
            *_find_skewed_text_hashes(records, num_shards),
            *(previous.spread if previous else ()),
        }
    )
    slot_bytes = np.zeros(len(shard_of), np.int64)
    for slot, size in (
        records.groupBy(_virtual_slot(len(shard_of), skewed_hashes, key))
        .sum("size")
        .collect()
    ):
        slot_bytes[slot] = size
    shard_of = rebalance_slots(shard_of, slot_bytes, num_shards, tolerance)

    map_row = {
        "shard_of": shard_of,
        "slot_bytes": slot_bytes,
        "spread": np.array(skewed_hashes, np.int64),
    }
    draft = open_draft_version(spark, map_dir)
    draft.write(MAP_TABLE, spark.createDataFrame(pa.Table.from_pylist([map_row])))
    draft.publish()
    return SlotMap(draft.number, shard_of.tolist(), slot_bytes.tolist(), skewed_hashes)


def load_slot_map(spark: SparkSession, map_dir: str) -> SlotMap | None:
    """Load the current slot map from ``map_dir``, or return None if none has been published."""
    version = get_published_version(spark, map_dir)
    return version and SlotMap(
        version.number, **version.read(MAP_TABLE).first().asDict()
    )


def assign_shards(
    records: DataFrame, slot_map: SlotMap, key: str = "doc_id"
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` to ``with_size_and_hash`` output, without a shuffle.

    A record's shard depends only on its text, its id and the map, so duplicate rows are colocated.
    """
    slot = _virtual_slot(len(slot_map.shard_of), slot_map.spread, key)
    shard = constant(slot_map.shard_of, "array<int>")[slot]
    return records.withColumns({"virtual_slot": slot, "shard": shard})


def with_shard_positions(
    assigned: DataFrame, key: str = "doc_id", output: str = "slot"
) -> DataFrame:
    """Add each row's position in its shard, contiguous from 0 and ordered by virtual slot and id.

    Each shard is numbered by multiple tasks in parallel. The broadcast table has one row per shard.
    """
    rows = assigned.drop(output).select(
        "shard",
        F.struct("virtual_slot", key, F.monotonically_increasing_id()).alias("order"),
        F.struct("*").alias("row"),
    )
    numbered = with_row_number(
        materialize(rows, "assigned"), ["shard", "order"], "number"
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("start"))
    position = (F.col("number") - F.col("start")).alias(output)
    return numbered.join(F.broadcast(shard_offsets), "shard").select("row.*", position)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, allowing multiple write tasks per shard."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def rebalance_slots(
    shard_of: np.ndarray, slot_bytes: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Return a balanced slot-to-shard mapping that reassigns few slots.

    Slots without a valid shard are assigned, largest first, to the least-loaded shard; empty ones
    are assigned round-robin to balance future records. The least-loaded shard then repeatedly
    receives the slot whose move reduces the load variance most.
    """
    shard_of = shard_of.copy()
    loads = np.zeros(num_shards, np.int64)
    is_assigned = (shard_of >= 0) & (shard_of < num_shards)
    np.add.at(loads, shard_of[is_assigned], slot_bytes[is_assigned])
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        shard_of[slot] = loads.argmin() if slot_bytes[slot] else slot % num_shards
        loads[shard_of[slot]] += slot_bytes[slot]

    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        gains = (
            loads[shard_of] - loads[least_loaded] - slot_bytes
        ) * slot_bytes.astype(np.float64)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[shard_of[slot]] -= slot_bytes[slot]
        loads[least_loaded] += slot_bytes[slot]
        shard_of[slot] = least_loaded
    return shard_of


def _find_skewed_text_hashes(records: DataFrame, num_shards: int) -> list[int]:
    target_shard_bytes = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
    size_by_hash = records.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return [
        row.text_hash
        for row in size_by_hash.where(F.col("size") > target_shard_bytes).collect()
    ]


def _virtual_slot(slots: int, skewed_hashes: list[int], key: str) -> Column:
    text_hash = F.col("text_hash")
    slot_hash = F.when(
        text_hash.isin(skewed_hashes), F.xxhash64(text_hash, key)
    ).otherwise(text_hash)
    return F.pmod(slot_hash, F.lit(slots)).cast("int")
