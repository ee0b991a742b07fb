"""Exact Hamming radius search over 64-bit fingerprints, using tiled comparison.

The difference in popcount is a lower bound on Hamming distance. Fingerprints with equal popcounts
are grouped into tiles, tile pairs whose popcounts differ by more than the radius are pruned, and
the remaining pairs are compared exhaustively with NumPy's XOR and bit count.

Summing the popcount differences of separate segments of the 64 bits gives a much tighter bound.
The number of segments grows logarithmically with the row count, so each fingerprint is compared
with a slowly growing number of tiles. A single popcount would leave a third of all fingerprints as
candidates.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.llm.components import build_spanning_forest
from shiplag.llm.joins import null_safe_join
from shiplag.operators.joins import lookup_join
from shiplag.sources.storage import materialize

BITS = 64
TILE_SIZE = 1024
MAX_BUFFERED_EDGES = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges connecting exactly the fingerprints reachable by hops of up to ``radius`` bits.

    ``fingerprints`` must have a distinct, non-null ``fingerprint`` column and is scanned three
    times. Each task reduces its matching pairs to a spanning forest.
    """
    if not 0 <= radius <= BITS or tile_size < 1:
        raise ValueError(
            f"radius must lie between 0 and {BITS}, and tile_size be at least 1."
        )
    widths = choose_segment_widths(fingerprints.count(), radius, tile_size)
    base = max(widths) + radius + 1
    tiles = materialize(
        _build_tiles(fingerprints, _cell_id(widths, base), tile_size), "tiles"
    )
    pairs = _candidate_tile_pairs(
        tiles.select("tile"), _neighbour_cell_offsets(len(widths), base, radius)
    )
    for side in ("left", "right"):
        members = tiles.select(
            F.col("tile").alias(f"{side}_tile"), F.col("members").alias(side)
        )
        pairs = null_safe_join(pairs, members, [f"{side}_tile"])
    edges = pairs.select("left", "right").mapInArrow(
        lambda batches: _compare_tile_batches(batches, radius), "one long, other long"
    )
    # A retried task may build a different forest, and a shuffle could mix the two and lose an edge.
    return materialize(edges, "forest")


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return the unequal fingerprint pairs from two tiles within the radius, as a 2 x n array."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    pairs = np.stack([left[rows], right[columns]])
    return pairs[:, pairs[0] != pairs[1]]


def choose_segment_widths(count: int, radius: int, tile_size: int) -> list[int]:
    """Choose segment widths that minimise tile comparisons for ``count`` random fingerprints."""

    def estimate_candidate_tiles(widths: list[int]) -> float:
        same_cell_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        num_neighbour_cells = sum(
            2**k * math.comb(len(widths), k) * math.comb(radius, k)
            for k in range(radius + 1)
        )
        return num_neighbour_cells * max(1.0, count * same_cell_prob / tile_size)

    splits = (
        [(BITS + i) // segments for i in range(segments)] for segments in range(1, 17)
    )
    return min(splits, key=estimate_candidate_tiles)


def _cell_id(widths: list[int], base: int) -> Column:
    """Encode a fingerprint's segment popcounts as the digits of one integer in the given base."""
    popcounts = (
        F.bit_count(
            F.shiftrightunsigned(F.shiftleft("fingerprint", start), BITS - width)
        )
        for start, width in zip(accumulate(widths, initial=0), widths)
    )
    return sum(
        popcount.cast("long") * base**digit for digit, popcount in enumerate(popcounts)
    )


def _neighbour_cell_offsets(segments: int, base: int, radius: int) -> list[int]:
    """Return the id offsets from a cell to itself and to every higher cell within the radius."""
    distance_by_offset = {0: 0}
    for digit in range(segments):
        distance_by_offset = {
            offset + delta * base**digit: distance + abs(delta)
            for offset, distance in distance_by_offset.items()
            for delta in range(distance - radius, radius - distance + 1)
        }
    return sorted(offset for offset in distance_by_offset if offset >= 0)


def _build_tiles(fingerprints: DataFrame, cell: Column, tile_size: int) -> DataFrame:
    """Hash-partition each cell's fingerprints into tiles of about ``tile_size``."""
    with_cell = fingerprints.select("fingerprint", cell.alias("cell"))
    tile_counts = with_cell.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).alias("part")
    return (
        lookup_join(with_cell, tile_counts, "cell")
        .groupBy(F.struct("cell", part).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _candidate_tile_pairs(tiles: DataFrame, offsets: list[int]) -> DataFrame:
    """Return each tile pair with popcounts within the radius once, without a cross join."""
    neighbours = F.transform(F.lit(offsets), lambda offset: F.col("tile.cell") + offset)
    left = tiles.select(
        F.col("tile").alias("left_tile"), F.explode(neighbours).alias("cell")
    )
    right = tiles.select(F.col("tile").alias("right_tile"), "tile.cell")
    return (
        left.join(right, "cell")
        .where(F.col("left_tile") <= F.col("right_tile"))
        .drop("cell")
    )


def _compare_tile_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    def build_forest_batch(edges: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(build_spanning_forest(np.hstack(edges))), ["one", "other"]
        )

    buffer, num_edges = [], 0
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            pairs = compare_tiles(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if pairs.size:
                buffer.append(pairs)
                num_edges += pairs.shape[1]
            if num_edges >= MAX_BUFFERED_EDGES:
                yield build_forest_batch(buffer)
                buffer, num_edges = [], 0
    if buffer:
        yield build_forest_batch(buffer)
