"""Best-fit decreasing vector bin packing of token chunks into training sequences.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of its chunks'
squared lengths). Chunks are processed longest first. Each is assigned to the sequence that
satisfies all three limits and is left with the smallest weighted norm of residual capacity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.operators.numbering import with_row_number
from shiplag.sources.storage import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight of each unused fraction in the residual norm.

    ``attention`` defaults to the cost of a single chunk that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError("Capacities must be at least 1 and weights at least 0.")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits as a vector."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)


def pack_chunks(
    chunks: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    tie_break: Sequence[str] = ("doc_id", "piece"),
    length: str = "length",
    group_pieces: int = 32_768,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Chunks are sorted by length and distributed round-robin into groups of at most
    ``group_pieces``, so all groups have the same length distribution. Each group is packed by one
    task. Only the lengths are sent to Python workers, not the chunk contents.

    Null and negative lengths are treated as 0. A chunk that exceeds a limit on its own gets its
    own sequence. Duplicate rows are preserved. Chunks of equal length are ordered by
    ``tie_break``, which makes the result independent of the input partitioning.
    """
    if group_pieces < 1:
        raise ValueError("group_pieces must be at least 1.")
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = materialize(
        chunks.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("piece")
        ),
        "pieces",
    )
    chunk_lengths = indexed_chunks.select(
        "row",
        F.greatest(F.col("piece")[length].cast("long"), F.lit(0)).alias("tokens"),
        F.struct(*(F.col("piece")[name] for name in tie_break), "row").alias("tie"),
    )
    num_groups = max(1, math.ceil(indexed_chunks.count() / group_pieces))
    ranked = with_row_number(chunk_lengths, [F.desc("tokens"), "tie"], "rank")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bins, offsets = best_fit(group["tokens"].to_numpy(), capacity)
        base_id = group["group"][0].as_py() * group_pieces
        return pa.table(
            {"row": group["row"], "sequence_id": base_id + bins, "offset": offsets}
        )

    assignments = (
        ranked.select(
            "row", "tokens", "rank", ((F.col("rank") - 1) % num_groups).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    return indexed_chunks.join(assignments, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with binary ``ids`` and ``segments``.

    The size of each collected list is bounded by the sequence capacity.
    """
    fields = ("offset", "length", key, "piece")
    chunks_by_sequence = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields, "ids"))).alias("parts")
    )
    return chunks_by_sequence.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin index and offset. ``lengths`` must be sorted in descending order.

    Adding a chunk to a bin only makes it a tighter fit for the next chunk of the same length, so
    bins are ranked once per run of equal lengths and filled in that order.
    """
    limits = capacity.limits[:, None]
    scale = np.array(capacity.weights)[:, None] / limits
    residual = np.repeat(limits, len(lengths), axis=1)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(lengths, prepend=-1)), len(lengths)]
    ):
        size, num_chunks = lengths[start], end - start
        demand = np.array([[size], [1], [size * size]])
        slack = residual[:, :num_bins] - demand
        feasible_bins = np.flatnonzero((slack >= 0).all(axis=0))
        norms = np.linalg.norm(slack[:, feasible_bins] * scale, axis=0)
        best_bins = feasible_bins[np.argsort(norms, kind="stable")[:num_chunks]]
        ranked = np.concatenate([best_bins, np.arange(num_bins, num_bins + num_chunks)])

        max_per_dim = np.where(
            demand > 0, residual[:, ranked] // np.maximum(demand, 1), num_chunks
        )
        max_per_bin = np.maximum(max_per_dim.min(axis=0), 1)
        bin_starts = np.cumsum(max_per_bin) - max_per_bin
        assigned_counts = np.clip(num_chunks - bin_starts, 0, max_per_bin)

        bins[start:end] = assigned_bins = np.repeat(ranked, assigned_counts)
        index_in_bin = np.arange(num_chunks) - np.repeat(bin_starts, assigned_counts)
        offsets[start:end] = (
            capacity.tokens - residual[0, assigned_bins] + index_in_bin * size
        )
        residual[:, ranked] -= demand * assigned_counts
        num_bins = max(num_bins, assigned_bins.max() + 1)
    return bins, offsets
