"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplag.llm.columns import map_slices, text_or_empty
from shiplag.llm.components import connected_components
from shiplag.llm.hamming import BITS, TILE_SIZE, find_near_duplicate_edges
from shiplag.llm.joins import document_key, keep_documents, split_by_hash_filter
from shiplag.operators.joins import lookup_join
from shiplag.sources.storage import materialize

HASH_SEED = 42


def simhash(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the SimHash of the full text: the bits set in over half of its shingles' XXH64s.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than
    ``shingle_size`` words is a single shingle. Text that is null or has no words hashes to 0.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast("binary").to_pylist()
        return pa.array(
            [_fingerprint(content, shingle_size) for content in contents], pa.int64()
        )

    return map_slices(text_or_empty(text), lambda: compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 2,
    key: str = "doc_id",
    text: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (a long) and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``radius`` are connected by an edge. ``component_id`` is
    the smallest id in the connected component, and is null only if all of its ids are null.
    """
    rows = _materialize_fingerprints(docs, shingle_size, key, text)
    return lookup_join(
        rows, _find_canonical_documents(rows, radius, tile_size), "fingerprint"
    ).select(
        F.col("document.id").alias(key),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    radius: int = 2,
    key: str = "doc_id",
    text: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, keeping the smallest id.

    Only candidate duplicates are shuffled. ``docs`` is scanned three times, so materialize it
    first if it is expensive to compute or non-deterministic.
    """
    rows = _materialize_fingerprints(docs, shingle_size, key, text)
    first_by_root = _first_document_by_root(
        _find_component_roots(rows, radius, tile_size)
    )
    canonical_docs = materialize(
        first_by_root.select(F.col("first").alias("document")), "keepers"
    )
    doc_hash = F.xxhash64(document_key(key, text))
    passthrough, candidates = split_by_hash_filter(
        docs, doc_hash, _find_duplicate_hashes(rows, canonical_docs)
    )
    return passthrough.union(keep_documents(candidates, canonical_docs, key, text))


def _fingerprint(content: bytes, shingle_size: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _materialize_fingerprints(
    docs: DataFrame, shingle_size: int, key: str, text: str
) -> DataFrame:
    rows = docs.select(
        document_key(key, text), simhash(text, shingle_size).alias("fingerprint")
    )
    return materialize(rows, "fingerprints")


def _find_component_roots(rows: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest document key and its component root."""
    first_by_fingerprint = rows.groupBy("fingerprint").agg(
        F.min("document").alias("document")
    )
    nodes = materialize(first_by_fingerprint, "distinct")
    roots = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), radius, tile_size)
    )
    components = lookup_join(
        nodes, roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return components.withColumn("root", F.coalesce("root", "fingerprint"))


def _first_document_by_root(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("document").alias("first"))


def _find_duplicate_hashes(rows: DataFrame, canonical_docs: DataFrame) -> DataFrame:
    """Return, as ``code``, document hashes more frequent in ``rows`` than in ``canonical_docs``."""
    doc_hash = F.xxhash64("document").alias("code")
    deltas = rows.select(doc_hash, F.lit(1).alias("surplus")).union(
        canonical_docs.select(doc_hash, F.lit(-1))
    )
    net_counts = deltas.groupBy("code").agg(F.sum("surplus").alias("surplus"))
    return net_counts.where(F.col("surplus") > 0).select("code")


def _find_canonical_documents(
    rows: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Map each distinct fingerprint to its component's canonical document, in column ``first``."""
    components = _find_component_roots(rows, radius, tile_size)
    return lookup_join(components, _first_document_by_root(components), "root").select(
        "fingerprint", "first"
    )
