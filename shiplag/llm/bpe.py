"""Byte-level BPE encoding and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them. The encoder splits
each word at these forced boundaries, encodes the fragments separately and concatenates the results.
Fragments are independent, so merging is vectorised across texts, one merge per fragment per round.
"""

from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplag.llm.columns import map_slices, text_or_empty
from shiplag.llm.vocabulary import (
    REMOVED_TOKEN,
    POSITION_BITS,
    POSITION_MASK,
    Vocabulary,
    read_byte_bpe,
)
from shiplag.llm.words import WordSplitter

# Target input size per encoder call. Each distinct word is encoded only once per call.
BYTES_PER_CALL = 1 << 20
# Lockstep merging is quadratic in fragment length, so longer fragments use a heap-based merge.
MAX_LOCKSTEP_LENGTH = 64


def encode(
    docs: DataFrame, tokenizer: str, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add the untruncated token ids of each text, or an empty array for null. Does not shuffle.

    Special token strings in the text map to their ids. No tokens are prepended or appended.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer))

    def make_encode_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = Encoder(definition.value)
        return lambda texts: encoder(texts.to_pylist())

    ids = map_slices(text_or_empty(text), make_encode_fn, "array<int>", BYTES_PER_CALL)
    return docs.withColumn(output, ids)


def decode(
    docs: DataFrame, tokenizer: str, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add the decoded text of each id array, including special tokens. Does not shuffle.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer))

    def make_decode_fn() -> Callable[[pa.Array], pa.Array]:
        decoder = Decoder(definition.value)

        def decode_batch(batch: pa.Array) -> pa.Array:
            flat_ids = (
                batch.flatten().cast(pa.int64()).fill_null(REMOVED_TOKEN).to_numpy()
            )
            return pa.array(
                decoder(flat_ids, batch.value_lengths().to_numpy()), pa.string()
            )

        return decode_batch

    id_arrays = F.coalesce(ids, F.array().cast("array<int>"))
    return docs.withColumn(output, map_slices(id_arrays, make_decode_fn, "string"))


class Encoder:
    """Encodes texts as token ids. Stateless between calls."""

    def __init__(self, definition: str) -> None:
        self._vocabulary = vocabulary = Vocabulary(definition)
        self._joinable = _mergeable_byte_pairs(vocabulary.tokens.values())
        self._byte_ids = np.array(vocabulary.byte_ids)
        left, right, self._products = vocabulary.merges().T
        self._pairs = pd.Index(left << POSITION_BITS | right)
        self._split = WordSplitter(vocabulary.special)
        self._special_strings = pa.array(list(vocabulary.special), pa.string())
        self._special_ids = pa.array(
            zip(vocabulary.special.values()), pa.list_(pa.int32())
        )

    def __call__(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = self._split(texts)
        encodings = pa.concat_arrays(
            [self._special_ids, self._encode_words(words.dictionary)]
        )
        bpe_indices = np.arange(len(self._special_ids), len(encodings))
        indices = pc.coalesce(
            pc.index_in(words.dictionary, self._special_strings), bpe_indices
        )
        ids_by_word = encodings.take(indices.take(words.indices))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def forced_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return the split offsets between bytes that are never adjacent in any token."""
        return np.flatnonzero(~self._joinable[content[:-1], content[1:]]) + 1

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        content, word_offsets = _get_bytes_and_offsets(words)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[word_offsets] = is_boundary[self.forced_cuts(content)] = True
        boundaries = np.flatnonzero(is_boundary)

        # End each fragment with a REMOVED_TOKEN sentinel, which shifts each boundary by its index.
        symbols = np.insert(self._byte_ids[content], boundaries[1:], REMOVED_TOKEN)
        shifted_boundaries = boundaries + np.arange(len(boundaries))
        self._merge(symbols, shifted_boundaries)

        remaining = np.flatnonzero(symbols != REMOVED_TOKEN)
        offsets = remaining.searchsorted(
            shifted_boundaries[boundaries.searchsorted(word_offsets)]
        )
        ids = symbols[remaining]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def _merge(self, symbols: np.ndarray, boundaries: np.ndarray) -> None:
        """Apply merges to each fragment in place, marking consumed symbols as REMOVED_TOKEN."""
        sizes = np.diff(boundaries)
        is_short = sizes <= MAX_LOCKSTEP_LENGTH
        for start, end in zip(boundaries[:-1][~is_short], boundaries[1:][~is_short]):
            fragment = symbols[start:end].tolist()
            self._vocabulary.merge(fragment)
            symbols[start:end] = fragment

        active = np.flatnonzero(np.repeat(is_short, sizes))
        sizes = sizes[is_short]
        ranks = self._ranks(symbols[active], np.roll(symbols[active], -1))
        while len(active):
            best = np.minimum.reduceat(
                ranks | np.arange(len(active)), np.cumsum(sizes) - sizes
            )
            can_merge = best >> POSITION_BITS < len(self._products)
            best = best[can_merge]
            pos = best & POSITION_MASK
            merged_ids = self._products[best >> POSITION_BITS]
            symbols[active[pos]], symbols[active[pos + 1]] = merged_ids, REMOVED_TOKEN
            ranks[pos - 1] = self._ranks(symbols[active[pos - 1]], merged_ids)
            ranks[pos] = self._ranks(merged_ids, symbols[active[pos + 2]])
            keep_mask = np.repeat(can_merge, sizes)
            keep_mask[pos + 1] = False
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            sizes = sizes[can_merge] - 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return merge ranks, shifted to leave room for a position. Unmergeable pairs rank last."""
        ranks = self._pairs.get_indexer(left << POSITION_BITS | right)
        return np.where(ranks < 0, len(self._products), ranks) << POSITION_BITS


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, definition: str) -> None:
        vocabulary = Vocabulary(definition)
        id_to_bytes = vocabulary.tokens | {
            i: text.encode() for text, i in vocabulary.special.items()
        }
        self._unknown = vocabulary.size
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)]
        )

    def __call__(self, ids: np.ndarray, lengths: Sequence[int]) -> list[str]:
        """Decode a flat array of ids, where ``lengths`` gives the token count of each text."""
        safe_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        content, token_offsets = _get_bytes_and_offsets(self._spellings.take(safe_ids))
        offsets = token_offsets[np.cumsum([0, *lengths])]
        return [
            str(content[start:end], "utf-8", "replace")
            for start, end in pairwise(offsets)
        ]


def _mergeable_byte_pairs(tokens: Collection[bytes]) -> np.ndarray:
    """Build a 256 x 256 lookup table of the ordered byte pairs that are adjacent in some token."""
    content = np.frombuffer(b"".join(tokens), np.uint8)
    pair_starts = np.delete(
        np.arange(len(content)), np.cumsum(list(map(len, tokens))) - 1
    )
    mergeable = np.zeros((256, 256), bool)
    mergeable[content[pair_starts], content[pair_starts + 1]] = True
    return mergeable


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and the value offsets into it."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
