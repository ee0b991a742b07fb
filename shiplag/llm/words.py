"""Byte-level BPE pre-tokenization: split texts into words, whose boundaries no merge can cross.

A word is a run of letters, numbers, whitespace or other characters. The last whitespace character
before such a run is a separate word, or that word's prefix if it is a plain space. English
contractions and the tokenizer's special tokens are separate words.
"""

import re
import sys
from collections.abc import Collection, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# One sample character per class: whitespace, letter, number and other.
CHAR_CLASSES = "\na1!"
WHITE_SPACE, NOT_SEEN = 0, -1


class WordSplitter:
    """Vectorized pre-tokenizer for batches of texts that avoids a Python object per word."""

    def __init__(self, special: Collection[str]) -> None:
        longest_first = sorted(special, key=len, reverse=True)
        self._special = set(special)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._kinds = np.full(sys.maxunicode + 1, NOT_SEEN, np.int8)

    def __call__(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts in order, and each text's offsets into that array."""
        text_parts = [self._special_pattern.split(text) for text in texts]
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = np.flatnonzero(
            self._word_starts(codes, list(chain.from_iterable(text_parts)))
        )

        utf8 = np.frombuffer(joined.encode(), np.uint8)
        is_char_start = np.append(utf8 & 0xC0 != 0x80, True)
        offsets = np.flatnonzero(is_char_start)[starts].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (offsets, utf8))
        )
        return words.dictionary_encode(), starts.searchsorted(
            np.cumsum([0, *map(len, texts)])
        )

    def _word_starts(self, codes: np.ndarray, parts: list[str]) -> np.ndarray:
        """Return a mask of word starts in the joined parts, with a trailing True for the end."""
        part_offsets = np.cumsum([0, *map(len, parts)])
        is_part_start = np.zeros(len(codes) + 1, bool)
        is_part_start[part_offsets] = True

        classes = self._kinds_of(codes)
        is_word_start = is_part_start.copy()
        is_class_change = (classes[:-1] != classes[1:]) & ~is_part_start[1:-1]
        is_word_start[1:-1] |= is_class_change & (codes[:-1] != ord(" "))
        is_word_start[:-2] |= is_class_change & (classes[:-1] == WHITE_SPACE)

        apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction[1:], start=1):
                matches = matches[~is_part_start[matches + offset]]
                matches = matches[codes[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
                False,
                True,
            )

        for start, part in zip(part_offsets.tolist(), parts):
            if part in self._special:
                is_word_start[start + 1 : start + len(part)] = False
        return is_word_start

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(codes)
        cache_misses = np.flatnonzero(classes == NOT_SEEN)
        for code in np.unique(codes[cache_misses]):
            self._kinds[code] = _classify_char(chr(code))
        classes[cache_misses] = self._kinds.take(codes[cache_misses])
        return classes


def _classify_char(char: str) -> int:
    """Return a character's class index, according to the Unicode version ``tokenizers`` uses."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        i for i, sample in enumerate(CHAR_CLASSES) if len(split(sample + char)) == 1
    )
