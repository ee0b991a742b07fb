"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import os
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np

REMOVED_TOKEN = -1
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_byte_bpe(path: str) -> str:
    """Read a tokenizer file's JSON text. Raise ``ValueError`` unless it is plain byte-level BPE."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in model_options)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer_json


class Vocabulary:
    """Tokens and merge rules parsed from the JSON returned by ``read_byte_bpe``."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        byte_chars = bytes_to_unicode()
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = [vocab[char] for char in byte_chars]
        self.tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
            if token not in self.special
        }
        self.size = max([*self.tokens, *self.special.values()]) + 1

        # Ranks are stored left-shifted so that ``rank | pos`` orders the heap by rank, then
        # position. The last dict stays empty because REMOVED_TOKEN (-1) indexes it.
        self._ranks: list[dict[int, int]] = [{} for _ in range(self.size + 1)]
        self._products = [REMOVED_TOKEN]
        for rank, merge in enumerate(config["model"]["merges"], start=1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocab[left]][vocab[right]] = rank << POSITION_BITS
            self._products.append(vocab[left + right])

    def merges(self) -> np.ndarray:
        """Return the left, right and merged token ids of each merge rule, ordered by rank."""
        ranked = sorted(
            (rank, left, right, self._products[rank >> POSITION_BITS])
            for left, right_ranks in enumerate(self._ranks)
            for right, rank in right_ranks.items()
        )
        return np.array(ranked, np.int64).reshape(-1, 4)[:, 1:]

    def symbols(self, content: bytes) -> list[int]:
        """Return one id per byte plus REMOVED_TOKEN, the linked list's head and tail sentinel."""
        return [*map(self.byte_ids.__getitem__, content), REMOVED_TOKEN]

    def merge(self, symbols: list[int]) -> int:
        """Apply BPE merges in place and return their count. Consumed symbols become REMOVED_TOKEN.

        A heap yields the adjacent pair of lowest rank, leftmost first, and a doubly linked list
        finds its neighbours, so a word of n bytes takes O(n log n) steps.
        """
        ranks, merged_ids = self._ranks, self._products
        size = len(symbols) - 1
        heap = [
            rank | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1]))
        ]
        heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        num_merges = 0
        while heap:
            entry = heappop(heap)
            pos = entry & POSITION_MASK
            right = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right]) != entry - pos:
                continue
            symbols[pos] = merged_id = merged_ids[entry >> POSITION_BITS]
            symbols[right] = REMOVED_TOKEN
            next_pos[pos] = right = next_pos[right]
            prev_pos[right] = pos
            left = prev_pos[pos]
            num_merges += 1
            if rank := ranks[merged_id].get(symbols[right]):
                heappush(heap, rank | pos)
            if rank := ranks[symbols[left]].get(merged_id):
                heappush(heap, rank | left)
        return num_merges


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a vocabulary file.

    Visible Latin-1 characters map to themselves, and the other bytes count up from U+0100.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(substitutes)) for byte in range(0x100)
    ]
