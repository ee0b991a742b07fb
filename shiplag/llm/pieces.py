"""Tokenize documents and split them into chunks that fit in a training sequence."""

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiplag.llm.columns import BoundedCache, map_slices, text_or_empty
from shiplag.llm.vocabulary import bytes_to_unicode

ID_BYTES = 4
MAYBE_UNASSIGNED_PATTERN = re.compile(r"[^\x00-\u0377]")

# Configuration used by common tokenizers that lowercase text and drop whitespace.
LOWER_CASE_WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWER_CASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
LOWER_CASE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": LOWER_CASE_WORD},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per chunk, without a shuffle.

    The output columns are ``key``, ``piece`` (the zero-based chunk index), ``start``, ``length``
    and ``ids`` (binary, packed as little-endian unsigned 32-bit integers).

    Any ``tokenizers`` file is supported. ``eos_token_id`` is appended to every document, so null
    or empty text yields one single-token chunk. Only documents longer than ``max_tokens`` are
    split, and only the last chunk of a document can be shorter than that.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1.")
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    chunk_bytes = max_tokens * ID_BYTES
    packed_eos = _pack_ids([eos_token_id])

    def build_chunker() -> Callable[[pa.Array], pa.Array]:
        encode = build_text_encoder(tokenizer_broadcast.value)

        def chunk_text(document: str) -> list[bytes]:
            ids = encode(document) + packed_eos
            return [
                ids[start : start + chunk_bytes]
                for start in range(0, len(ids), chunk_bytes)
            ]

        return lambda texts: pa.array(
            map(chunk_text, texts.to_pylist()), pa.list_(pa.binary())
        )

    chunks = map_slices(text_or_empty(text), build_chunker, "array<binary>")
    return (
        docs.select(key, chunks.alias("_pieces"))
        .select(key, F.posexplode_outer("_pieces").alias("piece", "ids"))
        .select(
            key,
            "piece",
            (F.col("piece").cast("long") * max_tokens).alias("start"),
            (F.length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def build_text_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Build an encoder from text to packed token ids, with no added tokens, truncation or padding.

    ``tokenizers`` spends most of its time tracking offsets that are not needed here. For
    lowercasing word tokenizers, a fast path therefore splits ordinary text into words directly
    and caches the model's output for each distinct word.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_full_text(text: str) -> bytes:
        return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    if not _splits_into_lower_case_words(config):
        return encode_full_text

    model = tokenizer.model
    byte_map = bytes_to_unicode()
    pattern = regex.compile(LOWER_CASE_WORD)
    special_tokens = [token["content"] for token in config["added_tokens"]]

    def encode_span(span: bytes) -> bytes:
        """Encode a span delimited by ASCII whitespace. Letter-only spans skip the regex."""
        span_text = span.decode()
        if not span_text.isalpha() and (words := pattern.findall(span_text)) != [
            span_text
        ]:
            return b"".join([encode_cached(word.encode()) for word in words])
        if not span.isalpha():
            span_text = span.decode("latin-1").translate(byte_map)
        return _pack_ids([token.id for token in model.tokenize(span_text)])

    encode_cached = BoundedCache(encode_span).__getitem__

    def encode_by_word(text: str) -> bytes:
        if (
            any(token in text for token in special_tokens)
            or not unicodedata.is_normalized("NFC", text)
            or _has_unassigned_character(text)
        ):
            return encode_full_text(text)
        # The library lowercases each character independently, so it never emits a final sigma.
        lowercased = text.replace("Σ", "σ").lower()
        return b"".join(map(encode_cached, lowercased.encode().split()))

    return encode_by_word


def _has_unassigned_character(text: str) -> bool:
    """Check for unassigned code points, whose handling depends on a library's Unicode version."""
    return any(
        unicodedata.category(char) == "Cn"
        for char in set(MAYBE_UNASSIGNED_PATTERN.findall(text))
    )


def _splits_into_lower_case_words(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == LOWER_CASE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == LOWER_CASE_SPLITTERS
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
