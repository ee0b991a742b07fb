"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Each tree is one training sample. Its nodes are turns, and its tokens are laid out depth-first:

- ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token. Positions are relative
  to the start of the token's own conversation, and the mask selects the assistant's texts.
- ``nodes`` holds each turn's token span (``start``, ``end``), its ``parent`` (-1 for the root)
  and its ``ancestors``: the spans it attends to, in addition to causal attention within the turn.
- ``conversations`` holds each conversation's ``conv_id``, ``part`` and last node (``leaf``).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shiplag.llm import chat_template
from shiplag.llm.bpe import BYTES_PER_CALL, Decoder, Encoder
from shiplag.llm.columns import slices, text_or_empty
from shiplag.llm.joins import null_safe_join
from shiplag.llm.vocabulary import read_byte_bpe
from shiplag.operators.numbering import with_row_number
from shiplag.sources.storage import materialize

Turn = tuple[str, str]
Tokens = tuple[np.ndarray, np.ndarray]
Chat = list[tuple[Turn, Tokens]]

MAX_TURNS = 1_024
ROWS_PER_BATCH = 128
NAME = {"conv_id": pa.int64(), "part": pa.int64()}
SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
NODE_TYPE = pa.struct(
    [
        *SPAN_FIELDS,
        ("parent", pa.int32()),
        ("ancestors", pa.list_(pa.struct(SPAN_FIELDS))),
    ]
)
TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(NODE_TYPE),
        "conversations": pa.list_(pa.struct([*NAME.items(), ("leaf", pa.int32())])),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        **NAME,
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    max_tokens: int = 16_384,
    max_turns: int = MAX_TURNS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Build prefix trees from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Sorting conversations by their turns puts them in depth-first order. A new tree starts in each
    partition, when the first turn changes, and when the token or conversation count would exceed
    ``max_tokens``, so a very common prefix is spread across many trees and tasks.

    Conversations longer than ``max_turns`` are split into parts of that many turns, numbered from 0
    and formatted as separate conversations. A part exceeding ``max_tokens`` is not split further.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Every
    row is a turn: null turn numbers sort last, and ties are broken by role and text.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1.")
    definition = turns.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer))

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        chunks = (chunk for batch in batches for chunk in slices(batch, BYTES_PER_CALL))
        chats = (
            chat for chunk in chunks for chat in _tokenise(chunk, encoder, trained_role)
        )
        return _to_record_batches(
            (tree.as_row() for tree in _build_trees(chats, max_tokens)), TREE_SCHEMA
        )

    turn_hashes = F.transform("turns", lambda turn: F.xxhash64(turn))
    sorted_chats = _group_turns(turns, max_turns).orderBy(turn_hashes, *NAME)
    return sorted_chats.mapInArrow(
        build_partition_trees, from_arrow_schema(TREE_SCHEMA)
    )


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each conversation in the trees from the tokens its last turn attends to.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its parsed ``turns``, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """
    definition = trees.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(definition.value)
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        return _to_record_batches(
            (row for tree in tree_rows for row in _decode_tree(tree, decoder)),
            CONVERSATION_SCHEMA,
        )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return projected.mapInArrow(
        decode_partition, from_arrow_schema(CONVERSATION_SCHEMA)
    )


def _group_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Collect each part's turns in order. Long conversations are split by distributed numbering."""
    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct(F.col("turn").isNull(), "turn", message.alias("said")).alias("placed"),
    )
    counts = rows.groupBy("conv_id").count()
    oversized = materialize(
        counts.where(F.col("count") > max_turns).drop("count"), "overlong"
    )
    unsplit = null_safe_join(rows, oversized, ["conv_id"], "left_anti").withColumn(
        "part", F.lit(0)
    )

    numbered = with_row_number(
        null_safe_join(rows, oversized, ["conv_id"]), rows.columns, "number"
    )
    starts = numbered.groupBy("conv_id").agg(F.min("number").alias("start"))
    part = F.floor((F.col("number") - F.col("start")) / max_turns)
    split = null_safe_join(numbered, starts, ["conv_id"]).select(*rows.columns, part)
    sorted_turns = F.sort_array(F.collect_list("placed"))["said"]
    return unsplit.union(split).groupBy(*NAME).agg(sorted_turns.alias("turns"))


@dataclass
class _PrefixTree:
    """A prefix tree of turns. Conversations must be added in depth-first order."""

    size: int = 0
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    _arrays: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    _path: list[tuple[Turn, int]] = field(default_factory=list)

    def shared_turns(self, chat: Chat) -> int:
        """Count the leading turns that ``chat`` shares with the last conversation added."""
        mismatches = (
            i for i, (new, old) in enumerate(zip(chat, self._path)) if new[0] != old[0]
        )
        return next(mismatches, min(len(chat), len(self._path)))

    def add(self, key: dict, prefix_len: int, suffix: Chat) -> None:
        """Add a conversation that branches off the previous one after ``prefix_len`` turns."""
        del self._path[prefix_len:]
        for turn, (ids, mask) in suffix:
            parent = self._path[-1][1] if self._path else -1
            ancestors = _attention_spans(self.nodes[parent]) if self._path else []
            position = sum(span["end"] - span["start"] for span in ancestors)
            start, self.size = self.size, self.size + len(ids)
            self._path.append((turn, len(self.nodes)))
            self._arrays.append(
                (ids, position + np.arange(len(ids), dtype=np.int32), mask)
            )
            self.nodes.append(
                dict(start=start, end=self.size, parent=parent, ancestors=ancestors)
            )
        self.conversations.append({**key, "leaf": self._path[-1][1]})

    def as_row(self) -> dict:
        arrays = map(np.concatenate, zip(*self._arrays))
        return dict(zip(TREE_SCHEMA.names, [*arrays, self.nodes, self.conversations]))


def _attention_spans(node: dict) -> list[dict]:
    """Return the token spans of a node and its ancestors, merging adjacent spans."""
    spans = list(node["ancestors"])
    start = node["start"]
    if spans and spans[-1]["end"] == start:
        start = spans.pop()["start"]
    return [*spans, {"start": start, "end": node["end"]}]


def _tokenise(
    batch: pa.RecordBatch, encoder: Encoder, trained_role: str
) -> Iterator[tuple[dict, Chat]]:
    """Return each row's key and turns, with ids and loss masks. Encodes each distinct turn once."""
    turns = list(
        zip(*(column.to_pylist() for column in batch["turns"].flatten().flatten()))
    )
    distinct_turns = list(dict.fromkeys(turns))
    encoded = encoder(
        [part for turn in distinct_turns for part in chat_template.format_turn(*turn)]
    )
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()
    # Only the body can contribute to the loss, never the header or end marker.
    loss_flags = [(False, role == trained_role, False) for role, _ in distinct_turns]
    mask = np.repeat(loss_flags, np.diff(offsets))
    tokens_by_turn = {
        turn: (ids[start:end].copy(), mask[start:end].copy())
        for turn, (start, end) in zip(distinct_turns, pairwise(offsets[::3].tolist()))
    }
    encoded_turns = ((turn, tokens_by_turn[turn]) for turn in turns)
    keys = batch.select(list(NAME)).to_pylist()
    sizes = batch["turns"].value_lengths().to_pylist()
    return ((key, list(islice(encoded_turns, size))) for key, size in zip(keys, sizes))


def _build_trees(
    chats: Iterable[tuple[dict, Chat]], max_tokens: int
) -> Iterator[_PrefixTree]:
    tree = _PrefixTree()
    for key, chat in chats:
        prefix_len = tree.shared_turns(chat)
        new_tokens = sum(len(ids) for _, (ids, _) in chat[prefix_len:])
        is_full = (new_tokens and tree.size + new_tokens > max_tokens) or len(
            tree.conversations
        ) >= max_tokens
        if tree.nodes and (is_full or not prefix_len):
            yield tree
            tree, prefix_len = _PrefixTree(), 0
        tree.add(key, prefix_len, chat[prefix_len:])
    if tree.nodes:
        yield tree


def _decode_tree(tree: pa.StructScalar, decoder: Decoder) -> Iterator[dict]:
    ids = tree["token_ids"].values.to_numpy()
    mask = tree["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in tree["conversations"].as_py():
        spans = _attention_spans(tree["nodes"][conversation["leaf"]].as_py())
        token_idx = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in spans]
        )
        loss_idx = token_idx[mask[token_idx]]
        formatted, loss_text = decoder(
            ids[np.concatenate([token_idx, loss_idx])], [len(token_idx), len(loss_idx)]
        )
        yield {
            "conv_id": conversation["conv_id"],
            "part": conversation["part"],
            "formatted": formatted,
            "turns": chat_template.parse_turns(formatted),
            "loss_text": chat_template.unescape(loss_text),
        }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
