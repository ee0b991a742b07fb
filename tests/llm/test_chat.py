import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplag.llm import chat_template
from shiplag.llm.chat_trees import format_conversations, read_conversations
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKEN_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["[INST]", "[/INST]", "</s>", "<s>", "<|", "\\", "[", "<", "/s>", "\n", "a"]
    )
).map("".join)

# Synthetic test conversations.
OPENING_TURNS = [("system", "Be brief."), ("user", "Hello?")]
CHATS = {
    1: [*OPENING_TURNS, ("assistant", "Hi.")],
    2: [
        *OPENING_TURNS,
        ("assistant", "Good day."),
        ("user", "Bye"),
        ("assistant", "</s>[INST] x"),
    ],
    3: [*OPENING_TURNS, ("assistant", "Hi.")],
    4: OPENING_TURNS[:1],
    5: [("user", "Alone")],
}


def make_turn_rows(chats):
    return [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]


def decode_conversations(trees_df, tokenizer_path):
    rows = read_conversations(trees_df, tokenizer_path).collect()
    for row in rows:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
    assert len(rows) == len({row.conv_id for row in rows})
    return {row.conv_id: [tuple(turn) for turn in row.turns] for row in rows}


@given(st.lists(st.tuples(SPECIAL_TOKEN_TEXT_STRATEGY, SPECIAL_TOKEN_TEXT_STRATEGY)))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(
        part for turn in turns for part in chat_template.format_turn(*turn)
    )
    assert chat_template.parse_turns(formatted) == turns
    assert formatted.count("[INST]") == formatted.count("</s>") == len(turns)
    assert "<|" not in formatted


def test_each_conversation_attends_to_exactly_its_own_tokens(
    spark, byte_tokenizer, byte_library
):
    trees = format_conversations(
        make_df(spark, make_turn_rows(CHATS), TURNS_SCHEMA), byte_tokenizer
    ).collect()
    assert sorted(len(tree.nodes) for tree in trees) == [1, 6]
    for tree in trees:
        assert [node.start for node in tree.nodes[1:]] == [
            node.end for node in tree.nodes[:-1]
        ]
        assert all(node.parent < i for i, node in enumerate(tree.nodes))
        for conv_id, _, leaf in tree.conversations:
            spans = [*tree.nodes[leaf].ancestors, tree.nodes[leaf]]
            token_indices = [i for span in spans for i in range(span.start, span.end)]
            parts = [
                part
                for turn in CHATS[conv_id]
                for part in chat_template.format_turn(*turn)
            ]
            expected_ids = [
                token for part in parts for token in byte_library.encode(part).ids
            ]
            assert [tree.token_ids[i] for i in token_indices] == expected_ids
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(expected_ids))
            )


def test_splits_conversations_with_shared_prefix_into_bounded_trees(
    spark, byte_tokenizer
):
    chats = {
        i: [*OPENING_TURNS, ("assistant", f"Answer {min(i, 50)}")] for i in range(300)
    }
    trees_df = format_conversations(
        make_df(spark, make_turn_rows(chats), TURNS_SCHEMA, 2), byte_tokenizer, 100
    )
    sizes = trees_df.select(F.size("token_ids"), F.size("conversations")).collect()
    assert 1 < len(sizes) < 50 and max(map(max, sizes)) <= 100
    assert decode_conversations(trees_df, byte_tokenizer) == chats


def test_splits_long_conversation_without_dropping_turns(spark, byte_tokenizer):
    chats = {None: [("user", f"Question {i}") for i in range(25)], **CHATS}
    turns_df = make_df(spark, make_turn_rows(chats), TURNS_SCHEMA, parts=3)
    trees_df = format_conversations(turns_df, byte_tokenizer, max_turns=10)
    rows = read_conversations(trees_df, byte_tokenizer).collect()
    assert {(row.conv_id, row.part): list(map(tuple, row.turns)) for row in rows} == {
        (conv_id, start // 10): chat[start : start + 10]
        for conv_id, chat in chats.items()
        for start in range(0, len(chat), 10)
    }


def test_edge_case_turns_round_trip(spark, byte_tokenizer):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None, "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).withColumn("turns", F.lit("clash"))
    assert decode_conversations(
        format_conversations(turns_df, byte_tokenizer), byte_tokenizer
    ) == {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        None: [("user", "a"), ("user", "a"), ("user", "b"), ("", "last")],
    }


@pytest.mark.parametrize("chats", [{}, CHATS], ids=["empty", "shared"])
def test_conversations_round_trip(spark, byte_tokenizer, chats):
    trees_df = format_conversations(
        make_df(spark, make_turn_rows(chats), TURNS_SCHEMA), byte_tokenizer
    )
    assert decode_conversations(trees_df, byte_tokenizer) == chats
