"""Tests for chat formatting and loss masking. The chat turns are synthetic."""

import hashlib
import os
from itertools import compress

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskgrove.llm.chat import ChatFormat, ChatTemplate, format_conversations
from riskgrove.llm.queries import compute_chat_digests
from riskgrove.sources.tables import create_local_df, read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>",
    "<|endoftext|>",
    "\\",
    "<",
    "/turn>",
    " ",
    "\n",
    "é🙂",
    "a.",
]
VOCABULARIES = [
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
]
edge_case_text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map(
    "".join
)


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat()


@pytest.fixture(scope="module", params=VOCABULARIES)
def any_chat(request) -> ChatFormat:
    return ChatFormat(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (transcript, assistant_text.encode())
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | edge_case_text_strategy, edge_case_text_strategy
        ),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_turns_round_trip_with_exact_loss_mask(any_chat, turns):
    chat = any_chat
    text, input_ids, loss_mask = chat.encode(*zip(*turns))
    assert chat.turns(text) == turns
    assert list(input_ids).count(chat.vocabulary.id_of("</turn>")) == len(turns)
    assert chat.vocabulary.id_of("<|endoftext|>") not in input_ids
    assistant_text = "".join(content for role, content in turns if role == "assistant")
    assert chat.learned_text(input_ids.tolist(), loss_mask) == assistant_text


def test_json_and_tiktoken_vocabularies_give_same_ids_and_mask(chat):
    json_chat = ChatFormat(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    roles = ["üser", "assistant"] * 2
    texts = [prose(1, 500), " 日本🙂\n\n", "", "".join(TEXT_FRAGMENTS)]
    for expected, actual in zip(
        chat.encode(roles, texts), json_chat.encode(roles, texts)
    ):
        assert list(expected) == list(actual)


@pytest.mark.parametrize("piece", [" ", "\n", "a"])
def test_encodes_long_character_run_without_truncation(chat, piece):
    content = piece * 1_100_000 + "end"
    _, input_ids, loss_mask = chat.encode(["user", "assistant"], ["Go on.", content])
    assert chat.learned_text(input_ids, loss_mask) == content


def test_learn_end_includes_end_marker_in_loss_mask():
    chat = ChatFormat(template=ChatTemplate("<|a|>", "<|b|>", "<|c|>"), learn_end=True)
    _, input_ids, loss_mask = chat.encode(["user", "assistant"], ["Hi?", "Hello."])
    assert chat.vocabulary.decode(list(compress(input_ids, loss_mask))) == "Hello.<|c|>"
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(end="<turn>")


def test_sample_conversations_round_trip(spark, chat, sample_tables):
    turns_pdf = pd.read_parquet(f"{sample_tables}/conversations.parquet").sort_values(
        "turn"
    )
    expected = [
        compute_expected_digests(i, list(zip(group.role, group.text)))
        for i, group in turns_pdf.groupby("conv_id")
    ]
    formatted_df = format_conversations(
        read_table(spark, sample_tables, "conversations"), chat
    )
    assert_same_rows(
        [row[:5] for row in compute_chat_digests(formatted_df, chat).collect()],
        expected,
    )


def test_null_and_duplicate_turns_are_ordered_deterministically(spark, chat):
    long_text = prose(1, 30_000)
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
        (2, 5, "assistant", long_text),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA), "part", "total"
    )
    assert_same_rows(
        [
            row[:5]
            for row in compute_chat_digests(
                format_conversations(turns_df, chat), chat
            ).collect()
        ],
        [
            compute_expected_digests(
                1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")]
            ),
            compute_expected_digests(None, [("assistant", "twice")] * 2),
            compute_expected_digests(2, [("assistant", long_text)]),
        ],
    )


def test_oversized_conversation_is_split_losslessly(spark, chat, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [(["user", "assistant"][i % 2], prose(i, 20)) for i in range(200)]
    rows = [(None, i, *turn) for i, turn in enumerate(turns)] + [(1, 0, *turns[1])]
    formatted_df = format_conversations(
        create_local_df(spark, rows[::-1], TURNS_SCHEMA), chat, part_chars=1000
    )
    parts = formatted_df.where("conv_id IS NULL").orderBy("part").collect()
    assert max(len(part.text) for part in parts) < 1200
    assert [i for part in parts for i in part.input_ids] == list(
        chat.encode(*zip(*turns))[1]
    )
    assert_same_rows(
        [row[:5] for row in compute_chat_digests(formatted_df, chat).collect()],
        [
            compute_expected_digests(None, turns),
            compute_expected_digests(1, turns[1:2]),
        ],
    )


def test_empty_input_returns_no_rows(spark, chat):
    assert (
        compute_chat_digests(
            format_conversations(create_local_df(spark, [], TURNS_SCHEMA), chat), chat
        ).count()
        == 0
    )
