"""Round-trip tests for chat formatting. All conversations, including the injected special tokens, are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.chat import (
    END,
    SEPARATOR,
    START,
    ChatEncoder,
    escape,
    format_chats,
    parse,
    unescape,
)
from rollbook.llm.chat_audit import audit_chats
from rollbook.llm.queries import CHAT_VOCABULARY, read_corpus_table
from rollbook.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_df, random_text

FRAGMENTS = [
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<",
    "|",
    "\\",
    " ",
    "\n",
    "\0",
    "é",
    "🙂",
    "word",
    "'s",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder(read_vocabulary(CHAT_VOCABULARY))


@pytest.fixture(scope="module")
def other_tokenizer():
    """Return a reference Hugging Face tokenizer with the same vocabulary and built-in offset tracking."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.post_processor = None
    return tokenizer


def digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@settings(deadline=None, database=None)
@given(ADVERSARIAL_TEXT)
def test_escaping_is_reversible_and_leaves_no_special_tokens(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_round_trips_and_loss_mask_selects_only_assistant_text(encoder, turns):
    formatted, input_ids, loss_mask = encoder.encode(turns)
    assert encoder.decode(input_ids) == formatted and parse(formatted) == turns
    assert encoder.trained_texts(input_ids, loss_mask) == [
        text for role, text in turns if role == "assistant" and text
    ]
    assert list(input_ids).count(encoder.tokenizer.encode_single_token(END)) == len(
        turns
    )


@settings(deadline=None, database=None, max_examples=300)
@given(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)
def test_input_ids_and_loss_mask_match_reference_tokenizer(
    encoder, other_tokenizer, question, answer
):
    formatted, input_ids, loss_mask = encoder.encode(
        [("user", question), ("assistant", answer)]
    )
    expected = other_tokenizer.encode(formatted)
    answer_end = len(formatted) - len(END)
    assert list(input_ids) == expected.ids
    assert list(loss_mask) == [
        answer_end - len(escape(answer)) <= start < answer_end
        for start, _ in expected.offsets
    ]


@pytest.mark.parametrize("unit", ["q", " ", "\n\u3000", "🙂"])
def test_encodes_long_repetitive_text_without_truncation(encoder, unit):
    text = unit * 1_200_000 + "x"
    assert encoder.trained_texts(
        *encoder.encode([("user", "go"), ("assistant", text)])[1:]
    ) == [text]


def test_rejects_pre_tokenizer_pattern_that_skips_characters():
    with pytest.raises(ValueError, match="skips characters"):
        ChatEncoder(read_vocabulary(CHAT_VOCABULARY), pre_tokens=r"\S+").encode(
            [("assistant", "two words")]
        )


def test_loss_mask_can_include_end_of_turn_token():
    stop_token_encoder = ChatEncoder(
        read_vocabulary(CHAT_VOCABULARY), trained_roles=["tool"], learn_to_stop=True
    )
    _, input_ids, loss_mask = stop_token_encoder.encode(
        [("tool", "one"), ("assistant", "two"), ("tool", "")]
    )
    assert stop_token_encoder.trained_texts(input_ids, loss_mask) == [f"one{END}", END]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark, encoder):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns_df = corpora.with_clashing_columns(
        make_df(spark, "conversations", [*rows, (None, 0, "assistant", "hi")])
    )
    assert {
        row.conv_id: parse(row.formatted)
        for row in format_chats(turns_df, encoder).collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("assistant", "hi")],
    }


def test_splits_long_conversation_into_parts_losslessly(
    spark, as_on_a_cluster, encoder
):
    turns = [
        ("assistant" if turn % 2 else "user", random_text(turn, 20))
        for turn in range(200)
    ] + [("user", "again")] * 99
    turns.insert(50, ("assistant", random_text(0, 100_000)))
    rows = [(7, min(turn, 250), *content) for turn, content in enumerate(turns)] + [
        (8, 0, "user", "short")
    ]
    formatted_df = format_chats(
        make_df(spark, "conversations", reversed(rows)), encoder, part_bytes=2000
    )
    parts = sorted(
        formatted_df.filter("conv_id = 7").collect(), key=lambda row: row.part
    )
    _, input_ids, loss_mask = encoder.encode(turns)
    assert len(parts) > 15 and not any(part.is_whole for part in parts)
    assert [token for part in parts for token in part.input_ids] == list(input_ids)
    assert [flag for part in parts for flag in part.loss_mask] == list(loss_mask)
    audit_df = audit_chats(formatted_df, encoder).drop("formatted_chars")
    assert_same_rows(
        audit_df, [(7, *digests(turns)), (8, *digests([("user", "short")]))]
    )


def test_empty_input_returns_no_conversations(spark, encoder):
    assert (
        audit_chats(
            format_chats(make_df(spark, "conversations", []), encoder), encoder
        ).count()
        == 0
    )


def test_sample_conversations_round_trip(spark, medium_dir, encoder):
    rows = sorted(
        corpora.read_rows(
            medium_dir, "conversations", "conv_id", "turn", "role", "text"
        )
    )
    expected = [
        (conv_id, *digests([row[2:] for row in conv_rows]))
        for conv_id, conv_rows in groupby(rows, lambda row: row[0])
    ]
    formatted_df = format_chats(
        read_corpus_table(spark, medium_dir, "conversations"), encoder
    )
    assert_same_rows(
        audit_chats(formatted_df, encoder).drop("formatted_chars"), expected
    )
