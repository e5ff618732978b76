"""Tests for token counts against exhaustive segmentation and an independent unigram tokenizer."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from rollbook.llm.queries import PIECE_VOCABULARY, tokens_per_document
from rollbook.llm.token_counts import (
    PrefixTrie,
    UnigramCounter,
    count_tokens,
    get_piece_scores,
)
from rollbook.llm.vocabularies import read_vocabulary
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, make_df

# Synthetic vocabulary.
PIECES = {
    " ": -3.01,
    "a": -2.13,
    "b": -2.57,
    "ab": -3.29,
    " a": -2.71,
    "bab": -4.03,
    "abba": -9.97,
    "aaa": -3.37,
}


@pytest.fixture(scope="module")
def scores():
    return get_piece_scores(read_vocabulary(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def independent_count(scores):
    min_score = min(scores.values())
    fallback = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram([*fallback, *scores.items()], 0, byte_fallback=True)
    )
    return lambda text: (
        len(tokenizer.encode(" " + text.replace("▁", " "))) if text else 0
    )


def segmentations(text: str) -> list[list[str]]:
    splits = (
        (piece, text.removeprefix(piece)) for piece in PIECES if text.startswith(piece)
    )
    return (
        [[piece, *tail] for piece, suffix in splits for tail in segmentations(suffix)]
        if text
        else [[]]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab ", min_size=1, max_size=10), max_size=12))
def test_counts_match_highest_scoring_segmentation(texts):
    best = [
        max(segmentations(f" {text}"), key=lambda pieces: sum(map(PIECES.get, pieces)))
        for text in texts
    ]
    assert UnigramCounter(PIECES).count_texts(
        pa.array(texts, pa.string())
    ).to_pylist() == list(map(len, best))


def test_shared_prefix_maps_to_single_trie_node():
    trie = PrefixTrie(pa.array(["abab", "b", "abaa", "ab", "bab"]))
    assert (
        "".join(map(chr, trie.characters[trie.position[1:]]))
        == "ab" + "ba" + "ab" + "ab"
    )
    assert list(trie.terminals) == [8, 2, 7, 3, 6]
    assert list(trie.ancestors(trie.terminals, 2)) == [3, 0, 3, 0, 2]


def test_piece_can_span_word_boundaries():
    counter = UnigramCounter({**PIECES, "b a": -1.0})
    assert counter.count_texts(pa.array(["ab ab", "b a", "b", "a"])).to_pylist() == [
        3,
        2,
        2,
        1,
    ]


def test_unigram_counts_match_sentencepiece():
    def serialize_piece(piece, score, piece_type):
        """Encode a piece in the SentencePiece model wire format. Type 1 is a normal piece and 2 is the unknown piece."""
        piece_bytes = piece.replace(" ", "▁").encode()
        fields = bytes(
            [
                0x0A,
                len(piece_bytes),
                *piece_bytes,
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        return bytes([0x0A, len(fields), *fields])

    model = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in PIECES.items()
    )
    assert get_piece_scores(model) == pytest.approx(PIECES)
    texts = [corpora.random_text(seed, 20, "ab") for seed in range(200)]
    encoded = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert UnigramCounter(get_piece_scores(model)).count_texts(
        pa.array(texts)
    ).to_pylist() == list(map(len, encoded))


def test_edge_case_and_long_text_counts_match_reference_tokenizer(
    spark, scores, independent_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "x\n\ny",
        "▁mark",
        "<s> </s>",
        "𒀱 \U0010ffff",
        "the cat sat " * 40_000,
    ]
    actual = collect_by_id(
        count_tokens(documents(spark, texts), scores, trie_bytes=20), "n_tokens"
    )
    assert actual == [(independent_count(text),) for text in texts]


def test_counts_rows_with_duplicate_or_null_ids_and_preserves_columns(spark):
    rows = [(1, "abab"), (1, "abab"), (None, "é"), (2, None), (3, "b" * 500_000)]
    counts_df = count_tokens(
        corpora.with_clashing_columns(make_df(spark, "documents", rows)), PIECES
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(1, 2), (1, 2), (None, 3), (2, 0), (3, 500_001)],
    )
    corpora.assert_clashing_columns_survive(counts_df)


def test_corpus_counts_match_unigram_exactly_and_bpe_approximately(
    spark, small_dir, independent_count
):
    texts = [
        text
        for _, text in sorted(
            corpora.read_rows(small_dir, "documents", "doc_id", "text")
        )
    ]
    counts = [
        count
        for (count,) in collect_by_id(tokens_per_document(spark, small_dir), "n_tokens")
    ]
    assert counts == list(map(independent_count, texts))
    bpe_encoded = SentencePieceProcessor(
        model_proto=read_vocabulary(PIECE_VOCABULARY)
    ).encode(texts, num_threads=1)
    assert sum(counts) == pytest.approx(sum(map(len, bpe_encoded)), rel=0.05)
