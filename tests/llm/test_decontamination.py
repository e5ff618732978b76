"""Tests for benchmark decontamination against brute-force and hand-computed results."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.decontamination import decontaminate, find_overlap, longest_matches
from rollbook.llm.suffix_array import STOP, SuffixArray
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_text,
)

RESULT_COLUMNS = ("n_words", "hit_spans", "item_ids")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.integers(1, 3), min_size=1, max_size=12),
)
def test_suffix_array_finds_longest_match_and_all_occurrences(tokens, pattern):
    index = SuffixArray(np.array([*tokens, STOP]))
    patterns = np.array([*pattern, STOP])
    starts = np.arange(len(pattern))
    lengths, positions = index.longest_matches(patterns, starts, len(pattern) - starts)
    first_ranks, counts = index.occurrences(patterns, starts, len(pattern) - starts)

    def find_occurrences(query):
        return [i for i in range(len(tokens)) if tokens[i : i + len(query)] == query]

    for start, length, position, first_rank, count in zip(
        starts, lengths, positions, first_ranks, counts
    ):
        suffix = pattern[start:]
        assert tokens[position : position + length] == suffix[:length]
        assert length == len(suffix) or not find_occurrences(suffix[: length + 1])
        assert sorted(
            index.starts[first_rank : first_rank + count]
        ) == find_occurrences(suffix)


def test_overlap_ignores_case_and_punctuation_and_matches_short_items_in_full(spark):
    items = [
        (2, "one two three four"),
        (10, "Three, four: five"),
        (7, "lonely"),
        (8, "?!"),
        (9, None),
    ]
    texts = [
        "So ONE-two three four five, lonely",
        "one two",
        "three four",
        "lonelyhearts",
        "x lonely y lonely",
    ]
    assert collect_by_id(
        find_overlap(
            documents(spark, texts), make_df(spark, "benchmark", items), window=3
        ),
        *RESULT_COLUMNS,
    ) == [
        (7, [(1, 7)], ["10", "2", "7"]),
        (2, [], []),
        (2, [], []),
        (1, [], []),
        (4, [(1, 2), (3, 4)], ["7"]),
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_overlap_matches_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "B", "é", "7"], k=rng.randint(0, 50)))
        for _ in range(80)
    ] + EDGE_CASE_TEXTS
    items = [
        (i % 9, " ".join(rng.choices("Abé7", k=rng.randint(3, 14)))) for i in range(12)
    ]
    items += [
        (None, EDGE_CASE_TEXTS[6]),
        *enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[7:], 20),
        items[0],
    ]
    overlap_df = find_overlap(
        documents(spark, texts), make_df(spark, "benchmark", items), window=5, **sizes
    )
    assert collect_by_id(overlap_df, *RESULT_COLUMNS) == brute_force.overlap(
        texts, items, 5
    )


def test_finds_overlap_at_end_of_very_long_or_repetitive_text(spark):
    item_text = random_text(1, 12)
    docs_df = documents(
        spark, [f"{random_text(2, 300_000)} {item_text}", "la " * 200_000]
    )
    overlap_df = find_overlap(
        docs_df,
        make_df(spark, "benchmark", [(1, item_text), (2, "la " * 500)]),
        shard_bytes=1 << 16,
    )
    assert collect_by_id(overlap_df, *RESULT_COLUMNS) == [
        (300_012, [(300_000, 300_012)], ["1"]),
        (200_000, [(0, 200_000)], ["2"]),
    ]


def test_finds_longest_matches_across_shards(spark):
    docs_df = documents(spark, ["x a b c", "q r a b c d", None, "c d e f z"])
    matches_df = longest_matches(
        docs_df,
        make_df(spark, "benchmark", [(5, "a b c d e f")]),
        min_words=3,
        shard_bytes=8,
    )
    assert_same_rows(
        matches_df,
        [("5", 0, 4, 1, 2), ("5", 1, 3, 1, 3), ("5", 2, 4, 3, 0), ("5", 3, 3, 3, 1)],
    )


def test_removes_only_contaminated_rows_without_shuffling_documents(spark):
    item_text = random_text(3, 30)
    rows = [
        (1, f"see {item_text}"),
        (None, item_text),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = corpora.with_clashing_columns(make_df(spark, "documents", rows))
    clean_df = decontaminate(docs_df, make_df(spark, "benchmark", [(1, item_text)]))
    assert clean_df.columns == docs_df.columns
    assert "Exchange" not in corpora.physical_plan(clean_df)
    assert corpora.physical_plan(clean_df).count("ArrowEvalPython") == 1
    assert_same_rows(clean_df.select("doc_id", "text"), rows[2:])
    corpora.assert_clashing_columns_survive(clean_df)


def test_empty_inputs_have_no_overlap(spark):
    docs_df = documents(spark, ["some words"])
    benchmark_df = make_df(spark, "benchmark", [(1, "some words")])
    assert collect_by_id(
        find_overlap(docs_df, benchmark_df.limit(0)), *RESULT_COLUMNS
    ) == [(2, [], [])]
    assert find_overlap(docs_df.limit(0), benchmark_df).count() == 0
    assert longest_matches(docs_df, benchmark_df.limit(0)).count() == 0
