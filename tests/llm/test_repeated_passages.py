"""Tests for repeated passage removal against a brute-force reference and hand-written cases."""

import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import repeated_passages
from rollbook.llm.anchors import find_anchors
from rollbook.llm.arrays import to_byte_buffer
from rollbook.llm.repeated_passages import remove_repeated_passages
from rollbook.llm.string_sort import SortedStrings
from rollbook.sources.scratch import stage
from tests.building import CLUSTER_LIKE_SETTINGS
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_text,
)

RESULT_COLUMNS = ("removed_spans", "kept_bytes")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"abcdefg"]), max_size=6).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_multikey_quicksort_matches_builtin_sorted(strings):
    result = SortedStrings(pa.array(strings, pa.binary()))
    expected = sorted(strings)
    assert [strings[index] for index in result.order] == expected
    assert list(result.shared) == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@pytest.mark.parametrize("window", [1, 9, 400])
def test_each_window_has_one_anchor_at_content_defined_offset(window):
    texts = [
        random_text(1, 7000),
        "",
        "short",
        random_text(2, 90) + random_text(1, 7000),
        "ab" * 300,
    ]
    data, offsets = to_byte_buffer(pa.array(texts))
    anchors = find_anchors(data, offsets, window)
    starts = []
    offset_by_window = {}
    for position, span_start, end in zip(anchors.position, anchors.start, anchors.end):
        for start in range(span_start, end - window + 1):
            starts.append(start)
            assert (
                offset_by_window.setdefault(
                    data[start : start + window].tobytes(), position - start
                )
                == position - start
            )
    assert starts == [
        start
        for text_start, end in zip(offsets, offsets[1:])
        for start in range(text_start, end - window + 1)
    ]


def test_removes_all_occurrences_of_repeats_of_at_least_400_bytes(spark):
    long = random_text(1, 200)[:400]
    short = random_text(2, 200)[:399]
    texts = [
        f"1{long}2",
        f"33{long}",
        f"4{short}5",
        f"6{short}7",
        long[:200],
        long[200:],
    ]
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        ([(1, 401)], b"12"),
        ([(2, 402)], b"33"),
        *(([], text.encode()) for text in texts[2:]),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"),
    [(1, 400), (12, 2500), (12, 20_000), (24, 2500), (24, 1 << 20)],
)
def test_removal_matches_brute_force_for_any_bucket_size(
    spark, configure, window, bucket_bytes
):
    configure(
        {**CLUSTER_LIKE_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    )
    rng = random.Random(window)
    fragments = ["a", "b", "ab", "é", "\0", "common words", "ba" * 4]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_passages(
        documents(spark, texts), window, bucket_bytes=bucket_bytes
    )
    assert collect_by_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.remove_repeated_spans(texts, window)


def test_frequent_passage_spanning_buckets_leaves_few_suffixes_for_final_pass(
    spark, monkeypatch
):
    rng = random.Random(5)
    passage = random_text(0, 80)[:385]

    def random_padding():
        return "".join(rng.choices("xy", k=60))

    def stage_and_count(df, label):
        staged_df = stage(df, label)
        row_counts[label].append(staged_df.count())
        return staged_df

    row_counts = defaultdict(list)
    monkeypatch.setattr(repeated_passages, "stage", stage_and_count)
    texts = [random_padding() + passage + random_padding() for _ in range(1500)]
    expected = brute_force.remove_repeated_spans(texts, 400)
    assert 100 < sum(bool(spans) for spans, _ in expected) < 1400
    assert (
        collect_by_id(
            remove_repeated_passages(documents(spark, texts), bucket_bytes=200_000),
            *RESULT_COLUMNS,
        )
        == expected
    )
    assert row_counts["suffixes"][-1] < row_counts["suffixes"][0] / 5


def test_non_skewed_prefix_is_not_split_across_buckets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    texts = [random_text(seed, 30)[:100] for seed in range(3000)] * 2
    result_df = remove_repeated_passages(
        documents(spark, texts), window=100, bucket_bytes=301 * 200
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [([(0, 100)], b"")] * 6000


def test_handles_very_long_and_periodic_texts(spark):
    unique = random_text(1, 400_000)
    repeated = random_text(2, 100)
    texts = [
        f"{repeated}1{unique}2{repeated}",
        "<" + "z" * 300_000 + ">",
        "y" * 400,
        "x" * 401,
    ]
    end = len(texts[0])
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), *RESULT_COLUMNS
    ) == [
        ([(0, len(repeated)), (end - len(repeated), end)], f"1{unique}2".encode()),
        ([(1, 300_001)], b"<>"),
        ([], b"y" * 400),
        ([(0, 401)], b""),
    ]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "same id"),
        (None, "no id: shared"),
        (None, "shared?"),
    ]
    result_df = remove_repeated_passages(
        corpora.with_clashing_columns(make_df(spark, "documents", rows)), window=6
    )
    assert_same_rows(
        result_df.select("doc_id", "kept_bytes"),
        [(1, b""), (1, b""), (1, b"same id"), (None, b"no id: "), (None, b"?")],
    )
    corpora.assert_clashing_columns_survive(result_df)


@pytest.mark.parametrize(
    ("word_window", "bucket_bytes"), [(1, 2500), (6, 5000), (6, 1 << 20)]
)
def test_repeated_words_match_brute_force_and_do_not_affect_removal(
    spark, configure, word_window, bucket_bytes
):
    configure(
        {**CLUSTER_LIKE_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    )
    rng = random.Random(word_window)
    fragments = ["a ", "A\n", "b \t", "é ", "\0", "some common words "]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(120)]
        + EDGE_CASE_TEXTS
        + ["z" * 30]
    )
    result_df = remove_repeated_passages(
        documents(spark, texts), 24, bucket_bytes=bucket_bytes, word_window=word_window
    )
    expected = zip(
        brute_force.remove_repeated_spans(texts, 24),
        brute_force.find_repeated_word_positions(texts, word_window),
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS, "repeated_word_spans") == [
        (*removal, brute_force.find_consecutive_spans(positions))
        for removal, positions in expected
    ]


def test_frequent_passage_below_word_window_is_not_reported(spark):
    texts = [f"before{i} {random_text(1, 4)} after{i}" for i in range(600)]
    texts += [f"left{i} {random_text(2, 5)} right{i}" for i in range(600)]
    result_df = remove_repeated_passages(documents(spark, texts), word_window=5)
    assert (
        collect_by_id(result_df, "repeated_word_spans")
        == [([],)] * 600 + [([(1, 6)],)] * 600
    )


def test_repeated_words_are_reported_once_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "same id"),
        (None, "has no id"),
        (None, "no id"),
        (None,),
    ]
    result_df = remove_repeated_passages(
        corpora.with_clashing_columns(make_df(spark, "documents", rows)),
        window=5,
        word_window=2,
    )
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.repeated_word_spans)))
            for row in result_df.collect()
        ],
        [
            (1, [(0, 2)]),
            (1, [(0, 2)]),
            (1, []),
            (None, [(1, 3)]),
            (None, [(0, 2)]),
            (None, []),
        ],
    )
    corpora.assert_clashing_columns_survive(result_df)
