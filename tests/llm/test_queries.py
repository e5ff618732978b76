"""Tests for the corpus reports on sample data, edge-case rows and empty tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import count, cycle

import pytest

from rollbook.definitions import get_query_sql
from rollbook.llm import queries
from rollbook.sources import scratch
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text

REPORTS = [
    queries.benchmark_overlap,
    queries.source_mixture,
    queries.repeated_bytes,
    queries.shard_layout,
    queries.exact_copies,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_copies,
    queries.tokens_per_document,
]
EDGE_CASE_ROWS = [
    *zip(count(), EDGE_CASE_TEXTS, cycle([None, "en", "de"]), cycle([None, "web"])),
    *[(20, random_text(1, 200), "en", "web")] * 2,
    (20, random_text(2, 200), "de", "books"),
    (None, random_text(1, 190)),
    (None,),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_ROWS,
        benchmark=[
            (1, random_text(1, 15)),
            (1, random_text(1, 15)),
            (None, "a"),
            (2, None),
            (10, "A b"),
        ],
        labels=[(20, 1), (20, 0), (None, 1), (0, 1), (4, None), (6, 0)],
    )


@pytest.fixture(scope="module")
def sample(small_dir):
    return corpora.read_rows(small_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize("report", REPORTS)
def test_each_edge_case_row_is_reported_once(spark, odd_dir, report):
    assert Counter(row.doc_id for row in report(spark, odd_dir).collect()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    assert report(spark, corpora.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("report", [queries.benchmark_overlap, queries.exact_copies])
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        report(spark, data_dir), get_query_sql(report.__name__), data_dir
    )


@pytest.mark.parametrize(
    "report", [queries.source_mixture, queries.shard_layout, queries.exact_copies]
)
def test_report_runs_entirely_in_jvm(spark, small_dir, monkeypatch, report):
    stage_dfs = []
    original_write = scratch.write_counted
    monkeypatch.setattr(
        scratch,
        "write_counted",
        lambda df, path: stage_dfs.append(df) or original_write(df, path),
    )
    stage_dfs.append(report(spark, small_dir))
    assert len(stage_dfs) > 1
    assert not re.search(
        "Python|Pandas|InArrow|RDD|Cartesian|NestedLoop",
        "".join(map(corpora.physical_plan, stage_dfs)),
    )


def test_repeated_bytes_match_brute_force(spark, small_dir, sample):
    cleaned = brute_force.remove_repeated_spans([text for _, text in sample], 400)
    repeated_positions = brute_force.find_repeated_word_positions(
        [text for _, text in sample], 51
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
            len(positions),
        )
        for (doc_id, text), (spans, kept_bytes), positions in zip(
            sample, cleaned, repeated_positions
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_dir), expected)


def test_repeat_over_50_words_is_reported_even_if_too_short_to_remove(spark, tmp_path):
    above_threshold = random_text(1, 51)
    at_threshold = random_text(2, 50)
    texts = [
        f"1 {above_threshold} 2",
        f"3 {above_threshold}",
        f"4 {at_threshold} 5",
        f"6 {at_threshold} 7",
    ]
    report_df = queries.repeated_bytes(
        spark, corpora.write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert corpora.collect_by_id(report_df, "n_removed", "n_repeated_words") == [
        (0, 51),
        (0, 51),
        (0, 0),
        (0, 0),
    ]


def test_near_duplicates_match_brute_force(spark, medium_dir):
    clusters = brute_force.near_copy_classes(
        corpora.read_rows(medium_dir, "documents", "doc_id", "text"), "0.85"
    )
    expected = [
        (doc_id, size, min_doc_id, doc_id == min_doc_id)
        for doc_id, (size, min_doc_id) in clusters.items()
    ]
    assert_same_rows(queries.near_copies(spark, medium_dir), expected)


def test_sampled_word_count_per_source_is_close_to_target(spark, large_dir):
    rows = queries.source_mixture(spark, large_dir).collect()
    sampled_words = Counter()
    text_by_id = dict(corpora.read_rows(large_dir, "documents", "doc_id", "text"))
    for row in rows:
        assert (
            row["size"] == len(brute_force.spaced_words(text_by_id[row.doc_id]))
            and row.taken <= 2 * row["size"]
        )
        sampled_words[row.source_size, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(
        abs(word_count - target) < 0.12 * size
        for (size, target), word_count in sampled_words.items()
    )


def test_shard_layout_covers_every_document(spark, small_dir, sample):
    layout_df = queries.shard_layout(spark, small_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample
    ]
    assert_same_rows(
        layout_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert {row.shard for row in layout_df.collect()} == set(range(24))
