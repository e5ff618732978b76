"""Tests for exact deduplication across batches with the digest index, using hand-written expected rows."""

import re

import pyarrow.parquet as pq
import pytest

from rollbook.llm.columns import text_digest
from rollbook.llm.exact_duplicates import DigestIndex
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import documents, make_df


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def test_keeps_largest_id_and_matches_only_identical_texts(spark, index):
    long_text = "x" * 3_000_000
    rows = [(1, "a"), (4, "a"), (None, "a"), (2, "A"), (3, "a "), (5, None), (6, "")]
    rows += [(7, long_text), (7, long_text), (8, f"{long_text}y"), (None, "b")]
    assert_same_rows(
        index.add(make_df(spark, "documents", rows)).drop("digest"),
        [
            (1, 4, 3, False),
            (4, 4, 3, True),
            (None, 4, 3, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
            (5, 6, 2, False),
            (6, 6, 2, True),
            (7, 7, 2, True),
            (7, 7, 2, False),
            (8, 8, 1, True),
            (None, None, 1, True),
        ],
    )


def test_add_keeps_existing_entries_and_is_idempotent(spark, index):
    tables_before = spark.catalog.listTables()
    index.add(make_df(spark, "documents", [(1, "old"), (2, "other")]))
    reopened_index = DigestIndex(spark, index.path, buckets=50)
    batch_df = make_df(spark, "documents", [(8, "old"), (9, "new"), (3, "new")])
    for _ in range(2):
        assert_same_rows(
            reopened_index.add(batch_df).drop("digest"),
            [(8, 1, 1, False), (9, 9, 2, True), (3, 9, 2, False)],
        )
    assert reopened_index.buckets == 3
    assert_same_rows(reopened_index.entries().select("keep_id"), [(1,), (2,), (9,)])
    assert spark.catalog.listTables() == tables_before


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    docs_df = documents(spark, list("abcdefg"))
    index.add(docs_df)
    plan = corpora.physical_plan(
        index.unseen(docs_df.select(text_digest("text").alias("digest")))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(("buckets", "file_count"), [(None, 3), (5, 5)])
def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_entries(
    spark, index, tmp_path, buckets, file_count
):
    for first_id in (0, 30):
        index.add(
            make_df(
                spark,
                "documents",
                [
                    (doc_id, f"text {doc_id}")
                    for doc_id in range(first_id, first_id + 30)
                ],
            )
        )
    for _ in range(2):
        compacted_index = index.compact(str(tmp_path / "compacted"), buckets)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in (tmp_path / "compacted").glob("*.parquet")
    ]
    assert len(digests_per_file) == file_count and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert sum(map(len, digests_per_file)) == index.entries().count() == 60
    result_df = compacted_index.add(
        make_df(spark, "documents", [(70, "text 7"), (71, "text 47"), (72, "new")])
    )
    assert_same_rows(
        result_df.drop("digest"),
        [(70, 7, 1, False), (71, 47, 1, False), (72, 72, 1, True)],
    )


def test_empty_index_can_be_compacted_but_not_in_place(index, tmp_path):
    assert index.compact(str(tmp_path / "compacted")).entries().count() == 0
    with pytest.raises(ValueError, match="own folder"):
        index.compact(index.path)


def test_deduplicate_preserves_input_columns(spark, index):
    docs_df = corpora.with_clashing_columns(
        make_df(spark, "documents", [(1, "a"), (2, "a"), (2, "a"), (None, None)])
    )
    deduplicated_df = index.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(2, "a"), (None, None)])
    corpora.assert_clashing_columns_survive(deduplicated_df)
