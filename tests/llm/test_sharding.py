"""Tests for sharding invariants: balanced row counts, contiguous slots, a uniform source mixture and determinism."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rollbook.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_df

SOURCES = ["hot"] * 1003 + ["warm"] * 410 + [None] * 77 + ["rare"] * 3


def validate_and_collect_shards(sharded_df, shard_count: int) -> list:
    """Assert that shards are balanced and slots are contiguous, then return the rows sorted by shard and slot."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    rows_per_shard = Counter(row.shard for row in rows)
    counts = [rows_per_shard[shard] for shard in range(shard_count)]
    assert max(counts) - min(counts) <= 1
    assert [row.slot for row in rows] == [
        slot for count in counts for slot in range(count)
    ]
    return rows


@pytest.fixture
def docs(spark):
    return make_df(
        spark,
        "documents",
        [(doc_id, "text", None, source) for doc_id, source in enumerate(SOURCES)],
    )


def test_sources_are_interleaved_by_fractional_rank(docs, as_on_a_cluster):
    rows = validate_and_collect_shards(assign_shards(docs, 7), 7)
    totals = Counter(SOURCES)
    fractional_ranks = [
        ((rank + 0.5) / total, source or "")
        for source, total in totals.items()
        for rank in range(total)
    ]
    assert [row.source or "" for row in rows] == [
        source for _, source in sorted(fractional_ranks)
    ]
    assert sorted(row.doc_id for row in rows) == list(range(len(SOURCES)))
    row_counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(row_counts[shard, source] - total / 7) < 2
        for shard in range(7)
        for source, total in totals.items()
    )


def test_order_depends_on_seed_but_not_partitioning(docs):
    baseline = validate_and_collect_shards(assign_shards(docs, 7), 7)
    assert (
        validate_and_collect_shards(assign_shards(docs.repartition(5), 7), 7)
        == baseline
    )
    assert (
        sum(
            map(
                tuple.__eq__,
                validate_and_collect_shards(assign_shards(docs, 7, seed=1), 7),
                baseline,
            )
        )
        < 20
    )


def test_duplicate_rows_are_rarely_adjacent(spark):
    rows = validate_and_collect_shards(
        assign_shards(
            make_df(
                spark, "documents", [(doc_id, "text") for doc_id in range(500)] * 2
            ),
            4,
        ),
        4,
    )
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(rows, rows[1:])) < 10
    )


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    rows = [(None, None), (None, None), (1, ""), (1, "x" * 3_000_000), (2, "")]
    sharded_df = assign_shards(
        corpora.with_clashing_columns(make_df(spark, "documents", rows)), 24
    )
    assert_same_rows(
        [(row.doc_id, row.text) for row in validate_and_collect_shards(sharded_df, 24)],
        rows,
    )
    corpora.assert_clashing_columns_survive(sharded_df)
    assert assign_shards(sharded_df, 2).columns == sharded_df.columns


def test_written_shards_preserve_row_order(docs, as_on_a_cluster, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(part_files) > 1
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(746))
