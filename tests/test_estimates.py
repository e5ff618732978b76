"""Tests for approximate aggregations and sampling, validated against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.plans.enrich.quota import approx_lookup_demand
from rollbook.plans.reports import estimates
from rollbook.sources.datasets import read_table, table_path
from tests.comparing import assert_same_rows, collect_tuples


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request, as_on_a_cluster):
    return request.getfixturevalue(request.param)


def read_grouped_rows(data_dir, table, key, *columns):
    """Read the given columns with PyArrow and group the row tuples by the key column."""
    groups = defaultdict(list)
    for row in pq.read_table(
        table_path(data_dir, table), columns=[key, *columns]
    ).to_pylist():
        groups[row[key]].append(tuple(row[name] for name in columns))
    return groups


def test_approx_distinct_name_counts_are_within_tolerance(spark, data_dir):
    names_by_state = read_grouped_rows(data_dir, "people", "state", "first_name")
    rows = collect_tuples(estimates.approx_first_names_by_state(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(state, len(names)) for state, names in names_by_state.items()],
    )
    for state, _, estimate in rows:
        exact_count = len(set(names_by_state[state]) - {(None,)})
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    scores = {
        country: finite_scores
        for country, rows in read_grouped_rows(
            data_dir, "people", "country", "predicted_gender_score"
        ).items()
        if (
            finite_scores := sorted(
                score for (score,) in rows if score is not None and isfinite(score)
            )
        )
    }
    rows = collect_tuples(estimates.approx_score_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in rows) == {
        (key, pct): 1 for key in scores for pct in (5, 25, 50, 75, 95)
    }
    for country, pct, count, score in rows:
        min_rank = bisect_left(scores[country], score) + 1
        max_rank = bisect_right(scores[country], score)
        assert count == len(scores[country]) and min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * pct / 100
            <= max_rank + count / 100 + 1
        )


def assert_frequent_names(rows, exact_counts):
    tolerance = max(1, exact_counts.total() / 5000)
    ranks, names, approx_counts = zip(*sorted(rows))
    assert ranks == tuple(range(1, min(50, len(exact_counts)) + 1)) and len(
        set(names) & set(exact_counts)
    ) == len(names)
    assert list(approx_counts) == sorted(approx_counts, reverse=True)
    assert all(
        abs(exact_counts[name] - count) <= tolerance
        for name, count in zip(names, approx_counts)
    )
    max_omitted_count = max(
        (count for name, count in exact_counts.items() if name not in names), default=0
    )
    assert (
        max_omitted_count <= min(exact_counts[name] for name in names) + 2 * tolerance
    )


def test_approx_frequent_names_are_within_tolerance(spark, data_dir):
    rows_by_name = read_grouped_rows(data_dir, "people", "first_name")
    exact_counts = Counter(
        {name: len(rows) for name, rows in rows_by_name.items() if name is not None}
    )
    assert_frequent_names(
        collect_tuples(estimates.approx_frequent_names(spark, data_dir)), exact_counts
    )


def test_frequent_names_returns_full_top_k_when_most_names_are_unique(spark):
    name = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    people = spark.range(0, 600_000, numPartitions=3).select(name.alias("first_name"))
    exact_counts = Counter("hot" if i % 3 == 0 else str(i) for i in range(600_000))
    assert_frequent_names(
        collect_tuples(estimates.estimate_frequent_names(people)), exact_counts
    )


def test_frequent_names_reports_exact_counts_for_equally_rare_names(spark):
    people = spark.range(0, 1_200_000, numPartitions=3).select(
        F.format_string("n%d", F.col("id") % 200_000)
    )
    rows = estimates.estimate_frequent_names(people.toDF("first_name")).collect()
    assert sorted((row.place, row.approx_count) for row in rows) == [
        (rank, 6) for rank in range(1, 51)
    ]


def test_approx_lookup_demand_is_within_tolerance(spark, data_dir):
    pairs = defaultdict(set)
    for fetched_at, records in read_grouped_rows(
        data_dir, "raw_records", "fetched_at", "name"
    ).items():
        for (name,) in records:
            if name and None not in (pair := (name["first"], name["last"])):
                pairs[fetched_at.date()].add(pair)
    rows = collect_tuples(approx_lookup_demand(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(pairs)
    for as_of, *approx_counts in rows:
        for estimate, days in zip(approx_counts, (1, 7, 9999)):
            exact_count = len(
                set().union(
                    *(
                        pairs[day]
                        for day in pairs
                        if as_of - timedelta(days) < day <= as_of
                    )
                )
            )
            assert abs(estimate - exact_count) <= 0.06 * exact_count


def test_stratified_sample_is_unbiased_and_weighted(spark, data_dir):
    ages = {
        country: dict(rows)
        for country, rows in read_grouped_rows(
            data_dir, "people", "country", "row_id", "age"
        ).items()
    }
    samples_by_country = defaultdict(list)
    for row in estimates.sample_people_by_country(spark, data_dir).collect():
        samples_by_country[row.country].append(row)
    assert samples_by_country.keys() == ages.keys()
    for country, rows in samples_by_country.items():
        group_size, median_row_id = len(ages[country]), median(ages[country])
        assert sorted(row.slot for row in rows) == list(
            range(1, min(group_size, 300) + 1)
        )
        assert len({row.row_id for row in rows}) == len(rows)
        assert all(
            ages[country][row.row_id] == row.age
            and row.weight == group_size / len(rows)
            for row in rows
        )
        assert (
            group_size <= 300
            or 105 <= sum(row.row_id <= median_row_id for row in rows) <= 195
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, small_dir):
    people = read_table(spark, small_dir, "people").select("row_id", "country")
    baseline = estimates.sample_per_group(people, "country", 3)
    assert_same_rows(
        estimates.sample_per_group(people.repartition(5), "country", 3), baseline
    )
    assert set(
        collect_tuples(estimates.sample_per_group(people, "country", 3, seed=1))
    ) != set(collect_tuples(baseline))
