"""Tests for the standard reports against hand-computed results, and for report exports."""

from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.definitions import get_query_sql
from rollbook.operators.analyses import value_at_rank
from rollbook.plans.reports import drilldowns
from rollbook.plans.reports.analyst_sql import get_bundled_script, run_script
from rollbook.plans.reports.marketing import (
    export_by_country,
    segment_sizes,
    find_upcoming_birthdays,
)
from rollbook.sources.datasets import read_table
from tests.building import make_df, with_row_ids, write_dataset
from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples

COLUMNS = (
    "first_name",
    "gender",
    "predicted_gender",
    "country",
    "nationality",
    "state",
    "birth_date",
    "age",
)
ROWS = [
    ("Ana", "female", "female", "A", "AA", "North", date(1964, 3, 1), 60),
    ("Ana", "female", "MALE", "A", "AA", "North", date(1964, 3, 31), 60),
    ("Bo", "male", "MALE", "A", "AA", "North", date(1983, 7, 4), 41),
    ("Cy", "male", None, "B", "BB", "North", date(1954, 1, 15), 70),
    ("Di", "female", "female", "B", "BB", "South", date(1974, 1, 20), 50),
    ("di", None, "female", "B", "BB", "South", date(1974, 12, 31), 50),
    ("Ed", "male", "female", "B", "BB", "East", date(1994, 12, 1), 30),
    ("Fay", "female", "female", "C", "CC", None, date(1980, 2, 29), 44),
    ("Gus", "male", None, "C", "CC", "West", None, None),
    ("Gus", "male", None, "C", "CC", "West", None, None),
    ("Hal", "male", "male", None, "XX", None, date(1934, 5, 5), 90),
    ("Ivy", "female", "male", None, "XX", None, date(2004, 5, 6), 20),
    ("Jo", "female", None, "D", "DD", None, date(1999, 9, 9), 25),
]

# Expected rows are listed in output order. Each report is sorted by its last column.
EXPECTED = {
    "older_than_average": [
        ("Ana", None, "female", "A", 60, 53.67, 60 - 53.67),
        ("Ana", None, "female", "A", 60, 53.67, 60 - 53.67),
        ("Cy", None, "male", "B", 70, 50.0, 20.0),
    ],
    "first_name_diversity": [(1, 2), (2, 1), (3, 1), (4, 0)],
    "gender_accuracy": [
        ("C", 1, 1, 0, 100.0),
        ("A", 3, 2, 1, 66.67),
        ("B", 2, 1, 1, 50.0),
        (None, 2, 1, 1, 50.0),
    ],
    "common_birth_month": [
        ("D", "09", 1),
        ("A", "03", 2),
        ("B", "01", 2),
        ("C", None, 2),
        (None, "05", 2),
    ],
    "runner_up_age": [("BB", 50), ("XX", 20), ("CC", None)],
}


@pytest.fixture
def people(spark):
    return make_df(
        spark, "people", with_row_ids([dict(zip(COLUMNS, row)) for row in ROWS])
    )


def assert_report(rows, expected):
    assert_same_rows(rows, expected)
    assert [row[-1] for row in rows] == [row[-1] for row in expected]


def test_bundled_script_produces_expected_reports(people):
    results = run_script(people, get_bundled_script("standard_reports").read_text())
    for result, expected in zip(results, EXPECTED.values(), strict=True):
        assert_report(collect_tuples(result), expected)


def test_value_at_rank_skips_ranks_after_ties(people):
    assert collect_tuples(value_at_rank(people, rank=3)) == [("AA", 41)]
    assert collect_tuples(value_at_rank(people, rank=4)) == [("BB", 30)]


def test_null_ages_sort_first_ascending_and_last_descending(
    spark, awkward_dir, as_on_a_cluster
):
    ages = [row.age for row in read_table(spark, awkward_dir, "people").collect()]
    ascending = sorted(ages, key=lambda age: (age is not None, age))
    assert [
        row.age for row in drilldowns.youngest_first(spark, awkward_dir).collect()
    ] == ascending
    assert [
        row.age for row in drilldowns.oldest_first(spark, awkward_dir).collect()
    ] == ascending[::-1]


def test_upcoming_birthdays_span_year_boundary(spark):
    birth_dates = [
        date(1990, 12, 19),
        date(1990, 12, 20),
        date(1990, 1, 18),
        date(1990, 1, 19),
    ]
    people = make_df(
        spark,
        "people",
        with_row_ids([{"email": f"{day}@x", "birth_date": day} for day in birth_dates]),
    )
    birthdays = find_upcoming_birthdays(people, date(2025, 12, 20)).select(
        "birthday", "turning_age"
    )
    assert_same_rows(birthdays, [(date(2025, 12, 20), 35), (date(2026, 1, 18), 36)])


def test_export_is_partitioned_by_country(spark, tmp_path):
    countries = ["A", "a", "", None, "Île/d'Or", "A"]
    df = make_df(
        spark, "people", with_row_ids([{"country": country} for country in countries])
    )
    export = export_by_country(df, "everyone", str(tmp_path))
    assert (
        len(
            list(
                Path(export.folders()["everyone"].removeprefix("file:")).glob(
                    "country_folder=*"
                )
            )
        )
        == 5
    )
    assert_same_rows(export.read()["everyone"], df)


@pytest.mark.parametrize("hot_email", ["nobody@example.com", "", None])
def test_segment_sizes_counts_distinct_emails_per_segment(
    spark, tmp_path, as_on_a_cluster, hot_email
):
    segments = [
        {},
        {"gender": "male"},
        {"gender": "MALE"},
        {"country": ""},
        {"age": -1},
        {"country": "A", "age": 0},
    ]
    people = [{"email": hot_email, **segment} for segment in segments] * 5
    for i, pair in enumerate(product(segments, repeat=2)):
        people += [{"email": f"{i}@example.com", **segment} for segment in pair]
    people += [{"email": ""}, {}]
    data_dir = write_dataset(tmp_path, people=with_row_ids(people) * 2)
    assert_matches_sql(
        segment_sizes(spark, data_dir), get_query_sql("segment_sizes"), data_dir
    )
