"""Tests for running SQL files."""

from datetime import date

import pytest

from rollbook.plans.reports.analyst_sql import (
    run_script,
    run_sql_file,
    split_statements,
)
from tests.building import GROWING_ROWS_SQL, make_df
from tests.comparing import collect_tuples


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT ';', \";\", `;`",
        r"SELECT 'it\'s; here', 'it''s; here'",
        r"SELECT r'\'",
        "SELECT 1 -- it's; a comment\n+ 1",
        "/* outer; /* inner; */ it's; */ SELECT 1",
        "SELECT '--', '/*'",
    ],
)
def test_splits_only_on_semicolons_outside_quotes_and_comments(statement):
    assert list(split_statements(f"{statement};\n;{statement}")) == [
        statement,
        statement,
    ]


@pytest.mark.parametrize("script", ["", " ;; ", "-- nothing;", "/* nothing */\n"])
def test_empty_or_comment_only_script_yields_no_statements(script):
    assert list(split_statements(script)) == []


def test_unclosed_comment_raises():
    with pytest.raises(ValueError, match="inside a comment"):
        list(split_statements("SELECT 1; /* /* */ SELECT 2"))


@pytest.fixture
def people(spark):
    return make_df(
        spark, "people", [{"row_id": 1, "birth_date": date(1980, 2, 9), "age": 44}]
    )


@pytest.mark.parametrize(
    "statement, expected",
    [
        (
            "SELECT strftime('%m', birth_date), STRFTIME('%d.%Y', birth_date) FROM folk",
            ("02", "09.1980"),
        ),
        (
            "SELECT sum(f.age) OVER (PARTITION BY f.city, strftime('%Y', f.birth_date)) FROM folk f",
            (44,),
        ),
        (
            "SELECT strftime('%j', birth_date) AS day, count(*) FROM folk GROUP BY day",
            ("040", 1),
        ),
        ("SELECT DISTINCT f.age AS years FROM folk f ORDER BY f.age DESC", (44,)),
    ],
)
def test_sqlite_script_runs_with_custom_table_name(people, statement, expected):
    (result_df,) = run_script(people, statement, "folk")
    assert collect_tuples(result_df) == [expected]


def test_results_are_unaffected_by_later_statements(people, tmp_path):
    script = """
        SELECT age, age FROM people;
        CREATE OR REPLACE TEMPORARY VIEW people AS SELECT 7 AS age;
        SELECT max(age) FROM people
    """
    (tmp_path / "script.sql").write_text(script)
    results = {
        name: collect_tuples(df)
        for name, df in run_sql_file(people, str(tmp_path / "script.sql")).items()
    }
    assert results == {"statement_1": [(44, 44)], "statement_3": [(7,)]}


def test_result_order_is_preserved_across_files_of_unequal_size(
    people, tmp_path, as_on_a_cluster
):
    (tmp_path / "script.sql").write_text(GROWING_ROWS_SQL)
    (result_df,) = run_sql_file(people, str(tmp_path / "script.sql")).values()
    assert len(result_df.inputFiles()) > 1
    assert [row.position for row in result_df.collect()] == list(range(0, -400, -1))


@pytest.mark.parametrize("pattern", ["%w", "%Y %H", "100%"])
def test_unsupported_strftime_directive_raises(people, pattern):
    (result_df,) = run_script(
        people, f"SELECT strftime('{pattern}', birth_date) FROM people"
    )
    with pytest.raises(Exception, match="strftime supports only"):
        result_df.collect()
