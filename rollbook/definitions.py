"""Plain SQL that states what a query returns, for DuckDB over the tables of a dataset folder.

The statement for a query lies in the ``sql`` folder beside its code, and may read other statements by
name as if they were views. It is written for clarity, not for scale, and the tests compare the two.
"""

import re
from functools import cache
from pathlib import Path


def has_definition(name: str) -> bool:
    """Whether SQL states the result of a query. It cannot for estimates, samples and models."""
    return name in _find_sql_files()


def get_query_sql(name: str) -> str:
    """The statement for a query, with the statements that it reads written out."""
    return inline_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))


def inline_subqueries(statement: str) -> str:
    """Replace each named statement that is read by a subquery."""

    def subquery(source: re.Match) -> str:
        keyword, name = source.groups()
        return (
            f"{keyword} (\n{get_query_sql(name)})"
            if has_definition(name)
            else source[0]
        )

    return re.sub(r"\b(FROM|JOIN) (\w+)", subquery, statement)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
