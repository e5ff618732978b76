"""Run analysts' SQL scripts against the people table."""

import re
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources import files
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import stage

_TOKEN = re.compile(
    r"""
      (?P<line_comment> --[^\r\n]* )
    | (?P<block_comment> /\* )
    | (?P<end> ; | \Z )
    | \b[rR]'[^']*' | \b[rR]"[^"]*"
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
    | \S
    """,
    re.VERBOSE | re.DOTALL,
)
_COMMENT_BRACKET = re.compile(r"/\*|\*/")

_ORDERED_DISTINCT = re.compile(
    r"(?is).*\bSELECT\s+DISTINCT\b(?P<columns>.*?)\bFROM\b.*\bORDER\s+BY\b(?P<order>.*)"
)
_RENAMED_COLUMN = re.compile(r"(?i)(?:^|,)\s*([\w.]+)\s+AS\s+(\w+)")

# Maps SQLite strftime date specifiers to Spark datetime patterns.
_STRFTIME_FIELDS = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%j": "DDD"}


def get_bundled_script(name: str) -> Traversable:
    """Return a SQL file bundled with the package."""
    return resources.files(__package__) / "scripts" / f"{name}.sql"


def split_statements(script: str) -> Iterator[str]:
    """Split a SQL script into statements, ignoring semicolons inside quotes and comments."""
    start, position, has_code = 0, 0, False
    while start < len(script):
        token = _TOKEN.search(script, position)
        position = token.end()
        if token.lastgroup == "block_comment":
            position = _find_comment_end(script, position)
        elif token.lastgroup == "end":
            if has_code:
                yield script[start : token.start()].strip()
            start, has_code = position, False
        elif token.lastgroup is None:
            has_code = True


def run_script(
    df: DataFrame, script: str, view_name: str = "people"
) -> Iterator[DataFrame]:
    """Register ``df`` as the temp view ``view_name``, run the statements in order, and yield each result.

    The dialect is Spark SQL with two SQLite compatibility extensions: ``strftime`` works on dates,
    and a ``SELECT DISTINCT`` may be ordered by the original name of an aliased column.
    """
    spark = df.sparkSession
    df.createOrReplaceTempView(view_name)
    if "strftime" in script.lower():
        _define_strftime(spark)
    for statement in split_statements(script):
        yield _run_statement(spark, statement)


def run_sql_file(
    df: DataFrame, path: str, view_name: str = "people"
) -> dict[str, DataFrame]:
    """Run a SQL file and return the result sets of statements that produce one, keyed by ``statement_<number>``.

    Each result is materialized before the next statement runs, since that statement may modify its inputs.
    The row order of each result is preserved.
    """
    results = enumerate(
        run_script(df, files.read_text(df.sparkSession, path), view_name), 1
    )
    return {
        f"statement_{number}": _stage_preserving_order(result)
        for number, result in results
        if result.columns
    }


def _run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """Run a statement, rewriting a ``SELECT DISTINCT`` to order by its aliases only if Spark rejects the original."""
    try:
        return spark.sql(statement)
    except AnalysisException:
        if not (clauses := _ORDERED_DISTINCT.fullmatch(statement)):
            raise
        aliases = dict(_RENAMED_COLUMN.findall(clauses["columns"]))
        order_by = re.sub(
            r"[\w.]+", lambda match: aliases.get(match[0], match[0]), clauses["order"]
        )
        return spark.sql(statement[: clauses.start("order")] + order_by)


def _stage_preserving_order(df: DataFrame) -> DataFrame:
    """Stage a result with row positions to restore its order, because Spark reads files by size rather than name."""
    names = []
    for ordinal, name in enumerate(df.columns, 1):
        # SQL allows duplicate column names, but Parquet does not.
        names.append(
            f"{name}_{ordinal}" if name.lower() in map(str.lower, names) else name
        )
    numbered = df.toDF(*names).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("position")
    )
    return stage(numbered, "result").orderBy("position").select("row.*")


def _find_comment_end(script: str, position: int) -> int:
    depth = 1
    for delimiter in _COMMENT_BRACKET.finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("the script ends inside a comment")


def _define_strftime(spark: SparkSession) -> None:
    format_expr = "pattern"
    for specifier, spark_pattern in _STRFTIME_FIELDS.items():
        format_expr = f"replace({format_expr}, '{specifier}', date_format(day, '{spark_pattern}'))"
    has_unsupported_specifier = (
        f"contains(regexp_replace(pattern, '{'|'.join(_STRFTIME_FIELDS)}', ''), '%')"
    )
    error_expr = f"raise_error('strftime supports only {' '.join(_STRFTIME_FIELDS)}, but was given ' || pattern)"
    function_body = f"if({has_unsupported_specifier}, {error_expr}, {format_expr})"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, day DATE) RETURN {function_body}"
    )


def sql_over_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled residence-by-nationality script and return its last result."""
    with resources.as_file(get_bundled_script("where_nationalities_live")) as path:
        results = run_sql_file(read_table(spark, data_dir, "people"), f"file:{path}")
    return list(results.values())[-1]
