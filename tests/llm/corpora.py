"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "a",
    "A\0b",
    "İstanbul ΟΔΟΣ straße",
    "漢字かな交じり文",
    "🙂 🙃",
    "é x y",
]
# Column names that the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "row key number lot draw count rank position fraction rate id digest spans bytes found overlap added node a.b"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of a corpus table. Omitted trailing columns default to null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table_name].names, row)) for row in rows],
        TABLE_SCHEMAS[table_name],
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows)).coalesce(3)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return make_df(spark, "documents", enumerate(texts)).select("doc_id", "text")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_clashing_columns_survive(df: DataFrame) -> None:
    assert {
        tuple(row[name] for name in INTERNAL_COLUMN_NAMES) for row in df.collect()
    } == {tuple(INTERNAL_COLUMN_NAMES)}


def collect_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, ordered by ``doc_id``."""
    return [
        tuple(row)[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]


def write_corpus(data_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write all corpus tables to a directory and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            table(table_name, rows.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
