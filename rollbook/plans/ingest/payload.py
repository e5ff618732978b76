"""Profile person service payloads for missing required fields and schema drift."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.datasets import read_table
from rollbook.sources.pages import has_paths, parse_nested_records
from rollbook.sources.records import REQUIRED_PATHS

_MISSING, _NULL, _VALUE = range(3)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}

# A record's shape is its JSON with string values emptied and numbers removed. Keys are preserved.
_QUOTED = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_VALUE = rf'("{_QUOTED}"\s*+:)|("){_QUOTED}(")|-?\d[\d.eE+-]*+|\s++'
_STRING_OR_GAP = re.compile(rf'"{_QUOTED}"|(?<=[:,\[])(?=[,}}\]])')


def count_required_fields(pages: DataFrame) -> DataFrame:
    """Count the records in which each required path is missing, null or populated, per run.

    A missing path fails the load, whereas a null value is allowed.
    """
    states = F.array(*map(_field_state, REQUIRED_PATHS)).alias("states")
    records = (
        parse_nested_records(pages)
        .select("page_id", "pos", "run_id", states)
        .distinct()
    )
    pattern_counts = records.groupBy("run_id", "states").count()

    fields = F.explode(F.map_from_arrays(F.lit(list(REQUIRED_PATHS)), "states")).alias(
        "field_path", "state"
    )
    counts = (
        F.sum(F.when(F.col("state") == state, F.col("count")).otherwise(0)).alias(name)
        for name, state in {
            "missing_count": _MISSING,
            "null_count": _NULL,
            "value_count": _VALUE,
        }.items()
    )
    return (
        pattern_counts.select("run_id", "count", fields)
        .groupBy("run_id", "field_path")
        .agg(*counts)
    )


def list_fields(pages: DataFrame) -> DataFrame:
    """List every field path and JSON type at any depth, with counts and first and last seen timestamps.

    Records are aggregated by shape first, so only the few distinct shapes need to be parsed.
    """
    shape = F.regexp_replace(
        F.coalesce("record", F.lit("null")), _KEY_OR_VALUE, "$1$2$3"
    ).alias("shape")
    records = (
        parse_nested_records(pages)
        .select("page_id", "pos", "run_id", "fetched_at", shape)
        .distinct()
    )
    shape_stats = records.groupBy("shape", "run_id").agg(
        F.count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )

    @F.pandas_udf("array<struct<field_path: string, json_type: string>>")
    def extract_fields(shapes: pd.Series) -> pd.Series:
        return shapes.map(
            {text: extract_shape_fields(text) for text in shapes.unique()}.get
        )

    by_field = shape_stats.select("*", F.inline(extract_fields("shape"))).groupBy(
        "field_path", "json_type"
    )
    return by_field.agg(
        F.sum("records").alias("record_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def extract_shape_fields(shape: str) -> list[tuple[str, str]]:
    """Return the distinct dotted paths and JSON types in a shape. Arrays are not traversed."""
    try:
        record = json.loads(_STRING_OR_GAP.sub(lambda match: match[0] or "0", shape))
    except json.JSONDecodeError:
        # A record that is a JSON string arrives without its quotes.
        return []
    return sorted(set(_walk_fields(record, "")))


def _walk_fields(node: object, prefix: str) -> Iterator[tuple[str, str]]:
    if isinstance(node, dict):
        for key, value in node.items():
            yield prefix + key, _JSON_TYPES[type(value)]
            yield from _walk_fields(value, f"{prefix}{key}.")


def _field_state(path: str) -> Column:
    return (
        F.when(F.col(path).isNotNull(), _VALUE)
        .when(has_paths(path), _NULL)
        .otherwise(_MISSING)
    )


def missing_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run, how often each required field is missing, null or populated."""
    return count_required_fields(read_table(spark, data_dir, "api_pages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all fields and types returned by the person service, to detect schema drift before loads fail."""
    return list_fields(read_table(spark, data_dir, "api_pages"))
