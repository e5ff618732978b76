"""Data quality checks for values that the loader ingests without validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from rollbook.functions.coordinates import MAX_LATITUDE, MAX_LONGITUDE, floor_coordinate
from rollbook.functions.dates import age_on
from rollbook.functions.text import is_non_empty
from rollbook.schemas import STORED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.records import flat_columns, has_bad_date


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null and exact distinct counts, plus the empty count and maximum length for strings.

    The table is scanned once and unpivoted to one row per cell. Value counts are pre-aggregated before the shuffle.
    """
    value, frequency = F.col("value"), F.col("count")
    unpivoted = df.select(
        F.posexplode(F.array(*map(_cast_to_string, df.schema))).alias("column", "value")
    )
    column_stats = (
        unpivoted.groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.max(F.length(value)).cast("bigint").alias("max_length"),
        )
    )

    # Left join from the column names so that an empty table still produces a profile.
    columns = df.sparkSession.range(1).select(
        F.posexplode(F.lit(df.columns)).alias("column", "column_name")
    )
    count_cols = ("row_count", "null_count", "distinct_count")
    profile = columns.join(column_stats, "column", "left").fillna(
        0, [*count_cols, "empty_count"]
    )
    is_string = F.col("column_name").isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    string_metrics = (
        F.when(is_string, F.col(name)).alias(name)
        for name in ("empty_count", "max_length")
    )
    return profile.select("column_name", *count_cols, *string_metrics)


def find_problems(raw_records: DataFrame) -> DataFrame:
    """Return one row per record and failed check, with the check name in ``problem``."""
    records = raw_records.select(
        "record_id", "fetched_at", has_bad_date().alias("bad_date"), *flat_columns()
    )
    checks = {
        "no_name": ~is_non_empty(F.col("first_name"))
        | ~is_non_empty(F.col("last_name")),
        "bad_date": F.col("bad_date"),
        "age_mismatch": F.col("age")
        != age_on(F.col("fetched_at").cast("date"), F.col("birth_date")),
        "bad_coordinates": _is_invalid_coordinate("latitude", MAX_LATITUDE)
        | _is_invalid_coordinate("longitude", MAX_LONGITUDE),
    }
    failed_checks = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return (
        records.select("record_id", F.explode(failed_checks).alias("problem"))
        .dropna()
        .distinct()
    )


def _cast_to_string(field: StructField) -> Column:
    # Adding zero normalizes -0.0 to 0.0. They are numerically equal but cast to different strings.
    column = (
        F.col(field.name) + 0.0 if field.dataType == DoubleType() else F.col(field.name)
    )
    return column.cast("string")


def _is_invalid_coordinate(col_name: str, limit: int) -> Column:
    return (
        F.col(col_name).isNotNull() & floor_coordinate(F.col(col_name), limit).isNull()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the people table."""
    return profile_columns(
        read_table(spark, data_dir, "people").select(*STORED_COLUMNS)
    )


def record_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw records with a missing name, invalid date, age and birth date mismatch, or invalid coordinates."""
    return find_problems(read_table(spark, data_dir, "raw_records"))
