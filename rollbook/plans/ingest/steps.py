"""Individual loader steps, for tracing a stored value back to the source payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.datasets import read_table
from rollbook.sources.pages import (
    decode_pages,
    has_paths,
    parse_nested_records,
    extract_page_records,
)
from rollbook.sources.records import REQUIRED_PATHS, flat_columns, flatten_feed


def decoded_pages_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received pages, successfully decoded pages and their records per run."""
    decoded = decode_pages(read_table(spark, data_dir, "api_pages"))
    page_sizes = decoded.select(
        "run_id", "page_id", F.array_size("records").alias("size")
    ).distinct()
    return page_sizes.groupBy("run_id").agg(
        F.count("*").alias("pages"),
        F.count("size").alias("readable_pages"),
        F.sum("size").alias("record_count"),
    )


def record_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run, page and position at which each email was received."""
    return extract_page_records(
        read_table(spark, data_dir, "api_pages"), "run_id", "email"
    )


def missing_fields_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields missing from each page record. Any missing field fails the record's run."""
    records = parse_nested_records(read_table(spark, data_dir, "api_pages"))
    missing_path = F.explode(
        F.array(*(F.when(~has_paths(path), path) for path in REQUIRED_PATHS))
    )
    return (
        records.select("run_id", "page_id", "pos", missing_path.alias("field_path"))
        .dropna()
        .distinct()
    )


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's street number and name alongside the derived address."""
    feed = read_table(spark, data_dir, "raw_records")
    flattened = feed.select("record_id", "location.street.*", *flat_columns())
    return flattened.select("record_id", "number", "name", "address").distinct()


def birth_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw birth timestamp alongside the parsed date."""
    feed = read_table(spark, data_dir, "raw_records")
    flattened = feed.select(
        "record_id", F.col("dob.date").alias("sent"), *flat_columns()
    )
    return flattened.select("record_id", "sent", "birth_date").distinct()


def renamed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each record that are renamed but otherwise stored unchanged."""
    records = flatten_feed(read_table(spark, data_dir, "raw_records"))
    return records.select(
        "record_id", "first_name", "last_name", "nationality"
    ).distinct()
