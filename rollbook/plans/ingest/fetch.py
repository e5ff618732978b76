"""Fetch pages and flatten them into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schemas import FLAT_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.journal import Journal
from rollbook.sources.page_files import land_pages, read_page_folder
from rollbook.sources.pages import decode_pages
from rollbook.sources.person_service import RecordedPersonService, CachedPageSource
from rollbook.sources.records import feed_records
from rollbook.sources.scratch import scratch_path


def describe_pages(pages: DataFrame) -> DataFrame:
    """Return the body size, parse outcome and record count of each response."""
    return decode_pages(pages).select(
        "page_id",
        "run_id",
        "status_code",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.coalesce("page_fault", F.lit("ok")).alias("outcome"),
        F.array_size("records").cast("bigint").alias("record_count"),
    )


def raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page from the recorded person service and return the saved raw responses."""
    page_log = read_table(spark, data_dir, "api_pages")
    journal = Journal(spark, scratch_path(spark, "responses"), "api_pages")
    CachedPageSource(RecordedPersonService(page_log), journal).fetch(
        page_log.select("page_id").distinct()
    )
    return journal.read()


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and save every page, and return a summary of each response."""
    return describe_pages(raw_responses(spark, data_dir))


def read_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the parseable pages as JSON files and read them back as one flat row per record."""
    landing_dir = scratch_path(spark, "page-files")
    land_pages(read_table(spark, data_dir, "api_pages"), landing_dir)
    return read_page_folder(spark, landing_dir)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed record into the allowed columns, excluding logins and national IDs."""
    return feed_records(read_table(spark, data_dir, "raw_records"), *FLAT_COLUMNS)
