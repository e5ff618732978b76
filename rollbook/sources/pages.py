"""Parse person service responses: JSON objects whose ``results`` is an array of person records.

Pages are parsed in the scan stage and deduplicated afterwards, so only the columns a job needs are
shuffled, never the response bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.json import (
    STRICT_JSON_OPTIONS,
    has_path_sql,
    read_json,
    drop_string_elements,
)
from rollbook.schemas import PERSON_RECORD
from rollbook.sources.records import REQUIRED_PATHS, flat_columns, has_bad_date

# Sentinel ``pos`` for a row that represents a whole page rather than one of its records.
PAGE_LEVEL_POS = -1


def decode_pages(pages: DataFrame) -> DataFrame:
    """Add ``records``, an array of JSON strings, and ``page_fault``. Exactly one of the two is null.

    ``page_fault`` is ``http_error`` for a missing or non-200 status, and ``bad_page`` for a malformed body.
    Records are left as strings so that one malformed record does not affect the rest of the page.
    """
    is_http_ok = F.col("status_code").eqNullSafe(200)
    elements = read_json(F.col("body"), "results array<string>")["results"]
    records = F.when(
        is_http_ok, drop_string_elements(elements, F.col("body"), "results")
    )
    page_fault = F.when(~is_http_ok, "http_error").when(
        F.col("records").isNull(), "bad_page"
    )
    return pages.withColumn("records", records).withColumn("page_fault", page_fault)


def read_record(record: Column) -> Column:
    """Parse one element of ``records`` from :func:`decode_pages` using the ``PERSON_RECORD`` schema."""
    return F.from_json(record, PERSON_RECORD, STRICT_JSON_OPTIONS)


def parse_nested_records(pages: DataFrame) -> DataFrame:
    """Return one row per ``record``, with its zero-based ``pos`` and parsed fields. Duplicate pages are kept."""
    return _explode_records(pages).filter(F.col("pos").isNotNull())


def has_paths(*paths: str) -> Column:
    """Check whether a record from :func:`parse_nested_records` has all ``paths``. Explicit nulls count as present."""
    return F.expr(
        " AND ".join(has_path_sql("record", path, value=path) for path in paths)
    )


def extract_deduplicated_entries(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of :func:`extract_page_entries` with duplicate pages removed."""
    return extract_page_entries(pages, *columns).distinct()


def extract_page_entries(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per record of a valid page, and one at ``PAGE_LEVEL_POS`` per invalid page. Duplicates are kept.

    The output has ``page_id`` and ``pos``, followed by the requested ``columns`` from ``run_id``, ``page_fault``,
    the flattened columns, ``bad_date`` and ``complete``, in that order.
    """
    entries = _explode_records(pages).filter(
        F.col("pos").isNotNull() | F.col("page_fault").isNotNull()
    )
    # Keep ``complete`` after the flattened columns, or the optimizer infers a constraint for every subset of them.
    flattened = entries.select(
        "page_id",
        F.coalesce("pos", F.lit(PAGE_LEVEL_POS)).alias("pos"),
        "run_id",
        "page_fault",
        *flat_columns(),
        has_bad_date().alias("bad_date"),
        has_paths(*REQUIRED_PATHS).alias("complete"),
    )
    return flattened.select(
        "page_id", "pos", *sorted(columns, key=flattened.columns.index)
    )


def extract_page_records(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the rows of :func:`extract_deduplicated_entries`, excluding those for invalid pages."""
    return extract_deduplicated_entries(pages, *columns).filter(
        F.col("pos") != PAGE_LEVEL_POS
    )


def _explode_records(pages: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark would infer a filter that parses each body again.
    records = decode_pages(pages).select(
        "page_id",
        "run_id",
        "fetched_at",
        "page_fault",
        F.posexplode_outer("records").alias("pos", "record"),
    )
    return records.withColumn("person", read_record(F.col("record"))).select(
        *records.columns, "person.*"
    )
