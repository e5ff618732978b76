"""Diagnose load failures so the user knows whether to retry later, fix the API key or inspect the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.plans.publish.loader import LoadResult
from rollbook.schemas import NAME_PAIR
from rollbook.sources.records import has_both_names
from rollbook.sources.replies import select_preferred_calls


def failure_reasons(result: LoadResult, calls: DataFrame) -> DataFrame:
    """Summarize a load's failures by ``reason`` and ``status_code``, using the call log for its names.

    ``count`` is measured in ``unit`` (pages or records), and ``example`` is the name of one affected person.
    """
    failed_pages = result.pages.filter(~F.col("status_code").eqNullSafe(200)).groupBy(
        "status_code"
    )
    http_failures = failed_pages.agg(
        F.count_distinct("page_id").alias("count")
    ).withColumns(
        {
            "reason": F.when(F.col("status_code").isNull(), "no_response").otherwise(
                "http_error"
            ),
            "unit": F.lit("pages"),
        }
    )

    lookup_outcome = F.when(
        has_both_names(), F.coalesce("outcome", F.lit("no_call"))
    ).otherwise("null_name")
    lookup_failed = F.col("complete") & (lookup_outcome != "ok")
    reason = (
        F.when(~F.col("complete"), "missing_field")
        .when(lookup_failed, lookup_outcome)
        .when(F.col("bad_date"), "bad_date")
    )
    entry_counts = result.tally.filter(~F.col("page_fault").eqNullSafe("http_error"))
    classified = lookup_join(
        entry_counts, select_preferred_calls(calls, "outcome", "status_code"), NAME_PAIR
    ).select(
        F.coalesce("page_fault", reason).alias("reason"),
        F.when(lookup_failed, F.col("status_code")).alias("status_code"),
        F.when(F.col("page_fault").isNull(), "records")
        .otherwise("pages")
        .alias("unit"),
        F.concat("first_name", F.lit(" "), "last_name").alias("name"),
        "entries",
    )
    by_reason = classified.filter(F.col("reason").isNotNull()).groupBy(
        "reason", "status_code", "unit"
    )
    content_failures = by_reason.agg(
        F.sum("entries").alias("count"), F.min("name").alias("example")
    )
    return content_failures.unionByName(
        http_failures, allowMissingColumns=True
    ).orderBy("unit", "reason", "status_code")


def describe_failure(result: LoadResult, calls: DataFrame) -> list[str]:
    """Format :func:`failure_reasons` as lines of text."""
    return [
        f"{row.reason}{f' (status {row.status_code})' if row.status_code else ''}: {row['count']} {row.unit}"
        + (f", such as {row.example!r}" if row.example else "")
        for row in failure_reasons(result, calls).collect()
    ]
