"""Validation rules, shared by all loaders, that determine whether a record can be stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.schemas import FLAT_COLUMNS
from rollbook.sources.pages import extract_deduplicated_entries
from rollbook.sources.replies import with_predictions

LOADED = "loaded"

# Ordered from most to least severe, which is also the order in which a load encounters them.
VERDICTS = (
    "http_error",
    "bad_page",
    "missing_field",
    "lookup_failed",
    "bad_date",
    LOADED,
)

# The columns that, together with the name pair, determine a page entry's verdict.
VALIDATION_COLUMNS = ("page_fault", "complete", "bad_date")


def with_verdicts(
    entries: DataFrame, predictions: DataFrame, *, split_hot_names: bool = True
) -> DataFrame:
    """Add the predictions and a ``verdict`` to rows that have a name pair and the ``VALIDATION_COLUMNS``."""
    record_verdict = (
        F.when(~F.col("complete"), "missing_field")
        .when(~F.col("answered"), "lookup_failed")
        .when(F.col("bad_date"), "bad_date")
        .otherwise(LOADED)
    )
    enriched = with_predictions(entries, predictions, split_hot_names=split_hot_names)
    return enriched.withColumn("verdict", F.coalesce("page_fault", record_verdict))


def validate_pages(pages: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per record or unreadable page, with ``page_id``, ``pos``, stored columns and ``verdict``."""
    return with_verdicts(
        extract_deduplicated_entries(pages, *VALIDATION_COLUMNS, *FLAT_COLUMNS),
        predictions,
    )


def verdict_rank(verdict: Column) -> Column:
    """Return a verdict's 1-based position in ``VERDICTS``. The lowest rank in a batch is its most severe failure."""
    return F.array_position(F.lit(list(VERDICTS)), verdict).cast("int")


def verdict_from_rank(rank: Column) -> Column:
    """Return the verdict for a rank. Inverse of :func:`verdict_rank`."""
    return F.element_at(F.lit(list(VERDICTS)), rank)
