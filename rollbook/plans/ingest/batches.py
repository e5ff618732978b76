"""Preview the first records of each run, up to its requested batch size. Previews are never published."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import top_per_group
from rollbook.sources.datasets import read_table
from rollbook.sources.pages import extract_page_records
from rollbook.sources.person_service import resolve_batch_size
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import Table

logger = logging.getLogger(__name__)

MAX_PREVIEW = 300


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that requested a negative number of records."""
    return runs.filter(resolve_batch_size(F.col("requested")).isNull()).select(
        "run_id", "requested"
    )


def limit_records_per_run(
    pages: DataFrame, runs: DataFrame, *columns: str, cap: int = MAX_PREVIEW
) -> DataFrame:
    """Return each run's first records by page and position, up to its requested size and at most ``cap``.

    ``seq`` is the 1-based row number within the run. A run's first ``cap`` pages nearly always fill its
    batch, so the remaining pages are decoded only if more records are needed.
    """
    requested_size = resolve_batch_size(F.col("requested"))
    batch_sizes = runs.filter(requested_size > 0).select(
        "run_id", F.least(requested_size, F.lit(cap)).alias("size")
    )
    page_ids = (
        pages.filter(F.col("status_code") == 200).select("run_id", "page_id").distinct()
    )
    page_cutoffs = (
        top_per_group(page_ids, ["run_id"], ["page_id"], cap)
        .groupBy("run_id")
        .agg(
            F.max("page_id").alias("opening_end"),
            (F.count("*") == cap).alias("may_go_on"),
        )
    )
    plans = stage(batch_sizes.join(page_cutoffs, "run_id"), "batch-plans")

    def extract_records(run_plans: DataFrame, initial_pages: bool) -> DataFrame:
        selected_pages = pages.join(run_plans, "run_id").filter(
            (F.col("page_id") <= F.col("opening_end")) == initial_pages
        )
        return extract_page_records(
            selected_pages.select(*pages.columns), "run_id", *columns
        )

    initial_records = extract_records(plans, initial_pages=True)
    initial_counts = initial_records.groupBy(
        F.col("run_id").alias("counted_run")
    ).count()
    is_batch_full = (F.col("run_id") == F.col("counted_run")) & (
        F.col("count") >= F.col("size")
    )
    remaining_records = extract_records(
        plans.filter("may_go_on").join(initial_counts, is_batch_full, "left_anti"),
        initial_pages=False,
    )

    ranked = top_per_group(
        initial_records.union(remaining_records),
        ["run_id"],
        ["page_id", "pos"],
        cap,
        "seq",
    )
    batches = ranked.join(plans, "run_id").filter(F.col("seq") <= F.col("size"))
    return batches.select("run_id", "seq", "page_id", "pos", *columns)


def limit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each run to its requested size (default and maximum 300) and report the rejected runs."""
    runs = read_table(spark, data_dir, "load_runs")
    rejected_table = Table(spark, scratch_path(spark, "rejected-runs"))
    if rejected_count := rejected_table.replace(rejected_runs(runs)):
        logger.warning(
            "Runs rejected for a negative batch size: %d, listed in %s",
            rejected_count,
            rejected_table.location,
        )
    return limit_records_per_run(
        read_table(spark, data_dir, "api_pages"),
        runs,
        "first_name",
        "last_name",
        "email",
    )
