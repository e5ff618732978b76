"""The loader: fetch pages, validate, flatten, enrich and overwrite the stored table, atomically per run."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.copies import repeated_ids
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import order_within_groups
from rollbook.plans.publish.verdicts import (
    VALIDATION_COLUMNS,
    LOADED,
    verdict_from_rank,
    verdict_rank,
    with_verdicts,
)
from rollbook.plans.reports.standard import deliver_reports, stack_reports
from rollbook.schemas import (
    FLAT_COLUMNS,
    NAME_PAIR,
    PREDICTED_COLUMNS,
    STORED_COLUMNS,
    STORED_PERSON,
)
from rollbook.sources.datasets import copy_stored_table, read_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.journal import Journal
from rollbook.sources.name_service import PredictionSource, RecordedNameService
from rollbook.sources.pages import extract_page_entries, extract_page_records
from rollbook.sources.person_service import PageSource, RecordedPersonService
from rollbook.sources.records import name_pairs
from rollbook.sources.replies import with_predictions
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import Table

logger = logging.getLogger(__name__)

SAVED = "saved"
EMPTY = "empty"
NO_KEY = "no_key"


@dataclass(frozen=True)
class LoadResult:
    """The per-run audit, the published run's audit row (if any), and the underlying pages and entry counts."""

    audit: DataFrame
    published: Row | None
    pages: DataFrame
    tally: DataFrame


def record_run(run_log: Journal, run_id: int, requested: int | None) -> DataFrame:
    """Log the start of a run with an API key in ``load_runs``, unless already logged, and return its row."""
    is_current_run = F.col("run_id") == run_id
    if run_log.read().filter(is_current_run).isEmpty():
        now = F.lit(datetime.now(UTC).isoformat()).cast("timestamp_ntz")
        run = {
            "run_id": F.lit(run_id),
            "started_at": now,
            "requested": F.lit(requested),
            "key_present": F.lit(True),
        }
        run_log.save([run_log.spark.range(0, 1, numPartitions=1).withColumns(run)])
    return run_log.read().filter(is_current_run)


def count_page_entries(pages: DataFrame) -> DataFrame:
    """Count page entries by run, name pair and validation results. Entries in a group share a verdict.

    Duplicate pages count once. Dividing by the copy count avoids a shuffle but can leave several rows per group.
    """
    group_keys = ("run_id", *NAME_PAIR, *VALIDATION_COLUMNS)
    entries = lookup_join(
        extract_page_entries(pages, *group_keys),
        repeated_ids(pages, "page_id"),
        ["page_id"],
    )
    counts = entries.groupBy(*group_keys, "copies").count()
    return counts.select(
        *group_keys, F.expr("count div coalesce(copies, 1)").alias("entries")
    )


def get_names_to_look_up(runs: DataFrame, entry_counts: DataFrame) -> DataFrame:
    """Return the name pairs of runs with an API key and no incomplete entries. Other runs use no API quota."""
    invalid_runs = entry_counts.filter(~F.col("complete")).select("run_id").distinct()
    return name_pairs(
        entry_counts.join(
            runs.filter("key_present").join(invalid_runs, "run_id", "left_anti"),
            "run_id",
        )
    )


def classify_entry_counts(entry_counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the predictions and a ``verdict`` to each row of the entry counts."""
    # No skew handling is needed: even a very common name has only a few aggregated rows per run.
    return with_verdicts(entry_counts, predictions, split_hot_names=False)


def audit_runs(runs: DataFrame, classified: DataFrame) -> DataFrame:
    """Return one row per run with its ``outcome`` and counts of fetched, enriched and publishable records.

    The outcome is ``no_key``, the run's most severe verdict from :func:`classify_entry_counts`, ``empty`` or ``saved``.
    """
    entries = F.col("entries")
    by_run = classified.groupBy("run_id").agg(
        verdict_from_rank(F.min(verdict_rank(F.col("verdict")))).alias("gravest"),
        F.sum(F.when(F.col("page_fault").isNull(), entries)).alias("fetched"),
        F.sum(F.when(F.col("answered"), entries)).alias("enriched"),
    )
    outcome = (
        F.when(~F.col("key_present"), NO_KEY)
        .when(F.col("gravest") == LOADED, SAVED)
        .otherwise(F.coalesce("gravest", F.lit(EMPTY)))
    )
    run_stats = runs.join(by_run, "run_id", "left").fillna(0, ["fetched", "enriched"])
    return run_stats.select(
        "run_id",
        outcome.alias("outcome"),
        "fetched",
        "enriched",
        F.when(outcome == SAVED, F.col("fetched")).otherwise(0).alias("saved_rows"),
        F.when(outcome == SAVED, len(STORED_COLUMNS))
        .otherwise(0)
        .alias("saved_columns"),
    )


def load(
    runs: DataFrame,
    page_source: PageSource,
    name_service: PredictionSource,
    target: Table,
) -> LoadResult:
    """Load the runs into the stored table, creating it if it does not exist.

    A run overwrites the table if all its records are complete, enriched and have valid dates. A failed or
    empty run changes nothing. Each successful run would overwrite the previous one, so only the latest is
    written. The load is idempotent and commits atomically at the end. If the table has a ``row_id``
    column, rows are numbered from 1 in source order.
    """
    name_service.check_key()
    target.create_if_absent(STORED_PERSON)

    pages = page_source.pages(runs)
    entry_counts = stage(count_page_entries(pages), "tally")
    all_predictions = name_service.answers(get_names_to_look_up(runs, entry_counts))
    classified = stage(classify_entry_counts(entry_counts, all_predictions), "judged")
    audit = stage(audit_runs(runs, classified), "audit")

    successful_runs = audit.filter(F.col("outcome") == SAVED).join(runs, "run_id")
    latest = (
        successful_runs.orderBy(F.desc("started_at"), F.desc("run_id"))
        .select(*audit.columns)
        .first()
    )
    if latest is None:
        logger.warning("No run can be saved. %s is unchanged.", target.location)
        return LoadResult(audit, None, pages, entry_counts)

    is_latest_run = F.col("run_id") == latest.run_id
    predictions = (
        classified.filter(is_latest_run)
        .select(*NAME_PAIR, *PREDICTED_COLUMNS)
        .dropDuplicates(list(NAME_PAIR))
    )
    batch = extract_page_records(pages.filter(is_latest_run), *FLAT_COLUMNS)
    if "row_id" in target.snapshot().schema.names:
        batch = (
            order_within_groups(stage(batch, "batch"), [], ["page_id", "pos"])
            .with_row_numbers("row_id")
            .rows
        )
    saved_rows = target.replace(with_predictions(batch, predictions), skip_empty=True)
    logger.info(
        "Run %d: fetched %d, enriched %d, saved %d",
        latest.run_id,
        latest.fetched,
        latest.enriched,
        saved_rows,
    )
    return LoadResult(audit, latest, pages, entry_counts)


def load_and_report(
    runs: DataFrame,
    page_source: PageSource,
    name_service: PredictionSource,
    target: Table,
    output_path: str,
) -> Delivery:
    """Load the runs, then deliver the standard reports from the published table.

    The two steps share only the table, so if the job is interrupted between them, ``deliver_reports``
    can be run on its own.
    """
    load(runs, page_source, name_service, target)
    return deliver_reports(target.read(), output_path)


def get_recorded_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RecordedPersonService, RecordedNameService]:
    """Return a dataset directory's runs, plus person and name services that replay its logs."""
    return (
        read_table(spark, data_dir, "load_runs"),
        RecordedPersonService(read_table(spark, data_dir, "api_pages")),
        RecordedNameService(read_table(spark, data_dir, "name_calls")),
    )


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recorded run: whether it can be published, any failure reason, and record counts per stage."""
    runs, page_source, name_service = get_recorded_inputs(spark, data_dir)
    counts = count_page_entries(page_source.pages(runs))
    return audit_runs(
        runs,
        classify_entry_counts(
            counts, name_service.answers(get_names_to_look_up(runs, counts))
        ),
    )


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs into a copy of ``people``, and read it back."""
    target = copy_stored_table(spark, data_dir, STORED_PERSON)
    load(*get_recorded_inputs(spark, data_dir), target)
    return target.read()


def published_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs, and return the published run's fetched, enriched and saved counts."""
    result = load(
        *get_recorded_inputs(spark, data_dir),
        copy_stored_table(spark, data_dir, STORED_PERSON)
    )
    run_id = result.published.run_id if result.published else None
    return result.audit.filter(F.col("run_id") == run_id).drop("outcome")


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded runs, and return the union of the five standard reports on the result."""
    target = copy_stored_table(spark, data_dir, STORED_PERSON)
    reports = load_and_report(
        *get_recorded_inputs(spark, data_dir), target, scratch_path(spark, "reports")
    )
    return stack_reports(reports.read().values())
