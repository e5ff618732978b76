"""Update the stored table without a full reload, and preview changes with a snapshot diff."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import is_non_empty, equals_ignore_case
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import latest_per_key
from rollbook.operators.ordered import order_within_groups
from rollbook.schemas import (
    DATASET_SCHEMAS,
    FLAT_COLUMNS,
    NAME_PAIR,
    PREDICTED_COLUMNS,
    STORED_COLUMNS,
)
from rollbook.sources.datasets import copy_stored_table, read_table
from rollbook.sources.records import feed_records, flatten_feed, latest_per_person
from rollbook.sources.replies import get_latest_predictions, with_predictions
from rollbook.sources.scratch import stage
from rollbook.sources.tables import Table

logger = logging.getLogger(__name__)


class SkippedRecords(NamedTuple):
    """Counts of records skipped by a merge. A record missing both values counts only as ``without_email``."""

    without_email: int
    without_prediction: int


def refresh_predictions(table: Table, predictions: DataFrame) -> None:
    """Update each stored row with the latest prediction for its name. Unmatched rows keep their prediction.

    The audit columns ``refreshed`` and ``label_changed`` are populated if the table has them.
    """
    updates = predictions.select(*NAME_PAIR, F.struct(*PREDICTED_COLUMNS).alias("new"))
    is_refreshed = F.col("new").isNotNull()
    values = {
        name: F.when(is_refreshed, F.col("new")[name]).otherwise(F.col(name))
        for name in PREDICTED_COLUMNS
    }
    label_changed = is_refreshed & ~equals_ignore_case(
        F.col("predicted_gender"), F.col("new.predicted_gender")
    )
    joined = lookup_join(table.read(), updates, NAME_PAIR)
    table.replace(
        joined.withColumns(
            {**values, "refreshed": is_refreshed, "label_changed": label_changed}
        )
    )


def merge_by_email(
    table: Table, feed: DataFrame, predictions: DataFrame, number_new: bool = True
) -> SkippedRecords:
    """Upsert the latest enriched record for each email into the stored table. No rows are deleted.

    All rows matching the email are updated, and a row is inserted if none match. If the table has the
    audit columns ``record_id`` and ``action``, they hold the source record and whether the row was
    ``updated``, ``inserted`` or ``kept``. If it has a ``row_id``, existing rows keep theirs, and inserted
    rows are numbered after the current maximum, or get null if ``number_new`` is False.
    """
    predictions = stage(predictions, "answers")
    enriched = with_predictions(flatten_feed(feed), predictions).filter("answered")
    updates = stage(
        latest_per_person(enriched).select("record_id", *STORED_COLUMNS), "updates"
    )

    # Use two joins because Spark cannot split skewed keys in a full outer join.
    stored = table.read()
    joined = lookup_join(
        stored, updates.select("email", F.struct("*").alias("new")), ["email"]
    )
    inserts = updates.join(stored.select("email").distinct(), "email", "left_anti")
    if number_new and "row_id" in stored.columns:
        numbered = (
            order_within_groups(inserts, [], ["record_id"])
            .with_row_numbers("row_id")
            .rows
        )
        inserts = numbered.withColumn(
            "row_id", F.col("row_id") + (stored.agg(F.max("row_id")).first()[0] or 0)
        )

    is_updated = F.col("new").isNotNull()
    values = {
        name: F.when(is_updated, F.col("new")[name]).otherwise(F.col(name))
        for name in STORED_COLUMNS
    }
    audit_columns = {
        "record_id": F.col("new.record_id"),
        "action": F.when(is_updated, "updated").otherwise("kept"),
    }
    existing = joined.withColumns(values | audit_columns).drop("new")
    table.replace(
        existing.unionByName(
            inserts.withColumn("action", F.lit("inserted")), allowMissingColumns=True
        )
    )

    skipped = _count_skipped(feed, predictions)
    logger.info(
        "Skipped %d records without an email and %d without a prediction", *skipped
    )
    return skipped


def compare_snapshots(people: DataFrame, records: DataFrame) -> DataFrame:
    """Diff the flattened ``records`` against ``people``, returning the change type and changed columns per email."""
    stored = latest_per_key(
        people.filter(is_non_empty(F.col("email"))).drop(*PREDICTED_COLUMNS),
        ["email"],
        ["row_id"],
    )
    old = stored.select("email", F.struct(*FLAT_COLUMNS).alias("old"))
    new = latest_per_person(records).select(
        "email", F.struct(*FLAT_COLUMNS).alias("new")
    )

    column_diffs = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in sorted(FLAT_COLUMNS)
    )
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed_columns = F.when(is_matched, F.concat_ws(",", *column_diffs)).otherwise("")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("changed_columns") != "", "changed")
        .otherwise("same")
    )
    diff = old.join(new, "email", "full").withColumn("changed_columns", changed_columns)
    return diff.select("email", change_type.alias("change_type"), "changed_columns")


def _count_skipped(feed: DataFrame, predictions: DataFrame) -> SkippedRecords:
    has_email = is_non_empty(F.col("email"))
    records = with_predictions(feed_records(feed, "email", *NAME_PAIR), predictions)
    return SkippedRecords(
        *records.agg(
            F.count_if(~has_email), F.count_if(has_email & ~F.col("answered"))
        ).first()
    )


def _copy_people_table(spark: SparkSession, data_dir: str, extra_columns: str) -> Table:
    return copy_stored_table(
        spark, data_dir, f"{DATASET_SCHEMAS['people'].toDDL()}, {extra_columns}"
    )


def refresh_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of ``people`` from the call log, and return each row's resulting prediction."""
    table = _copy_people_table(
        spark, data_dir, "refreshed boolean, label_changed boolean"
    )
    refresh_predictions(
        table, get_latest_predictions(read_table(spark, data_dir, "name_calls"))
    )
    return table.read().select(
        "row_id", *NAME_PAIR, *PREDICTED_COLUMNS, "refreshed", "label_changed"
    )


def upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the enriched feed into a copy of ``people`` by email, and read it back. New rows get a null ``row_id``."""
    table = _copy_people_table(spark, data_dir, "record_id bigint, action string")
    predictions = get_latest_predictions(read_table(spark, data_dir, "name_calls"))
    merge_by_email(
        table, read_table(spark, data_dir, "raw_records"), predictions, number_new=False
    )
    return table.read().select("row_id", "record_id", "action", *STORED_COLUMNS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview who would be added, removed or changed if the feed replaced the stored table."""
    records = flatten_feed(read_table(spark, data_dir, "raw_records"))
    return compare_snapshots(read_table(spark, data_dir, "people"), records)
