"""Tests for upserts, prediction refreshes and the prediction cache."""

import pytest
from pyspark.sql import functions as F

from rollbook.definitions import get_query_sql
from rollbook.plans.enrich.cache import PredictionCache
from rollbook.plans.publish.updates import merge_by_email, refresh_predictions
from rollbook.schemas import STORED_PERSON
from rollbook.sources.datasets import read_table
from rollbook.sources.replies import get_latest_predictions
from rollbook.sources.tables import MergeTable, Table
from tests.building import timestamp_at, call, make_df, with_row_ids, record, reply
from tests.comparing import assert_matches_sql, assert_same_rows

OLD_ROWS = [("a@x", "Old", "male"), ("a@x", "Zoë", "male"), (None, "Zoë", None)]


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        dict(zip(("email", "first_name", "predicted_gender"), row), last_name="van Dam")
        for row in OLD_ROWS
    ]
    table = Table(spark, str(tmp_path / "people")).create_if_absent(STORED_PERSON)
    table.replace(make_df(spark, "people", with_row_ids(rows)))
    return table


@pytest.fixture
def answers(spark):
    return get_latest_predictions(make_df(spark, "name_calls", [call(1)]))


def read_checked_columns(table):
    return table.read().select("email", "first_name", "predicted_gender")


def test_merge_by_email_is_idempotent(spark, table, answers):
    records = [
        record(email="a@x"),
        record(email="b@x"),
        record("Nobody", email="b@x"),
        record("Nobody", email=""),
    ]
    raw_records_df = make_df(
        spark,
        "raw_records",
        [
            {"record_id": n, "fetched_at": timestamp_at(n), **r}
            for n, r in enumerate(records)
        ]
        * 2,
    )
    for _ in range(2):
        assert merge_by_email(table, raw_records_df, answers) == (1, 1)
        assert_same_rows(
            read_checked_columns(table),
            [*[("a@x", "Zoë", "female")] * 2, ("b@x", "Zoë", "female"), OLD_ROWS[2]],
        )


def test_refresh_predictions_is_atomic_and_idempotent(table, answers):
    with pytest.raises(Exception, match="rigged"):
        refresh_predictions(
            table,
            answers.withColumn(
                "predicted_gender", F.raise_error("rigged").cast("string")
            ),
        )
    assert_same_rows(read_checked_columns(table), OLD_ROWS)
    for _ in range(2):
        refresh_predictions(table, answers)
        assert_same_rows(
            read_checked_columns(table),
            [OLD_ROWS[0], ("a@x", "Zoë", "female"), (None, "Zoë", "female")],
        )
    assert table.read().schema == STORED_PERSON


def test_stale_failed_and_duplicate_calls_do_not_overwrite_cache(spark, tmp_path):
    cache = PredictionCache(spark, str(tmp_path))
    latest_call = call(5, body=reply("male", None, 0.6))
    for calls in (
        [latest_call],
        [call(6, called_at=timestamp_at(1)), call(7, status_code=429)],
        [latest_call],
    ):
        cache.merge(make_df(spark, "name_calls", calls))
    assert_same_rows(
        cache.read(),
        [("Zoë", "van Dam", 5, timestamp_at(5), timestamp_at(1), "male", None, 0.6)],
    )


def test_interrupted_cache_job_resumes_after_last_committed_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    calls_df = read_table(spark, awkward_dir, "name_calls")
    original_merge, merged_ids = MergeTable.merge, []

    def merge_and_fail_after_first_batch(table, batch_df, batch_id):
        original_merge(table, batch_df, batch_id)
        merged_ids.append({row.call_id for row in batch_df.collect()})
        if len(merged_ids) == 1:
            raise InterruptedError

    monkeypatch.setattr(MergeTable, "merge", merge_and_fail_after_first_batch)
    with pytest.raises(InterruptedError):
        PredictionCache(spark, str(tmp_path)).catch_up(calls_df)
    restarted_cache = PredictionCache(spark, str(tmp_path))
    restarted_cache.catch_up(calls_df)

    assert max(merged_ids[0]) < min(merged_ids[1])
    assert_matches_sql(
        restarted_cache.read(), get_query_sql("prediction_cache_upsert"), awkward_dir
    )
