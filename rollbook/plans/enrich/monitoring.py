"""Reliability metrics for the name service, computed from the call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import truncate_to_interval
from rollbook.functions.text import equals_ignore_case
from rollbook.operators.histograms import percentile, with_positions
from rollbook.operators.ordered import order_within_groups
from rollbook.schemas import NAME_PAIR, PREDICTED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.records import has_both_names
from rollbook.sources.replies import CALL_ORDER, decode_replies, ok_calls

_OUTCOME_COUNTS = {
    "ok": "ok_calls",
    "bad_reply": "bad_replies",
    "rate_limited": "rate_limited",
    "http_error": "http_errors",
    "timeout": "timeouts",
    "request_error": "request_errors",
}


def find_changed_predictions(calls: DataFrame) -> DataFrame:
    """Return the successful calls whose prediction differs from the previous one for the same name pair."""
    history = order_within_groups(ok_calls(calls).distinct(), NAME_PAIR, CALL_ORDER)
    lagged = history.with_previous(
        "before", F.struct("call_id", *PREDICTED_COLUMNS)
    ).rows

    label_flipped = ~equals_ignore_case(
        F.col("before.predicted_gender"), F.col("predicted_gender")
    )
    same_score = F.col("before.predicted_gender_score").eqNullSafe(
        F.col("predicted_gender_score")
    )
    old_probability = F.col("before.predicted_gender_probability")
    new_probability = F.col("predicted_gender_probability")
    has_changed = (
        label_flipped | ~same_score | ~old_probability.eqNullSafe(new_probability)
    )
    return lagged.filter(F.col("before").isNotNull() & has_changed).select(
        "call_id",
        F.col("before.call_id").alias("previous_call_id"),
        *NAME_PAIR,
        "called_at",
        F.col("before.predicted_gender").alias("old_gender"),
        F.col("predicted_gender").alias("new_gender"),
        old_probability.alias("old_probability"),
        new_probability.alias("new_probability"),
        label_flipped.alias("label_flipped"),
    )


def compute_hourly_health(calls: DataFrame) -> DataFrame:
    """Compute hourly call counts by outcome, with exact p50 and p95 latency."""
    hour_start = truncate_to_interval(F.col("called_at"), 60).alias("hour_start")
    outcomes = (
        decode_replies(calls)
        .select("call_id", hour_start, "elapsed_ms", "outcome")
        .distinct()
    )
    latency_counts = outcomes.groupBy("hour_start", "elapsed_ms").agg(
        F.count("elapsed_ms").alias("timed"),
        F.count("*").alias("calls"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(name)
            for outcome, name in _OUTCOME_COUNTS.items()
        ),
    )
    ranked = with_positions(
        latency_counts, ["hour_start"], F.asc("elapsed_ms"), F.col("timed")
    )
    return ranked.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in ("calls", *_OUTCOME_COUNTS.values())),
        percentile("elapsed_ms", 50).alias("p50_ms"),
        percentile("elapsed_ms", 95).alias("p95_ms"),
    )


def compute_recovery_stats(calls: DataFrame) -> DataFrame:
    """For each failure type, compute how often a later call for the same name pair succeeded and the mean wait."""
    decoded = (
        decode_replies(calls.filter(has_both_names()))
        .select(*NAME_PAIR, *CALL_ORDER, "outcome")
        .distinct()
    )
    is_ok = F.col("outcome") == "ok"
    latest_first = order_within_groups(
        decoded, NAME_PAIR, [F.desc(name) for name in CALL_ORDER]
    )
    failures = latest_first.with_previous(
        "answered_at", F.when(is_ok, F.col("called_at"))
    ).rows.filter(~is_ok)
    wait_seconds = (F.col("answered_at") - F.col("called_at")).cast("decimal(19,6)")
    return failures.groupBy("outcome").agg(
        F.count("*").alias("failed_calls"),
        F.count("answered_at").alias("answered_later"),
        F.try_divide(F.sum(wait_seconds).cast("double"), F.count("answered_at")).alias(
            "mean_wait_seconds"
        ),
    )


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions that changed between calls for the same name, to assess the risk of stale cache entries."""
    return find_changed_predictions(read_table(spark, data_dir, "name_calls"))


def service_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name service's hourly latency and counts of successes, throttled calls, timeouts and errors."""
    return compute_hourly_health(read_table(spark, data_dir, "name_calls"))


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which name service failures are worth retrying, and their mean time to recovery."""
    return compute_recovery_stats(read_table(spark, data_dir, "name_calls"))
