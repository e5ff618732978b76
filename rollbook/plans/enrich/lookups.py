"""Look up names and enrich records with the predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.hot_keys import has_hot_key
from rollbook.operators.joins import lookup_join
from rollbook.schemas import FLAT_COLUMNS, NAME_PAIR, PREDICTED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.journal import Journal
from rollbook.sources.name_service import (
    LiveNameService,
    RecordedNameService,
    SavedReplies,
    request_path,
)
from rollbook.sources.pages import extract_page_records
from rollbook.sources.records import (
    feed_records,
    flatten_feed,
    has_both_names,
    name_pairs,
)
from rollbook.sources.replies import (
    select_preferred_calls,
    decode_replies,
    get_latest_predictions,
    ok_calls,
    with_predictions,
)
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.web import Caller


def create_throttled_lookup(
    url: str, api_key: str | None, client: Caller, journal: Journal
) -> SavedReplies:
    """Create a live prediction source that stops on a rejected request, timeout or error.

    The next job resumes with the unanswered pairs.
    """
    service = LiveNameService(url, api_key, replace(client, stop_on_failure=True))
    return SavedReplies(service, journal, retry_failed=True)


def look_up_names(df: DataFrame, source: SavedReplies) -> DataFrame:
    """Look up the distinct name pairs in ``df`` that are still pending, and return the status of every pair.

    ``outcome`` comes from the pair's preferred saved call, or is ``no_call`` if there is none.
    """
    pairs = name_pairs(df)
    source.look_up(pairs)
    preferred_calls = select_preferred_calls(
        source.journal.read(), "outcome", "status_code", "body"
    )
    return pairs.join(preferred_calls, list(NAME_PAIR), "left").select(
        *NAME_PAIR,
        request_path().alias("request_path"),
        F.coalesce("outcome", F.lit("no_call")).alias("outcome"),
        "status_code",
        "body",
    )


def find_blockers(records: DataFrame, calls: DataFrame, *batch_keys: str) -> DataFrame:
    """Count records without a prediction by ``batch_keys`` and reason. Any result row blocks saving its batch."""
    pair_counts = records.groupBy(*batch_keys, *NAME_PAIR).count()
    reason = F.when(
        has_both_names(), F.coalesce("outcome", F.lit("no_call"))
    ).otherwise("null_name")
    classified = lookup_join(
        pair_counts, select_preferred_calls(calls, "outcome"), NAME_PAIR
    ).withColumn("reason", reason)
    by_reason = classified.filter(F.col("reason") != "ok").groupBy(
        *batch_keys, "reason"
    )
    return by_reason.agg(
        F.sum("count").alias("blocked_records"),
        F.count_if(has_both_names()).alias("name_pairs"),
    )


def _create_replay_lookup(spark: SparkSession, data_dir: str) -> SavedReplies:
    service = RecordedNameService(read_table(spark, data_dir, "name_calls"))
    return SavedReplies(
        service, Journal(spark, scratch_path(spark, "replies"), "name_calls")
    )


def lookup_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the recorded name service once per distinct name pair in the feed and save the responses."""
    records = flatten_feed(read_table(spark, data_dir, "raw_records"))
    return look_up_names(records, _create_replay_lookup(spark, data_dir))


def lookup_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the recorded name service once per distinct name pair in the pages and save the responses."""
    pairs = stage(
        name_pairs(
            extract_page_records(read_table(spark, data_dir, "api_pages"), *NAME_PAIR)
        ),
        "page-names",
    )
    return look_up_names(pairs, _create_replay_lookup(spark, data_dir))


def parse_prediction_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged call into its outcome and typed prediction."""
    decoded = decode_replies(read_table(spark, data_dir, "name_calls"))
    return decoded.select(
        "call_id", *NAME_PAIR, "outcome", *PREDICTED_COLUMNS
    ).distinct()


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed record and add the latest prediction for its name."""
    feed = read_table(spark, data_dir, "raw_records")
    predictions = get_latest_predictions(read_table(spark, data_dir, "name_calls"))
    is_hot = has_hot_key(flatten_feed(feed), NAME_PAIR)

    # Duplicates share a name pair, so one shuffle by name serves both deduplication and the prediction join.
    regular_records = feed_records(feed, *FLAT_COLUMNS, partition_by=NAME_PAIR).filter(
        ~is_hot
    )
    enriched = with_predictions(
        regular_records, predictions.filter(~is_hot), split_hot_names=False
    )

    # That would send a hot key to one task. Keep its records distributed and let Spark broadcast the few predictions.
    hot_records = feed_records(feed, *FLAT_COLUMNS).filter(is_hot)
    return enriched.unionByName(
        with_predictions(hot_records, stage(predictions.filter(is_hot), "hot-answers"))
    )


def enrichment_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records without a prediction by run and reason."""
    records = extract_page_records(
        read_table(spark, data_dir, "api_pages"), "run_id", *NAME_PAIR
    )
    return find_blockers(records, read_table(spark, data_dir, "name_calls"), "run_id")


def feed_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records without a prediction by reason."""
    records = feed_records(read_table(spark, data_dir, "raw_records"), *NAME_PAIR)
    return find_blockers(records, read_table(spark, data_dir, "name_calls"))


def lookup_request_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request path for each name pair in the feed without sending any requests."""
    pairs = name_pairs(flatten_feed(read_table(spark, data_dir, "raw_records")))
    return pairs.withColumn("request_path", request_path())


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every prediction the name service has returned, including superseded ones."""
    return ok_calls(read_table(spark, data_dir, "name_calls")).distinct()


def enriched_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page record as it would be stored, even if its run is blocked from being saved."""
    records = extract_page_records(
        read_table(spark, data_dir, "api_pages"), "run_id", *FLAT_COLUMNS
    )
    return with_predictions(
        records, get_latest_predictions(read_table(spark, data_dir, "name_calls"))
    )
