"""Streaming jobs that monitor the name service through its call log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import truncate_to_interval
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import order_within_groups
from rollbook.schemas import NAME_PAIR
from rollbook.sources.records import flatten_feed, has_both_names
from rollbook.sources.replies import TOO_MANY_REQUESTS, ok_calls
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import MergeTable, Table
from rollbook.streaming.jobs import StreamJob

REPLY_DEADLINE = timedelta(minutes=10)
EPISODE_GAP_MINUTES = 5

_MATCH_COLUMNS = ("called_at", "call_id", "predicted_gender")


class ReplyMatches(StreamJob):
    """Matches each record to the earliest successful call for its name within the deadline, or to null.

    A stream-stream join would pair every record of a common name with every call for it, and could emit
    unmatched records only by dropping late data. Instead, the records and calls in a batch are sorted by time
    together with nearby stored events, and a better match replaces the previous one. Time is bucketed into periods
    one deadline long, so "nearby" means the same name in the same or an adjacent period, however late a row arrives.
    """

    streamed_tables = ("raw_records", "name_calls")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._events = Table(spark, f"{location}/events").create_if_absent(
            "first_name string, last_name string, time timestamp_ntz, period bigint, "
            "record_id bigint, call_id bigint, predicted_gender string"
        )
        self._matches = MergeTable(
            spark, f"{location}/matches", _get_earliest_matches
        ).create_if_absent(
            "record_id bigint, fetched_at timestamp_ntz, "
            "call_id bigint, called_at timestamp_ntz, predicted_gender string"
        )

    def prepare(self, feed_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        records_df = flatten_feed(feed_df).select(
            *NAME_PAIR, F.col("fetched_at").alias("time"), "record_id"
        )
        replies_df = ok_calls(calls_df).select(
            *NAME_PAIR, F.col("called_at").alias("time"), "call_id", "predicted_gender"
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        period = F.floor(
            F.timestamp_diff("SECOND", epoch, F.col("time"))
            / REPLY_DEADLINE.total_seconds()
        )
        return records_df.unionByName(replies_df, allowMissingColumns=True).withColumn(
            "period", period
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("is_new", F.lit(True))
        existing_df = self._events_around(batch_df).withColumn("is_new", F.lit(False))
        events_df = (
            incoming_df.unionByName(existing_df)
            .groupBy(*batch_df.columns)
            .agg(F.min("is_new").alias("is_new"))
        )
        self._matches.merge(_find_changed_matches(events_df))
        self._events.append(
            batch_df.filter(has_both_names()).sortWithinPartitions("period"), batch_id
        )

    def read(self) -> DataFrame:
        return self._matches.read()

    def _events_around(self, batch_df: DataFrame) -> DataFrame:
        nearby_periods = F.explode(
            F.sequence(F.col("period") - 1, F.col("period") + 1)
        ).alias("period")
        join_keys_df = batch_df.filter(has_both_names()).select(
            *NAME_PAIR, nearby_periods
        )
        # There are only 144 periods per day. Events are sorted by period, so the scan skips unrelated row groups.
        periods = [
            row.period for row in join_keys_df.select("period").distinct().collect()
        ]
        nearby_events_df = self._events.read().filter(F.col("period").isin(periods))
        return lookup_join(
            nearby_events_df,
            join_keys_df.distinct(),
            [*NAME_PAIR, "period"],
            "left_semi",
        )


class ThrottlingEpisodes(StreamJob):
    """Sessionizes rate-limited calls into throttling episodes. A late-arriving call can merge two episodes."""

    streamed_tables = ("name_calls",)
    once_per = ("call_id",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._episodes = MergeTable(
            spark, f"{location}/episodes", _merge_episodes
        ).create_if_absent(
            "first_call_at timestamp_ntz, last_call_at timestamp_ntz, refused_calls bigint"
        )

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.filter(F.col("status_code") == TOO_MANY_REQUESTS).select(
            "call_id", "called_at"
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        single_call_episodes_df = batch_df.select("called_at", "called_at", F.lit(1))
        self._episodes.merge(
            single_call_episodes_df.toDF(
                "first_call_at", "last_call_at", "refused_calls"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._episodes.read()


def _find_changed_matches(events_df: DataFrame) -> DataFrame:
    """Return the match for each record that is new or that matches a new call.

    With events sorted by descending time, the call preceding a record is the earliest one at or after its fetch time.
    """
    descending = order_within_groups(
        events_df,
        NAME_PAIR,
        [F.desc("time"), F.desc_nulls_last("call_id"), "record_id"],
    )
    call = F.struct(
        F.col("time").alias("called_at"), "call_id", "predicted_gender", "is_new"
    )
    next_call_df = descending.with_previous(
        "next_call", F.when(F.col("call_id").isNotNull(), call)
    ).rows

    within_deadline = F.col("next_call.called_at") <= F.col("time") + REPLY_DEADLINE
    changed_df = next_call_df.filter(
        F.col("record_id").isNotNull()
        & (F.col("is_new") | (within_deadline & F.col("next_call.is_new")))
    )
    match_columns = (
        F.when(within_deadline, F.col("next_call")[name]).alias(name)
        for name in _MATCH_COLUMNS
    )
    return changed_df.select(
        "record_id", F.col("time").alias("fetched_at"), *match_columns
    )


def _get_earliest_matches(candidates: DataFrame) -> DataFrame:
    earliest = F.min(
        F.when(F.col("call_id").isNotNull(), F.struct(*_MATCH_COLUMNS))
    ).alias("match")
    return (
        candidates.groupBy("record_id", "fetched_at")
        .agg(earliest)
        .select("record_id", "fetched_at", "match.*")
    )


def _merge_episodes(pieces: DataFrame) -> DataFrame:
    aggregations = (
        F.min("first_call_at").alias("first_call_at"),
        F.max("last_call_at").alias("last_call_at"),
        F.sum("refused_calls").alias("refused_calls"),
    )
    # Partial episodes that start in the same gap-sized time bucket belong to one episode. Pre-aggregating them
    # limits the unpartitioned window to 288 rows per calendar day, regardless of call volume.
    buckets_df = pieces.groupBy(
        truncate_to_interval(F.col("first_call_at"), EPISODE_GAP_MINUTES)
    ).agg(*aggregations)
    window = Window.orderBy("first_call_at")
    prev_end = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "is_new",
        F.col("first_call_at") > prev_end + timedelta(minutes=EPISODE_GAP_MINUTES),
    )
    sessionized_df = flagged_df.withColumn("episode", F.count_if("is_new").over(window))
    return sessionized_df.groupBy("episode").agg(*aggregations).drop("episode")


def stream_record_reply_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record and call streams and return each record with its reply within ten minutes, if any."""
    return ReplyMatches.follow(
        spark, data_dir, scratch_path(spark, "reply-matches")
    ).read()


def stream_rate_limit_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the call log stream and return the periods in which the name service throttled requests."""
    return ThrottlingEpisodes.follow(
        spark, data_dir, scratch_path(spark, "episodes")
    ).read()
