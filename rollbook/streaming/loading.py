"""Streaming ingestion of pages and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.publish.verdicts import (
    LOADED,
    validate_pages,
    verdict_from_rank,
    verdict_rank,
)
from rollbook.schemas import FLAT_PERSON, NAME_PAIR, STORED_PERSON
from rollbook.sources.records import flatten_feed, has_both_names, latest_per_person
from rollbook.sources.replies import get_answered_pairs, get_latest_predictions
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import MergeTable, Table
from rollbook.streaming.jobs import StreamJob


class PageLoad(StreamJob):
    """Appends the records of valid pages, and stores each rejected page with its most severe validation error."""

    streamed_tables = ("api_pages",)
    fixed_tables = ("name_calls",)
    caches_batches = False

    def __init__(self, spark: SparkSession, location: str, calls_df: DataFrame):
        super().__init__(spark, location)
        self._answers = stage(get_latest_predictions(calls_df), "answers")
        self.accepted = Table(spark, f"{location}/accepted")
        self.accepted.create_if_absent(
            f"page_id bigint, pos int, {STORED_PERSON.toDDL()}"
        )
        self.rejected = Table(spark, f"{location}/rejected").create_if_absent(
            "page_id bigint, reason string"
        )

    def prepare(self, pages_df: DataFrame) -> DataFrame:
        return pages_df

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_pages(
            self._new_pages(batch_df), self._answers
        ).persist()
        try:
            rejection_reason = verdict_from_rank(
                F.min(verdict_rank(F.col("verdict")))
            ).alias("reason")
            self.rejected.append(
                validated_df.filter(F.col("verdict") != LOADED)
                .groupBy("page_id")
                .agg(rejection_reason)
            )
            self.accepted.append(
                validated_df.join(self.rejected.read(), "page_id", "left_anti")
            )
        finally:
            validated_df.unpersist()

    def read(self) -> DataFrame:
        return self.accepted.read()

    def _new_pages(self, batch_df: DataFrame) -> DataFrame:
        """Drop pages already in either table. Filtering on the batch's ID range lets the scan skip old files."""
        if not (self.accepted.snapshot().parts or self.rejected.snapshot().parts):
            return batch_df
        min_page_id, max_page_id = batch_df.agg(
            F.min("page_id"), F.max("page_id")
        ).first()
        processed_ids_df = (
            self.accepted.read()
            .select("page_id")
            .union(self.rejected.read().select("page_id"))
        )
        in_range_df = processed_ids_df.filter(
            F.col("page_id").between(min_page_id, max_page_id)
        ).distinct()
        return batch_df.join(stage(in_range_df, "known-pages"), "page_id", "left_anti")


class LookupQueue(StreamJob):
    """Queues each distinct name pair in the record feed, unless the name service has already answered it."""

    streamed_tables = ("raw_records",)
    fixed_tables = ("name_calls",)
    once_per = NAME_PAIR

    def __init__(self, spark: SparkSession, location: str, calls_df: DataFrame):
        super().__init__(spark, location)
        self._answered = stage(get_answered_pairs(calls_df), "answered")
        self._queue = Table(spark, f"{location}/queue").create_if_absent(
            "first_name string, last_name string"
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return flatten_feed(feed_df).filter(has_both_names()).select(*NAME_PAIR)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._queue.append(
            batch_df.join(self._answered, list(NAME_PAIR), "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self._queue.read()


class LatestPeople(StreamJob):
    """Maintains the latest flattened record for each email in the record feed."""

    streamed_tables = ("raw_records",)
    caches_batches = False

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._people = MergeTable(spark, f"{location}/people", latest_per_person)
        self._people.create_if_absent(
            f"record_id bigint, fetched_at timestamp_ntz, {FLAT_PERSON.toDDL()}"
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return flatten_feed(feed_df)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._people.merge(batch_df)

    def read(self) -> DataFrame:
        return self._people.read()


def stream_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page stream, accepting or rejecting each page as a whole, and return the accepted records."""
    return PageLoad.follow(spark, data_dir, scratch_path(spark, "page-load")).read()


def stream_new_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the lookup queue from the record stream and return the queue."""
    return LookupQueue.follow(
        spark, data_dir, scratch_path(spark, "lookup-queue")
    ).read()


def stream_latest_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return the latest record for each person."""
    return LatestPeople.follow(
        spark, data_dir, scratch_path(spark, "latest-people")
    ).read()
