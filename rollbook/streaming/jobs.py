"""Base class and shared helpers for the streaming jobs.

The logs are delivered at least once, and rows that arrive days late must still be processed, so no job
uses a watermark. Each job writes its micro-batches idempotently, so replays cannot create duplicates.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.joins import lookup_join
from rollbook.session import temporary_settings
from rollbook.sources.datasets import read_table, stream_table
from rollbook.sources.scratch import own_scratch

# A query retains the settings it was started with. State grows with the keys seen, so store it on disk in RocksDB.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Spark disables adaptive execution for stateful streams. Re-enable it for the batch queries inside foreachBatch.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one location and resumes from there.

    It is constructed from a session, the location and its ``fixed_tables``, and started on its ``streamed_tables``.
    """

    streamed_tables: ClassVar[tuple[str, ...]]
    fixed_tables: ClassVar[tuple[str, ...]] = ()

    # Deduplication key. If set, ``take_in`` receives each key once, however often it is delivered. These are the
    # only input columns kept in the streaming state.
    once_per: ClassVar[tuple[str, ...]] = ()

    # Required if a batch is used more than once, or if the job is stateful: state is committed only when the
    # batch is fully consumed, even if it was already written to the tables.
    caches_batches: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply stateless transformations to the input streams."""

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream. The same batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else process available data and stop."""
        prepared_df = self.prepare(*streams)
        stream_df = (
            _with_new_key_markers(prepared_df, self.once_per)
            if self.once_per
            else prepared_df
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._handle)
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with temporary_settings(stream_df.sparkSession, _STREAM_SETTINGS):
            return triggered_writer.start(
                checkpointLocation=f"{self.location}/checkpoint"
            )

    @classmethod
    def follow(
        cls, spark: SparkSession, data_dir: str, location: str, every: str | None = None
    ) -> Self:
        """Run the job on the tables in ``data_dir`` and return it once the query terminates."""
        job = cls(
            spark,
            location,
            *(read_table(spark, data_dir, name) for name in cls.fixed_tables),
        )
        streams = (stream_table(spark, data_dir, name) for name in cls.streamed_tables)
        job.start(*streams, every=every).awaitTermination()
        return job

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        process_batch = self._take_in_cached if self.caches_batches else self.take_in
        with own_scratch(self.spark):
            process_batch(batch_df, batch_id)

    def _take_in_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_df.persist().count():
                with temporary_settings(batch_df.sparkSession, _BATCH_SETTINGS):
                    self.take_in(
                        (
                            _filter_first_seen(batch_df, self.once_per)
                            if self.once_per
                            else batch_df
                        ),
                        batch_id,
                    )
        finally:
            batch_df.unpersist()


def _with_new_key_markers(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``is_new`` marker row for each key to the micro-batch in which that key first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation combines
    them before the shuffle. A key is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = stream_df.select(*keys, F.current_timestamp().alias("batch_time"))
    seen_keys_df = timestamped_df.groupBy(*keys).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return stream_df.unionByName(
        seen_keys_df.filter("is_new"), allowMissingColumns=True
    )


def _filter_first_seen(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    deduplicated_df = (
        batch_df.filter(F.col("is_new").isNull())
        .drop("is_new")
        .dropDuplicates(list(keys))
    )
    return lookup_join(
        deduplicated_df, batch_df.filter("is_new").select(*keys), keys, "left_semi"
    )
