"""Cache of the latest prediction per name pair, so that later loads can avoid calling the rate-limited service."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.schemas import DATASET_SCHEMAS, NAME_PAIR, PREDICTED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.replies import CALL_ORDER, ok_calls
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import MergeTable, create_empty_df


class PredictionCache:
    """Prediction cache table at ``location``, created if absent. Can be used as a load's prediction source."""

    def __init__(self, spark: SparkSession, location: str):
        schema = _get_latest_entries(
            _build_cache_entries(create_empty_df(spark, DATASET_SCHEMAS["name_calls"]))
        ).schema
        self._table = MergeTable(spark, location, _get_latest_entries).create_if_absent(
            schema
        )

    def merge(self, calls: DataFrame) -> None:
        """Upsert predictions from ``calls``. Failed, older and duplicate calls never overwrite a prediction."""
        self._table.merge(_build_cache_entries(calls))

    def catch_up(self, call_log: DataFrame, num_batches: int = 3) -> None:
        """Incrementally upsert the calls logged since the last checkpoint, in batches of ascending ``call_id``.

        Each batch is committed with its last ID as the checkpoint, so an interrupted job resumes from there.
        """
        call_id = F.col("call_id")
        last_merged_id = self._table.snapshot().batch_id
        new_calls = (
            call_log
            if last_merged_id is None
            else call_log.filter(call_id > last_merged_id)
        )
        min_id, max_id = new_calls.agg(F.min(call_id), F.max(call_id)).first()
        if min_id is None:
            return
        bounds = [
            min_id - 1 + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        ]
        for lower, upper in pairwise(bounds):
            self._table.merge(
                _build_cache_entries(
                    call_log.filter(call_id.between(lower + 1, upper))
                ),
                batch_id=upper,
            )

    def read(self) -> DataFrame:
        """Return one row per answered name pair, with its latest successful call and when it was first answered."""
        return self._table.read()

    def check_key(self) -> None:
        """Do nothing, as reading the cache requires no API key."""

    def answers(self, pairs: DataFrame) -> DataFrame:
        """Return all cached predictions, ignoring ``pairs``."""
        return self.read().select(*NAME_PAIR, *PREDICTED_COLUMNS)


def _build_cache_entries(calls: DataFrame) -> DataFrame:
    return ok_calls(calls).withColumn("first_answered_at", F.col("called_at"))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest_by_pair = entries.groupBy(*NAME_PAIR).agg(
        F.max(F.struct(*CALL_ORDER, *PREDICTED_COLUMNS)).alias("newest"),
        F.min("first_answered_at").alias("first_answered_at"),
    )
    flattened = latest_by_pair.select("*", "newest.*")
    return flattened.select(
        *NAME_PAIR, "call_id", "called_at", "first_answered_at", *PREDICTED_COLUMNS
    )


def prediction_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prediction cache from the call log in batches and return its contents."""
    cache = PredictionCache(spark, scratch_path(spark, "prediction-cache"))
    cache.catch_up(read_table(spark, data_dir, "name_calls"))
    return cache.read()
