"""Standard reports, updated incrementally as records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.analyses import (
    accuracy_columns,
    top_month_from_counts,
    scored_predictions,
)
from rollbook.schemas import NAME_PAIR
from rollbook.sources.records import flatten_feed
from rollbook.sources.replies import get_latest_predictions, with_predictions
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import MergeTable, Table
from rollbook.streaming.jobs import StreamJob


class DailyAccuracy(StreamJob):
    """Tracks gender prediction accuracy per day and country."""

    streamed_tables = ("raw_records",)
    fixed_tables = ("name_calls",)
    once_per = ("record_id",)

    def __init__(self, spark: SparkSession, location: str, calls_df: DataFrame):
        super().__init__(spark, location)
        self._answers = stage(
            get_latest_predictions(calls_df).select(*NAME_PAIR, "predicted_gender"),
            "answers",
        )
        self._report = MergeTable(
            spark, f"{location}/report", _sum_accuracy_counts
        ).create_if_absent(
            "fetch_date date, country string, total_records bigint, correct_predictions bigint, "
            "incorrect_predictions bigint, prediction_accuracy_percent double"
        )

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
        return flatten_feed(feed_df).select(
            "record_id", fetch_date, "country", "gender", *NAME_PAIR
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that very common names do not skew the join.
        counts = batch_df.groupBy("fetch_date", "country", "gender", *NAME_PAIR).agg(
            F.count("*").alias("total_records")
        )
        scored_df = scored_predictions(with_predictions(counts, self._answers))
        correct_count = F.when(F.col("correct"), F.col("total_records")).otherwise(0)
        self._report.merge(
            scored_df.withColumn("correct_predictions", correct_count), batch_id
        )

    def read(self) -> DataFrame:
        return self._report.read()


class BirthMonthLeaders(StreamJob):
    """Tracks each country's most common birth month, along with the monthly counts needed to recompute it."""

    streamed_tables = ("raw_records",)
    once_per = ("record_id",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._counts = MergeTable(spark, f"{location}/counts", _sum_month_counts)
        self._counts.create_if_absent("country string, month int, num bigint")
        self._report = Table(spark, f"{location}/report")
        self._report.create_if_absent("country string, birth_month string, num bigint")

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        month = F.month("birth_date").alias("month")
        return flatten_feed(feed_df).select("record_id", "country", month)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch_df.withColumn("num", F.lit(1)), batch_id)
        top_months_df = top_month_from_counts(self._counts.read(), "country")
        self._report.replace(top_months_df.withColumnRenamed("month", "birth_month"))

    def read(self) -> DataFrame:
        return self._report.read()


def _sum_accuracy_counts(counts: DataFrame) -> DataFrame:
    metrics = accuracy_columns(F.sum("total_records"), F.sum("correct_predictions"))
    return counts.groupBy("fetch_date", "country").agg(*metrics)


def _sum_month_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("country", "month").agg(F.sum("num").alias("num"))


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return the prediction accuracy per day and country."""
    return DailyAccuracy.follow(
        spark, data_dir, scratch_path(spark, "daily-accuracy")
    ).read()


def stream_birth_month_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return each country's most common birth month."""
    return BirthMonthLeaders.follow(
        spark, data_dir, scratch_path(spark, "birth-months")
    ).read()
