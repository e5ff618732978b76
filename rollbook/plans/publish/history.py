"""Each person's address history (SCD Type 2), which overwriting the stored table would otherwise lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import is_non_empty
from rollbook.operators.ordered import order_within_groups
from rollbook.sources.datasets import read_table
from rollbook.sources.records import RECORD_ORDER, feed_records
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import Table

RESIDENCE_COLUMNS = ("address", "city", "state", "country", "postcode")


def build_residence_history(feed: DataFrame) -> DataFrame:
    """Collapse each email's consecutive records with the same residence into one row per stay.

    A stay is valid from its first record until the first record of the next stay.
    """
    records = feed_records(feed, "fetched_at", "email", *RESIDENCE_COLUMNS).filter(
        is_non_empty(F.col("email"))
    )
    residence = F.struct(*RESIDENCE_COLUMNS)
    residence_changed = ~residence.eqNullSafe(F.col("residence_before"))
    timeline = order_within_groups(records, ["email"], RECORD_ORDER).with_previous(
        "residence_before", residence
    )
    numbered = timeline.with_running_totals(own_stay=residence_changed.cast("int")).rows

    # Also assign each stay's first record to the previous stay, where it supplies valid_to.
    current_stay = F.col("own_stay")
    earliest_stay = F.when(
        residence_changed & (current_stay > 1), current_stay - 1
    ).otherwise(current_stay)
    exploded = numbered.withColumn(
        "stay_number", F.explode(F.sequence(earliest_stay, current_stay))
    )
    in_stay = F.col("stay_number") == current_stay
    return exploded.groupBy("email", "stay_number").agg(
        *(
            F.max(F.when(in_stay, F.col(name))).alias(name)
            for name in RESIDENCE_COLUMNS
        ),
        F.min("fetched_at").alias("valid_from"),
        F.max(F.when(~in_stay, F.col("fetched_at"))).alias("valid_to"),
        F.count_if(in_stay).alias("record_count"),
    )


def residence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address history of everyone in the feed to a table, and read it back."""
    history_table = Table(spark, scratch_path(spark, "residence-history"))
    history_table.replace(
        build_residence_history(read_table(spark, data_dir, "raw_records"))
    )
    return history_table.read()
