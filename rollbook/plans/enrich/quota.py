"""Schedule lookups within the name service's daily quota."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import ceil_div
from rollbook.operators.ordered import order_within_groups
from rollbook.schemas import NAME_PAIR
from rollbook.sources.datasets import read_table
from rollbook.sources.records import feed_records, flatten_feed, has_both_names
from rollbook.sources.replies import get_answered_pairs

DAILY_QUOTA = 100

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def plan_lookups(
    pending_records: DataFrame, calls: DataFrame, daily_quota: int = DAILY_QUOTA
) -> DataFrame:
    """Queue the unanswered name pairs in ``pending_records`` by descending record count.

    ``plan_day`` is the day a pair is scheduled for, and ``covered`` is the cumulative record count through that pair.
    """
    if daily_quota <= 0:
        raise ValueError("the daily quota must be positive")
    pair_counts = (
        pending_records.filter(has_both_names())
        .groupBy(*NAME_PAIR)
        .agg(F.count("*").alias("waiting"))
    )
    unanswered = pair_counts.join(
        get_answered_pairs(calls), list(NAME_PAIR), "left_anti"
    )
    queue = order_within_groups(unanswered, [], [F.desc("waiting"), *NAME_PAIR])
    ranked = queue.with_running_totals(
        queue_position=F.lit(1), covered=F.col("waiting")
    ).rows
    plan_day = ceil_div(F.col("queue_position"), daily_quota).alias("plan_day")
    return ranked.select(*NAME_PAIR, "waiting", "queue_position", plan_day, "covered")


def estimate_demand(records: DataFrame) -> DataFrame:
    """Estimate the daily, rolling 7-day and cumulative number of distinct name pairs for each date.

    A single pass builds one HyperLogLog sketch per date. The windows merge those, so they process one row per day.
    """
    by_date = records.filter(has_both_names()).groupBy(
        F.col("fetched_at").cast("date").alias("fetch_date")
    )
    daily_sketches = by_date.agg(
        F.hll_sketch_agg(F.xxhash64(*NAME_PAIR), _SKETCH_BITS).alias("pairs")
    )
    date_window = Window.orderBy(F.unix_date("fetch_date"))
    weekly_sketch = F.hll_union_agg("pairs").over(
        date_window.rangeBetween(-6, Window.currentRow)
    )
    cumulative_sketch = F.hll_union_agg("pairs").over(
        date_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sketches.select(
        "fetch_date",
        F.hll_sketch_estimate("pairs").alias("day_pairs"),
        F.hll_sketch_estimate(weekly_sketch).alias("week_pairs"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_pairs"),
    )


def lookup_quota_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the pending name lookups for the feed and the stored table within the daily quota."""
    incoming = feed_records(read_table(spark, data_dir, "raw_records"), *NAME_PAIR)
    stored = read_table(spark, data_dir, "people").filter(
        F.col("predicted_gender").isNull()
    )
    pending_records = incoming.select(*NAME_PAIR).union(stored.select(*NAME_PAIR))
    return plan_lookups(pending_records, read_table(spark, data_dir, "name_calls"))


def approx_lookup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct name counts to size the quota and the cache."""
    return estimate_demand(flatten_feed(read_table(spark, data_dir, "raw_records")))
