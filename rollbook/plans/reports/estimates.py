"""Sketches and samples for tables where the exact reports are too expensive."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import is_finite
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import top_per_group
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import stage

PERCENTILES = (5, 25, 50, 75, 95)

# 2^13 HyperLogLog registers give a standard error of 1.2%.
_SKETCH_BITS = 13
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_TRACKED_NAMES = 5000


def estimate_distinct_names(people: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct first name count for each state."""
    # Hash the names because the sketch would otherwise ignore empty strings.
    name_hash = F.when(F.col("first_name").isNotNull(), F.xxhash64("first_name"))
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg(name_hash, _SKETCH_BITS))
    return people.groupBy("state").agg(
        F.count("*").alias("people_count"), approx_distinct.alias("approx_names")
    )


def estimate_score_percentiles(people: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each country's finite prediction scores."""
    score = F.col("predicted_gender_score")
    estimates = F.percentile_approx(
        score, [percent / 100 for percent in PERCENTILES], _RANK_ACCURACY
    )
    by_country = (
        people.filter(is_finite(score))
        .groupBy("country")
        .agg(
            F.count("*").alias("score_count"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("scores"),
        )
    )
    exploded = by_country.select("*", F.explode("scores").alias("pct", "approx_score"))
    return exploded.select("country", "pct", "score_count", "approx_score")


def estimate_frequent_names(
    people: DataFrame, top_n: int = 50, tracked: int = _TRACKED_NAMES
) -> DataFrame:
    """Select the most frequent first names with a sketch, then count them exactly in a second pass.

    Only the selection is approximate: an omitted name's count exceeds that of any returned name by at most
    the total row count divided by ``tracked``.
    """
    names = people.select("first_name").dropna()
    summaries = names.mapInArrow(
        partial(_summarize_partition_frequencies, max(tracked, top_n)),
        "first_name string, at_least bigint",
    )
    merged_summary = summaries.groupBy("first_name").agg(
        F.sum("at_least").alias("at_least")
    )
    top_names = F.broadcast(
        merged_summary.orderBy(F.desc("at_least"), "first_name").limit(top_n)
    )
    exact_counts = (
        names.join(top_names, "first_name", "left_semi").groupBy("first_name").count()
    )
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "first_name"))
    return exact_counts.select(
        rank.alias("place"), "first_name", F.col("count").alias("approx_count")
    )


def _summarize_partition_frequencies(
    tracked: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a Misra-Gries summary, retaining zero-count names to fill as many of the ``tracked`` slots as possible."""
    counters = pa.table(
        {"first_name": pa.array([], pa.string()), "at_least": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            batch["first_name"].value_counts().flatten(), schema=counters.schema
        )
        grouped = pa.concat_tables([counters, batch_counts]).group_by(
            "first_name", use_threads=False
        )
        ranked = grouped.aggregate([("at_least", "sum")]).sort_by(
            [("at_least_sum", "descending")]
        )
        decrement = ranked["at_least_sum"][tracked] if len(ranked) > tracked else 0
        counters = pa.table(
            [ranked["first_name"], pc.subtract(ranked["at_least_sum"], decrement)],
            schema=counters.schema,
        )
        counters = counters[:tracked]
    yield from counters.to_batches()


def sample_per_group(
    people: DataFrame, group_col: str, sample_size: int = 300, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per group. ``weight`` is the number of rows each sampled row represents.

    The sample depends only on the seed and the row IDs, not on partitioning or row order.
    """
    group_rows = F.col("group_rows")
    with_sizes = lookup_join(
        people,
        stage(people.groupBy(group_col).agg(F.count("*").alias("group_rows")), "sizes"),
        [group_col],
    )
    row_hash = F.xxhash64(F.lit(seed), "row_id")
    # Sample the lowest hashes. Pre-filter to several times the sample size so that few rows need sorting.
    candidates = with_sizes.filter(
        row_hash / 2.0**64 + 0.5 <= (4 * sample_size + 200) / group_rows
    )
    sample = top_per_group(
        candidates, [group_col], [row_hash, "row_id"], sample_size, "slot"
    )
    return sample.withColumn(
        "weight", group_rows / F.least(group_rows, F.lit(sample_size))
    ).drop("group_rows")


def approx_first_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct first names per state."""
    return estimate_distinct_names(read_table(spark, data_dir, "people"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score distribution per country to show where prediction confidence is low."""
    return estimate_score_percentiles(read_table(spark, data_dir, "people"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50 most frequent first names and their counts."""
    return estimate_frequent_names(read_table(spark, data_dir, "people"))


def sample_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample stratified by country, for quick test runs of the reports."""
    sample = sample_per_group(read_table(spark, data_dir, "people"), "country")
    return sample.select("country", "slot", "row_id", "age", "weight")
