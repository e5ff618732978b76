"""Age rankings, statistics and outliers that supplement the standard reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import ceil_div, rounded_ratio, to_wide_decimal
from rollbook.operators.analyses import top_distinct_values
from rollbook.operators.histograms import percentile, value_at, with_positions
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import order_within_groups
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import stage

OUTLIER_IQR_MULTIPLIER = 1.5


def compute_age_ranks(people: DataFrame, group_col: str) -> DataFrame:
    """Return ``age_rank`` and ``group_size`` for each age in each group, ranked descending with nulls last."""
    ages = with_positions(
        people.groupBy(group_col, "age").count(),
        [group_col],
        F.desc_nulls_last("age"),
        F.col("count"),
    )
    return stage(
        ages.select(
            group_col, "age", F.col("first_position").alias("age_rank"), "group_size"
        ),
        "ranks",
    )


def rank_by_age(people: DataFrame, group_col: str) -> DataFrame:
    """Rank rows by age within each group. Ties share an ``age_rank``; ``age_position`` breaks ties by ``row_id``."""
    ordered = order_within_groups(
        people.select("row_id", group_col, "age"),
        [group_col],
        [F.desc_nulls_last("age"), "row_id"],
    )
    numbered = ordered.with_row_numbers("age_position").rows
    ranked = lookup_join(
        numbered, compute_age_ranks(people, group_col), [group_col, "age"]
    )
    return ranked.select(
        "row_id", group_col, "age", "age_rank", "age_position", "group_size"
    )


def compute_age_stats(people: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's size and the min, max, mean, median and sample standard deviation of its non-null ages."""
    age = F.col("age")
    frequency = F.col("holders")
    non_null_count = F.col("group_size")
    counts = people.groupBy(group_col, "age").agg(
        F.count("*").alias("rows"), F.count("age").alias("holders")
    )
    age_sum = F.sum(to_wide_decimal(age) * frequency)
    histogram = with_positions(counts, [group_col], F.asc("age"), frequency).withColumn(
        "mean",
        F.try_divide(
            age_sum.over(Window.partitionBy(group_col)).cast("double"), non_null_count
        ),
    )
    median_low, median_high = (
        value_at("age", ceil_div(non_null_count + offset, 2)) for offset in (0, 1)
    )
    variance = F.sum((age - F.col("mean")) ** 2 * frequency) / F.nullif(
        F.sum(frequency) - 1, F.lit(0)
    )
    return histogram.groupBy(group_col).agg(
        F.sum("rows").alias("people_count"),
        F.sum(frequency).alias("known_ages"),
        F.min(age).alias("min_age"),
        F.max(age).alias("max_age"),
        rounded_ratio(age_sum, F.sum(frequency)).alias("avg_age"),
        (median_low / 2 + median_high / 2).alias("median_age"),
        F.sqrt(variance).alias("stddev_age"),
    )


def find_age_outliers(people: DataFrame, group_col: str) -> DataFrame:
    """Return rows whose age is more than 1.5 interquartile ranges (IQR) below their group's Q1 or above its Q3."""
    non_null = people.select("row_id", group_col, "age").dropna()
    histogram = with_positions(
        non_null.groupBy(group_col, "age").count(),
        [group_col],
        F.asc("age"),
        F.col("count"),
    )
    quartiles = histogram.groupBy(group_col).agg(
        percentile("age", 25).alias("q1_age"), percentile("age", 75).alias("q3_age")
    )
    q1 = to_wide_decimal(F.col("q1_age"))
    q3 = to_wide_decimal(F.col("q3_age"))
    margin = (q3 - q1) * F.lit(OUTLIER_IQR_MULTIPLIER).cast("decimal(3,1)")
    # A bound that overflows bigint becomes null, so no age is flagged on that side.
    bounds = {
        "lowest": F.ceil(q1 - margin).try_cast("bigint"),
        "highest": F.floor(q3 + margin).try_cast("bigint"),
    }
    side = F.when(F.col("age") < F.col("lowest"), "low").when(
        F.col("age") > F.col("highest"), "high"
    )
    flagged = non_null.join(
        stage(quartiles.withColumns(bounds), "age-limits"), group_col
    ).withColumn("side", side)
    return flagged.filter(F.col("side").isNotNull()).select(
        "row_id", group_col, "age", "q1_age", "q3_age", "side"
    )


def age_rank_within_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each person by age within their nationality, so that callers can filter on any rank."""
    return rank_by_age(read_table(spark, data_dir, "people"), "nationality")


def highest_distinct_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nationality's three highest distinct ages, so that ties leave no gaps in the ranking."""
    non_null = read_table(spark, data_dir, "people").filter(F.col("age").isNotNull())
    return top_distinct_values(non_null, "nationality", "age", 3).select(
        "nationality", "place", "age", "holders"
    )


def age_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for age by country."""
    return compute_age_stats(read_table(spark, data_dir, "people"), "country")


def age_outliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose age is an outlier for their country."""
    return find_age_outliers(read_table(spark, data_dir, "people"), "country")
