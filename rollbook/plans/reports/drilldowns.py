"""Intermediate results of the five standard reports, and the same analyses by other dimensions.

Use these to trace a metric back to its source rows and its value before rounding or ranking.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import format_month
from rollbook.functions.numbers import percent
from rollbook.functions.text import equals_ignore_case
from rollbook.operators import analyses
from rollbook.operators.joins import lookup_join
from rollbook.operators.keyed import top_per_group
from rollbook.plans.reports.ages import compute_age_ranks
from rollbook.plans.reports.analyst_sql import get_bundled_script, run_script
from rollbook.plans.reports.predictions import filter_valid_probabilities
from rollbook.schemas import NAME_PAIR, PREDICTED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import stage

HIGH_CONFIDENCE_THRESHOLD = 0.9

_MONTHS_WITH_UNKNOWN = 13


def mean_age_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's mean age before rounding."""
    return (
        read_table(spark, data_dir, "people")
        .groupBy("country")
        .agg(F.avg("age").alias("mean_age"))
    )


def rounded_age_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rounded mean age, the baseline for age comparisons."""
    return analyses.group_averages(read_table(spark, data_dir, "people"))


def ages_beside_country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's age along with their country's average age."""
    people = read_table(spark, data_dir, "people")
    return analyses.with_group_average(people).select(
        "row_id", "country", "age", "avg_age"
    )


def distance_from_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute difference between each person's age and their country's average."""
    abs_diff = F.abs(F.col("age") - F.col("avg_age"))
    return ages_beside_country_average(spark, data_dir).select(
        "row_id", abs_diff.alias("difference")
    )


def percent_from_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age's percentage difference from the country average, for comparison across countries."""
    pct_diff = F.try_divide((F.col("age") - F.col("avg_age")) * 100, F.col("avg_age"))
    return ages_beside_country_average(spark, data_dir).select(
        "row_id", pct_diff.alias("percent_above_average")
    )


def below_average_age_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people who are younger than their country's average."""
    return ages_beside_country_average(spark, data_dir).filter(
        F.col("avg_age") > F.col("age")
    )


def above_average_age_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people who are older than their state's average."""
    return analyses.above_group_average(
        read_table(spark, data_dir, "people"), "state", keep=("row_id",)
    )


def above_average_age_from_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run report 1 from the bundled SQL script, which implements it with chained CTEs."""
    return next(
        run_script(
            read_table(spark, data_dir, "people"),
            get_bundled_script("standard_reports").read_text(),
        )
    )


def first_names_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct first names per state."""
    return analyses.distinct_counts(read_table(spark, data_dir, "people")).toDF(
        "state", "num_dist_first_names"
    )


def state_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count states by population, which is an upper bound on their distinct name count."""
    sizes = (
        read_table(spark, data_dir, "people")
        .groupBy("state")
        .agg(F.count("*").alias("people_count"))
    )
    return sizes.groupBy("people_count").agg(F.count("state").alias("states_num"))


def last_name_diversity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count states by their number of distinct last names."""
    histogram = analyses.distinct_count_histogram(
        read_table(spark, data_dir, "people"), "state", "last_name"
    )
    return histogram.toDF("num_dist_last_names", "states_num")


def people_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per country."""
    return (
        read_table(spark, data_dir, "people")
        .groupBy("country")
        .agg(F.count("*").alias("people_count"))
    )


def checkable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows used to compute accuracy: those with both a recorded and a predicted gender."""
    scored = analyses.scored_predictions(read_table(spark, data_dir, "people"))
    return scored.select("row_id", "gender", *PREDICTED_COLUMNS)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair of raw recorded and predicted gender labels, and show whether it counts as a match."""
    scored = analyses.scored_predictions(read_table(spark, data_dir, "people"))
    return scored.groupBy("gender", "predicted_gender", "correct").agg(
        F.count("*").alias("record_count")
    )


def prediction_hit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each row with 1 if its prediction matches a non-null recorded gender, and 0 otherwise."""
    is_correct = F.col("gender").isNotNull() & equals_ignore_case(
        F.col("gender"), F.col("predicted_gender")
    )
    return read_table(spark, data_dir, "people").select(
        "row_id", F.when(is_correct, 1).otherwise(0).alias("hit")
    )


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incorrect predictions with a confidence of at least 90%."""
    predictions = filter_valid_probabilities(read_table(spark, data_dir, "people"))
    misclassified = predictions.filter(
        ~F.col("correct") & (F.col("probability") >= HIGH_CONFIDENCE_THRESHOLD)
    )
    return misclassified.select(
        "row_id", *NAME_PAIR, "gender", "predicted_gender", "probability"
    )


def prediction_gaps_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded from accuracy per country, by which label is missing."""
    return (
        read_table(spark, data_dir, "people")
        .groupBy("country")
        .agg(
            F.count_if(F.col("gender").isNull()).alias("without_gender"),
            F.count_if(F.col("predicted_gender").isNull()).alias("without_prediction"),
        )
    )


def prediction_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each country's rows that have a prediction."""
    coverage = percent(F.count("predicted_gender"), F.count("*"))
    return (
        read_table(spark, data_dir, "people")
        .groupBy("country")
        .agg(coverage.alias("predicted_percent"))
    )


def prediction_accuracy_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect gender predictions by nationality, which affects names more than residence does."""
    return analyses.prediction_accuracy(
        read_table(spark, data_dir, "people"), "nationality"
    )


def birth_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's birth month as a two-digit string."""
    birth_month = format_month(F.month("birth_date")).alias("birth_month")
    return read_table(spark, data_dir, "people").select(
        "row_id", "country", birth_month
    )


def birth_month_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each person, count the people with the same country and birth month."""
    months = birth_months(spark, data_dir)
    return lookup_join(
        months,
        stage(_count_birth_months(months), "month-counts"),
        ["country", "birth_month"],
    )


def birth_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all birth months within each country by descending frequency."""
    order = [F.desc("num"), F.asc_nulls_last("birth_month")]
    return top_per_group(
        _count_birth_months(birth_months(spark, data_dir)),
        ["country"],
        order,
        _MONTHS_WITH_UNKNOWN,
    )


def runner_up_birth_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's second most common birth month, for comparison with the most common."""
    return (
        birth_month_ranking(spark, data_dir).filter(F.col("place") == 2).drop("place")
    )


def most_common_birth_month_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common birth month in each state."""
    return analyses.most_common_month(read_table(spark, data_dir, "people"), "state")


def ages_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ages for each nationality."""
    return read_table(spark, data_dir, "people").select("nationality", "age").distinct()


def age_rank_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each person by age within their country. Ties share a rank and leave a gap, as with SQL ``RANK``."""
    people = read_table(spark, data_dir, "people").select("row_id", "country", "age")
    return lookup_join(people, compute_age_ranks(people, "country"), ["country", "age"])


def second_highest_age_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the second highest age per state, where ties for the highest are rarer than per nationality."""
    return analyses.value_at_rank(read_table(spark, data_dir, "people"), "state").toDF(
        "state", "second_highest_age"
    )


def youngest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort people by ascending age, so that null and implausibly low ages come first."""
    return _select_ages(read_table(spark, data_dir, "people")).orderBy(
        F.asc_nulls_first("age"), "row_id"
    )


def oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort people by descending age, with nulls last."""
    return _select_ages(read_table(spark, data_dir, "people")).orderBy(
        F.desc_nulls_last("age"), "row_id"
    )


def _count_birth_months(months: DataFrame) -> DataFrame:
    return months.groupBy("country", "birth_month").agg(F.count("*").alias("num"))


def _select_ages(people: DataFrame) -> DataFrame:
    return people.select("row_id", "birth_date", "age")
