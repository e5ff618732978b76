"""First name reports by state. States with the same name in different countries are grouped together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.keyed import top_per_group
from rollbook.operators.overlap import jaccard_similarities
from rollbook.sources.datasets import read_table


def get_most_common_names(people: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each state's most common first names and their share of its rows with a non-null first name."""
    top_names = top_per_group(
        _count_names_by_state(people),
        ["state"],
        [F.desc("bearers"), "first_name"],
        top_n,
    )
    totals = _select_non_null_state_names(people).groupBy("state").count()
    share = (F.col("bearers") / F.col("count")).alias("name_share")
    return top_names.join(totals, "state").select(
        "state", "place", "first_name", "bearers", share
    )


def compute_name_diversity(people: DataFrame) -> DataFrame:
    """Compute each state's distinct name count and ``effective_names``, the exponential of the Shannon entropy."""
    frequency = F.col("bearers")
    total_count = F.sum("bearers")
    entropy = F.log(total_count) - F.sum(frequency * F.log(frequency)) / total_count
    # Clamp to [1, distinct name count] to guard against floating-point error.
    effective_names = F.greatest(F.lit(1.0), F.least(F.exp(entropy), F.count("*")))
    return (
        _count_names_by_state(people)
        .groupBy("state")
        .agg(
            total_count.alias("people_count"),
            F.count("*").alias("distinct_names"),
            F.count_if(frequency == 1).alias("single_names"),
            effective_names.alias("effective_names"),
        )
    )


def find_most_similar_states(people: DataFrame, top_n: int = 3) -> DataFrame:
    """For each state, find the ``top_n`` most similar states by Jaccard similarity of their first name sets."""
    similarities = jaccard_similarities(
        _select_non_null_state_names(people).toDF("set", "item")
    )
    state_pairs = similarities.toDF(
        "state", "other_state", "shared_names", "similarity"
    )
    most_similar = top_per_group(
        state_pairs, ["state"], [F.desc("similarity"), "other_state"], top_n
    )
    return most_similar.select(
        "state", "place", "other_state", "shared_names", "similarity"
    )


def _select_non_null_state_names(people: DataFrame) -> DataFrame:
    return people.select("state", "first_name").filter(
        F.col("state").isNotNull() & F.col("first_name").isNotNull()
    )


def _count_names_by_state(people: DataFrame) -> DataFrame:
    return (
        _select_non_null_state_names(people)
        .groupBy("state", "first_name")
        .agg(F.count("*").alias("bearers"))
    )


def top_first_names_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most common first names in each state."""
    return get_most_common_names(read_table(spark, data_dir, "people"))


def name_diversity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each state's first name diversity, weighted by name frequency."""
    return compute_name_diversity(read_table(spark, data_dir, "people"))


def similar_states_by_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, find the three states with the most similar first names."""
    return find_most_similar_states(read_table(spark, data_dir, "people"))
