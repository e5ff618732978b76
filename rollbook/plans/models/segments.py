"""Cluster states into marketing segments by age distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.clustering import cluster_points
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import scratch_path, stage
from rollbook.sources.tables import Table

SEGMENTS = 5
AGE_BAND_STARTS = (30, 45, 60, 75)

# Convergence tolerance: how much closer a state may be to another centroid than to its assigned one.
_SLACK = 0.005


def compute_age_distributions(people: DataFrame) -> DataFrame:
    """Return each state's ``people_count`` with a known age, and the fraction in each age band as ``profile``."""
    band = sum((F.col("age") >= start).cast("int") for start in AGE_BAND_STARTS)
    fractions = (
        F.count_if(F.col("band") == index) / F.count("*")
        for index in range(len(AGE_BAND_STARTS) + 1)
    )
    banded = people.select("state", band.alias("band")).dropna()
    return banded.groupBy("state").agg(
        F.count("*").alias("people_count"), F.array(*fractions).alias("profile")
    )


def segment_states(
    people: DataFrame, centroid_table: Table, k: int = SEGMENTS
) -> DataFrame:
    """Assign each state a ``segment`` and its ``distance`` from that segment's centroid, and save the centroids."""
    states, centroids = cluster_points(
        stage(compute_age_distributions(people), "profiles"), "profile", k, _SLACK
    )
    exploded = F.posexplode(F.lit(centroids).cast("array<array<double>>")).alias(
        "index", "centre"
    )
    centroids_df = (
        people.sparkSession.range(1)
        .select(exploded)
        .select((F.col("index") + 1).alias("segment"), "centre")
    )
    centroid_table.replace(centroids_df)
    return states.select(
        "state", "people_count", F.col("cluster").alias("segment"), "distance"
    )


def state_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the states into five segments."""
    centroid_table = Table(spark, scratch_path(spark, "segment-centres"))
    return segment_states(read_table(spark, data_dir, "people"), centroid_table)
