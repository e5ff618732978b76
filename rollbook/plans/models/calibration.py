"""Calibrate the name service's reported probabilities against observed accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.isotonic import isotonic_fit
from rollbook.plans.reports.predictions import count_hits_by_probability
from rollbook.sources.datasets import read_table
from rollbook.sources.scratch import scratch_path
from rollbook.sources.tables import Table


def fit_probabilities(people: DataFrame) -> DataFrame:
    """Fit a non-decreasing mapping from stated probability to observed accuracy using isotonic regression."""
    return isotonic_fit(count_hits_by_probability(people), "probability").select(
        F.col("probability").alias("stated_probability"),
        F.col("trials").alias("record_count"),
        F.col("fitted").alias("fitted_probability"),
    )


def recalibrate_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calibration mapping on the recorded genders, save it and read it back."""
    mapping_table = Table(spark, scratch_path(spark, "probability-mapping"))
    mapping_table.replace(fit_probabilities(read_table(spark, data_dir, "people")))
    return mapping_table.read()
