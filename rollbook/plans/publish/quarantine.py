"""Permissive loader: store valid records and quarantine the rest, so one bad record cannot fail the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.publish.verdicts import LOADED, validate_pages
from rollbook.schemas import STORED_COLUMNS
from rollbook.sources.datasets import read_table
from rollbook.sources.delivery import Delivery
from rollbook.sources.replies import get_latest_predictions
from rollbook.sources.scratch import scratch_path

QUARANTINE = "quarantine"


def load_valid_records(
    pages: DataFrame, predictions: DataFrame, location: str
) -> Delivery:
    """Publish ``loaded`` and ``quarantine`` together in a single pass, replacing the previous load's output.

    Quarantine rows contain only the page, position and reason, and none of the record's values.
    """
    is_valid = F.col("verdict") == LOADED
    validated = validate_pages(pages, predictions).select(
        "page_id",
        "pos",
        F.when(~is_valid, F.col("verdict")).alias("reason"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in STORED_COLUMNS),
    )
    output_name = F.when(F.col("reason").isNull(), LOADED).otherwise(QUARANTINE)
    output_columns = {
        LOADED: ("page_id", "pos", *STORED_COLUMNS),
        QUARANTINE: ("page_id", "pos", "reason"),
    }
    return Delivery(pages.sparkSession, location).publish_split(
        validated, output_name, output_columns
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the permissive loader on all recorded pages, and list each record or unreadable page with its verdict."""
    pages = read_table(spark, data_dir, "api_pages")
    predictions = get_latest_predictions(read_table(spark, data_dir, "name_calls"))
    results = load_valid_records(
        pages, predictions, scratch_path(spark, "tolerant-load")
    ).read()
    loaded = results[LOADED].select(
        "page_id", "pos", F.lit(LOADED).alias("verdict"), "email", "predicted_gender"
    )
    quarantined = results[QUARANTINE].withColumnRenamed("reason", "verdict")
    return loaded.unionByName(quarantined, allowMissingColumns=True)
