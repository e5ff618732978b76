"""Deduplicate a log with at-least-once delivery, using only its ID column.

Duplicate IDs are rare. They are staged so that Spark can broadcast them if their actual size allows, which avoids
shuffling the other rows. Above the broadcast threshold, the join shuffles the rows once, as ``dropDuplicates`` would.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage


def repeated_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return each duplicated ID with its row count as ``copies``."""
    id_counts = df.groupBy(id_column).agg(F.count("*").alias("copies"))
    return stage(id_counts.filter(F.col("copies") > 1), "repeated-ids")


def deduplicate_by_id(
    df: DataFrame, id_column: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return one row per ID, restricted to the IDs in ``wanted`` if provided."""
    ids = df.groupBy(id_column).agg(
        F.count("*").alias("copies"), F.lit(True).alias("is_wanted")
    )
    if wanted is not None:
        ids = ids.drop("is_wanted").join(
            wanted.select(id_column, F.lit(True).alias("is_wanted")), id_column, "left"
        )
    flagged_ids = stage(
        ids.filter((F.col("copies") > 1) | F.col("is_wanted").isNull()), "unusual-ids"
    )
    duplicates = lookup_join(
        df, flagged_ids.filter("is_wanted"), [id_column], "left_semi"
    )
    return lookup_join(df, flagged_ids, [id_column], "left_anti").union(
        duplicates.dropDuplicates([id_column])
    )
