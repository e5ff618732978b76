"""Latest and top-N rows per key. Rows are reduced map-side first, so a hot key adds little to the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, with a 1-based row number in the column ``place``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default, Spark applies
    the limit before the shuffle as well.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(place) <= limit)
