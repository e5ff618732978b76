"""Many-to-one joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` with null-safe equality, adding the lookup's non-key columns.

    The join is shaped so that adaptive query execution (AQE) can split a skewed key of ``df`` across tasks.
    Spark only does that if both sides come directly from a shuffle. Plain equality would reuse the
    partitioning of an aggregated lookup and prevent the split; null-safe equality hashes differently.

    There is no broadcast hint. Spark broadcasts the lookup if it is small enough. If the lookup was also
    staged, its size is known at planning time and ``df`` is not shuffled at all.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
