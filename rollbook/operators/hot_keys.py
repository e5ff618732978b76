"""Skew handling: isolate hot keys so that the remaining rows can use a plan that keeps each key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.keyed import top_per_group

# High enough that a typical bucket stays well below the hot key threshold.
_BUCKETS_PER_PARTITION = 16


def has_hot_key(df: DataFrame, keys: Sequence[str], share: float = 1.0) -> Column:
    """Return a non-null flag for rows whose key would fill more than ``share`` of an average shuffle partition.

    Eagerly scans the key columns of ``df`` and counts rows by hash bucket, so only counts are shuffled and only hot
    bucket IDs are collected. A rare key in a hot bucket is flagged too. Null is treated as a regular key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    hot_buckets = bucket_counts.filter(
        F.col("count")
        > bucket_counts.agg(F.sum("count")).scalar() * share / num_partitions
    )
    return bucket.isin([row.bucket for row in hot_buckets.collect()])


def distinct_in_key_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows, partitioned and sorted by ``keys`` so that a join on them needs no shuffle or sort.

    All rows for a key go to one task, so exclude the rows flagged by :func:`has_hot_key`.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return top_per_group(
        df.repartition(*keys), [*keys, *value_cols], keys, 1, place="_copy"
    ).drop("_copy")
