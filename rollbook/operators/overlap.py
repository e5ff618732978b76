"""Exact set intersection sizes, computed as a blocked product of the membership matrix with itself.

A self-join would emit a row for each item and each pair of sets containing it, which is quadratic in the
number of sets for a common item. Instead, items are sharded and sets are tiled. Each task multiplies
two tiles over one shard and emits one count per overlapping pair of sets.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import stage_with_count

SETS_PER_TILE = 2048

_MEMBERSHIPS_PER_TASK = 1_000_000
_MIN_SHARDS = 8
_ITEMS_PER_PRODUCT = 4096


def jaccard_similarities(
    memberships: DataFrame, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Compute the Jaccard similarity of the sets defined by the non-null string columns ``set`` and ``item``.

    Returns ``set``, ``other_set``, ``shared`` and ``similarity`` for each overlapping pair, in both directions.
    """
    deduplicated, membership_count = stage_with_count(
        memberships.select("set", "item").distinct(), "memberships"
    )
    set_sizes, set_count = stage_with_count(
        deduplicated.groupBy("set").agg(F.count("*").alias("size")), "set-sizes"
    )
    num_tiles = max(1, math.ceil(set_count / sets_per_tile))
    num_shards = max(_MIN_SHARDS, math.ceil(membership_count / _MEMBERSHIPS_PER_TASK))

    tiled = deduplicated.select(
        "*",
        F.pmod(F.xxhash64("item"), F.lit(num_shards)).alias("shard"),
        F.pmod(F.xxhash64("set"), F.lit(num_tiles)).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("partner"),
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    grouped = tiled.groupBy("shard", "low", "high")
    partial_counts = grouped.applyInArrow(
        _count_shared_items, "one string, other string, shared bigint"
    )
    pair_key = (
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    )
    intersections = partial_counts.groupBy(*pair_key).agg(
        F.sum("shared").alias("shared")
    )

    symmetric_pairs = intersections.selectExpr(
        "stack(2, one, other, other, one) AS (set, other_set)", "shared"
    )
    with_sizes = symmetric_pairs.join(set_sizes, "set").join(
        set_sizes.toDF("other_set", "other_size"), "other_set"
    )
    similarity = F.col("shared") / (
        F.col("size") + F.col("other_size") - F.col("shared")
    )
    return with_sizes.select(
        "set", "other_set", "shared", similarity.alias("similarity")
    )


def _count_shared_items(key: tuple[pa.Scalar, ...], memberships: pa.Table) -> pa.Table:
    """Return one row per overlapping pair of sets, with the size of their intersection within this shard."""
    _, low_tile, high_tile = key
    encoded_sets = memberships["set"].combine_chunks().dictionary_encode()
    set_names = encoded_sets.dictionary
    set_ids = encoded_sets.indices.to_numpy()
    tile_by_set = np.zeros(len(set_names), dtype=np.int64)
    tile_by_set[set_ids] = memberships["tile"].to_numpy()

    # Items in only one set add nothing to any intersection. Drop them and reindex the rest contiguously.
    item_ids = (
        memberships["item"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    sets_per_item = np.bincount(item_ids)
    is_shared = sets_per_item[item_ids] > 1
    set_ids = set_ids[is_shared]
    item_ids = (np.cumsum(sets_per_item > 1) - 1)[item_ids[is_shared]]

    shared_counts = np.zeros((len(set_names), len(set_names)), dtype=np.int64)
    batch_ids, row_indices = np.divmod(item_ids, _ITEMS_PER_PRODUCT)
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        matrix = np.zeros(
            (row_indices[in_batch].max() + 1, len(set_names)), dtype=np.float32
        )
        matrix[row_indices[in_batch], set_ids[in_batch]] = 1
        shared_counts += (matrix.T @ matrix).astype(np.int64)

    if low_tile != high_tile:
        # Pairs within one tile are counted by the task that pairs that tile with itself.
        shared_counts *= tile_by_set[:, None] != tile_by_set[None, :]
    left, right = np.nonzero(np.triu(shared_counts, 1))
    return pa.table(
        {
            "one": set_names.take(left),
            "other": set_names.take(right),
            "shared": shared_counts[left, right],
        }
    )
