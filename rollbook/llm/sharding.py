"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and spaced evenly between 0 and 1. Sorting all rows by that
fractional rank interleaves the sources, so every contiguous range has the same source proportions as the full dataset.
Shards are equal-sized contiguous ranges of this order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_rows, unpack_rows
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import order_within_groups
from rollbook.sources.scratch import stage, stage_with_count


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard. Both are zero-based, and slots are contiguous.

    Shard row counts differ by at most one; with fewer rows than shards, some are empty. Assignment depends on the
    seed, the sources and the ``identity`` columns, not on input partitioning. Duplicate rows, such as upsampled
    copies in a mix, are distributed like any others. Null is a valid source and a valid identity value.

    The sorts shuffle only a few numbers per row and are range-partitioned, so a large source spans many tasks.
    The full rows are staged to give each a stable id, then shuffled once to join them with their positions.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive")
    identity_hash = F.xxhash64(F.lit(f"shard-{seed}"), *identity)
    packed = pack_rows(
        docs,
        number=F.monotonically_increasing_id(),
        source=F.col(source_column),
        lot=identity_hash,
    )
    rows, row_count = stage_with_count(packed, "rows")

    position = F.col("position") - 1
    shard = _int_div(position * shard_count, max(row_count, 1))
    shard_start = _int_div(shard * row_count + shard_count - 1, shard_count)
    with_positions = rows.join(_interleave_rows(rows.drop("row")), "number")
    return unpack_rows(
        with_positions, shard=shard.cast("int"), slot=position - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned into ``shard=N`` subdirectories.

    A large shard is written by multiple tasks. Reading its files in name order yields its rows in slot order.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _interleave_rows(rows: DataFrame) -> DataFrame:
    """Return each row's ``number`` and its one-based global ``position``."""
    numbered_copies = (
        order_within_groups(rows, ["source", "lot"], ["number"])
        .with_row_numbers("copy")
        .rows
    )
    with_sort_keys = numbered_copies.select(
        "number", "source", "lot", F.xxhash64("lot", "copy").alias("draw")
    )
    ranked = (
        order_within_groups(with_sort_keys, ["source"], ["draw", "lot"])
        .with_row_numbers("rank")
        .rows
    )

    with_counts = lookup_join(
        ranked, stage(rows.groupBy("source").count(), "sources"), ["source"]
    )
    fractional_ranks = with_counts.select(
        "number", "source", ((F.col("rank") - 0.5) / F.col("count")).alias("fraction")
    )
    return (
        order_within_groups(fractional_ranks, [], ["fraction", "source"])
        .with_row_numbers("position")
        .rows.select("number", "position")
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
