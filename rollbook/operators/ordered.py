"""Running totals and previous-value lookups over groups of any size.

A window function processes an entire group in one task. Here the rows are first range-partitioned into
slices of roughly equal size, so a large group spans many of them. Windows then run per group and slice,
and state from earlier slices is carried over in a table with at most one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage

SLICE = "_slice"
INDEX = "_index"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within their groups. Created by :func:`order_within_groups`.

    ``sliced`` holds each row's ``SLICE`` (its range partition ID) and an increasing ``INDEX`` that is
    consecutive within a slice but has gaps between slices.
    """

    sliced: DataFrame
    keys: Sequence[str]
    is_partitioned_by_slice: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal slice and index columns."""
        return self.sliced.drop(SLICE, INDEX)

    def with_row_numbers(self, output_col: str) -> Self:
        """Add a 1-based row number within each group. The rows are not reshuffled if there are few groups."""
        slice_stats = self.sliced.groupBy(*self.keys, SLICE).agg(
            F.count("*").alias("size"), F.max(INDEX).alias("last")
        )
        last_row_number = F.sum("size").over(
            Window.partitionBy(*self.keys).orderBy(SLICE)
        )
        offsets = stage(
            slice_stats.select(
                *self.keys, SLICE, (last_row_number - F.col("last")).alias(_CARRIED)
            ),
            "spans",
        )
        joined = lookup_join(self.sliced, offsets, [*self.keys, SLICE])
        return replace(
            self,
            sliced=joined.withColumn(output_col, F.col(INDEX) + F.col(_CARRIED)).drop(
                _CARRIED
            ),
        )

    def with_running_totals(self, **amounts: Column) -> Self:
        """Add a per-group running total of each non-null amount, including the current row."""
        slice_totals = self.sliced.groupBy(*self.keys, SLICE).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        preceding_slices = _preceding_frame(
            Window.partitionBy(*self.keys).orderBy(SLICE)
        )
        preceding_totals = F.struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in amounts)
        )
        carryover = F.when(F.count("*").over(preceding_slices) > 0, preceding_totals)

        cumulative_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_totals = {
            name: F.sum(amount).over(cumulative_window)
            + F.coalesce(F.col(_CARRIED)[name], F.lit(0))
            for name, amount in amounts.items()
        }
        return self._extended(
            slice_totals.select(*self.keys, SLICE, carryover.alias(_CARRIED)),
            running_totals,
        )

    def with_previous(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the preceding rows of the group."""
        last_non_null = F.max_by(
            F.struct(*self.keys, value.alias(_CARRIED)),
            F.when(value.isNotNull(), F.col(INDEX)),
        )
        slice_ends = self.sliced.groupBy(SLICE).agg(last_non_null.alias("end"))
        previous_end = F.last("end", ignorenulls=True).over(
            _preceding_frame(Window.orderBy(SLICE))
        )
        carryover_df = slice_ends.select(SLICE, previous_end.alias("start")).select(
            SLICE, "start.*"
        )

        previous_in_slice = F.last(value, ignorenulls=True).over(
            _preceding_frame(self._within_slice())
        )
        return self._extended(
            carryover_df, {output_col: F.coalesce(previous_in_slice, F.col(_CARRIED))}
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(INDEX)

    def _extended(self, carryover_df: DataFrame, columns: dict[str, Column]) -> Self:
        # Only a slice's first group can start earlier, so this broadcasts at most one row per shuffle partition.
        carryover_lookup = F.broadcast(carryover_df.filter(F.col(_CARRIED).isNotNull()))
        joined = lookup_join(self.sliced, carryover_lookup, [*self.keys, SLICE])
        if not self.is_partitioned_by_slice:
            # The window's own shuffle would hash several slices to some tasks and none to others.
            num_partitions = int(
                joined.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            joined = joined.repartitionById(num_partitions, F.col(SLICE))
        return replace(
            self,
            sliced=joined.withColumns(columns).drop(_CARRIED),
            is_partitioned_by_slice=True,
        )


def order_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> OrderedGroups:
    """Sort the rows within each group of ``keys``. If ``keys`` is empty, all rows form one group."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    sliced = sorted_df.withColumns(
        {SLICE: F.spark_partition_id(), INDEX: F.monotonically_increasing_id()}
    )
    # Range boundaries are sampled, so materialize the result to give every later step the same slices.
    return OrderedGroups(stage(sliced, "slices"), keys)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
