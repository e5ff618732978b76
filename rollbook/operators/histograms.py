"""Exact ranks and percentiles from value counts.

Ages and durations have low cardinality. Pre-aggregating them into counts means the window processes
one row per distinct value in a group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import ceil_div


def with_positions(
    counts: DataFrame, keys: Sequence[str], order_by: Column, frequency: Column
) -> DataFrame:
    """Compute the range of positions each value occupies in its sorted group, given its ``frequency``.

    Adds the 1-based ``first_position`` and ``last_position``, and ``group_size``.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_count = F.sum(frequency).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum(frequency).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumns(
        {
            "first_position": running_count - frequency + 1,
            "last_position": running_count,
            "group_size": total_count,
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate for the group's value at ``position``. Use on the output of :func:`with_positions`."""
    return F.max(
        F.when(
            position.between(F.col("first_position"), F.col("last_position")),
            F.col(value_col),
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the group's nearest-rank percentile. Use on the output of :func:`with_positions`."""
    return value_at(value_col, ceil_div(F.col("group_size") * percent, 100))
