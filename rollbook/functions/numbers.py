"""Numeric expressions for exact ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column) -> Column:
    """Cast a bigint to decimal to avoid overflow in sums and products."""
    return value.cast("decimal(19,0)")


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Divide an integer by a count, rounding half away from zero to two decimals. Return null if the count is 0.

    Dividing first would cause double rounding errors for values near a tie. Instead, add half a
    hundredth and subtract the remainder in integer arithmetic, so the final division is exact.
    """
    dividend = numerator.cast("decimal(32,0)")
    divisor = F.when(count != 0, to_wide_decimal(count))
    shifted = dividend * 200 + F.when(dividend < 0, -divisor).otherwise(divisor)
    return ((shifted - shifted % (divisor * 2)) / (divisor * 200)).cast("double")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals."""
    return rounded_ratio(to_wide_decimal(part) * 100, total)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide an integer by a positive integer, rounding up."""
    return F.call_function(
        "div", dividend + F.pmod(-dividend, F.lit(divisor)), F.lit(divisor)
    )


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")
