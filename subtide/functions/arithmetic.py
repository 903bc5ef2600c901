"""Sums, ratios and rounding whose results do not depend on row order or partitioning.

Monetary amounts are stored as doubles, so a naive sum depends on row order. These functions interpret a double
as its original decimal value, with up to 15 significant digits: 9.9, not 9.9000000000000004.
For amounts with up to nine decimal places, each result is the double nearest to the exact value. Additional
decimal places, and amounts above 70 trillion (where doubles lose cent precision), fall back to ordinary
floating-point addition. Finite amounts are therefore never truncated, and extreme values never fail a job.
"""

from functools import cache

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

from subtide.functions.columns import ColumnOrName, as_column, coalesce_zero

# A power of two, so taking a larger amount modulo this value introduces no rounding error.
_MAX_CENT_PRECISION_VALUE = 2.0**46
# Relative tolerance: smaller differences are treated as floating-point noise.
_FLOAT_TOLERANCE = 1e-15


def _try_cast_decimal(value: Column) -> Column:
    """Cast to decimal, returning null on overflow."""
    return value.try_cast("decimal(24,9)")


def exact_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute ``left - right`` using decimal arithmetic."""
    left, right = as_column(left), as_column(right)
    difference = left.try_cast("decimal(37,22)") - right.try_cast("decimal(37,22)")
    return coalesce(when(difference != 0, difference).cast("double"), left - right)


def exact_sum(value: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Aggregate function (window function if ``over`` is set): return the exact sum, or null if there are no values.

    Whole cents, the remaining billionths and any residual are summed separately. Adding integers as doubles is
    exact and much faster than Spark's decimal addition.
    """
    return (
        _cached_exact_sum(value)
        if isinstance(value, str) and not over
        else _sum_in_parts(as_column(value), over)
    )


@cache
def _cached_exact_sum(name: str) -> Column:
    """Build the sum expression once per column name, since each Column operator requires a JVM call."""
    return _sum_in_parts(col(name), None)


def _sum_in_parts(value: Column, over: WindowSpec | None) -> Column:
    bounded_value = value % _MAX_CENT_PRECISION_VALUE
    cents = rint(bounded_value * 100)
    billionths = rint((bounded_value - cents / 100) * 1e9)
    residual = value - (cents * 1e7 + billionths) / 1e9
    parts = (
        cents,
        billionths,
        when(F.abs(residual) > F.abs(value) * _FLOAT_TOLERANCE, residual),
    )
    cents, billionths, residual = (
        F.sum(part).over(over) if over else F.sum(part) for part in parts
    )
    decimal_sum = when(
        billionths != 0,
        _try_cast_decimal(cents / 100) + _try_cast_decimal(billionths / 1e9),
    )
    return coalesce(decimal_sum.cast("double"), cents / 100) + coalesce_zero(residual)


def money_total(value: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum, or zero if there are no values."""
    return coalesce_zero(exact_sum(value))


def count_total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of partial counts, or zero if there are no values."""
    return coalesce_zero(F.sum(value))


def flag_to_int(flag: ColumnOrName) -> Column:
    """Cast a boolean to 1 or 0, preserving nulls."""
    return as_column(flag).cast("int")


def true_fraction(flag: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of non-null flags that are true, or null if there are no values."""
    return avg(flag_to_int(flag))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0
) -> Column:
    """Return ``scale * numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(as_column(numerator) * float(scale), denominator)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return safe_ratio(part, total, 100)


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round the decimal value with ties away from zero, e.g. 1.005 becomes 1.01."""
    return F.round(as_column(value).cast("double"), digits)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int, scale: int = 1
) -> Column:
    """Return the exact ratio of two counts, rounded with ties away from zero, or null if the denominator is zero.

    Integer division keeps one extra digit, which alone determines the rounding. This prevents intermediate
    floating-point error from moving a value across a rounding boundary.
    """
    multiplier = 10 ** (digits + 1)
    denominator = as_column(denominator)
    scaled = as_column(numerator) * (scale * multiplier)
    return (
        F.round(call_function("div", scaled, when(denominator != 0, denominator)), -1)
        / multiplier
    )


def rounded_amount_per_count(
    total: ColumnOrName, count: ColumnOrName, digits: int, scale: int = 1
) -> Column:
    """Divide an amount by a count, with the same rounding as :func:`rounded_ratio`."""
    decimal_total = as_column(total).try_cast("decimal(31,16)")
    return coalesce(
        rounded_ratio(decimal_total, count, digits, scale),
        safe_ratio(total, count, scale),
    )


def rounded_mean(value: ColumnOrName, digits: int, scale: int = 1) -> Column:
    """Aggregate function: return the exact mean of the non-null values, multiplied by ``scale`` and rounded."""
    return rounded_amount_per_count(exact_sum(value), F.count(value), digits, scale)


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide a non-negative integer by ``divisor``, discarding the remainder."""
    return call_function("div", as_column(dividend), lit(divisor))
