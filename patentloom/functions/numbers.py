"""Rounding, percentages and other numeric column expressions.

Both rounding functions scale in double precision first. Spark's built-in ``round(x, 2)`` uses the decimal
representation of ``x`` and rounds 1.015 to 1.02, even though the underlying double is below the midpoint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, try_divide, when

# Doubles at or above this threshold have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52


def round_half_up(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded away from zero."""
    scale = 10.0**digits
    return F.round(value * scale) / scale


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded to even (banker's rounding)."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def share_pct(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return round_half_even(try_divide(part, total) * 100, 2)


def change_pct(value: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``value`` to two decimal places, or null if ``base`` is 0."""
    return round_half_even((try_divide(value, base) - 1) * 100, 2)


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - year % 10


def floor_to_count(estimate: Column) -> Column:
    """Floor an estimate, clamping negative values to zero.

    The estimate is rounded to six decimal places first, so floating-point error just below an integer
    does not cause an off-by-one. The result stays a double because exponential trends overflow 64-bit integers.
    """
    return (
        when(estimate < 0, 0.0)
        .when(
            estimate < _DOUBLE_INTEGER_THRESHOLD,
            floor(round_half_even(estimate, 6)).cast("double"),
        )
        .otherwise(estimate)
    )


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)
