"""Metrics for yearly time series, computed for any number of series at once.

A series table has one row per series key and ``year``, so a window partition holds at most a
few hundred rows. Missing years are not filled in: *previous* means the nearest earlier
year that is present. Metrics that take ``by`` are window expressions; the rest are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    rint,
    struct,
    try_divide,
    when,
)

# The first and the last year of an inclusive range.
YearRange = tuple[int, int]
Period = YearRange | tuple[Column, Column]

# A user-supplied year. A value that does not parse as an integer leaves that end of the range open.
YearBound = int | str | None


def in_year_range(years: Period) -> Column:
    """Return a predicate that is true for rows whose year is in the inclusive range."""
    return col("year").between(*years)


def clamp_years(
    start: YearBound, end: YearBound, min_year: Column, max_year: Column
) -> tuple[Column, Column]:
    """Sort the requested bounds and clamp the range to ``min_year`` and ``max_year``, which are also the defaults."""

    def parse_bound(bound: YearBound, default: Column) -> Column:
        try:
            return lit(int(str(bound)))
        except ValueError:
            return default

    bounds = parse_bound(start, min_year), parse_bound(end, max_year)
    return greatest(least(*bounds), min_year), least(greatest(*bounds), max_year)


def _year_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("year")


def previous_value(value: Column, by: Sequence[str] = ()) -> Column:
    """Return the value from the previous row of the series."""
    return lag(value).over(_year_window(by))


def growth_pct(value: Column, by: Sequence[str] = ()) -> Column:
    """Return the unrounded percentage change from the previous row; null in the first row and after a 0."""
    previous = previous_value(value, by)
    return try_divide(value - previous, previous) * 100


def growth_factor(value: Column, by: Sequence[str] = ()) -> Column:
    """Return the ratio to the previous row: infinity for an increase from 0, null in the first row and for 0 / 0.

    Its :func:`peak_year` is the series' inflection year.
    """
    previous = previous_value(value, by)
    return when((previous == 0) & (value > 0), float("inf")).otherwise(
        try_divide(value, previous)
    )


def rolling_mean(value: Column, window_size: int, by: Sequence[str] = ()) -> Column:
    """Return the mean of the ``window_size`` rows ending at the current row, rounded half-even to a whole number."""
    return rint(avg(value).over(_year_window(by).rowsBetween(1 - window_size, 0)))


def crossover_year(value: Column, baseline: Column) -> Column:
    """Return the earliest year in which ``value`` strictly exceeds ``baseline``, even if it was never below it."""
    return F.min(when(value > baseline, col("year")))


def peak_year(value: Column) -> Column:
    """Return the year with the highest value, taking the earliest on ties; null if all values are null."""
    return max_by("year", when(value.isNotNull(), struct(value, -col("year"))))


def period_mean(value: Column, years: Period) -> Column:
    """Return the mean of the yearly values present in the range."""
    return avg(when(in_year_range(years), value))


def period_multiplier(value: Column, before: Period, after: Period) -> Column:
    """Divide the mean over ``after`` by the mean over ``before``; null if a period is empty or the divisor is 0."""
    return try_divide(period_mean(value, after), period_mean(value, before))


def join_events(
    series: DataFrame, events: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join each year's ``event``, or an empty string. ``events`` must have at most one row per key and year."""
    return series.join(events, [*by, "year"], "left").fillna({"event": ""})
