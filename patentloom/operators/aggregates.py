"""Weighted aggregates, correlation and exact medians.

A *weight* is the number of identical rows that a row represents. Weighted aggregation gives the same
results as fanning the rows out in a join, at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    median,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from patentloom.operators.joins import lookup_join


def sum_if(condition: Column, weight: Column) -> Column:
    """Sum the weights of the rows that match the condition, or return 0 if none do. Conditions may overlap."""
    return F.sum(when(condition, weight).otherwise(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean, or null if the total weight is zero or null."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def mean_if(condition: Column, value: Column, weight: Column) -> Column:
    """Return the weighted mean of the rows that match the condition, or null if none do."""
    return weighted_mean(value, when(condition, weight))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Floating-point error makes variance unreliable for this."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over the rows where both values are non-null, or null if either is constant."""
    both_vary = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )


def exact_medians(
    df: DataFrame, group_col: str, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact median of each column per group, as ``<column>_median``, for groups of any size.

    Spark's ``median`` holds every distinct value of a group in one task. To limit memory use, a quantile
    sketch first finds bounds around the median, and values are clamped to them. Clamping does not
    change the median, but leaves only about ``6 / accuracy`` of the values distinct. Groups of fewer
    than ``accuracy`` values are not clamped. ``df`` is read twice.
    """
    quantiles = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]

    def estimate_bounds(column: str) -> Column:
        bounds = percentile_approx(column, quantiles, accuracy)
        return when(count(column) >= accuracy, bounds).alias(f"{column}_bracket")

    def compute_median(column: str) -> Column:
        bounds = col(f"{column}_bracket")
        clamped = when(
            col(column).isNotNull(), least(greatest(col(column), bounds[0]), bounds[1])
        )
        return median(clamped).alias(f"{column}_median")

    group_bounds = df.groupBy(group_col).agg(*map(estimate_bounds, columns))
    return (
        lookup_join(df, group_bounds, group_col)
        .groupBy(group_col)
        .agg(*map(compute_median, columns))
    )
