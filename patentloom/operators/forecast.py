"""Fit and project least-squares trends for any number of yearly series at once.

A fitted model is a row with ``model``, ``slope`` and ``intercept``, so models can be joined, filtered
and stored like any other table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_syy,
    sequence,
    struct,
    try_divide,
    when,
)

from patentloom.functions.numbers import round_half_even, floor_to_count
from patentloom.operators.aggregates import has_multiple_values
from patentloom.operators.series import Period, YearRange, crossover_year, in_year_range

LINEAR = "linear"
EXPONENTIAL = "exponential"


class Trend(NamedTuple):
    """A model type and its training years. An exponential trend is a linear fit to ln(value + 1)."""

    model: str
    years: YearRange


def _prediction() -> Column:
    linear_predictor = col("slope") * col("year") + col("intercept")
    return when(col("model") == EXPONENTIAL, exp(linear_predictor) - 1).otherwise(
        linear_predictor
    )


def fit_trends(
    series: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    trends: Sequence[Trend],
    min_points: int = 3,
) -> DataFrame:
    """Fit every trend to every series, returning one row per series key and ``model``.

    Each row has the number of training ``points``, the ``last_year`` among them, ``slope``, ``intercept``
    and ``r2``. R² is measured on the original scale, so it can be negative for an exponential trend; it
    is 0 for a constant series. With fewer than ``min_points`` points, ``slope``, ``intercept`` and ``r2`` are 0.
    """
    models = [trend.model for trend in trends]
    if not set(models) <= {LINEAR, EXPONENTIAL} or len(set(models)) < len(models):
        raise ValueError(
            f"expected at most one {LINEAR} and one {EXPONENTIAL} trend, got {models}"
        )

    def build_training_point(trend: Trend) -> Column:
        return struct(
            lit(trend.model).alias("model"),
            when(in_year_range(trend.years), value).alias("observed"),
        )

    observed = col("observed")
    target = when(col("model") == EXPONENTIAL, log(observed + 1)).otherwise(observed)
    # Ordering the window makes the summation order deterministic, so the fit does not depend on partitioning.
    series_window = (
        Window.partitionBy(*group_cols, "model")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    points = series.select(
        *group_cols, "year", inline(array(*map(build_training_point, trends)))
    ).select(
        "*",
        regr_slope(target, "year").over(series_window).alias("slope"),
        regr_intercept(target, "year").over(series_window).alias("intercept"),
    )

    residual = observed - _prediction()
    r2 = when(
        has_multiple_values(observed),
        1 - try_divide(F.sum(residual * residual), regr_syy(observed, "year")),
    )
    has_min_points = count(observed) >= min_points
    fit_stats = {"slope": F.max("slope"), "intercept": F.max("intercept"), "r2": r2}
    return points.groupBy(*group_cols, "model").agg(
        count(observed).cast("int").alias("points"),
        F.max(when(observed.isNotNull(), col("year"))).alias("last_year"),
        *(
            coalesce(when(has_min_points, stat), lit(0.0)).alias(name)
            for name, stat in fit_stats.items()
        ),
    )


def project_trends(models: DataFrame, years: Period) -> DataFrame:
    """Return one row per model and ``year`` in the range, with ``projected`` as a non-negative whole number."""
    exploded_years = explode(sequence(*map(lit, years)))
    return models.withColumn("year", exploded_years).withColumn(
        "projected", floor_to_count(_prediction())
    )


def forecast_linear(
    series: DataFrame,
    value: Column,
    group_cols: Sequence[str],
    training_years: YearRange,
    horizon: int,
) -> DataFrame:
    """Forecast ``horizon`` years past the last training year of each series that has at least two training points."""
    models = fit_trends(
        series, value, group_cols, [Trend(LINEAR, training_years)], min_points=2
    ).filter(col("points") >= 2)
    return project_trends(models, (col("last_year") + 1, col("last_year") + horizon))


def find_crossovers(
    models: DataFrame,
    group_cols: Sequence[str],
    is_challenger: Column,
    years: YearRange,
) -> DataFrame:
    """Find the first year in which the challenger's projection exceeds the incumbent's, for each pair of models.

    Returns both R² values to four decimals, the ``crossover_year`` and a ``crossover_range`` such as
    '2027 to 2033', which widens by a year on each side for every 0.1 that the mean R² falls below 1. The
    range is a heuristic, not a confidence interval.
    """

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    paired_projections = (
        project_trends(models, years)
        .groupBy(*group_cols, "year")
        .agg(
            max_if(is_challenger, "projected").alias("challenger"),
            max_if(~is_challenger, "projected").alias("incumbent"),
            round_half_even(max_if(is_challenger, "r2"), 4).alias("challenger_r2"),
            round_half_even(max_if(~is_challenger, "r2"), 4).alias("incumbent_r2"),
        )
    )
    crossovers = paired_projections.groupBy(
        *group_cols, "challenger_r2", "incumbent_r2"
    ).agg(crossover_year(col("challenger"), col("incumbent")).alias("crossover_year"))
    year = col("crossover_year")
    margin = ((1 - (col("challenger_r2") + col("incumbent_r2")) / 2) * 10).try_cast(
        "long"
    )
    return crossovers.withColumn(
        "crossover_range", concat(year - margin, lit(" to "), year + margin)
    )
