"""Tests for time series diagnostics and forecasts, checked against worked examples and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patentloom.operators import forecast, series
from patentloom.operators.forecast import EXPONENTIAL, LINEAR, Trend
from tests.support import assert_rows, collect_sorted_rows

GROUP_COLUMNS = ["name"]


@pytest.fixture
def yearly(spark):
    """Return a factory that builds a DataFrame of named yearly series starting in 2000."""

    def build_series(**values_by_name: list) -> DataFrame:
        points = [
            (name, 2000 + n, value)
            for name, values in values_by_name.items()
            for n, value in enumerate(values)
        ]
        return spark.createDataFrame(
            points[::-1], "name string, year int, value bigint"
        )

    return build_series


def test_windows_are_row_based_and_ignore_year_gaps(spark):
    df = spark.createDataFrame(
        [(1682, 2), (1868, 3), (2000, 7), (2001, 0), (2002, 5)], "year int, value int"
    )
    value = col("value")
    result = df.select("year", series.growth_pct(value), series.rolling_mean(value, 3))
    expected = [
        (1682, None, 2.0),
        (1868, 50.0, 2.0),
        (2000, 400 / 3, 4.0),
        (2001, -100.0, 3.0),
        (2002, None, 4.0),
    ]
    assert_rows(result, expected)


def test_crossover_year_includes_series_that_start_ahead(yearly):
    df = yearly(late=[1, 2, 5], ahead=[5, 1], never=[2, 2])
    result = df.groupBy(GROUP_COLUMNS).agg(series.crossover_year(col("value"), lit(2)))
    assert_rows(result, [("late", 2002), ("ahead", 2000), ("never", None)])


def test_peak_year_breaks_ties_by_earliest_year(yearly):
    result = (
        yearly(tied=[None, 5, 5, 1], blank=[None])
        .groupBy(GROUP_COLUMNS)
        .agg(series.peak_year(col("value")))
    )
    assert_rows(result, [("tied", 2001), ("blank", None)])


def test_increase_from_zero_has_highest_growth_factor(yearly):
    df = yearly(rise=[0, 0, 3, 30], fall=[8, 2, 1], single=[4], zeros=[0, 0])
    factors_df = df.withColumn(
        "factor", series.growth_factor(col("value"), GROUP_COLUMNS)
    )
    result = factors_df.groupBy(GROUP_COLUMNS).agg(series.peak_year(col("factor")))
    assert_rows(
        result, [("rise", 2002), ("fall", 2002), ("single", None), ("zeros", None)]
    )


def test_period_multiplier(yearly):
    df = yearly(tripled=[10, 20, 45], from_zero=[0, 0, 5], unfinished=[1, 2])
    result = df.groupBy(GROUP_COLUMNS).agg(
        series.period_multiplier(col("value"), (2000, 2001), (2002, 2005))
    )
    assert_rows(result, [("tripled", 3.0), ("from_zero", None), ("unfinished", None)])


def test_linear_fit_handles_linear_constant_and_short_series(yearly):
    df = yearly(line=[10, 20, 30, 999], flat=[4, 4, 4], short=[1, None, 2])
    assert_rows(
        forecast.fit_trends(
            df, col("value"), GROUP_COLUMNS, [Trend(LINEAR, (2000, 2002))]
        ).drop("model", "last_year"),
        [
            ("line", 3, 10.0, -19990.0, 1.0),
            ("flat", 3, 0.0, 4.0, 0.0),
            ("short", 2, 0.0, 0.0, 0.0),
        ],
    )


def test_exponential_fit_recovers_doubling_rate(yearly):
    models_df = forecast.fit_trends(
        yearly(doubling=[0, 1, 3, 7]),
        col("value"),
        GROUP_COLUMNS,
        [Trend(EXPONENTIAL, (2000, 2010))],
    )
    assert_rows(models_df.select("slope", "r2"), [(math.log(2), 1.0)])
    assert_rows(
        forecast.project_trends(models_df, (2004, 2005)).select("year", "projected"),
        [(2004, 15.0), (2005, 31.0)],
    )


def test_grouped_fits_match_numpy_regardless_of_partitioning(yearly):
    rng = np.random.default_rng(5)
    samples = {
        f"s{n}": rng.integers(0, 10 ** rng.integers(2, 7), rng.integers(3, 20)).tolist()
        for n in range(30)
    }
    expected = []
    for name, values in samples.items():
        x = 2000 + np.arange(len(values))
        y = np.array(values, float)
        for model, transform, inverse in (
            (LINEAR, np.positive, np.positive),
            (EXPONENTIAL, np.log1p, np.expm1),
        ):
            slope, intercept = np.polyfit(x, transform(y), 1)
            r2 = 1 - np.square(y - inverse(slope * x + intercept)).mean() / y.var()
            expected.append((name, model, len(values), x[-1], slope, intercept, r2))
    trends = [Trend(LINEAR, (2000, 2030)), Trend(EXPONENTIAL, (2000, 2030))]
    fits = [
        forecast.fit_trends(
            yearly(**samples).repartition(n), col("value"), GROUP_COLUMNS, trends
        )
        for n in (1, 7)
    ]
    assert_rows(fits[0], expected)
    assert collect_sorted_rows(fits[0]) == collect_sorted_rows(fits[1])


def test_fit_trends_rejects_duplicate_models(yearly):
    with pytest.raises(ValueError, match="at most one"):
        forecast.fit_trends(
            yearly(a=[1]),
            col("value"),
            GROUP_COLUMNS,
            [Trend(LINEAR, (1, 2)), Trend(LINEAR, (3, 4))],
        )


def test_forecast_starts_after_last_year_of_each_series_and_is_clamped_at_zero(yearly):
    df = yearly(falling=[35, 25, 15], pair=[1, 2], single=[7])
    result = forecast.forecast_linear(
        df, col("value"), GROUP_COLUMNS, (2000, 2010), horizon=2
    )
    expected = [
        ("falling", 2003, 5.0),
        ("falling", 2004, 0.0),
        ("pair", 2002, 3.0),
        ("pair", 2003, 4.0),
    ]
    assert_rows(result.select("name", "year", "projected"), expected)


def test_crossover_range_widens_with_poor_fit(spark):
    model_rows = [("won", True, 1.0, -2000.0, 0.5), ("won", False, 0.0, 29.5, 0.8)]
    model_rows += [("lost", True, 0.0, 5.0, 1.0), ("lost", False, 0.0, 5.9, 1.0)]
    models_df = spark.createDataFrame(
        model_rows, ["race", "new", "slope", "intercept", "r2"]
    )
    result = forecast.find_crossovers(
        models_df.withColumn("model", lit(LINEAR)), ["race"], col("new"), (2020, 2035)
    )
    assert_rows(
        result,
        [("won", 0.5, 0.8, 2030, "2027 to 2033"), ("lost", 1.0, 1.0, None, None)],
    )
