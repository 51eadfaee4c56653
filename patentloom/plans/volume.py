"""Filing volume analyses: totals, yearly growth and team sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, max_by, try_divide, when

from patentloom.functions.labels import bucket_label
from patentloom.functions.numbers import round_half_even, round_half_up
from patentloom.operators.joins import row_count_subquery
from patentloom.operators.series import (
    YearBound,
    clamp_years,
    growth_pct,
    peak_year,
    previous_value,
    rolling_mean,
    in_year_range,
)
from patentloom.warehouse import Source, open_warehouse
from patentloom.warehouse.schema import FIRST_PLAUSIBLE_YEAR


def total_patents(spark: SparkSession, source: Source) -> DataFrame:
    """Count all patents, including undated ones."""
    return open_warehouse(spark, source).patent_titles.agg(
        F.count("*").alias("total_patents")
    )


def patents_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count patents per filing year, including implausible years."""
    return (
        open_warehouse(spark, source)
        .patent_years.groupBy("year")
        .agg(F.count("*").alias("patents"))
    )


def peak_filing_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the year with the most patents and its count. Ties resolve to the earliest year."""
    count = col("patents")
    return patents_per_year(spark, source).agg(
        peak_year(count).alias("year"), F.max(count).alias("patents")
    )


def _with_growth(yearly_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    count = col("patents")
    return yearly_counts.select(
        *by,
        "year",
        count,
        previous_value(count, by).alias("prev_year_patents"),
        growth_pct(count, by).alias("growth_pct"),
        rolling_mean(count, 5, by).alias("rolling_5yr_avg"),
    )


def growth_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly patent counts with growth over the previous available year and a five-point rolling mean."""
    growth_df = _with_growth(patents_per_year(spark, source), by=[])
    return growth_df.withColumn("growth_pct", round_half_even(col("growth_pct"), 2))


def recent_growth(spark: SparkSession, source: Source, n: int = 5) -> DataFrame:
    """Return :func:`growth_rate` for the latest ``n`` years in the data."""
    return growth_rate(spark, source).orderBy(desc("year")).limit(n)


def _with_window_flag(df: DataFrame, start: YearBound, end: YearBound) -> DataFrame:
    window = Window.partitionBy()
    min_year = greatest(F.min("year").over(window), lit(FIRST_PLAUSIBLE_YEAR))
    return df.withColumn(
        "in_window",
        in_year_range(clamp_years(start, end, min_year, F.max("year").over(window))),
    )


def trend_window(
    spark: SparkSession, source: Source, start: YearBound = None, end: YearBound = None
) -> DataFrame:
    """Filter :func:`growth_rate` to the requested range, from 1900 on. Metrics are computed before filtering."""
    return (
        _with_window_flag(growth_rate(spark, source), start, end)
        .filter("in_window")
        .drop("in_window")
    )


def headline_kpis(
    spark: SparkSession, source: Source, start: YearBound = None, end: YearBound = None
) -> DataFrame:
    """Return the overall patent count and peak year, plus metrics for the latest year in the requested range."""
    warehouse = open_warehouse(spark, source)
    year_in_window = when(col("in_window"), col("year"))
    kpis = _with_window_flag(growth_rate(spark, warehouse), start, end).agg(
        peak_year(col("patents")).alias("peak_year"),
        F.max("patents").alias("peak_year_patents"),
        F.max(year_in_window).alias("latest_year"),
        max_by("patents", year_in_window).alias("latest_year_patents"),
        max_by("rolling_5yr_avg", year_in_window)
        .cast("long")
        .alias("latest_rolling_5yr_avg"),
    )
    return kpis.select(
        row_count_subquery(warehouse.patent_titles).alias("total_patents"), "*"
    )


def company_growth_series(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct linked patents per known company and year, with unrounded growth and a rolling mean."""
    warehouse = open_warehouse(spark, source)
    yearly_counts = (
        warehouse.company_links(warehouse.patent_years)
        .groupBy("company_id", "year")
        .agg(F.count("*").alias("patents"))
        .join(warehouse.known_companies, "company_id")
    )
    return _with_growth(yearly_counts, by=["company_id"])


def solo_vs_team(spark: SparkSession, source: Source) -> DataFrame:
    """Count linked patents by team size. Shares are relative to all patents, so they may not sum to 100."""
    warehouse = open_warehouse(spark, source)
    team_size = col("team")
    size_bucket = bucket_label(
        {"Solo": team_size == 1, "Small Team (2-4)": team_size <= 4},
        default="Large Team (5+)",
    )
    share = try_divide(
        col("patents") * 100.0, row_count_subquery(warehouse.patent_titles)
    )
    return (
        warehouse.teams.groupBy(size_bucket.alias("inventor_type"))
        .agg(F.count("*").alias("patents"))
        .withColumn("share_pct", round_half_up(share, 2))
    )
