"""Citation impact metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from patentloom.operators.aggregates import weighted_mean
from patentloom.operators.joins import lookup_join


def impact_profile(
    works: DataFrame, by: Sequence[str], citations: Column, weight: Column
) -> DataFrame:
    """Compute each group's number of ``works`` and the weighted sum, weighted mean and maximum of their citations."""
    return works.groupBy(*by).agg(
        count("*").alias("works"),
        F.sum(citations * weight).alias("total_citations"),
        weighted_mean(citations, weight).alias("avg_citations"),
        F.max(citations).alias("max_citations"),
    )


def h_index(
    works: DataFrame, by: Sequence[str], citations: Column, weight: Column
) -> DataFrame:
    """Compute each group's ``h_index``: the largest h such that h of its works have at least h citations each.

    Also returns ``core_citations`` (citations of the h most cited works), ``works`` and ``total_citations``.
    The window runs over a histogram of citation counts rather than individual works, which keeps it small:
    a group with c citations has at most about sqrt(2c) distinct counts, regardless of its size.
    """
    histogram = works.groupBy(*by, citations.alias("citations")).agg(
        F.sum(weight).alias("works")
    )
    citation_count = col("citations")
    work_count = col("works")
    window = (
        Window.partitionBy(*by)
        .orderBy(citation_count.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_works = F.sum(work_count).over(window) - work_count
    core_works = greatest(least(work_count, citation_count - preceding_works), lit(0))
    return (
        histogram.withColumn("in_core", core_works)
        .groupBy(*by)
        .agg(
            F.sum("in_core").cast("int").alias("h_index"),
            F.sum(col("in_core") * citation_count).alias("core_citations"),
            F.sum(work_count).alias("works"),
            F.sum(work_count * citation_count).alias("total_citations"),
        )
    )


def field_normalize(
    totals: DataFrame, total: Column, baseline: DataFrame, mean: Column, field: str
) -> DataFrame:
    """Add ``field_mean`` (``mean`` over the field's ``baseline`` rows) and ``normalized_score`` (total / mean)."""
    means = baseline.groupBy(field).agg(mean.alias("field_mean"))
    return lookup_join(totals, means, field).withColumn(
        "normalized_score", try_divide(total, "field_mean")
    )


def quadrant(
    volume: Column, volume_median: Column, quality: Column, quality_median: Column
) -> Column:
    """A label such as 'High Volume Low Quality', where high means strictly above the median."""

    def classify(value: Column, median: Column) -> Column:
        return when(value > median, "High").otherwise("Low")

    return concat(
        classify(volume, volume_median),
        lit(" Volume "),
        classify(quality, quality_median),
        lit(" Quality"),
    )
