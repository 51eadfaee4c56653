"""Approximate aggregations for fast exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx

from patentloom.operators.joins import lookup_join
from patentloom.operators.sketches import approx_distinct, heavy_hitters
from patentloom.sources import extracts
from patentloom.sources.extracts import ExtractSource, open_extracts
from patentloom.warehouse import Source, open_warehouse
from patentloom.warehouse.schema import UNKNOWN_COUNTRY


def approx_country_section_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct linked patent and inventor counts per known country and CPC section."""
    warehouse = open_warehouse(spark, source)
    inventors_with_country = warehouse.inventors.filter(
        col("country") != UNKNOWN_COUNTRY
    )
    return (
        lookup_join(
            warehouse.inventor_mentions(warehouse.cpc),
            inventors_with_country,
            "inventor_id",
        )
        .groupBy("country", "cpc_section")
        .agg(
            approx_distinct("patent_id").alias("approx_patents"),
            approx_distinct("inventor_id").alias("approx_inventors"),
        )
    )


def approx_citation_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation count per CPC section and year.

    Uncited patents count as 0. The rank error is at most ``1 / accuracy`` of the group size.
    """
    warehouse = open_warehouse(spark, source)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        warehouse.cpc.join(
            warehouse.with_citations(warehouse.patent_years), "patent_id"
        )
        .groupBy("cpc_section", "year")
        .agg(
            count("*").alias("patents"),
            percentile_approx(
                "citation_count", list(quantiles.values()), accuracy
            ).alias("levels"),
        )
        .withColumns({name: col("levels")[i] for i, name in enumerate(quantiles)})
        .drop("levels")
    )


def approx_most_cited(
    spark: SparkSession, raw: ExtractSource, one_in: int = 10_000
) -> DataFrame:
    """Find heavy hitters: patents with at least ``1 / one_in`` of all citations, without counting every cited ID."""
    citations = open_extracts(spark, raw).records(extracts.CITATIONS)
    frequent_patents = heavy_hitters(citations, "citation_patent_id", one_in)
    return frequent_patents.toDF("patent_id", "approx_citations", "total_citations")
