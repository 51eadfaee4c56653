"""Audits of how well the other analyses' simplifying assumptions hold for a given corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    median,
    percentile,
    upper,
)

from patentloom.functions.numbers import share_pct
from patentloom.functions.text import iso_date
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import first_record_per_key
from patentloom.sources import extracts
from patentloom.sources.extracts import LINE_NO, ExtractSource, open_extracts
from patentloom.warehouse import DerivedWarehouse, Source, build, open_warehouse
from patentloom.warehouse.schema import FIRST_PLAUSIBLE_YEAR, UNKNOWN_COUNTRY


def fractional_country_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each country's yearly share of links with its fractional share, splitting patents among inventors.

    Counting links favours countries whose patents list many inventors or owners; the difference measures that bias.
    """
    warehouse = open_warehouse(spark, source)

    def yearly_share_pct(column: str) -> Column:
        return col(column) / F.sum(column).over(Window.partitionBy("year")) * 100

    totals = warehouse.ownership.groupBy("patent_id").agg(
        F.sum("links").alias("patent_links")
    )
    return (
        warehouse.country_links(totals.join(warehouse.patent_years, "patent_id"))
        .groupBy("year", "country")
        .agg(
            F.sum("links").alias("links"),
            F.sum(col("links") / col("patent_links")).alias("fractional_patents"),
        )
        .withColumn("link_share_pct", yearly_share_pct("links"))
        .withColumn("fractional_share_pct", yearly_share_pct("fractional_patents"))
    )


def company_self_citations(spark: SparkSession, source: ExtractSource) -> DataFrame:
    """Count the citations of each known company's patents that come from its own patents.

    The citation rankings include self-citations, so a high share inflates a company's ranking.
    """
    raw_extracts = open_extracts(spark, source)
    warehouse = DerivedWarehouse(raw_extracts)
    owners = build.owner_pairs(raw_extracts.records(extracts.ASSIGNEES))
    self_citations = (
        lookup_join(raw_extracts.records(extracts.CITATION_PAIRS), owners, "patent_id")
        .groupBy(col("citation_patent_id").alias("patent_id"), "company_id")
        .agg(count("*").alias("own"))
    )
    return (
        lookup_join(owners, warehouse.patent_citations, "patent_id")
        .join(self_citations, ["patent_id", "company_id"], "left")
        .groupBy("company_id")
        .agg(
            F.sum("citation_count").alias("citations"),
            F.sum(coalesce("own", lit(0))).alias("self_citations"),
        )
        .join(warehouse.known_companies, "company_id")
        .select("company_id", "name", "citations", "self_citations")
        .withColumn("self_share_pct", share_pct("self_citations", "citations"))
    )


def inventor_relocations(spark: SparkSession, source: ExtractSource) -> DataFrame:
    """Count the inventors and filings attributed to a country other than the filing country.

    The warehouse assigns each inventor the country of their first record for their whole career. Inventors
    with an unknown country are excluded, and country codes are compared case-insensitively.
    """
    raw_extracts = open_extracts(spark, source)
    locations = build.locations(raw_extracts.records(extracts.LOCATIONS)).toDF(
        "location_id", "filing_country"
    )
    filings = (
        raw_extracts.records(extracts.INVENTORS)
        .select("patent_id", "inventor_id", "location_id")
        .distinct()
    )
    return (
        lookup_join(filings, locations, "location_id")
        .groupBy("inventor_id", "filing_country")
        .agg(count_distinct("patent_id").alias("filings"))
        .join(DerivedWarehouse(raw_extracts).inventors, "inventor_id")
        .filter(
            (col("country") != UNKNOWN_COUNTRY)
            & (upper("filing_country") != upper("country"))
        )
        .groupBy(col("country").alias("career_country"), "filing_country")
        .agg(count("*").alias("inventors"), F.sum("filings").alias("filings"))
    )


def grant_lag_by_year(spark: SparkSession, source: ExtractSource) -> DataFrame:
    """Summarize the lag in days from filing to grant, per filing year.

    The corpus contains only granted patents, so a year is complete only once its slowest applications
    have been granted. Forecast training data should end where the lags drop sharply in recent years.
    Patents that lack either date, were granted before they were filed, or were filed before 1900 are
    treated as data entry errors and excluded.
    """
    raw_extracts = open_extracts(spark, source)
    grants = raw_extracts.records(extracts.GRANTS).withColumn(
        "patent_date", iso_date(col("patent_date"))
    )
    # Exact percentiles are safe here: the aggregation buffer holds one entry per distinct number of days.
    lag_days = datediff("patent_date", "filing_date")
    return (
        first_record_per_key(grants, ["patent_id"], LINE_NO)
        .join(
            build.first_filings(raw_extracts.records(extracts.APPLICATIONS)),
            "patent_id",
        )
        .filter((lag_days >= 0) & (col("year") >= FIRST_PLAUSIBLE_YEAR))
        .groupBy("year")
        .agg(
            count("*").alias("patents"),
            median(lag_days).alias("median_days"),
            percentile(lag_days, 0.9).alias("p90_days"),
            F.max(lag_days).alias("max_days"),
        )
    )
