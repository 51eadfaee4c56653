"""Analyses configured for a small sample corpus of fictional companies.

The library defaults target millions of real patents. On the sample, the default thresholds would
filter out every row, and the default pair of rival companies does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.jobs import reports
from patentloom.jobs.end_to_end import ReportOptions, refresh_dashboard
from patentloom.plans import companies, countries
from patentloom.warehouse import Source

RIVALS = companies.Rivals(
    ("Velquorin Machines Corporation", "TAZUMIRO DEVICES CO., LTD.")
)
MIN_PATENTS = 10
OPTIONS = ReportOptions(RIVALS, MIN_PATENTS, MIN_PATENTS)


def company_rivalry(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly volume and mean citations for the sample's two rival companies."""
    return companies.company_rivalry(spark, source, RIVALS)


def company_rivalry_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak years and quality trends for the sample's two rival companies."""
    return companies.company_rivalry_summary(spark, source, RIVALS)


def company_volume_vs_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the largest companies by volume and by quality, requiring at least ten cited patents."""
    return companies.company_volume_vs_quality(spark, source, MIN_PATENTS)


def company_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate filing volume with citations for companies with at least ten cited patents."""
    return companies.company_correlations(spark, source, MIN_PATENTS)


def country_innovation_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the top countries to volume/quality quadrants, requiring at least ten cited patents."""
    return countries.country_innovation_efficiency(spark, source, MIN_PATENTS)


def company_report(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the sample's company report."""
    return reports.company_report(spark, source, rivals=RIVALS, min_patents=MIN_PATENTS)


def country_report(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the sample's country report."""
    return reports.country_report(spark, source, min_patents=MIN_PATENTS)


def dashboard_datasets(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the sample's reports and build the dashboard datasets from them."""
    return refresh_dashboard(spark, source, options=OPTIONS)
