"""Company comparisons by filing volume and citation impact. Only cited patents are included."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct

from patentloom.functions.labels import bucket_label
from patentloom.functions.numbers import round_half_even, round_half_up
from patentloom.operators.aggregates import correlation, mean_if, sum_if
from patentloom.operators.joins import lookup_join
from patentloom.operators.ranking import top_k
from patentloom.operators.series import YearRange, peak_year, period_mean
from patentloom.plans.citations import compute_company_impact
from patentloom.warehouse import Source, open_warehouse

MIN_COMPANY_PATENTS = 5000

EARLY_YEARS = (1990, 2000)
LATE_YEARS = (2015, 2019)


class Rivals(NamedTuple):
    """Two companies to compare: their exact warehouse names, output column prefixes and report title."""

    names: tuple[str, str]
    prefixes: tuple[str, str] = ("a", "b")
    title: str = "rivalry"


IBM_VS_SAMSUNG = Rivals(
    ("International Business Machines Corporation", "SAMSUNG ELECTRONICS CO., LTD."),
    ("ibm", "samsung"),
    "ibm_vs_samsung",
)


def _patent_count(condition: Column, weight: Column, prefix: str) -> Column:
    return sum_if(condition, weight).alias(f"{prefix}_patents")


def _avg_citations(condition: Column, weight: Column, prefix: str) -> Column:
    return round_half_up(mean_if(condition, col("citation_count"), weight), 2).alias(
        f"{prefix}_avg_citations"
    )


def company_rivalry(
    spark: SparkSession,
    source: Source,
    rivals: Rivals = IBM_VS_SAMSUNG,
    years: YearRange = (1990, 2022),
) -> DataFrame:
    """Return yearly link counts and mean citations per link for two companies, combining all IDs that share a name."""
    warehouse = open_warehouse(spark, source)
    cited_patents = warehouse.filed_in(years).join(
        warehouse.patent_citations, "patent_id"
    )
    companies = warehouse.companies.filter(col("name").isin(*rivals.names))
    agg_specs = [
        (col("name") == name, col("links"), prefix)
        for name, prefix in zip(rivals.names, rivals.prefixes)
    ]
    return (
        lookup_join(warehouse.company_links(cited_patents), companies, "company_id")
        .groupBy("year")
        .agg(
            *(_patent_count(*spec) for spec in agg_specs),
            *(_avg_citations(*spec) for spec in agg_specs),
        )
    )


def summarize_rivalry(yearly_metrics: DataFrame, rivals: Rivals) -> DataFrame:
    """Summarize :func:`company_rivalry` per company: peak year, and early and late averages of yearly mean citations."""
    summaries = [
        struct(
            lit(name).alias("company"),
            peak_year(col(f"{prefix}_patents")).alias("peak_year"),
            period_mean(col(f"{prefix}_avg_citations"), EARLY_YEARS).alias("early_avg"),
            period_mean(col(f"{prefix}_avg_citations"), LATE_YEARS).alias("late_avg"),
        )
        for name, prefix in zip(rivals.names, rivals.prefixes)
    ]
    direction = bucket_label(
        {"IMPROVED": col("late_avg") > col("early_avg")}, default="DECLINED"
    )
    return (
        yearly_metrics.agg(array(*summaries).alias("both"))
        .select(inline("both"))
        .withColumn("direction", direction)
    )


def company_rivalry_summary(
    spark: SparkSession, source: Source, rivals: Rivals = IBM_VS_SAMSUNG
) -> DataFrame:
    """Return the peak year of each of two companies and whether its mean citations improved."""
    return summarize_rivalry(company_rivalry(spark, source, rivals), rivals)


def company_volume_vs_quality(
    spark: SparkSession,
    source: Source,
    min_patents: int = MIN_COMPANY_PATENTS,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` companies by cited patent count; ``quality_position`` re-ranks them by mean citations."""
    company_metrics = compute_company_impact(open_warehouse(spark, source)).filter(
        col("works") >= min_patents
    )
    top_companies = top_k(company_metrics, k, [desc("works"), "company_id"])
    return top_k(
        top_companies,
        k,
        [desc("avg_citations_per_patent"), "position"],
        "quality_position",
    ).select(
        "position",
        "quality_position",
        "name",
        col("works").alias("total_patents"),
        "avg_citations_per_patent",
        "total_citations",
        col("max_citations").alias("max_patent_citations"),
    )


def company_kr_vs_cn_citations(
    spark: SparkSession,
    source: Source,
    section: str = "H",
    years: YearRange = (2010, 2022),
) -> DataFrame:
    """Return Korea's and China's yearly volume and mean citations in a CPC section, over (link, subclass) pairs."""
    warehouse = open_warehouse(spark, source)
    cited_patents = (
        warehouse.cpc_detail.filter(col("cpc_section") == section)
        .groupBy("patent_id")
        .agg(count("*").alias("subclasses"))
        .join(warehouse.filed_in(years), "patent_id")
        .join(warehouse.patent_citations, "patent_id")
    )
    country = col("country")
    weight = col("links") * col("subclasses")
    agg_specs = [(country == "KR", weight, "kr"), (country == "CN", weight, "cn")]
    return (
        warehouse.country_links(cited_patents)
        .filter(country.isin("KR", "CN"))
        .groupBy("year")
        .agg(
            *(_avg_citations(*spec) for spec in agg_specs),
            *(_patent_count(*spec) for spec in agg_specs),
        )
    )


def correlate_volume_and_quality(
    top_companies: DataFrame, kr_vs_cn: DataFrame
) -> DataFrame:
    """Correlate volume with mean citations across the top companies, and China's volume with Korea's mean citations."""
    r = col("r")

    def summarize_correlation(
        analysis: str, df: DataFrame, x: str, y: str, buckets: dict[str, Column]
    ) -> DataFrame:
        return df.agg(correlation(col(x), col(y)).alias("r")).select(
            lit(analysis).alias("analysis"),
            round_half_even(r, 4).alias("correlation"),
            bucket_label(buckets, default="weak").alias("strength"),
        )

    direction_buckets = {"negative": r < -0.3, "positive": r > 0.3}
    strength_buckets = {"strong": r < -0.5, "moderate": r < -0.3}
    company_corr = summarize_correlation(
        "volume_vs_quality",
        top_companies,
        "total_patents",
        "avg_citations_per_patent",
        direction_buckets,
    )
    return company_corr.unionByName(
        summarize_correlation(
            "kr_vs_cn", kr_vs_cn, "cn_patents", "kr_avg_citations", strength_buckets
        )
    )


def company_correlations(
    spark: SparkSession, source: Source, min_patents: int = MIN_COMPANY_PATENTS
) -> DataFrame:
    """Return the correlations of filing volume with mean citations, across companies and between China and Korea."""
    warehouse = open_warehouse(spark, source)
    top_companies = company_volume_vs_quality(spark, warehouse, min_patents)
    return correlate_volume_and_quality(
        top_companies, company_kr_vs_cn_citations(spark, warehouse)
    )
