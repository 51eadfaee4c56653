"""Citation rankings and impact metrics. Uncited patents have no citation row and are excluded unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    try_divide,
)

from patentloom.functions.numbers import round_half_up
from patentloom.operators.aggregates import exact_medians, weighted_mean
from patentloom.operators.impact import (
    field_normalize,
    h_index,
    impact_profile,
    quadrant,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.ranking import top_ranks_per_group, top_k
from patentloom.operators.records import union_all
from patentloom.plans.leaderboards import top_inventors
from patentloom.storage.scratch import materialize
from patentloom.warehouse import Source, Warehouse, open_warehouse
from patentloom.warehouse.schema import UNKNOWN_COUNTRY


def citation_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cited patent count and the total, mean and maximum citations, as a post-load sanity check."""
    return open_warehouse(spark, source).patent_citations.agg(
        count("*").alias("total_cited_patents"),
        F.sum("citation_count").alias("total_citations"),
        avg("citation_count").alias("avg_citations"),
        F.max("citation_count").alias("max_citations"),
    )


def most_cited_patents(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the ``k`` most cited patents with their titles. The title is null for patents outside the corpus."""
    warehouse = open_warehouse(spark, source)
    top_patents = top_k(
        warehouse.patent_citations, k, [desc("citation_count"), "patent_id"]
    )
    # Both DataFrames have at most k rows, so they are safe to broadcast.
    titles = warehouse.patent_titles.join(
        broadcast(top_patents), "patent_id", "left_semi"
    )
    return top_patents.join(broadcast(titles), "patent_id", "left").select(
        "position", "patent_id", "citation_count", "title"
    )


def weighted_inventors_hindex(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` known inventors by h-index, computed over links so a patent counts once per assignee.

    The patent count, citation total and mean cover only the h-core (the h most cited links).
    """
    warehouse = open_warehouse(spark, source)
    links = warehouse.cited_inventor_links()
    scores = h_index(links, ["inventor_id"], col("citation_count"), col("links"))
    return top_k(
        scores.join(warehouse.known_inventors, "inventor_id"),
        k,
        [desc("h_index"), "inventor_id"],
    ).select(
        "position",
        "name",
        "h_index",
        col("h_index").cast("long").alias("cited_patents"),
        col("core_citations").alias("total_citations"),
        round_half_up(try_divide("core_citations", "h_index"), 2).alias(
            "avg_citations"
        ),
    )


def weighted_inventors_raw(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the unweighted inventor ranking, used as the baseline for the h-index ranking."""
    return top_inventors(spark, source, k).withColumnRenamed("patents", "raw_patents")


def align_rankings(raw_ranking: DataFrame, h_index_ranking: DataFrame) -> DataFrame:
    """Inner join the two inventor rankings on ``position``, truncating to the shorter one."""
    raw_ranks = raw_ranking.select(
        "position", col("name").alias("raw_name"), "raw_patents"
    )
    h_index_ranks = h_index_ranking.select(
        "position", col("name").alias("h_name"), "h_index"
    )
    return raw_ranks.join(h_index_ranks, "position")


def compute_company_impact(warehouse: Warehouse) -> DataFrame:
    """Compute the distinct cited patent count and link-weighted citation metrics for each known company."""
    links = warehouse.company_links(warehouse.patent_citations)
    return (
        impact_profile(links, ["company_id"], col("citation_count"), col("links"))
        .withColumn("avg_citations_per_patent", round_half_up(col("avg_citations"), 2))
        .join(warehouse.known_companies, "company_id")
    )


def weighted_companies_citations(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` companies by total citations. The total and mean count a patent once per inventor."""
    company_metrics = compute_company_impact(open_warehouse(spark, source))
    return top_k(company_metrics, k, [desc("total_citations"), "company_id"]).select(
        "position",
        "name",
        col("works").alias("patent_count"),
        "total_citations",
        "avg_citations_per_patent",
        col("max_citations").alias("max_single_patent_citations"),
    )


def weighted_companies_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top company name per CPC section by citations normalized to the section mean, including ties.

    Citations are summed over every (link, subclass) pair, so a patent with three inventors and two
    subclasses counts six times. The section mean counts a patent once per subclass.
    """
    warehouse = open_warehouse(spark, source)
    citation_count = col("citation_count")
    subclass_count = col("subclasses")
    patent_sections = (
        warehouse.cpc_detail.join(warehouse.patent_citations, "patent_id")
        .groupBy("patent_id", "cpc_section", citation_count)
        .agg(count("*").alias("subclasses"))
    )
    totals = (
        warehouse.known_company_links(patent_sections)
        .groupBy(col("name").alias("company_name"), "cpc_section")
        .agg(
            count_distinct("patent_id").alias("company_patents_in_section"),
            F.sum(col("links") * subclass_count * citation_count).alias(
                "company_citations_in_section"
            ),
        )
    )
    scores = field_normalize(
        totals,
        col("company_citations_in_section"),
        patent_sections,
        weighted_mean(citation_count, subclass_count),
        "cpc_section",
    ).select(
        *totals.columns,
        round_half_up(col("field_mean"), 2).alias("field_avg_citations"),
        round_half_up(col("normalized_score"), 2).alias("normalized_score"),
    )
    return top_ranks_per_group(scores, ["cpc_section"], "normalized_score").drop("rank")


def portfolio_hindex(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the h-index of each known inventor, company and country over distinct patents, including uncited ones."""
    warehouse = open_warehouse(spark, source)

    def compute_h_index(entity_patents: DataFrame, key: str) -> DataFrame:
        return h_index(
            entity_patents, [key], coalesce("citation_count", lit(0)), lit(1)
        )

    def select_entity_metrics(
        entity_type: str, scores: DataFrame, key: str
    ) -> DataFrame:
        columns = [
            col(key).alias("entity"),
            col("works").alias("patents"),
            "total_citations",
            "h_index",
        ]
        return scores.select(lit(entity_type).alias("kind"), *columns)

    citations = warehouse.patent_citations
    inventor_patents = materialize(
        warehouse.inventor_links(citations, "left").drop("links")
    )
    inventor_scores = compute_h_index(inventor_patents, "inventor_id")
    company_scores = compute_h_index(
        warehouse.company_links(citations, "left"), "company_id"
    )
    inventors_with_country = warehouse.inventors.filter(
        col("country") != UNKNOWN_COUNTRY
    )
    country_patents = (
        lookup_join(inventor_patents, inventors_with_country, "inventor_id")
        .select("patent_id", "country", "citation_count")
        .distinct()
    )
    return union_all(
        [
            select_entity_metrics(
                "inventor",
                inventor_scores.join(warehouse.known_inventors, "inventor_id"),
                "inventor_id",
            ),
            select_entity_metrics(
                "company",
                company_scores.join(warehouse.known_companies, "company_id"),
                "company_id",
            ),
            select_entity_metrics(
                "country", compute_h_index(country_patents, "country"), "country"
            ),
        ]
    )


def company_field_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute citation metrics per known company and CPC section, normalized by the section's mean citations.

    Each cited patent counts once per section. The quadrant compares the company's patent count and mean
    citations with the medians of all companies in the section.
    """
    warehouse = open_warehouse(spark, source)
    cited_patents = warehouse.cpc.join(warehouse.patent_citations, "patent_id")
    company_metrics = (
        impact_profile(
            warehouse.company_links(cited_patents),
            ["cpc_section", "company_id"],
            col("citation_count"),
            lit(1),
        )
        .withColumnRenamed("works", "patents")
        .join(warehouse.known_companies, "company_id")
    )
    columns = [
        "cpc_section",
        "company_id",
        "patents",
        "total_citations",
        "avg_citations",
        "normalized_score",
    ]
    normalized = field_normalize(
        company_metrics,
        col("total_citations"),
        cited_patents,
        avg("citation_count"),
        "cpc_section",
    )
    scores = materialize(normalized.select(*columns))
    medians = exact_medians(scores, "cpc_section", ["patents", "avg_citations"])
    label = quadrant(
        col("patents"),
        col("patents_median"),
        col("avg_citations"),
        col("avg_citations_median"),
    )
    return lookup_join(scores, medians, "cpc_section").select(
        *columns, label.alias("quadrant")
    )
