"""Rankings of top filers. Unless stated otherwise, ``patents`` counts links, so a patent with two owners counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, try_divide

from patentloom.functions.numbers import decade, round_half_up
from patentloom.operators.joins import row_count_subquery
from patentloom.operators.ranking import top_ranks_per_group, top_k
from patentloom.warehouse import Source, Warehouse, open_warehouse
from patentloom.warehouse.schema import UNKNOWN_INVENTOR


def _sum_links_by_entity(
    links: DataFrame, entities: DataFrame, entity_key: str
) -> DataFrame:
    return (
        links.groupBy(entity_key)
        .agg(F.sum("links").alias("patents"))
        .join(entities, entity_key)
    )


def top_inventors(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` known inventors by link count. Ids that share a name are ranked separately."""
    warehouse = open_warehouse(spark, source)
    totals = _sum_links_by_entity(
        warehouse.authorship, warehouse.known_inventors, "inventor_id"
    )
    return top_k(totals, k, [desc("patents"), "inventor_id"]).select(
        "position", "name", "patents"
    )


def top_companies(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` known companies by link count. Ids that share a name are ranked separately."""
    warehouse = open_warehouse(spark, source)
    totals = _sum_links_by_entity(
        warehouse.ownership, warehouse.known_companies, "company_id"
    )
    return top_k(totals, k, [desc("patents"), "company_id"]).select(
        "position", "name", "patents"
    )


def top_countries(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by distinct linked patents. ``share`` is their fraction of all patents."""
    warehouse = open_warehouse(spark, source)
    totals = (
        warehouse.known_country_links()
        .groupBy("country")
        .agg(count_distinct("patent_id").alias("patents"))
    )
    share = round_half_up(
        try_divide("patents", row_count_subquery(warehouse.patent_titles)), 4
    )
    ranked = top_k(totals, k, [desc("patents"), "country"])
    return ranked.select("position", "country", "patents", share.alias("share"))


def inventor_company_pairs(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pairs of known inventor and company by link count, with each entity's own total.

    Pairs are grouped by names and totals, so entities with the same name and total are merged.
    """
    warehouse = open_warehouse(spark, source)
    pairs = warehouse.pairings()

    def join_entity_totals(
        df: DataFrame, entity_type: str, entities: DataFrame
    ) -> DataFrame:
        totals = _sum_links_by_entity(pairs, entities, f"{entity_type}_id")
        renamed = totals.withColumnsRenamed(
            {"name": f"{entity_type}_name", "patents": f"{entity_type}_patents"}
        )
        return warehouse.lookup(df, renamed, f"{entity_type}_id")

    group_cols = [
        "inventor_name",
        "company_name",
        "inventor_patents",
        "company_patents",
    ]
    pair_totals = (
        join_entity_totals(
            join_entity_totals(pairs, "inventor", warehouse.known_inventors),
            "company",
            warehouse.known_companies,
        )
        .groupBy(*group_cols)
        .agg(F.sum("links").alias("shared_patents"))
    )
    return top_k(pair_totals, k, [desc("shared_patents"), *group_cols]).select(
        "position",
        "inventor_name",
        "company_name",
        "shared_patents",
        "inventor_patents",
        "company_patents",
    )


def _rank_country_leaders(warehouse: Warehouse, ranks: int) -> DataFrame:
    known_inventors = warehouse.inventors.filter(
        col("name") != UNKNOWN_INVENTOR
    ).withColumnRenamed("name", "inventor_name")
    totals = _sum_links_by_entity(warehouse.authorship, known_inventors, "inventor_id")
    return top_ranks_per_group(totals, ["country"], "patents", ranks, dense=True)


def inventors_by_country(
    spark: SparkSession, source: Source, ranks: int = 3
) -> DataFrame:
    """Return each country's top inventors by link count, including ties. 'Unknown' is treated as a country."""
    leaders = _rank_country_leaders(open_warehouse(spark, source), ranks)
    return leaders.select(
        "country", "inventor_name", "patents", col("rank").alias("country_rank")
    )


def top_inventor_per_country(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Return the top ``k`` inventors by link count among those ranked first, or tied for first, in their country."""
    leaders = _rank_country_leaders(open_warehouse(spark, source), ranks=1)
    ranked = top_k(leaders, k, [desc("patents"), "country", "inventor_id"])
    return ranked.select("position", "country", "inventor_name", "patents")


def top_company_per_decade(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top company by link count in each decade, including ties. Ids that share a name are merged."""
    warehouse = open_warehouse(spark, source)
    totals_by_name = (
        warehouse.company_links(warehouse.patent_years)
        .groupBy("company_id", decade(col("year")).alias("decade"))
        .agg(F.sum("links").alias("links"))
        .join(warehouse.known_companies, "company_id")
        .groupBy("decade", col("name").alias("company_name"))
        .agg(F.sum("links").alias("patents"))
    )
    return top_ranks_per_group(totals_by_name, ["decade"], "patents").drop("rank")
