"""Access to the warehouse tables as DataFrames or through Spark SQL."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from patentloom.operators.joins import lookup_join
from patentloom.warehouse import Source, Warehouse, open_warehouse
from patentloom.warehouse.schema import RELATIONSHIPS, TABLES

# Yearly counts of patents with links, classes and citations.
YEARLY_COVERAGE_SQL = """
SELECT year,
       count(*) AS patents,
       count(linked.patent_id) AS linked_patents,
       count(classified.patent_id) AS classified_patents,
       count(cited.patent_id) AS cited_patents
FROM patents
LEFT JOIN (SELECT DISTINCT patent_id FROM relationships) linked ON linked.patent_id = patents.patent_id
LEFT JOIN (SELECT DISTINCT patent_id FROM cpc) classified ON classified.patent_id = patents.patent_id
LEFT JOIN patent_citations cited ON cited.patent_id = patents.patent_id
WHERE year IS NOT NULL
GROUP BY year
"""


def patents(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patent, with its title, abstract and filing date."""
    return open_warehouse(spark, source).patents


def inventors(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per inventor, with a full name and a single country."""
    return open_warehouse(spark, source).inventors


def companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per patent owner, with its name."""
    return open_warehouse(spark, source).companies


def relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per link, i.e. per inventor-owner combination on a patent."""
    return open_warehouse(spark, source).relationships


def run_sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the seven warehouse tables, which stay registered as temporary views."""
    warehouse = open_warehouse(spark, source)
    for table in TABLES:
        getattr(warehouse, table.name).createOrReplaceTempView(table.name)
    return spark.sql(statement)


def flat_links(spark: SparkSession, source: Source) -> DataFrame:
    """Denormalize the links of dated patents with title, year, inventor, country and owner. Placeholders are kept."""
    warehouse = open_warehouse(spark, source)
    dated_patents = warehouse.patent_titles.join(warehouse.patent_years, "patent_id")
    return _enrich_links(warehouse, warehouse.relationships, lookup_join, dated_patents)


def flat_links_preview(spark: SparkSession, source: Source, n: int = 1000) -> DataFrame:
    """Return the ``n`` rows of :func:`flat_links` with the lowest ids, applying the limit before joining text columns."""

    def broadcast_join(
        small_df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        return broadcast(small_df).join(lookup_df, join_key)

    warehouse = open_warehouse(spark, source)
    # Every patent-company pair has at least one link, so the first n links all come from the first n pairs.
    first_pairs = (
        warehouse.company_links(warehouse.patent_years)
        .orderBy("patent_id", "company_id")
        .limit(n)
    )
    links = broadcast_join(first_pairs, warehouse.authorship, "patent_id").select(
        *RELATIONSHIPS.key
    )
    first_links = links.orderBy(*RELATIONSHIPS.key).limit(n)
    # Join years and titles separately so that both are scanned without a shuffle.
    return _enrich_links(
        warehouse,
        first_links,
        broadcast_join,
        warehouse.patent_years,
        warehouse.patent_titles,
    )


def _enrich_links(
    warehouse: Warehouse,
    links: DataFrame,
    join_fn: Callable[..., DataFrame],
    *patent_tables: DataFrame,
) -> DataFrame:
    inventor_lookup = warehouse.inventors.withColumnsRenamed(
        {"name": "inventor_name", "country": "inventor_country"}
    )
    company_lookup = warehouse.companies.select(
        "company_id", col("name").alias("company_name")
    )
    # Title is the widest column, so join it last to avoid shuffling it once per link.
    enriched_links = join_fn(
        join_fn(links, inventor_lookup, "inventor_id"), company_lookup, "company_id"
    )
    return reduce(
        lambda acc, table: join_fn(acc, table, "patent_id"),
        patent_tables,
        enriched_links,
    ).select(
        *RELATIONSHIPS.key,
        "title",
        "year",
        "inventor_name",
        "inventor_country",
        "company_name",
    )
