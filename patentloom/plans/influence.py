"""Citation flows and patent quality indicators. Reads raw extracts, as the warehouse stores no individual citations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from patentloom.operators.graph import edges_with_common_target
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import union_all
from patentloom.sources import extracts
from patentloom.sources.extracts import ExtractSource, open_extracts
from patentloom.storage.scratch import ScratchFolder, materialize
from patentloom.warehouse import DerivedWarehouse


def country_citation_flows(spark: SparkSession, raw: ExtractSource) -> DataFrame:
    """Count citations between and within known countries, by the citing patent's filing year.

    A citation counts once per (citing country, cited country) pair, including duplicates and
    self-citations. ``share_pct`` is the percentage of the citing country's citations in that year.
    """
    raw_extracts = open_extracts(spark, raw)
    warehouse = DerivedWarehouse(raw_extracts)
    patent_countries = materialize(
        warehouse.known_country_links()
        .groupBy("patent_id")
        .agg(collect_set("country").alias("countries"))
    )
    countries_with_year = patent_countries.join(warehouse.patent_years, "patent_id")
    citations = lookup_join(
        raw_extracts.records(extracts.CITATION_PAIRS), countries_with_year, "patent_id"
    )
    citations = citations.withColumn("citing_country", explode("countries"))
    # Pre-aggregate before the second join to reduce a highly cited patent to one row per year and citing country.
    grouped_citations = citations.groupBy(
        "citation_patent_id", "year", "citing_country"
    )
    share = (
        col("citations")
        / F.sum("citations").over(Window.partitionBy("year", "citing_country"))
        * 100
    )
    return (
        lookup_join(
            grouped_citations.count(),
            patent_countries.toDF("citation_patent_id", "countries"),
            "citation_patent_id",
        )
        .withColumn("cited_country", explode("countries"))
        .groupBy("year", "citing_country", "cited_country")
        .agg(F.sum("count").alias("citations"), F.count("*").alias("cited_patents"))
        .withColumn("share_pct", share)
    )


def quality_indicators(
    spark: SparkSession, raw: ExtractSource, early_years: int = 5
) -> DataFrame:
    """Compute early citation, generality, originality and disruption indicators for each patent.

    Citers and references are deduplicated and exclude the patent itself. ``early_citers`` counts citers
    filed within ``early_years`` of the patent, and ``cohort_score`` divides that count by the mean for the
    filing year. ``generality`` and ``originality`` are one minus the Herfindahl index (the sum of squared
    subclass shares) of the citers and the references, respectively.
    ``disruption`` ranges from 1, if no citer also cites one of the patent's references, to -1 if all do.
    An indicator is null if the patent lacks the date, classes, citers or references needed to compute it.
    """
    raw_extracts = open_extracts(spark, raw)
    citations = raw_extracts.records(extracts.CITATION_PAIRS).toDF("source", "target")
    citations = citations.filter(col("source") != col("target"))
    with ScratchFolder(spark) as scratch:
        nodes = scratch.materialize(
            _build_nodes(DerivedWarehouse(raw_extracts), citations)
        )
        edges = scratch.materialize(_build_edges(citations, nodes, early_years))
        consolidating_counts = (
            edges_with_common_target(edges.select("source", "target"), scratch)
            .groupBy("target")
            .count()
        )
        metric_dfs = [
            _compute_class_diversity(edges, "target", "source_classes").toDF(
                "node", "citer_count", "early", "generality"
            ),
            _compute_class_diversity(edges, "source", "target_classes")
            .drop("early")
            .toDF("node", "reference_count", "originality"),
            consolidating_counts.toDF("node", "consolidating"),
        ]
        patents = nodes.filter("granted").select("node", "patent_id", "year")
        for metric_df in metric_dfs:
            patents = patents.join(metric_df, "node", "left")
        count_cols = ["citer_count", "reference_count", "early", "consolidating"]
        patents = materialize(patents.drop("node").fillna(0, count_cols))

    citer_count = col("citer_count")
    cohort_means = patents.groupBy("year").agg(avg("early").alias("cohort_mean"))
    disruption = when(
        col("reference_count") > 0,
        try_divide(citer_count - 2 * col("consolidating"), citer_count),
    )
    return lookup_join(patents, cohort_means, "year", "left").select(
        "patent_id",
        "year",
        citer_count,
        "reference_count",
        when(col("year").isNotNull(), col("early")).alias("early_citers"),
        try_divide("early", "cohort_mean").alias("cohort_score"),
        "generality",
        "originality",
        disruption.alias("disruption"),
    )


def _build_nodes(warehouse: DerivedWarehouse, citations: DataFrame) -> DataFrame:
    """Return each granted, citing or cited patent id with its ``year``, ``classes`` and a surrogate key, ``node``.

    Numeric keys shuffle far less data than strings. They are stable only once the table is materialized.
    """
    patent_dfs = [
        citations.select(explode(array("source", "target")).alias("patent_id")),
        warehouse.patent_titles.select("patent_id", lit(True).alias("granted")),
        warehouse.patent_years,
    ]
    patents = (
        union_all(patent_dfs)
        .groupBy("patent_id")
        .agg(F.max("granted").alias("granted"), F.max("year").alias("year"))
    )
    classes = warehouse.cpc_detail.groupBy("patent_id").agg(
        collect_list("cpc_subclass").alias("classes")
    )
    return patents.join(classes, "patent_id", "left").withColumn(
        "node", monotonically_increasing_id()
    )


def _build_edges(citations: DataFrame, nodes: DataFrame, early_years: int) -> DataFrame:
    """Build deduplicated citation edges with the classes of both endpoints and an ``early`` citation flag."""
    edges = citations.distinct()
    for endpoint in ("source", "target"):
        node_attrs = nodes.select("patent_id", "node", "year", "classes").toDF(
            endpoint, "node", f"{endpoint}_year", f"{endpoint}_classes"
        )
        edges = (
            lookup_join(edges, node_attrs, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    is_early = (col("source_year") - col("target_year")).between(0, early_years)
    return edges.select(
        "source", "target", "source_classes", "target_classes", is_early.alias("early")
    )


def _compute_class_diversity(
    edges: DataFrame, endpoint: str, classes_col: str
) -> DataFrame:
    """Compute total and early edge counts and one minus the Herfindahl index of ``classes_col`` per ``endpoint``."""
    edge_counts = edges.groupBy(endpoint).agg(
        F.count("*").alias("edges"), count_if("early").alias("early")
    )
    class_counts = (
        edges.select(endpoint, explode(classes_col).alias("subclass"))
        .groupBy(endpoint, "subclass")
        .count()
    )
    count = col("count").cast("double")
    diversity = class_counts.groupBy(endpoint).agg(
        1 - F.sum(count * count) / (F.sum(count) * F.sum(count))
    )
    return edge_counts.join(diversity, endpoint, "left")
