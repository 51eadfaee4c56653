"""Citation and collaboration graph analyses. The warehouse stores no edges, so these read the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patentloom.operators.graph import connected_components, pagerank, shortest_hops
from patentloom.operators.joins import lookup_join
from patentloom.plans.countries import ARTIFICIAL_INTELLIGENCE
from patentloom.sources import extracts
from patentloom.sources.extracts import ExtractSource, open_extracts
from patentloom.warehouse import DerivedWarehouse, build


def citation_pagerank(
    spark: SparkSession,
    raw: ExtractSource,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the PageRank of every citing or cited patent id.

    Scores average 1, and each has a relative error of at most ``tolerance``.
    """
    citations = (
        open_extracts(spark, raw)
        .records(extracts.CITATION_PAIRS)
        .toDF("source", "target")
    )
    return pagerank(citations, damping, tolerance).toDF(
        "patent_id", "citing_patents", "score"
    )


def citation_reach(
    spark: SparkSession, raw: ExtractSource, subclass: str = ARTIFICIAL_INTELLIGENCE
) -> DataFrame:
    """Find every patent id that cites a patent in the subclass, directly or transitively.

    Returns the shortest path length and the nearest patent in the subclass, breaking ties by lowest id.
    """
    raw_extracts = open_extracts(spark, raw)
    seed_patents = DerivedWarehouse(raw_extracts).cpc_detail.filter(
        col("cpc_subclass") == subclass
    )
    reversed_edges = raw_extracts.records(extracts.CITATION_PAIRS).toDF(
        "target", "source"
    )
    reachable = shortest_hops(
        reversed_edges, seed_patents.select(col("patent_id").alias("node"))
    )
    return reachable.toDF("patent_id", "hops", "nearest_source")


def coinventor_networks(spark: SparkSession, raw: ExtractSource) -> DataFrame:
    """Assign each inventor to a connected component of the co-inventor graph."""
    patent_inventors = build.inventor_pairs(
        open_extracts(spark, raw).records(extracts.INVENTORS)
    )
    # Linking each inventor to one hub per patent connects n co-inventors with n edges instead of all pairs.
    hubs = patent_inventors.groupBy("patent_id").agg(
        F.min("inventor_id").alias("target")
    )
    edges = lookup_join(patent_inventors, hubs, "patent_id").withColumnRenamed(
        "inventor_id", "source"
    )
    return connected_components(edges).toDF("inventor_id", "network_id", "network_size")
