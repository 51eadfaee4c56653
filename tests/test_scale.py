"""Tests for the physical plan properties that let the analyses scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from patentloom.operators import joins
from patentloom.plans import (
    citations,
    countries,
    estimates,
    forecasts,
    leaderboards,
    rivalries,
    volume,
)
from patentloom.session import run_concurrently
from patentloom.statements import statement
from patentloom.storage.scratch import ScratchFolder
from patentloom.warehouse import open_warehouse, views
from tests.corpus import write_corpus
from tests.support import assert_matches_sql, assert_rows
from tests.test_analyses import ANALYSES

# Makes a few thousand rows behave like a table that is too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analyses_avoid_python_udfs_cross_joins_and_large_broadcasts(
    spark, settings, messy, monkeypatch
):
    settings(LARGE_SCALE_CONF)
    monkeypatch.setattr(views, "MAX_BROADCAST_IDS", 0)
    plans = run_concurrently(
        spark,
        lambda analysis: _get_physical_plan(analysis(spark, messy)),
        ANALYSES.values(),
    )
    for name, plan in zip(ANALYSES, plans):
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow|ExistingRDD", plan
        ), name
        assert "BroadcastExchange" not in plan or name == "most_cited_patents", name


@pytest.mark.parametrize(
    ("hot", "partitions"), [("patent", "8"), ("inventor", "8"), ("patent", "2500")]
)
def test_aqe_splits_skewed_join_partitions(spark, settings, tmp_path, hot, partitions):
    settings({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": partitions})

    def make_key(entity: str, n: int) -> str:
        return "hot" if entity == hot and n % 3 == 0 else f"{entity}{n * 7919}"

    pairs = [(make_key("patent", n), make_key("inventor", n)) for n in range(30_000)]
    folder = write_corpus(
        tmp_path,
        inventors=[
            (patent, inventor, "Ada", "Kay", "here") for patent, inventor in pairs
        ],
        assignees=[(patent, "owner", "Owner") for patent, _ in pairs],
        locations=[("here", "US")],
    )
    totals_df = (
        open_warehouse(spark, folder)
        .country_links()
        .groupBy("country")
        .agg(F.sum("links"), F.max("patent_id"))
    )
    assert totals_df.collect() == [("US", len(pairs), max(pairs)[0])]
    assert re.search(
        rf"Join\(skew=true\) \[concat\({hot}_id", _get_physical_plan(totals_df)
    )


def test_hot_key_is_salted_when_aqe_is_disabled(spark, settings, monkeypatch):
    settings(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "100",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 200)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    joined_df = joins.lookup_join(df, df.groupBy("key").count(), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1_500
    assert not re.search(
        r"hashpartitioning\(coalesce\(key", _get_physical_plan(joined_df)
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark, settings, monkeypatch):
    settings({**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 200)
    df = spark.range(16_000, numPartitions=16).selectExpr(
        "'hot' AS key", "map(1, 2) AS unhashable"
    )
    joined_df = joins.salted_join(df, df.select("key").distinct(), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) <= 6_000


def test_salting_preserves_results(spark, settings, monkeypatch, messy):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(joins, "MIN_PARTITIONS_TO_SALT", 1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    for name in ("flat_links", "country_china_growth", "weighted_companies_normalized"):
        assert_matches_sql(ANALYSES[name](spark, messy), messy, statement(name))


def test_scans_prune_columns_and_push_down_subclass_filters(spark, settings, messy):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    assert not re.search(
        "patent_title|abstract", _get_physical_plan(volume.growth_rate(spark, messy))
    )
    wireless_plan = _get_physical_plan(rivalries.smartphones_vs_telephony(spark, messy))
    assert re.search(
        r"PushedFilters: .*In\(cpc_subclass, \[H04M,H04W\]\)", wireless_plan
    )
    fossil_plan = _get_physical_plan(rivalries.displacement_series(spark, messy))
    assert all(
        f"StringStartsWith(cpc_subclass,{prefix})" in fossil_plan
        for prefix in ("F02", "f02", "C10", "c10")
    )


def test_citations_are_prefiltered_by_semi_join_for_small_subclass(spark, messy):
    plan = _get_physical_plan(forecasts.ai_impact_history(spark, messy))
    assert re.search(
        r"LeftSemi.*\n(?:.*(?:Project|Filter) .*\n)*.*FileScan parquet \[citation_patent_id",
        plan,
    )


@pytest.mark.parametrize(
    ("analysis", "keys"),
    [
        (ANALYSES["subclass_pair_rivalries"], r"year#\d+, \d"),
        (ANALYSES["company_self_citations"], r"patent_id#\d+, citation_patent_id"),
        (estimates.approx_country_section_counts, r"patent_id#\d+, inventor_id"),
    ],
)
def test_plans_avoid_unnecessary_and_skewed_shuffles(
    spark, settings, messy, analysis, keys
):
    settings(LARGE_SCALE_CONF)
    assert not re.search(
        rf"hashpartitioning\({keys}", _get_physical_plan(analysis(spark, messy))
    )


@pytest.mark.parametrize(("limit", "filtered_scans"), [(10_000, 4), (10, 0)])
def test_subclass_prefilter_applies_only_within_broadcast_limit(
    spark, monkeypatch, messy, limit, filtered_scans
):
    monkeypatch.setattr(views, "MAX_BROADCAST_IDS", limit)
    df = countries.geo_trade_war_semiconductors(spark, messy)
    assert (
        len(
            re.findall(
                r"LeftSemi.*\n(?:.*(?:Project|Filter) .*\n)*.*FileScan",
                _get_physical_plan(df),
            )
        )
        == filtered_scans
    )
    assert_matches_sql(df, messy, statement("geo_trade_war_semiconductors"))


def test_rankings_apply_limit_before_shuffle(spark, messy):
    assert "TakeOrderedAndProject(limit=10" in _get_physical_plan(
        citations.weighted_inventors_hindex(spark, messy)
    )
    assert re.search(
        "WindowGroupLimit .*Partial",
        _get_physical_plan(leaderboards.inventors_by_country(spark, messy)),
    )


def test_shared_views_reuse_each_other_instead_of_rescanning_inventors(
    spark, messy, monkeypatch
):
    def scans_raw_inventors(df: DataFrame) -> bool:
        return any("g_inventor_disambiguated" in file for file in df.inputFiles())

    def spy_materialize(scratch: ScratchFolder, df: DataFrame) -> DataFrame:
        scan_flags.append(scans_raw_inventors(df))
        return materialize(scratch, df)

    scan_flags = []
    materialize = ScratchFolder.materialize
    names = ("ownership", "authorship", "inventor_names", "inventors")
    monkeypatch.setattr(ScratchFolder, "materialize", spy_materialize)
    with open_warehouse(spark, messy).sharing(*names) as shared_warehouse:
        assert sum(scan_flags) == 2 and not scans_raw_inventors(
            shared_warehouse.relationships
        )
        for name in (*names, "relationships"):
            assert_rows(
                getattr(shared_warehouse, name),
                getattr(open_warehouse(spark, messy), name).collect(),
            )
