"""Tests for approximate aggregates against exact results and error bounds, and for classifier holdout accuracy."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand

from patentloom.operators.sketches import approx_distinct, heavy_hitters
from patentloom.plans import estimates
from patentloom.plans.classification import SECTIONS, classify_patent_sections
from patentloom.statements import statement
from tests.corpus import write_corpus
from tests.support import assert_rows, connect_duckdb


def _run_exact_query(corpus_dir: str, query: str, *tables: str) -> list[tuple]:
    with connect_duckdb(corpus_dir) as conn:
        return conn.sql(
            query.format(*(f"({statement(table)})" for table in tables))
        ).fetchall()


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    query = """SELECT country, cpc_section, count(DISTINCT patent_id), count(DISTINCT inventor_id)
               FROM {} JOIN {} USING (patent_id) WHERE country <> 'Unknown' GROUP BY ALL"""
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.04, abs=1)
        for row in _run_exact_query(folder, query, "links", "cpc")
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_country_section_counts(spark, folder).collect()
    } == expected


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    (estimate,) = (
        spark.range(2_000_000)
        .agg(approx_distinct((col("id") % 700_000).cast("string")))
        .first()
    )
    assert estimate == pytest.approx(700_000, rel=0.03)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    query = """SELECT cpc_section, year, list_sort(list(coalesce(citation_count, 0)))
               FROM {} JOIN {} USING (patent_id) LEFT JOIN {} USING (patent_id) WHERE year > 0 GROUP BY ALL"""
    counts_by_group = {
        row[:2]: row[2]
        for row in _run_exact_query(folder, query, "cpc", "patents", "patent_citations")
    }
    rows = estimates.approx_citation_percentiles(spark, folder).collect()
    assert {row[:2]: row.patents for row in rows} == {
        key: len(counts) for key, counts in counts_by_group.items()
    }
    for row in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((q - 0.005) * row.patents), 1)
            max_rank = math.ceil((q + 0.005) * row.patents)
            assert estimate in counts_by_group[row[:2]][min_rank - 1 : max_rank]


def test_approx_most_cited_finds_all_patents_meeting_threshold(spark, folder):
    counts = dict(_run_exact_query(folder, "FROM {}", "patent_citations"))
    total = sum(counts.values())
    expected = [
        (patent_id, count, total)
        for patent_id, count in counts.items()
        if count * 10_000 >= total
    ]
    assert_rows(estimates.approx_most_cited(spark, folder), expected)


def test_heavy_hitters_error_bounds_hold_when_sketch_overflows(spark):
    total, inverse_support = 600_000, 500
    skewed_item = floor(F.pow(lit(1e6), rand(seed=1))).cast("string")
    df = spark.range(total, numPartitions=130).select(skewed_item.alias("item"))
    counts = dict(df.groupBy("item").count().collect())
    assert len(counts) > 100 * inverse_support
    frequent_items = {
        row.item: row for row in heavy_hitters(df, "item", inverse_support).collect()
    }
    assert {
        item for item, count in counts.items() if count >= total / inverse_support
    } <= set(frequent_items)
    for item, row in frequent_items.items():
        assert row.total == total
        assert (
            counts[item]
            >= total / inverse_support / 2
            >= row.estimate - counts[item]
            >= 0
        )


def test_classifier_beats_majority_class_baseline_on_holdout_set(spark, sample):
    query = "SELECT patent_id, year, list(cpc_section) FROM {} LEFT JOIN {} USING (patent_id) GROUP BY ALL"
    patents = {
        row[0]: (row[1], set(row[2]) & set(SECTIONS))
        for row in _run_exact_query(sample, query, "patents", "cpc")
    }
    train_ids = {
        patent_id
        for patent_id, (year, labels) in patents.items()
        if labels and year and year <= 2019
    }
    ((majority_class, _),) = Counter(
        label for patent_id in train_ids for label in patents[patent_id][1]
    ).most_common(1)

    rows = classify_patent_sections(spark, sample).collect()
    assert sorted(row.patent_id for row in rows) == sorted(set(patents) - train_ids)
    assert all(
        row.predicted_section in SECTIONS and 0 <= row.confidence <= 1 for row in rows
    )
    holdout = [
        (row.predicted_section, patents[row.patent_id][1])
        for row in rows
        if patents[row.patent_id][1]
    ]
    accuracy_gain = sum(
        (pred in labels) - (majority_class in labels) for pred, labels in holdout
    ) / len(holdout)
    assert accuracy_gain >= 0.25


def test_classifier_uses_full_text_and_only_training_labels(spark, tmp_path):
    filing_years = {
        "old1": 2000,
        "old2": 2001,
        "old3": 2002,
        "new": 2022,
        "blank": 2022,
    }
    corpus_dir = write_corpus(
        tmp_path,
        titles=[
            ("old1", "plough"),
            ("old2", "antenna"),
            ("old3", "antenna"),
            ("new", "device"),
            ("blank", None),
        ],
        abstracts=[
            ("old1", "soil furrow"),
            ("old2", "radio"),
            ("new", "filler " * 20_000 + "plough soil furrow"),
        ],
        applications=[
            (patent_id, f"{year}-01-01") for patent_id, year in filing_years.items()
        ],
        classes=[
            (patent_id, section, None, "inventional")
            for patent_id, section in zip(filing_years, "AHHCC")
        ],
    )
    predictions_df = classify_patent_sections(spark, corpus_dir).select(
        "patent_id", "predicted_section"
    )
    assert_rows(predictions_df, [("new", "A"), ("blank", "H")])


def test_classifier_predicts_null_without_training_data(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, titles=[("1", "antenna")])
    assert_rows(classify_patent_sections(spark, corpus_dir), [("1", None, None)])
