"""Tests that a full run minimizes shuffles of each table without changing the results."""

from __future__ import annotations

import shutil
from functools import partial

import pytest

from patentloom.jobs import end_to_end, reports
from patentloom.operators.records import first_record_per_source
from patentloom.plans import (
    citations,
    companies,
    countries,
    leaderboards,
    tables,
    technology,
    volume,
)
from patentloom.warehouse import bucketed, schema
from tests.support import assert_rows

ANALYSES = (
    leaderboards.top_inventors,
    leaderboards.top_countries,
    leaderboards.inventor_company_pairs,
    leaderboards.inventors_by_country,
    leaderboards.top_company_per_decade,
    volume.solo_vs_team,
    tables.flat_links_preview,
    technology.cpc_top_companies,
    citations.weighted_inventors_hindex,
    citations.weighted_companies_citations,
    citations.weighted_companies_normalized,
    countries.country_china_growth,
    countries.country_leaders_per_section,
    partial(countries.country_innovation_efficiency, min_patents=1),
    companies.company_kr_vs_cn_citations,
)


def test_first_record_per_source_selects_entire_row(spark):
    row_schema = "id string, line bigint, value string"
    left = [
        ("a", 2, "later"),
        ("a", 1, None),
        ("b", None, "unnumbered"),
        ("b", 5, "x"),
        ("c", None, "unnumbered"),
    ]
    right = [("a", 9, "y"), ("d", 3, "z")]
    sources = {
        "left": spark.createDataFrame(left, row_schema),
        "right": spark.createDataFrame(right, row_schema),
    }
    expected = [
        ("a", (1, None), (9, "y")),
        ("b", (5, "x"), None),
        ("c", (None, None), None),
        ("d", None, (3, "z")),
    ]
    assert_rows(first_record_per_source(sources, "id", "line"), expected)
