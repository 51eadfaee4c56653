"""Tests comparing each analysis with its reference SQL on realistic, messy and empty extracts."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from patentloom import cli, sample_corpus
from patentloom.plans import (
    citations,
    countries,
    leaderboards,
    rivalries,
    tables,
    volume,
)
from patentloom.statements import statement, statement_names
from tests.corpus import write_corpus
from tests.support import assert_matches_sql, assert_rows

# The reference SQL uses the sample corpus's thresholds and competitors.
CANDIDATES = cli.analyses() | dict(
    inspect.getmembers(sample_corpus, inspect.isfunction)
)
ANALYSES = {
    name: analysis for name, analysis in CANDIDATES.items() if name in statement_names()
}
ANALYSES["yearly_coverage"] = partial(
    tables.run_sql, statement=tables.YEARLY_COVERAGE_SQL
)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one corpus concurrently, since query planning dominates their runtime."""
    folder = request.getfixturevalue(request.param)
    selected = {
        getattr(item, "callspec", None) and item.callspec.params.get("name")
        for item in request.session.items
    }

    def compare(name: str) -> None:
        assert_matches_sql(ANALYSES[name](spark, folder), folder, statement(name))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare, name) for name in ANALYSES if name in selected
        }


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_batched_rivalries_match_individual_queries(spark, messy):
    series_df = rivalries.rivalry_series(spark, messy, rivalries.RIVALRIES).cache()
    for rivalry in rivalries.RIVALRIES:
        assert_matches_sql(
            rivalries.pivot_rivalry(series_df, rivalry),
            messy,
            statement(rivalry.name.partition("_")[2]),
        )
    series_df.unpersist()


def test_custom_rivalry_requires_only_configuration(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        titles=[("1", "t"), ("2", "t"), ("3", "t")],
        applications=[("1", "2000-01-01"), ("2", "2003-01-01"), ("3", "2009-01-01")],
        classes=[
            (patent, "A", code, "inventional")
            for patent, code in zip("1223", ["A01B", "a02x", "A02Y", "A02Y"])
        ],
    )
    series = [
        rivalries.Series("old", ["A01B"]),
        rivalries.Series("new", prefixes=["A02"], rival="old"),
    ]
    result_df = rivalries.rivalry_table(
        spark, folder, rivalries.Rivalry("farming", (2000, 2005), series)
    )
    assert result_df.columns == ["year", "old_patents", "new_patents"]
    assert_rows(result_df, [(2000, 1, 0), (2003, 0, 2)])


def test_reversed_year_range_is_normalized_and_applied_after_computing_growth(
    spark, messy
):
    expected_sql = f"{statement('growth_rate')} WHERE year BETWEEN 1900 AND 2010"
    assert_matches_sql(
        volume.trend_window(spark, messy, start=2010, end="1800"), messy, expected_sql
    )
    kpis = volume.headline_kpis(spark, messy, start=1901, end=1902).first()
    assert kpis.peak_year > 1902 and kpis.latest_year is None


def test_preview_returns_first_rows_of_flat_table(spark, messy):
    expected_sql = f"SELECT * FROM ({statement('flat_links')}) ORDER BY patent_id, inventor_id, company_id LIMIT 25"
    assert_matches_sql(
        tables.flat_links_preview(spark, messy, n=25), messy, expected_sql
    )


class TestCountingLinks:
    """Tests for how join fan-out affects counts.

    Patent 1 has two inventors and two assignees, 2 has one of each, 3 is uncited and 4 has no assignee.
    """

    @pytest.fixture
    def folder(self, tmp_path):
        return write_corpus(
            tmp_path,
            titles=[(patent, "t") for patent in "1234"],
            applications=[(patent, "2015-01-01") for patent in "1234"],
            locations=[("kyoto", "JP")],
            inventors=[(patent, "a", "Ada", None, "kyoto") for patent in "1234"]
            + [("1", "b", "Bo", None, "kyoto")],
            assignees=[
                ("1", "x", "X"),
                ("1", "y", "Y"),
                ("2", "x", "X"),
                ("3", "x", "X"),
            ],
            classes=[("1", "H", "H01L", "inventional")],
            citations=[("9", "1")] * 10 + [("9", "2")],
        )

    def test_patent_counts_once_per_assignee(self, spark, folder):
        assert_rows(
            leaderboards.top_inventors(spark, folder), [(1, "Ada", 4), (2, "Bo", 2)]
        )

    def test_patent_with_two_assignees_gives_h_index_of_two(self, spark, folder):
        expected = [(1, "Ada", 2, 2, 20, 10.0), (2, "Bo", 2, 2, 20, 10.0)]
        assert_rows(citations.weighted_inventors_hindex(spark, folder), expected)

    def test_company_citations_count_once_per_inventor(self, spark, folder):
        expected = [(1, "X", 2, 21, 7.0, 10), (2, "Y", 1, 20, 10.0, 10)]
        assert_rows(citations.weighted_companies_citations(spark, folder), expected)

    def test_shares_of_distinct_patents_can_exceed_100_percent(self, spark, folder):
        assert_rows(
            countries.geo_korea_vs_japan_h01l(spark, folder),
            [(2015, 4, 0, 1, 400.0, 0.0)],
        )

    def test_patent_without_assignee_has_no_team_size_category(self, spark, folder):
        assert_rows(
            volume.solo_vs_team(spark, folder),
            [("Solo", 2, 50.0), ("Small Team (2-4)", 1, 25.0)],
        )
