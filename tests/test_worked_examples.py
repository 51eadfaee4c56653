"""Test analyses on small corpora with hand-computed expected results, avoiding a reference implementation."""

from __future__ import annotations

import json

import pytest

from patentloom.jobs import reports
from patentloom.plans import audits, forecasts, influence, rivalries, technology
from tests.corpus import write_corpus
from tests.support import assert_rows


def _build_filings_corpus(folder, **counts_by_subclass: dict[int, int]) -> str:
    """Write a corpus with the given number of patents per subclass and filing year."""
    patents = [
        (f"{subclass}-{year}-{n}", subclass, year)
        for subclass, yearly_counts in counts_by_subclass.items()
        for year, count in yearly_counts.items()
        for n in range(count)
    ]
    return write_corpus(
        folder,
        titles=[(patent_id, "t") for patent_id, _, _ in patents],
        applications=[(patent_id, f"{year}-06-15") for patent_id, _, year in patents],
        classes=[
            (patent_id, subclass[0], subclass, "inventional")
            for patent_id, subclass, _ in patents
        ],
    )


class TestAudits:
    """Patent 1 has three inventors (two US, one JP) and two assignees. Patent 2 has one inventor and one assignee."""

    @pytest.fixture
    def folder(self, tmp_path_factory):
        initial = [
            ("1", "ann", "A", None, "ohio"),
            ("1", "bob", "B", None, "ohio"),
            ("1", "cho", "C", None, "kyoto"),
        ]
        relocated = [("2", "cho", "C", None, "ohio"), ("3", "ann", "A", None, "utah")]
        with_unknown_location = [
            ("3", "dee", "D", None, "nowhere"),
            ("4", "dee", "D", None, "ohio"),
        ]
        return write_corpus(
            tmp_path_factory.mktemp("audits"),
            titles=list(
                zip(
                    "1234",
                    "tttt",
                    ["2010-01-11", "2010-01-31", "2009-12-31", "2010-01-01"],
                )
            ),
            applications=[
                ("1", "2010-01-01"),
                ("2", "2010-01-01"),
                ("3", "2010-01-01"),
                ("4", "1879-01-01"),
            ],
            locations=[("ohio", "US"), ("utah", "us"), ("kyoto", "JP")],
            inventors=initial + relocated + with_unknown_location,
            assignees=[("1", "x", "X"), ("1", "y", "Y"), ("2", "x", "X")],
            citations=[("2", "1"), ("2", "1"), ("3", "1"), (None, "1"), ("1", "2")],
        )

    def test_relocations_ignore_unknown_countries_and_case_differences(
        self, spark, folder
    ):
        assert_rows(audits.inventor_relocations(spark, folder), [("JP", "US", 1, 1)])

    def test_self_citations_are_attributed_to_shared_assignee(self, spark, folder):
        assert_rows(
            audits.company_self_citations(spark, folder),
            [("x", "X", 5, 3, 60.0), ("y", "Y", 4, 0, 0.0)],
        )

    def test_grant_lag_excludes_invalid_dates(self, spark, folder):
        assert_rows(
            audits.grant_lag_by_year(spark, folder), [(2010, 2, 20.0, 28.0, 30)]
        )

    def test_citation_is_counted_once_per_country_pair(self, spark, folder):
        expected = [
            (2010, "JP", "JP", 3, 2, 60.0),
            (2010, "JP", "US", 2, 1, 40.0),
            (2010, "US", "JP", 1, 1, 100.0),
        ]
        assert_rows(influence.country_citation_flows(spark, folder), expected)


def test_guard_report_includes_rivalry_metrics(spark, tmp_path):
    # Granted US patents by filing year from 1995, in business methods and in digital transmission.
    banking = [
        973,
        1298,
        1694,
        2012,
        2828,
        4448,
        4900,
        4393,
        4276,
        4899,
        5468,
        6742,
        7811,
        7517,
    ]
    banking += [
        6730,
        7551,
        8734,
        10557,
        10079,
        10929,
        11208,
        11876,
        12654,
        13199,
        15576,
        14780,
    ]
    digital = [
        2906,
        3820,
        5250,
        6302,
        7688,
        9499,
        10696,
        10918,
        10900,
        11906,
        12972,
        14218,
        15486,
        16009,
    ]
    digital += [
        15114,
        16063,
        18466,
        22804,
        26155,
        29160,
        31712,
        33526,
        33224,
        33765,
        37397,
        35181,
    ]
    folder = _build_filings_corpus(
        tmp_path / "raw",
        G06Q=dict(enumerate(banking, 1995)),
        H04L=dict(enumerate(digital, 1995)),
    )
    reports.guard_report(spark, folder, tmp_path)
    expected_metrics = {
        "fintech_crossover_year": 1995,
        "fintech_inflection_year": 1997,
        "banking_multiplier_post_2015": 1.42,
        "digital_multiplier_post_2015": 1.54,
    }
    assert (
        json.loads((tmp_path / "guard_report.json").read_text()).items()
        >= expected_metrics.items()
    )


class TestEnergyRace:
    """From 2010, drilling filings fall from 40 by 1 a year and solar filings rise from 2 by 2. 2020 is incomplete."""

    @pytest.fixture
    def folder(self, tmp_path_factory):
        drilling, solar = (
            {2010 + n: start + step * n for n in range(10)}
            for start, step in [(40, -1), (2, 2)]
        )
        return _build_filings_corpus(
            tmp_path_factory.mktemp("energy"),
            E21B=drilling | {2020: 3},
            H02S=solar | {2020: 4},
        )

    def test_diagnostics_include_incomplete_year(self, spark, folder):
        diagnostics_df = rivalries.rivalry_diagnostics(spark, folder).filter(
            "series = 'total_renewable'"
        )
        expected = {
            "peak_year": 2019,
            "crossover_year": 2020,
            "inflection_year": 2011,
            "multiplier": 2.4,
        }
        assert_rows(diagnostics_df.select("metric", "value"), expected.items())

    def test_forecast_excludes_incomplete_year_from_training(
        self, spark, folder, tmp_path
    ):
        forecast_df = reports.linear_forecast_report(spark, folder, tmp_path).filter(
            "series IN ('fossil', 'renewable')"
        )
        expected = [
            ("fossil", -1.0, 1.0, None, -11.43, 0.86),
            ("renewable", 2.0, 1.0, 2023, 66.67, 2.83),
        ]
        assert_rows(forecast_df.drop("race"), expected)
        expected_projection = [(2020 + n, 30 - n, 22 + 2 * n) for n in range(16)]
        assert_rows(
            forecasts.pred_energy_projection(spark, folder), expected_projection
        )

    def test_subclass_pair_is_negatively_correlated(self, spark, folder):
        pairs_df = technology.subclass_pair_rivalries(spark, folder, years=(2005, 2019))
        assert_rows(pairs_df, [("E21B", "H02S", 10, 2010, None, 9, -1.0)])
