"""Tests for published report files, the findings each report job returns, and the dashboard datasets."""

from __future__ import annotations

import csv
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from patentloom import sample_corpus
from patentloom.functions.labels import SECTION_TITLES
from patentloom.jobs.end_to_end import report_jobs
from patentloom.jobs.reports import _LONG_TABLES
from patentloom.plans.dashboard import DATASETS, dashboard_datasets
from patentloom.session import run_concurrently
from patentloom.sources.reports import JsonEntries, ReportFolder
from patentloom.statements import statement
from patentloom.storage import files
from tests.support import assert_matches_sql, assert_rows, connect_duckdb

# Maps each report job to the SQL statement that defines its expected findings.
FINDINGS = {
    "core": "core_headlines",
    "cpc": "cpc_leaders_per_decade",
    "weighted": "aligned_inventor_rankings",
    "displacement": "displacement_crossovers",
    "geopolitical": "geo_diagnostics",
    "trends": "trend_lag_analysis",
    "country": "country_policy_multipliers",
    "company": "company_correlations",
    "fin": "guard_figures",
    "trend-other": "media_energy_figures",
    "forecast": "filings_outlook",
    "impact-forecast": "forecast_crossovers",
}


def _publish(spark, corpus: str, folder: Path) -> SimpleNamespace:
    jobs = report_jobs(sample_corpus.OPTIONS)
    findings = run_concurrently(
        spark, lambda job_name: jobs[job_name](spark, corpus, folder / job_name), jobs
    )
    return SimpleNamespace(
        corpus=corpus, folder=folder, findings=dict(zip(jobs, findings))
    )


@pytest.fixture(scope="module")
def published(spark, messy, tmp_path_factory):
    return _publish(spark, messy, tmp_path_factory.mktemp("reports"))


@pytest.fixture(scope="module")
def published_empty(spark, empty, tmp_path_factory):
    return _publish(spark, empty, tmp_path_factory.mktemp("empty-reports"))


def _load_strict_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def _table(path: Path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("key", FINDINGS)
def test_findings_match_reference_sql(published, published_empty, key):
    for run in (published, published_empty):
        assert_matches_sql(run.findings[key], run.corpus, statement(FINDINGS[key]))


def test_output_contains_only_complete_valid_files(published, published_empty):
    for run in (published, published_empty):
        visible_paths = [
            path for path in run.folder.glob("*/*") if not path.name.startswith(".")
        ]
        assert all(path.is_file() for path in visible_paths)
        assert (
            len(
                [
                    _load_strict_json(path)
                    for path in visible_paths
                    if path.suffix == ".json"
                ]
            )
            == 11
        )
        assert (
            len(
                [
                    path
                    for path in visible_paths
                    if path.suffix == ".csv" and _table(path)
                ]
            )
            == 53
        )


@pytest.mark.parametrize(
    ("document", "section", "file", "rows", "order"),
    [
        ("core/report", "top_companies", "top_companies", "top_companies", "position"),
        ("core/report", "yearly_trends", "growth_rate", "growth_rate", "year"),
        (
            "core/report",
            "inventors_by_country",
            "inventors_by_country",
            "inventors_by_country",
            "1, 4, 2",
        ),
        (
            "cpc/cpc_report",
            "cpc_growth_by_decade",
            "cpc_growth_by_decade",
            "cpc_growth_by_decade",
            "2, 3 DESC, 1",
        ),
        (
            "trends/trend_report",
            "trend_wireless_history",
            "trend_wireless_forecast",
            "trend_wireless_history",
            "year",
        ),
        (
            "company/company_report",
            "quality_ranking",
            "company_quality_ranking",
            "company_volume_vs_quality",
            "2",
        ),
        (
            "country/country_report",
            *["country_top_per_section"] * 3,
            "patents DESC, cpc_section, country",
        ),
    ],
)
def test_csv_and_json_contain_same_ordered_rows(
    published, document, section, file, rows, order
):
    with connect_duckdb(published.corpus) as connection:
        result = connection.sql(f"{statement(rows)} ORDER BY {order}")
        records = [
            {
                name: value
                for name, value in zip(result.columns, row)
                if not name.endswith("position")
            }
            for row in result.fetchall()
        ]
    path = published.folder / f"{document}.json"
    assert _load_strict_json(path)[section] == records
    csv_rows = [
        ["" if value is None else str(value) for value in record.values()]
        for record in records
    ]
    assert _table(path.with_name(f"{file}.csv")) == [list(records[0]), *csv_rows]


def test_json_reports_include_findings_and_events(published):
    country = _load_strict_json(published.folder / "country" / "country_report.json")
    assert list(country["country_china_events"].items()) == [
        ("1985", "a law"),
        ("2001", 'a "treaty"'),
    ]
    for effect in published.findings["country"].collect():
        assert country[f"country_china_{effect.policy}_multiplier"] == effect.multiplier

    guard = _load_strict_json(published.folder / "fin" / "guard_report.json")
    assert guard["policy_annotations"] == {
        "fintech": {"2015": "a launch"},
        "genomics": {},
        "ecommerce": {},
    }
    assert (
        guard["drone_inflection_year"]
        == published.findings["fin"].filter("series = 'drone'").first().inflection_year
    )

    forecast = _load_strict_json(
        published.folder / "forecast" / "predictive_report.json"
    )
    assert (
        forecast["methodology"].items()
        >= {"training_window": "1995 to 2019", "forecast_to": 2035}.items()
    )
    assert [point["year"] for point in forecast["p1_ai_race"]["projection"]] == list(
        range(2020, 2036)
    )


def test_write_overwrites_report_and_converts_non_finite_values_to_null(
    spark, tmp_path
):
    folder = ReportFolder(spark, str(tmp_path))
    for values in ([("old", 1.0)] * 3, [("b", math.nan), ("a", math.inf), ("c", None)]):
        df = spark.createDataFrame(values, "name string, value double")
        table = folder.write_table("table", df, [desc("name")])
        folder.write_document(
            "all",
            {
                "nested": {"rows": table, "é": None},
                "map": JsonEntries(df, "name", "value"),
            },
        )
    records = [{"name": name, "value": None} for name in "cba"]
    assert _load_strict_json(tmp_path / "all.json") == {
        "nested": {"rows": records, "é": None},
        "map": dict.fromkeys("abc"),
    }


def test_long_table_with_ties_is_sorted_and_written_in_parallel(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr(
        "'US' AS country", "concat(hash(id), ', \"x\"\\n') AS name", "1 AS rank"
    )
    part_counts, list_parts = [], files.parts
    monkeypatch.setattr(
        files,
        "parts",
        lambda *args: part_counts.append(len(list_parts(*args))) or list_parts(*args),
    )
    folder = ReportFolder(spark, str(tmp_path))
    for name, write in {
        "one_task": folder.write_table,
        "many_tasks": folder.write_long_table,
    }.items():
        folder.write_document(
            name, {"ties": write(name, df, ["country", "rank", "name"])}
        )
    assert part_counts == [1, 1, 8, 8]
    for suffix in ("csv", "json"):
        assert (tmp_path / f"many_tasks.{suffix}").read_bytes() == (
            tmp_path / f"one_task.{suffix}"
        ).read_bytes()


class TestDashboard:
    def test_builds_all_datasets_from_reports(self, spark, published, tmp_path):
        for path in published.folder.glob("*/[a-z]*"):
            (tmp_path / path.name).write_bytes(path.read_bytes())
        points = dashboard_datasets(
            spark, str(tmp_path), 2015, 2000, sample_corpus.RIVALS
        ).collect()
        assert {point.dataset for point in points} == {
            dataset.dataset for dataset in DATASETS
        } | {"company_rivalry"}

        def get_series(dataset: str, series: str) -> list[tuple]:
            matches = (
                point
                for point in points
                if (point.dataset, point.series) == (dataset, series)
            )
            return [
                (point.label, point.value)
                for point in sorted(matches, key=lambda point: point.position)
            ]

        report = _load_strict_json(tmp_path / "report.json")
        trend = [
            (str(row["year"]), row["patents"])
            for row in report["yearly_trends"]
            if 2000 <= row["year"] <= 2015
        ]
        assert get_series("trend", "patents") == trend
        assert get_series("latest_figures", "latest_year_patents") == trend[-1:]
        assert get_series("top_companies_raw", "patents") == [
            tuple(row.values()) for row in report["top_companies"]
        ]
        assert get_series("cpc_sections", "patents")[0][0] == "Electricity"
        assert get_series("cpc_legend", None) == [
            (title, None) for title in SECTION_TITLES.values()
        ]
        year_range = [
            get_series("year_range", name)[0][1]
            for name in ("year_min", "start_year", "end_year", "year_max")
        ]
        assert year_range == [1900, 2000, 2015, report["yearly_trends"][-1]["year"]]

    def test_long_tables_are_excluded_from_json_input_and_numbered_in_parallel(
        self, spark, settings, tmp_path
    ):
        settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        names = [f'{n:04}, "x"\ny' for n in range(2000)]
        tied_df = spark.createDataFrame(
            [("H", name, 1) for name in names],
            ["cpc_section", "company_name", "patents"],
        )
        folder = ReportFolder(spark, str(tmp_path))
        leaders = folder.write_long_table(
            "cpc_top_companies", tied_df, ["company_name"]
        )
        folder.write_document(
            "report",
            {
                "cpc_top_companies": leaders,
                "top_companies": [{"name": "a", "patents": 2}],
            },
        )
        assert len(
            _load_strict_json(tmp_path / "report.json")["cpc_top_companies"]
        ) == len(names)

        points_df = dashboard_datasets(spark, str(tmp_path))
        (json_path,) = (
            Path(path.removeprefix("file:"))
            for path in points_df.inputFiles()
            if path.endswith(".json")
        )
        assert json_path.stat().st_size < 200
        rows = points_df.withColumn("task", spark_partition_id()).collect()
        company_rows = [row for row in rows if row.dataset == "cpc_top_companies"]
        assert sorted((row.position, row.label) for row in company_rows) == list(
            enumerate(names, start=1)
        )
        assert len({row.task for row in company_rows}) > 1
        assert [
            (row.label, row.value) for row in rows if row.dataset == "top_companies_raw"
        ] == [("a", 2.0)]

        (tmp_path / "report.json").write_text("{}")
        assert folder.without_long_tables("report.json") == str(
            tmp_path / "report.json"
        )

    def test_no_dataset_depends_on_long_table_json_sections(self):
        assert (
            not {dataset.origin.partition("#")[2] for dataset in DATASETS}
            & _LONG_TABLES
        )

    def test_malformed_and_missing_reports_yield_no_rows(self, spark, tmp_path):
        assert dashboard_datasets(spark, str(tmp_path)).isEmpty()
        # Synthetic reports, intentionally malformed.
        (tmp_path / "report.json").write_text(
            '{"top_companies": [{"name": "cut off", "patents": 1}], "top'
        )
        (tmp_path / "energy_battery_vs_oil.csv").write_text("")
        (tmp_path / "country_china_growth.csv").write_text(
            "year,cn_patents\n1990.0,5\ntbd,6\n1992,n/a\n"
        )
        only_valid_point = ("china_growth", 1, "1990", None, 1990, "cn_patents", 5.0)
        assert_rows(dashboard_datasets(spark, str(tmp_path)), [only_valid_point])
