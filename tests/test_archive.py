"""Tests for reading and sanitizing archived reports. The reports are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentloom.functions.labels import SECTION_TITLES
from patentloom.functions.text import MISSING_MARKERS
from patentloom.jobs.sanitize import sanitize_folder, sanitize_reports
from patentloom.plans import archive
from tests.support import assert_rows

EDGE_CASE_FILES = [
    (
        1,
        "report.json",
        '{"total_patents": " 12.9 ", "peak_year": 5, "yearly_trends": {"year": 2000}}',
    ),
    (
        1,
        "cpc_report.json",
        '{"cpc_sections": [7, null, {"cpc_section": "", "patents": "3.9", "decade": 1990}]}',
    ),
    (
        2,
        "report.json",
        '{"yearly_trends": [{"year": 1682, "patents": 1}, 3, {"year": "2019.7", "patents": 2},'
        '{"year": 2019, "patents": 3.5, "growth_pct": -Infinity}, {"year": 2025, "patents": 4}, {"year": 2010}],'
        '"cpc_sections": [{"cpc_section": null, "patents": 1}]}',
    ),
    (2, "cpc_report.json", '{"cpc_sections": [{"cpc_section": "A", "patents": 1}]}'),
    (
        3,
        "report.json",
        '{"total_patents": 1, "cpc_sections": [{"cpc_section": "A", "patents": 1}]} trailing',
    ),
    (
        3,
        "cpc_report.json",
        '{"cpc_growth_by_decade": [{"cpc_section": "A", "patents": 1, "decade": 1890},'
        '{"cpc_section": "NaN", "patents": 1, "decade": "1900"}, {"cpc_section": "A", "patents": 1}]}',
    ),
    (4, "report.json", '[{"total_patents": 1}]'),
    (5, "report.json", " {}\n"),
    (
        1,
        "cpc_top_companies.csv",
        'cpc_section,company_name,patents\r\nA,"two\nlines, ""x""",12.0\r\n\r\nz, a\\b ,1',
    ),
    (
        2,
        "cpc_top_companies.csv",
        '"cpc_section",company_name,patents\nA,"NA",1\nA,x,"1,204"\nA,x\nB,x, 7 \nB,x,7\n',
    ),
    (3, "cpc_top_companies.csv", ""),
    (
        4,
        "cpc_top_companies.csv",
        "cpc_section,company_name,patents\nA,odd \uffff name,1\nA,wide,2"
        + ",x" * 21_000,
    ),
    (5, "cpc_top_companies.csv", "cpc_section,company_name,patents\r\nB,ok,5\n"),
]


def _write_archive(folder, entries) -> str:
    columns = ("file_id", "run_id", "file_name", "content")
    rows = [
        dict(zip(columns, (file_id, *entry))) for file_id, entry in enumerate(entries)
    ]
    pq.write_table(pa.Table.from_pylist(rows), folder / "report_files.parquet")
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample")
    return _write_archive(tmp_path_factory.mktemp("archive"), EDGE_CASE_FILES)


def _read_report_files(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/report_files.parquet").to_pylist()


def _load_documents(folder: str, file_name: str) -> dict[int, dict]:
    documents = {}
    for file in _read_report_files(folder):
        try:
            document = json.loads(file["content"])
        except json.JSONDecodeError:
            continue
        if file["file_name"] == file_name and isinstance(document, dict):
            documents[file["run_id"]] = document
    return documents


def _record_fields(record: object) -> dict:
    return defaultdict(lambda: None, record if isinstance(record, dict) else {})


def _records(document: dict, section: str) -> list[dict]:
    return (
        list(map(_record_fields, document[section]))
        if isinstance(document.get(section), list)
        else []
    )


def _to_number(value: object, target_type: type = float):
    if isinstance(value, str) and re.fullmatch(r" *-?\d+(\.\d*)? *", value):
        value = float(value)
    return (
        target_type(value)
        if isinstance(value, (int, float)) and math.isfinite(value)
        else None
    )


def _extract_trend(document: dict) -> list[tuple]:
    metrics = ("patents", "growth_pct", "rolling_5yr_avg")
    points = [
        (
            _to_number(record["year"], int),
            *(_to_number(record[name]) for name in metrics),
        )
        for record in _records(document, "yearly_trends")
    ]
    return [point for point in points if None not in point[:2]]


@pytest.mark.parametrize(
    ("start", "end"), [(2019, 1800), (None, None), ("2005", "soon"), (2030, None)]
)
def test_dashboard_trend_window(spark, folder, start, end):
    expected = []
    for run_id, document in _load_documents(folder, "report.json").items():
        if trend := _extract_trend(document):
            min_year = max(min(point[0] for point in trend), 1900)
            max_year = max(point[0] for point in trend)
            low, high = sorted(
                [int(start or min_year), end if isinstance(end, int) else max_year]
            )
            low, high = max(low, min_year), min(high, max_year)
            expected += [
                (run_id, low, high, *point)
                for point in trend
                if low <= point[0] <= high
            ]
    assert_rows(archive.dashboard_trend_window(spark, folder, start, end), expected)


def test_dashboard_controls(spark, folder):
    expected = []
    legend = list(SECTION_TITLES.values())
    for run_id, document in _load_documents(folder, "report.json").items():
        years = [point[0] for point in _extract_trend(document)] or [1900, 2024]
        min_year = max(min(years), 1900)
        max_year = max(years)
        for request, bounds in {
            "none": (min_year, max_year),
            "reversed": (2019, 1800),
            "invalid": (2022, max_year),
        }.items():
            expected.append(
                (
                    run_id,
                    request,
                    min_year,
                    max_year,
                    max(min(bounds), min_year),
                    min(max(bounds), max_year),
                    legend,
                )
            )
    assert_rows(archive.dashboard_controls(spark, folder), expected)


def test_dashboard_headlines(spark, folder):
    expected = []
    for run_id, document in _load_documents(folder, "report.json").items():
        in_range = sorted(
            (point for point in _extract_trend(document) if 1900 <= point[0] <= 2019),
            key=lambda point: point[0],
        )
        year, patents, _, rolling_avg = in_range[-1] if in_range else (None,) * 4
        peak = _record_fields(document.get("peak_year"))
        kpis = [
            document.get("total_patents"),
            peak["year"],
            peak["patents"],
            year,
            patents,
            rolling_avg,
        ]
        expected.append((run_id, *(_to_number(kpi, int) for kpi in kpis)))
    assert_rows(archive.dashboard_headlines(spark, folder), expected)


def test_sections_fall_back_to_cpc_report(spark, folder):
    sections = ("cpc_sections", "cpc_growth_by_decade")
    reports_by_run = {
        run_id: ("cpc_report.json", document)
        for run_id, document in _load_documents(folder, "cpc_report.json").items()
    }
    for run_id, document in _load_documents(folder, "report.json").items():
        if any(_records(document, section) for section in sections):
            reports_by_run[run_id] = ("report.json", document)
    expected = []
    for run_id, (file_name, document) in reports_by_run.items():
        for section in sections:
            for position, record in enumerate(_records(document, section), start=1):
                code = record["cpc_section"]
                patents = _to_number(record["patents"], int)
                decade = (
                    None
                    if section == "cpc_sections"
                    else _to_number(record["decade"], int) or 0
                )
                if None not in (code, patents) and (decade is None or decade >= 1900):
                    expected.append(
                        (run_id, section, position, file_name, code, decade, patents)
                    )
    assert_rows(archive.scan_report_sections(spark, folder), expected)


def test_reads_nested_section(spark, folder):
    expected = [
        (
            run_id,
            position,
            *(
                _to_number(record[name], int)
                for name in ("year", "us_projected", "cn_projected")
            ),
        )
        for run_id, document in _load_documents(
            folder, "predictive_report.json"
        ).items()
        for position, record in enumerate(
            _records(document["p1_ai_race"], "projection"), start=1
        )
    ]
    assert_rows(
        archive.archived_ai_projections(spark, folder),
        [row for row in expected if row[2] is not None],
    )


def test_reads_csv_reports(spark, folder):
    expected = []
    for file in _read_report_files(folder):
        if file["file_name"] == "cpc_top_companies.csv":
            for record in csv.DictReader(io.StringIO(file["content"], newline="")):
                code = record["cpc_section"]
                name = record["company_name"]
                patents = _to_number(record["patents"], int)
                if patents is not None and not {code, name} & set(MISSING_MARKERS):
                    expected.append(
                        (
                            file["run_id"],
                            code,
                            SECTION_TITLES.get(code, code),
                            name,
                            patents,
                        )
                    )
    assert_rows(archive.scan_report_csv(spark, folder), expected)


def test_sanitize_writes_exactly_the_readable_files(spark, folder, tmp_path):
    results_by_file_id = {
        row.file_id: row
        for row in sanitize_reports(spark, folder, str(tmp_path)).collect()
    }
    json_files = [
        file
        for file in _read_report_files(folder)
        if file["file_name"].endswith(".json")
    ]
    assert set(results_by_file_id) == {file["file_id"] for file in json_files}
    for file in json_files:
        row, output_path = (
            results_by_file_id[file["file_id"]],
            tmp_path / str(file["run_id"]) / file["file_name"],
        )
        assert output_path.exists() == row.readable
        if row.readable:
            assert output_path.read_text(encoding="utf-8") == row.strict_json
            assert json.loads(row.strict_json) == json.loads(
                file["content"], parse_constant=lambda _: None
            )


def test_sanitize_handles_documents_exceeding_parser_limits(spark, tmp_path):
    well_formed = [
        '[{"a": ' * 1100 + "NaN" + "}]" * 1100,
        '{"%s": NaN}' % ("k" * 60_000),
        f"[{'9' * 2000}, NaN]",
    ]
    malformed = [
        well_formed[0][:-1],
        well_formed[0].replace("}]", "]}", 1),
        well_formed[1] + ",",
    ]
    folder = _write_archive(
        tmp_path,
        [
            (run_id, "report.json", text)
            for run_id, text in enumerate(well_formed + malformed)
        ],
    )
    expected = [
        (n, True, 1, text.replace("NaN", "null")) for n, text in enumerate(well_formed)
    ]
    expected += [(n, False, None, None) for n in (3, 4, 5)]
    assert_rows(sanitize_reports(spark, folder, str(tmp_path / "out")), expected)


def test_sanitize_prevents_path_traversal(spark, tmp_path):
    sanitize_reports(
        spark,
        _write_archive(tmp_path, [(1, "../../escape.json", "{}")]),
        str(tmp_path / "out"),
    )
    assert [path.parent for path in tmp_path.rglob("*.json")] == [
        tmp_path / "out" / "1"
    ]


def test_sanitize_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+é.json").write_text(
        '{"name": "é NaN", "x": [NaN, -Infinity]}', encoding="utf-8"
    )
    folder = str(tmp_path / "in")
    output_folder = tmp_path / "second pass"
    assert_rows(sanitize_folder(spark, folder, folder), [("a b+é.json", True, 2)])
    assert_rows(
        sanitize_folder(spark, folder, str(output_folder)), [("a b+é.json", True, 0)]
    )
    assert (output_folder / "a b+é.json").read_text(
        encoding="utf-8"
    ) == '{"name": "é NaN", "x": [null, null]}'
