"""Tests for the data quality audit of raw extracts."""

from __future__ import annotations

import pytest

from patentloom import cli
from patentloom.jobs.audit import audit_extracts
from patentloom.sources.tables import StoredTable
from patentloom.statements import statement
from tests.corpus import write_corpus
from tests.support import assert_matches_sql, assert_rows, count_shuffled_rows


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    """Return a workspace shared by all audits, so each must overwrite the previous findings."""
    return tmp_path_factory.mktemp("workspace")


@pytest.mark.parametrize("corpus", ["sample", "messy", "empty"])
def test_audit_matches_reference_sql_and_writes_only_findings(
    spark, request, workspace, corpus
):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_sql(
        audit_extracts(spark, corpus_dir, workspace),
        corpus_dir,
        statement("extract_findings"),
    )
    assert [path.name for path in workspace.iterdir()] == ["audit"]


def test_audit_uses_file_order_for_text_files_without_row_numbers(
    spark, workspace, tmp_path
):
    long_text = "x" * 70_000
    raw_dir = write_corpus(
        tmp_path,
        text=True,
        titles=[
            ("1", "NA"),
            ("1", ""),
            ("2", "a"),
            ("2", "A"),
            ("2", "A"),
            ("null", "keyless"),
        ],
        abstracts=[
            ("1", f"{long_text}a"),
            ("1", f"{long_text}a"),
            ("1", f"{long_text}b"),
        ],
        applications=[("1", "2001-02-03"), ("9", "2001-02-03"), ("9", "2001-02-30")],
        locations=[("w", "DE")],
        inventors=[
            ("", "a", "Keyless", "", "gone"),
            ("1", "a", "Ada", "", "w"),
            ("1", "a", "", "Ada", "gone"),
        ],
        classes=[("1", "H", "", "additional"), (" 1", "H", "H04W", "")],
        citations=[("", "7"), ("9", "1"), ("9", "1"), ("9", "")],
    )
    expected = [
        ("g_patent", "overruled", 2, None, "2"),
        ("g_patent", "missing_key", 1, None, None),
        ("g_patent_abstract", "overruled", 1, None, "1"),
        ("g_application", "orphan", 2, None, "9"),
        ("g_application", "bad_date", 1, None, "9"),
        ("g_application", "overruled", 1, None, "9"),
        ("g_inventor_disambiguated", "missing_key", 1, None, None),
        ("g_inventor_disambiguated", "overruled", 1, None, "1"),
        ("g_inventor_disambiguated", "unlisted_location", 1, None, "1"),
        ("g_cpc_current", "missing_key", 1, None, "1"),
        ("g_cpc_current", "orphan", 1, None, " 1"),
        ("g_us_patent_citation", "orphan", 2, None, "9"),
        ("g_us_patent_citation", "missing_key", 1, None, "9"),
    ]
    args = cli.build_parser().parse_args(
        ["audit", "--raw", raw_dir, "--workspace", str(workspace)]
    )
    assert_rows(args.job(spark, args), expected)


def test_orphan_citations_are_joined_per_patent_and_reported_per_record(
    spark, settings, workspace, tmp_path, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orphan_ids = ["many"] * 20_001 + ["round"] * 10_000 + ["one"]
    citations = [
        (patent_id, str(n))
        for n, patent_id in enumerate(["granted"] * 5_000 + orphan_ids)
    ]
    raw_dir = write_corpus(tmp_path, titles=[("granted", "t")], citations=citations)
    shuffled_row_counts = []
    original_replace = StoredTable.replace

    def count_shuffle_and_replace(table, df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        original_replace(table, df)

    monkeypatch.setattr(StoredTable, "replace", count_shuffle_and_replace)
    expected = [
        ("g_us_patent_citation", None, patent_id, "orphan") for patent_id in orphan_ids
    ]
    assert_rows(audit_extracts(spark, raw_dir, workspace), expected)
    assert 0 < shuffled_row_counts[0] < 100
