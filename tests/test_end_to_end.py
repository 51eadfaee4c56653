"""End-to-end pipeline tests through the Python API and the CLI."""

from __future__ import annotations

import pytest

from patentloom import cli, sample_corpus
from patentloom.jobs import end_to_end, reports
from patentloom.session import configure_shuffle_partitions
from patentloom.statements import statement
from tests.corpus import generate_messy_records, write_corpus
from tests.support import assert_matches_sql


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: object) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_full_run_after_partial_run_creates_no_duplicates(
    spark, messy, tmp_path, command
):
    raw_dir = write_corpus(tmp_path / "raw", text=True, **generate_messy_records())
    workspace = tmp_path / "workspace"
    assert "patent_citations" in command(
        "run", "--raw", raw_dir, "--workspace", workspace, "--skip-analysis"
    )
    assert not (workspace / "reports").exists()
    summary_df = end_to_end.run_end_to_end(
        spark, raw_dir, workspace, options=sample_corpus.OPTIONS
    )
    assert_matches_sql(summary_df, messy, statement("run_account"))
    assert "a law" in (workspace / "reports" / "country_report.json").read_text()


def test_publishing_event_labels_requires_only_source_tables(spark, messy, tmp_path):
    labels_df = end_to_end.publish_event_labels(spark, messy, tmp_path)
    assert_matches_sql(labels_df, messy, statement("published_event_labels"))


def test_parse_analyses_preserves_key_order():
    assert end_to_end.parse_analyses(" fin , core,") == ["fin", "core"]
    assert end_to_end.parse_analyses(None) == list(end_to_end.DEFAULT_ANALYSES)


def test_unknown_analysis_keys_fail_before_writing_output(
    spark, messy, tmp_path, command
):
    with pytest.raises(ValueError, match="unknown analyses: nope"):
        end_to_end.run_end_to_end(spark, messy, tmp_path, "core,nope")
    with pytest.raises(SystemExit):
        command(
            "run", "--raw", messy, "--workspace", tmp_path, "--analysis", "core,nope"
        )
    assert not list(tmp_path.iterdir())


def test_run_stops_at_first_failed_analysis(spark, messy, tmp_path, monkeypatch):
    def raise_report_error(*_):
        raise RuntimeError("this report failed")

    monkeypatch.setattr(reports, "weighted_report", raise_report_error)
    with pytest.raises(RuntimeError, match="this report failed"):
        end_to_end.publish_reports(
            spark, messy, str(tmp_path), "displacement,weighted,fin"
        )
    assert [path.name for path in tmp_path.glob("*.json")] == [
        "displacement_report.json"
    ]


def test_rivals_option_sets_report_and_column_names(messy, tmp_path, command):
    rivals_args = ["--rivals", "x=Twin", "y=plain"]
    command(
        "report",
        "--source",
        messy,
        "--reports",
        tmp_path,
        "--analysis",
        "company",
        *rivals_args,
    )
    header, first_row, *_ = (tmp_path / "company_x_vs_y.csv").read_text().splitlines()
    assert header == "year,x_patents,y_patents,x_avg_citations,y_avg_citations"
    assert first_row.startswith("199")


def test_analyze_command_accepts_parameters_and_writes_csv(messy, tmp_path, command):
    command(
        "analyze",
        "top_countries",
        "--source",
        messy,
        "--param",
        "k=2",
        "--output",
        tmp_path,
    )
    lines = [
        line
        for part in sorted(tmp_path.glob("result.csv/part-*"))
        for line in part.read_text().splitlines()
    ]
    assert [line.split(",")[0] for line in lines] == ["position", "1", "2"]


def test_pipeline_steps_run_individually(spark, tmp_path, command):
    raw_dir = write_corpus(
        tmp_path / "raw", text=True, titles=[("1", "old")], citations=[("2", "1")]
    )
    path_args = ["--raw", raw_dir, "--workspace", tmp_path]
    assert "staged_rows" in command("clean", *path_args)
    assert command("load", *path_args) == command("load", "--direct", *path_args)
    assert "citation_count" in command("refresh", "citations", *path_args)
    (tmp_path / "titles_1.tsv").write_text(
        "patent_id\tpatent_type\tpatent_date\tpatent_title\n1\t\t\tcorrected\n"
    )
    assert "updated" in command(
        "merge-titles", "--deliveries", tmp_path, "--workspace", tmp_path
    )
    assert "corrected" in command(
        "analyze", "most_cited_patents", "--source", tmp_path / "warehouse"
    )


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, settings):
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    settings({config_key: None})
    configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(config_key, None) is None
    settings({"spark.sql.shuffle.partitions": None})
    configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(config_key) == "4096"


def test_missing_input_exits_with_one_line_error(tmp_path, command):
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        command("analyze", "top_companies", "--source", tmp_path / "nowhere")
    with pytest.raises(SystemExit, match="has no extract"):
        command("analyze", "top_companies", "--source", tmp_path)


def test_sql_command_prints_query_result(messy, command):
    assert "Twin" in command("sql", "SELECT name FROM companies", "--source", messy)
