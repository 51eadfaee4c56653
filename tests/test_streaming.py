"""Tests that streaming tables match their batch equivalents across micro-batches, restarts and replays."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from patentloom.sources.tables import StoredTable
from patentloom.statements import statement
from patentloom.streaming.follow import follow
from tests.corpus import write_corpus
from tests.support import assert_matches_sql, assert_rows
from tests.test_scale import LARGE_SCALE_CONF

# Maps each table to its streaming source extracts and the SQL statement that defines its expected rows.
TABLES = {
    "patent_citations": (["g_us_patent_citation"], "patent_citations"),
    "inventors": (["g_inventor_disambiguated"], "first_inventor_records"),
    "relationships": (
        ["g_inventor_disambiguated", "g_assignee_disambiguated"],
        "relationships",
    ),
    "filings_per_year": (["g_application"], "patents_per_year"),
    "subclass_years": (["g_cpc_current"], "subclass_years"),
}


def _write_input_batch(
    corpus: str, extract: str, input_dir: Path, part: int, parts: int
) -> None:
    records = pq.read_table(f"{corpus}/{extract}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(records)), len(records))
    (input_dir / extract).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        records.take(shuffled_indices[part::parts]),
        input_dir / extract / f"{part}.parquet",
    )


@pytest.mark.parametrize("table", TABLES)
def test_stream_recovers_exactly_once_after_crash_before_commit(
    spark, settings, messy, tmp_path, monkeypatch, table
):
    settings({"spark.sql.shuffle.partitions": "2"})
    (source_extracts, statement_name), input_dir = TABLES[table], tmp_path / "inbox"
    original_upsert = StoredTable.upsert

    def upsert_and_crash(stored_table, df, batch):
        original_upsert(stored_table, df, batch)
        if batch == 1 and stored_table.table.name == table:
            raise RuntimeError("stopped before the batch was committed")

    def ingest_parts(*parts: int):
        for part in parts:
            for extract in source_extracts:
                _write_input_batch(messy, extract, input_dir, part, parts=3)
        return follow(
            spark,
            table,
            str(input_dir),
            messy,
            str(tmp_path / "live"),
            files_per_batch=1,
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", upsert_and_crash)
        ingest_parts(0, 1)
    assert_matches_sql(ingest_parts(2), messy, statement(statement_name))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("table", "row"),
    [("filings_per_year", (2001, 1)), ("subclass_years", ("H04W", 2001, 1))],
)
def test_patent_granted_after_ingestion_is_counted_once(
    spark, settings, tmp_path, table, row
):
    settings({"spark.sql.shuffle.partitions": "2"})
    records = {
        "applications": [("1", "2001-01-01")],
        "classes": [("1", "H", "H04W", "inventional")],
    }
    pending = write_corpus(tmp_path / "a", **records)
    granted = write_corpus(tmp_path / "b", titles=[("1",)], **records)
    _write_input_batch(pending, *TABLES[table][0], tmp_path / "inbox", 0, parts=1)
    for static_corpus, expected in ((pending, []), (granted, [row]), (granted, [row])):
        assert_rows(
            follow(
                spark,
                table,
                str(tmp_path / "inbox"),
                static_corpus,
                str(tmp_path / "live"),
            ),
            expected,
        )


def test_late_arriving_first_application_retracts_patent_from_old_filing_year(
    spark, tmp_path
):
    applications = [("moved", "1990-01-01"), ("undated", "1990-02-30")]
    applications += [("moved", "2000-01-01"), ("undated", "2001-01-01")]
    corpus = write_corpus(
        tmp_path / "raw",
        titles=[("moved", "t"), ("undated", "t")],
        applications=applications,
    )
    records_latest_first = pq.read_table(f"{corpus}/g_application.parquet")
    extract_dir = tmp_path / "inbox" / "g_application"
    extract_dir.mkdir(parents=True)
    for offset, expected in ((0, [(2000, 1), (2001, 1)]), (2, [(1990, 1)])):
        pq.write_table(
            records_latest_first.slice(offset, 2), extract_dir / f"{offset}.parquet"
        )
        assert_rows(
            follow(
                spark,
                "filings_per_year",
                str(extract_dir.parent),
                corpus,
                str(tmp_path / "live"),
            ),
            expected,
        )


def test_relationships_for_skewed_patent_are_spread_across_tasks(
    spark, settings, tmp_path
):
    settings({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "16"})
    inventors = [
        ("hot" if n % 3 == 0 else f"p{n}", f"i{n * 7919}") for n in range(45_000)
    ]
    corpus = write_corpus(
        tmp_path / "raw", inventors=inventors, assignees=[("hot", "x"), ("p1", "x")]
    )
    for extract in TABLES["relationships"][0]:
        _write_input_batch(corpus, extract, tmp_path / "inbox", 0, parts=1)
    relationships_df = follow(
        spark, "relationships", str(tmp_path / "inbox"), None, str(tmp_path / "live")
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in relationships_df.inputFiles()
    ]
    assert sum(rows_per_file) == 15_001 and max(rows_per_file) < 3_000
