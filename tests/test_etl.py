"""Tests for staging, loading, refreshing and merging data from TSV files."""

from __future__ import annotations

import csv
import logging

import pytest
from patentloom.jobs.titles import merge_title_files
from patentloom.plans.volume import total_patents
from patentloom.sources.deliveries import scan_title_files
from patentloom.statements import statement
from patentloom.storage.files import UnfinishedWriteError
from patentloom.warehouse import schema
from tests.corpus import generate_messy_records, write_corpus
from tests.support import assert_rows

HEADER = "patent_id\tpatent_type\tpatent_date\tpatent_title\tnum_claims\n"


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    """Write the messy corpus as TSV files and return their directory."""
    return write_corpus(
        tmp_path_factory.mktemp("raw"), text=True, **generate_messy_records()
    )


def test_scan_title_files_tolerates_malformed_input(spark, tmp_path):
    # Synthetic title files; the last one is intentionally corrupt.
    (tmp_path / "titles_1.tsv").write_text(
        f'{HEADER}1\tu\t2020\t"a\tb\n""c"""\t3\n\n1\tu\n'
        '2\tu\t"NA"\t back\\slash \t3\tsurplus\nnull\tu\td\tt\t1\n3\tu\td\t""'
    )
    (tmp_path / "titles_2.tsv").write_text(HEADER)
    (tmp_path / "titles_3.tsv").write_text("")
    (tmp_path / "notes.txt").write_text("not\na delivery\n")
    (tmp_path / "week 5_10.tsv").write_text(
        f'{HEADER}9\tu\td\t"never closed\t1\n8\tu\td\tt\t1\n'
    )
    titles_df = scan_title_files(spark, str(tmp_path))
    assert_rows(
        titles_df.filter("file_id != 10"),
        [
            (1, "1", "2020", 'a\tb\n"c"'),
            (1, "1", None, None),
            (1, "2", None, " back\\slash "),
            (1, "3", "d", None),
        ],
    )


def test_scan_title_files_keeps_all_records_with_mixed_line_endings_and_widths(
    spark, tmp_path
):
    crlf_header = HEADER.replace("\n", "\r\n")
    extra_fields = "\tsurplus" * 21_000
    (tmp_path / "titles_1.tsv").write_bytes(
        (crlf_header + "1\tu\td\tt\t1\n" * 5).encode()
    )
    (tmp_path / "titles_2.tsv").write_bytes(
        f'{crlf_header}2\tu\td\t"x\r\ny"\t1\r\n3\tu\td\tlast\r\n'.encode()
    )
    (tmp_path / "titles_3.tsv").write_text(
        f'{HEADER}4\tu\td\t"wide"\t1{extra_fields}\n'
    )
    expected = [(1, "1", "d", "t")] * 5 + [
        (2, "2", "d", "x\r\ny"),
        (2, "3", "d", "last"),
        (3, "4", "d", "wide"),
    ]
    assert_rows(scan_title_files(spark, str(tmp_path)), expected)
