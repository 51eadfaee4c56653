"""Tests for delimited files, extracts, stored tables and scratch storage."""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from patentloom.sources import delimited, extracts, stitching, tables
from patentloom.sources.delimited import TAB
from patentloom.sources.extracts import ExtractFolder
from patentloom.sources.stitching import RECORD_ORDER
from patentloom.sources.tables import DuplicateKeyError, StoredTable, Table
from patentloom.storage import files, scratch
from patentloom.warehouse import DerivedWarehouse
from tests.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def _read_records_in_order(spark, path: Path) -> list[tuple]:
    df = delimited.scan_text(spark, str(path), TAB)
    return [tuple(row) for row in df.orderBy(RECORD_ORDER).drop(RECORD_ORDER).collect()]


class TestDelimitedFiles:
    def test_edge_case_text_round_trips(self, spark, tmp_path):
        rows = [
            (text, n, date(1682, 1, 1), text) for n, text in enumerate(EDGE_CASE_TEXTS)
        ] + [("007", None, None, None)]
        schema = "first string, n int, day date, last string"
        path = str(tmp_path / "table.csv")
        for _ in range(2):
            delimited.write_delimited(spark.createDataFrame(rows, schema), path)
        assert_rows(delimited.scan_csv(spark, path, schema), rows)

    @pytest.mark.parametrize("split_size", ["128m", "50k"])
    def test_special_character_combinations_round_trip(
        self, spark, settings, tmp_path, split_size
    ):
        settings({"spark.sql.files.maxPartitionBytes": split_size})
        texts = (
            "".join(chars)
            for size in range(1, 5)
            for chars in itertools.product('"\n\r\t\\ #\0a', repeat=size)
        )
        rows = [(text, str(n), text) for n, text in enumerate(texts)]
        delimited.write_delimited(
            spark.createDataFrame(rows, ["a", "n", "b"]).coalesce(1), str(tmp_path), TAB
        )
        assert _read_records_in_order(spark, tmp_path) == rows
        with open(next(tmp_path.glob("part-*")), newline="") as file:
            assert list(map(tuple, csv.reader(file, delimiter="\t")))[1:] == rows

    def test_schema_columns_are_matched_by_name(self, spark, tmp_path):
        path = tmp_path / "table.csv"
        path.write_text("extra,n,id\nx,5,007\n")
        assert_rows(
            delimited.scan_csv(spark, str(path), "id string, n int"), [("007", 5)]
        )
        with pytest.raises(ValueError, match="lacks the columns year"):
            delimited.scan_csv(spark, str(path), "id string, year int")
        with pytest.raises((PySparkException, Py4JJavaError)):
            delimited.scan_csv(spark, str(path), "id string, extra int").collect()

    @pytest.mark.parametrize("split", [False, True])
    def test_ragged_records_are_padded_or_truncated(
        self, spark, settings, tmp_path, split
    ):
        settings({"spark.sql.files.maxPartitionBytes": "16"} if split else {})
        path = tmp_path / "ragged.tsv"
        path.write_text(
            'a\tb\n1\n\n2\tx\tsurplus\n3\t"two\n\nlines ""quoted"""\n4\tno final break'
        )
        expected = [
            ("1", None),
            ("2", "x"),
            ("3", 'two\n\nlines "quoted"'),
            ("4", "no final break"),
        ]
        assert _read_records_in_order(spark, path) == expected

    @pytest.mark.parametrize(
        ("texts", "quoting", "line_end"),
        [
            (["plain", 'a "quoted"\tword'], csv.QUOTE_MINIMAL, "\n"),
            (["plain", "carriage\rreturn"], csv.QUOTE_ALL, "\n"),
            (
                [*EDGE_CASE_TEXTS, "longer than a block\n" * 100],
                csv.QUOTE_MINIMAL,
                "\n",
            ),
            (EDGE_CASE_TEXTS, csv.QUOTE_ALL, "\r\n"),
        ],
    )
    def test_records_are_preserved_across_input_splits(
        self, spark, settings, tmp_path, texts, quoting, line_end
    ):
        settings(SMALL_SPLITS_CONF)
        rng = random.Random(2)
        rows = [(rng.choice(texts), str(n), rng.choice(texts)) for n in range(120)]
        for part in range(2):
            with open(
                tmp_path / f"part-{part}.tsv", "w", newline="", encoding="utf-8"
            ) as file:
                writer = csv.writer(
                    file, delimiter="\t", quoting=quoting, lineterminator=line_end
                )
                writer.writerows([("a", "n", "b"), *rows[60 * part : 60 * (part + 1)]])
        assert _read_records_in_order(spark, tmp_path) == rows

    def test_unescaped_quotes_are_read_in_parallel_without_staging(
        self, spark, settings, tmp_path, monkeypatch
    ):
        settings(SMALL_SPLITS_CONF)
        # Other applications may be using the session's shared folder.
        monkeypatch.setattr(
            scratch, "shared_folder", lambda _: str(tmp_path / "shared")
        )
        path = tmp_path / "stray.tsv"
        scratch_glob = f"{scratch.shared_folder(spark)}/*"
        path.write_text("a\tb\n" + '5" disk\tx\n"two\nlines"\ty\n' * 200)
        paths_before = files.glob_paths(spark, scratch_glob)
        assert (
            _read_records_in_order(spark, path)
            == [('5" disk', "x"), ("two\nlines", "y")] * 200
        )
        partition_sizes_df = (
            delimited.scan_text(spark, str(path), TAB)
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 100
        assert files.glob_paths(spark, scratch_glob) == paths_before

    @pytest.mark.parametrize("tail_lines", [2, stitching.TAIL_LINES])
    @pytest.mark.parametrize(
        ("split", "broadcast"), [(False, True), (True, True), (True, False)]
    )
    def test_parsing_arbitrary_text_matches_python_csv_reader(
        self, spark, settings, tmp_path, monkeypatch, split, broadcast, tail_lines
    ):
        monkeypatch.setattr(stitching, "TAIL_LINES", tail_lines)
        settings(
            {**SMALL_SPLITS_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
            if split
            else {}
        )
        if not broadcast:
            settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
            monkeypatch.setattr(stitching, "MAX_BROADCAST_BLOCKS", 0)
        rng = random.Random(3)
        bodies = [
            "\r\n" + "1\tx\n" * 400,
            "\n" + "1\tx\n" * 400 + "\t\n \t\n",
            "\nx\t7\r\ny\t8\r\nz\t9\n",
            '\r\n1\t"a\r\nb"\r\n',
            "\ra\tb\r1\t\uffff\r",
            "\n1\t2" + "\tsurplus" * 21_000 + "\n3\t4",
            *(
                "\n" + "".join(rng.choices('""\n\n\r\t\\ ab', k=2500)) + "."
                for _ in range(3)
            ),
        ]
        expected = []
        for part, body in enumerate(bodies):
            (tmp_path / f"part-{part}.tsv").write_bytes(f"a\tb{body}".encode())
            records = filter(
                None, csv.reader(io.StringIO(body, newline=""), delimiter="\t")
            )
            expected += [
                tuple(field or None for field in [*record, ""][:2])
                for record in records
            ]
        assert _read_records_in_order(spark, tmp_path) == expected
        assert (
            _read_records_in_order(spark, tmp_path / "part-[012].tsv") == expected[:805]
        )

    def test_plan_size_and_collected_rows_do_not_grow_with_file_count(
        self, spark, tmp_path, monkeypatch
    ):
        collected, df_class = [], type(spark.range(0))
        collect = df_class.collect
        monkeypatch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(collect(df)) or collected[-1],
        )
        for part in range(300):
            (tmp_path / f"part-{part:03d}.tsv").write_text(
                f'a\tb\n{part}\t"two\nlines"\n'
            )
        subset_df, full_df = (
            delimited.scan_text(spark, str(tmp_path / pattern), TAB)
            for pattern in ("part-00[0-3].tsv", "")
        )
        assert list(map(len, collected)) == [1] * 4
        subset_plan, full_plan = (
            re.sub(r"\d+", "", df._jdf.queryExecution().optimizedPlan().toJSON())
            for df in (subset_df, full_df)
        )
        assert len(subset_plan) == len(full_plan)
        assert_rows(
            full_df.drop(RECORD_ORDER),
            [(str(part), "two\nlines") for part in range(300)],
        )

    @pytest.mark.parametrize("n_lines", [2_000, 200_000])
    def test_block_summary_size_does_not_grow_with_quoted_newlines(
        self, spark, n_lines
    ):
        text = lit(['1\t"three', "short", 'lines"'])[col("id") % 3]
        lines_df = spark.range(n_lines).withColumns(
            {"file": lit("f"), "block": lit(0), "text": text}
        )
        assert (
            stitching._summarize_blocks(
                lines_df.withColumnRenamed("id", "row"), TAB, 64
            ).count()
            == 65
        )

    @pytest.mark.parametrize("split_size", ["128m", "5000"])
    def test_parses_file_with_ambiguous_quote_state_on_every_line(
        self, spark, settings, tmp_path, split_size
    ):
        settings({"spark.sql.files.maxPartitionBytes": split_size})
        (tmp_path / "open.tsv").write_text(
            "a\tb\n" + "".join(f'{n}\t"x\n"\n' for n in range(3000))
        )
        assert _read_records_in_order(spark, tmp_path) == [
            (str(n), "x\n") for n in range(3000)
        ]

    def test_finds_header_after_blank_blocks_and_keeps_repeated_header_as_data(
        self, spark, settings, tmp_path
    ):
        settings(SMALL_SPLITS_CONF)
        (tmp_path / "late.tsv").write_text("\n" * 2000 + "a\tb\n1\t2\na\tb\n")
        assert _read_records_in_order(spark, tmp_path) == [("1", "2"), ("a", "b")]

    def test_invalid_utf8_does_not_drop_records(self, spark, tmp_path):
        # Intentionally invalid UTF-8.
        (tmp_path / "latin.tsv").write_bytes(b'a\tb\n1\t"caf\xe9\nau lait"\n2\tplain\n')
        assert _read_records_in_order(spark, tmp_path) == [
            ("1", "caf\ufffd\nau lait"),
            ("2", "plain"),
        ]

    def test_part_files_must_have_matching_headers(self, spark, tmp_path):
        for part, text in enumerate(["a\tb\n1\t2\n", "", '\ufeff\r\n"a"\tb\r\n3\t4']):
            (tmp_path / f"part-{part}.tsv").write_bytes(text.encode())
        assert _read_records_in_order(spark, tmp_path) == [("1", "2"), ("3", "4")]
        (tmp_path / "part-3.tsv").write_text("b\ta\n")
        with pytest.raises(ValueError, match="different headers"):
            delimited.scan_text(spark, str(tmp_path), TAB)


class TestExtracts:
    def test_compressed_extracts_are_read_in_order(self, spark, tmp_path):
        with gzip.open(tmp_path / "g_patent.tsv.gz", "wt") as file:
            file.write(
                "patent_title\tunused\tpatent_id\nfirst\t\t1\nsecond\t\t1\nkeyless\t\tNULL\n"
            )
        assert_rows(
            DerivedWarehouse(ExtractFolder(spark, str(tmp_path))).patent_titles,
            [("1", "first")],
        )

    def test_line_no_column_overrides_read_order(self, spark, tmp_path):
        (tmp_path / "g_patent.tsv").write_text(
            "line_no\tpatent_id\tpatent_title\n10\t1\tlater\n9\t1\tearlier\n"
        )
        assert_rows(
            DerivedWarehouse(ExtractFolder(spark, str(tmp_path))).patent_titles,
            [("1", "earlier")],
        )

    def test_custom_null_markers_preserve_namibia_country_code(self, spark, tmp_path):
        folder = write_corpus(
            tmp_path, locations=[("w", "NA")], inventors=[("1", "a", "Ada", "Kay", "w")]
        )
        assert_rows(
            DerivedWarehouse(ExtractFolder(spark, folder)).inventors,
            [("a", "Ada Kay", "Unknown")],
        )
        assert_rows(
            DerivedWarehouse(ExtractFolder(spark, folder, ["NULL"])).inventors,
            [("a", "Ada Kay", "NA")],
        )

    def test_missing_extract_raises_but_events_file_is_optional(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="g_patent"):
            ExtractFolder(spark, str(tmp_path)).records(extracts.TITLES)
        assert extracts.read_year_events(spark, str(tmp_path)).isEmpty()
        (tmp_path / "year_events.csv").write_text(
            "event_id,topic,event_year,label\n2,x,2001,new\n1,x,2001,old\n"
        )
        assert_rows(
            extracts.read_year_events(spark, str(tmp_path)), [("x", 2001, "new")]
        )


class TestStoredTables:
    COUNTS = Table("counts", "id string, n bigint", ("id",), present="n > 0")

    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(spark, str(tmp_path), self.COUNTS)

    @pytest.fixture
    def counts(self, spark):
        return lambda **values: spark.createDataFrame(
            [(n, key) for key, n in values.items()], "n int, id string"
        )

    def test_append_matches_columns_by_name_and_replace_overwrites(self, table, counts):
        table.create()
        assert table.read().isEmpty() and table.upserted().isEmpty()
        table.append(counts(a=1))
        table.append(counts(b=2))
        table.upsert(counts(c=3))
        assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])
        table.replace(counts(z=9))
        assert_rows(table.read(), [("z", 9)])

    def test_upserts_are_merged_with_base_rows_on_read(self, table, counts):
        table.replace(counts(a=1, b=2, c=3))
        table.upsert(counts(b=20, d=4))
        table.upsert(counts(c=0, d=40))
        assert_rows(table.read(), [("a", 1), ("b", 20), ("d", 40)])
        assert_rows(table.read(before=1, keys=counts(c=0, d=0)), [("c", 3), ("d", 4)])
        assert_rows(table.loaded(), [("a", 1), ("b", 2), ("c", 3)])

    def test_uncommitted_batch_is_ignored(self, table, counts):
        table.upsert(counts(a=1))
        table.upsert(counts(a=2))
        Path(table.path, "_upserts", "batch=1", "_SUCCESS").unlink()
        assert_rows(table.read(), [("a", 1)])
        table.upsert(counts(b=3))
        assert_rows(table.read(), [("a", 1), ("b", 3)])

    def test_rollups_limit_number_of_batches_read(self, table, counts, monkeypatch):
        monkeypatch.setattr(tables, "ROLLUP_INTERVAL", 2)
        for batch in (0, 1, 2, 3, 3, 4, 5, 6):
            table.upsert(counts(latest=batch + 1, **{f"k{batch}": 1}), batch)
        assert_rows(
            table.read(), [("latest", 7), *((f"k{batch}", 1) for batch in range(7))]
        )
        assert {Path(file).parent.name for file in table.read().inputFiles()} == {
            "batch=3",
            "batch=5",
            "batch=6",
        }

    def test_writer_deletes_only_its_own_superseded_batches(
        self, spark, tmp_path, counts, monkeypatch
    ):
        monkeypatch.setattr(tables, "ROLLUP_INTERVAL", 2)
        previous_writer, writer = (
            StoredTable(spark, str(tmp_path), self.COUNTS) for _ in range(2)
        )
        previous_writer.upsert(counts(k0=1))
        for batch in range(1, 5):
            writer.upsert(counts(**{f"k{batch}": 1}))
        assert {path.name for path in Path(writer.path, "_upserts").iterdir()} == {
            "batch=0",
            "batch=3",
            "batch=4",
        }
        assert writer.read().count() == 5

    def test_upsert_once_is_idempotent_per_label(self, table, counts):
        table.replace(counts(a=1))
        assert [
            table.upsert_once(label, counts(a=n))
            for n, label in enumerate(["x/1", "*", "x/1"], 2)
        ] == [0, 1, 0]
        assert_rows(table.read(), [("a", 3)])

    def test_failed_replace_preserves_existing_rows(
        self, spark, tmp_path, table, counts, monkeypatch
    ):
        table.replace(counts(a=1))
        table.upsert(counts(b=2))
        with pytest.raises((PySparkException, Py4JJavaError)):
            table.replace(counts(z=9).withColumn("n", raise_error("lost the source")))
        assert_rows(table.read(), [("a", 1), ("b", 2)])

        original_move = files.move
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(
                files,
                "move",
                lambda *args: 1 / 0 if args[2] == table.path else original_move(*args),
            )
            table.replace(counts(z=9))
        reopened_table = StoredTable(spark, str(tmp_path), self.COUNTS)
        assert_rows(reopened_table.read(), [("a", 1), ("b", 2)])
        reopened_table.replace(reopened_table.read().filter("n = 2"))
        assert_rows(table.read(), [("b", 2)])

    def test_check_key_rejects_duplicate_keys(self, counts):
        self.COUNTS.check_key(counts(a=1, b=1))
        with pytest.raises(DuplicateKeyError, match="'id': 'a'"):
            self.COUNTS.check_key(counts(a=1, b=1).union(counts(a=2)))


class TestScratch:
    def test_cleanup_after_failure_removes_only_scratch_folder(self, spark, tmp_path):
        (tmp_path / "kept.txt").write_text("kept")
        with pytest.raises(ZeroDivisionError), scratch.ScratchFolder(
            spark, str(tmp_path)
        ) as folder:
            assert folder.materialize(spark.range(3)).count() == 3
            raise ZeroDivisionError
        assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]

    def test_materialize_writes_to_shared_folder(self, spark):
        shared_path = Path(files.qualify_path(spark, scratch.shared_folder(spark)))
        assert all(
            Path(file).is_relative_to(shared_path)
            for file in scratch.materialize(spark.range(3)).inputFiles()
        )

    def test_shared_folder_requires_checkpoint_dir_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
        configured_session = SimpleNamespace(
            conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
        )
        assert scratch.shared_folder(configured_session) == "hdfs:///shared"


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_table_with_multiple_upserts_is_shuffled_before_join_on_key(
    spark, settings, tmp_path, adaptive
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def create_table(name: str) -> StoredTable:
        table = StoredTable(
            spark, str(tmp_path), Table(name, "id string, value int", ("id",))
        )
        table.create(spark.range(100).withColumn("value", lit(0)))
        for value in (1, 2):
            table.upsert(
                spark.range(50 * value, 50 * value + 60).withColumn("value", lit(value))
            )
        return table

    lookup_df = create_table("known").read().select("id", lit(True).alias("known"))
    totals_df = (
        create_table("counted")
        .read()
        .groupBy("id")
        .agg(F.sum("value").alias("value"))
        .join(lookup_df, "id", "left")
    )
    assert_rows(totals_df, [(str(n), min(n // 50, 2), True) for n in range(160)])
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("Union")
