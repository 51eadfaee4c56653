"""Publish reports to a folder as single CSV files and strict JSON documents.

Reports are read by people and dashboards, so each is one sorted file. Tasks sort and serialize the rows
into part files, which are then concatenated in order. Use ``write_delimited`` for bulk output.

A document with long tables also gets an outline under ``.outlines``: a copy with those arrays
left empty, so its other sections can be read without loading the long tables into memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import compress
from os import PathLike
from typing import NamedTuple
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    create_map,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from patentloom.functions.strict_json import nullify_non_finite
from patentloom.operators.ranking import Order
from patentloom.session import run_concurrently
from patentloom.sources.delimited import COMMA, get_csv_options
from patentloom.storage import files
from patentloom.storage.files import FilePart
from patentloom.storage.scratch import (
    ScratchFolder,
    new_scratch_path,
    pin_physical_plan,
)

# These columns are implied by the file's row order, so they are not written.
_POSITION_COLUMNS = ("position", "quality_position")

_KEEP_NULLS = {"ignoreNullFields": "false"}
_ITEM_SEPARATOR = ",\n"


class JsonEntries(NamedTuple):
    """A small DataFrame to publish as a JSON object, with one key-value pair per row."""

    rows: DataFrame
    key: str
    value: str


class _SerializedRows(NamedTuple):
    """A source ``table`` and its JSON ``texts``, one array element or object member per row."""

    table: DataFrame
    texts: DataFrame


class ReportFolder:
    """A report output folder. Files are staged and then renamed into place, so readers never see partial writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables_written: list[str] = []
        self._long_tables: WeakSet[DataFrame] = WeakSet()

    def write_table(self, name: str, df: DataFrame, order_by: Order) -> DataFrame:
        """Write ``<name>.csv`` in the given order and return the rows read back with a ``position`` column.

        Sorting runs in a single task, so use this for bounded tables, such as a top ten or one row per year.
        Building documents and summaries from the returned DataFrame avoids recomputing the analysis.
        """
        sorted_df = (
            df.repartition(1).sortWithinPartitions(*order_by).drop(*_POSITION_COLUMNS)
        )
        written_df = self.spark.read.options(**get_csv_options(COMMA)).csv(
            self._write_csv(name, sorted_df), sorted_df.schema
        )
        return written_df.withColumn(
            "position", (monotonically_increasing_id() + 1).cast("int")
        )

    def write_long_table(self, name: str, df: DataFrame, order_by: Order) -> DataFrame:
        """Write a table of any size to ``<name>.csv`` using a range-partitioned sort, and return the sorted rows."""
        sorted_df = pin_physical_plan(df.orderBy(*order_by).drop(*_POSITION_COLUMNS))
        self._write_csv(name, sorted_df)
        self._long_tables.add(sorted_df)
        return sorted_df

    def write_document(self, name: str, layout: Mapping[str, object]) -> None:
        """Write ``layout`` to ``<name>.json``, serializing DataFrames returned by this folder as arrays of records."""
        with ScratchFolder(self.spark, self.path) as scratch:

            def render_fragment(
                fragment: str | _SerializedRows,
            ) -> list[str | FilePart]:
                if isinstance(fragment, str):
                    return [fragment]
                fragment.texts.write.text(
                    staging_dir := scratch.new_path(), lineSep=_ITEM_SEPARATOR
                )
                if not (parts := files.parts(self.spark, staging_dir)):
                    return []
                return [
                    *parts[:-1],
                    FilePart(parts[-1].path, parts[-1].length - len(_ITEM_SEPARATOR)),
                    "\n",
                ]

            fragments = [*_iter_json_fragments(layout), "\n"]
            rendered = run_concurrently(self.spark, render_fragment, fragments)
            self._publish(
                f"{name}.json", [part for parts in rendered for part in parts], scratch
            )
            outline_mask = [
                isinstance(fragment, str) or fragment.table not in self._long_tables
                for fragment in fragments
            ]
            if not all(outline_mask):
                outline_path = self._outline(f"{name}.json")
                files.make_folder(
                    self.spark, f"{self.path}/{outline_path.rpartition('/')[0]}"
                )
                self._publish(
                    outline_path,
                    [
                        part
                        for parts in compress(rendered, outline_mask)
                        for part in parts
                    ],
                    scratch,
                )

    def without_long_tables(self, file_name: str) -> str:
        """Return the path of a document's outline, or of the full document if the outline is missing or stale."""
        outline_path = f"{self.path}/{self._outline(file_name)}"
        return (
            outline_path
            if files.exists(self.spark, outline_path)
            else f"{self.path}/{file_name}"
        )

    def read_document(self, name: str, schema: str) -> DataFrame:
        """Read ``<name>.json`` as a single row. The streaming parser skips fields that are not in ``schema``."""
        reader = self.spark.read.schema(StructType.fromDDL(schema))
        return reader.json(f"{self.path}/{name}.json", multiLine=True, mode="FAILFAST")

    def _outline(self, file_name: str) -> str:
        version = files.get_file_version(self.spark, f"{self.path}/{file_name}")
        return f".outlines/{version}/{file_name}"

    def _write_csv(self, name: str, sorted_df: DataFrame) -> str:
        with ScratchFolder(self.spark, self.path) as scratch:
            sorted_df.write.options(**get_csv_options(COMMA)).csv(
                staging_dir := scratch.new_path(), header=False
            )
            header = COMMA.join(sorted_df.columns) + "\n"
            path = self._publish(
                f"{name}.csv", [header, *files.parts(self.spark, staging_dir)], scratch
            )
        self.tables_written.append(name)
        return path

    def _publish(
        self, file_name: str, parts: list[str | FilePart], scratch: ScratchFolder
    ) -> str:
        temp_path = scratch.new_path()
        target_path = f"{self.path}/{file_name}"
        files.concatenate(self.spark, parts, temp_path)
        files.move(self.spark, temp_path, target_path)
        return target_path


# Report destination: a path, a ReportFolder, or None for a new folder on shared storage.
Output = str | PathLike | ReportFolder | None


def open_reports(spark: SparkSession, output: Output) -> ReportFolder:
    """Resolve ``output`` to a :class:`ReportFolder`."""
    if isinstance(output, ReportFolder):
        return output
    return ReportFolder(spark, str(output or new_scratch_path(spark, "reports")))


def _iter_json_fragments(
    node: object, indent: str = ""
) -> Iterator[str | _SerializedRows]:
    """Yield a layout's JSON fragments: literal strings, and tables with one serialized element or member per row."""
    child_indent = f"{indent}  "

    def serialize_rows(df: DataFrame, json_col: Column) -> _SerializedRows:
        return _SerializedRows(
            df, nullify_non_finite(df).select(concat(lit(child_indent), json_col))
        )

    if isinstance(node, Mapping):
        yield "{\n"
        for index, (key, value) in enumerate(node.items()):
            yield f"{_ITEM_SEPARATOR if index else ''}{child_indent}{json.dumps(str(key), ensure_ascii=False)}: "
            yield from _iter_json_fragments(value, child_indent)
        yield f"\n{indent}}}"
    elif isinstance(node, DataFrame):
        record = to_json(
            struct(*(name for name in node.columns if name not in _POSITION_COLUMNS)),
            _KEEP_NULLS,
        )
        yield from ("[\n", serialize_rows(node, record), f"{indent}]")
    elif isinstance(node, JsonEntries):
        sorted_df = node.rows.repartition(1).sortWithinPartitions(node.key)
        member = regexp_replace(
            to_json(create_map(node.key, node.value)), r"\A\{|\}\z", ""
        )
        yield from ("{\n", serialize_rows(sorted_df, member), f"{indent}}}")
    else:
        yield json.dumps(node, ensure_ascii=False, allow_nan=False)
