"""Read raw bulk extracts of granted patents from TSV files or their Parquet copies."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from os import PathLike, fspath
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patentloom.functions.text import MISSING_MARKERS
from patentloom.operators.records import clean_records, create_literal_df, last_record
from patentloom.sources.delimited import COMMA, TAB, TextTable, scan_text
from patentloom.sources.stitching import RECORD_ORDER
from patentloom.storage import files

# A record's position in its extract. Deduplication keeps the first record for each ID.
LINE_NO = "line_no"

_SUFFIXES = (".parquet", ".tsv", ".tsv.gz")

Opened = TypeVar("Opened", DataFrame, TextTable)


@dataclass(frozen=True)
class Extract:
    """The string columns to read from an extract. Records missing a required value are dropped."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    ordered: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return self.required + self.optional

    @property
    def schema(self) -> str:
        order_fields = [f"{LINE_NO} bigint"] if self.ordered else []
        return ", ".join(order_fields + [f"{column} string" for column in self.columns])

    def clean(
        self, raw_df: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
    ) -> DataFrame:
        """Return the valid records from a batch or streaming DataFrame of this extract."""
        return clean_records(raw_df, self.required, self.optional, missing_markers)


TITLES = Extract("g_patent", ("patent_id",), ("patent_title",))
GRANTS = Extract("g_patent", ("patent_id",), ("patent_date",))
ABSTRACTS = Extract("g_patent_abstract", ("patent_id",), ("patent_abstract",))
APPLICATIONS = Extract("g_application", ("patent_id",), ("filing_date",))
LOCATIONS = Extract("g_location_disambiguated", ("location_id",), ("disambig_country",))
ASSIGNEES = Extract(
    "g_assignee_disambiguated",
    ("patent_id", "assignee_id"),
    ("disambig_assignee_organization",),
)
INVENTORS = Extract(
    "g_inventor_disambiguated",
    ("patent_id", "inventor_id"),
    ("disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"),
)
CLASSES = Extract("g_cpc_current", ("patent_id", "cpc_section"), ("cpc_type",))
SUBCLASSES = Extract(
    "g_cpc_current", ("patent_id", "cpc_section", "cpc_subclass"), ("cpc_type",)
)
CITATIONS = Extract("g_us_patent_citation", ("citation_patent_id",), ordered=False)
CITATION_PAIRS = Extract(
    "g_us_patent_citation", ("patent_id", "citation_patent_id"), ordered=False
)


class ExtractFolder:
    """A folder with one ``<name>.parquet``, ``<name>.tsv`` or ``<name>.tsv.gz`` per extract."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        missing_markers: Sequence[str] = MISSING_MARKERS,
    ):
        self.spark = spark
        self.folder = folder
        self.name = folder.rstrip("/").rpartition("/")[2]
        self.missing_markers = missing_markers
        self._scans: dict[Hashable, DataFrame | TextTable] = {}
        self._locks: dict[Hashable, Lock] = {}

    def path(self, extract: Extract) -> str | None:
        """Return the extract's path, or None if it does not exist."""
        candidates = (f"{self.folder}/{extract.name}{suffix}" for suffix in _SUFFIXES)
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )

    def raw(self, extract: Extract) -> DataFrame:
        """Read all records without cleaning. Files with no ``line_no`` column fall back to read order."""
        path = self.path(extract)
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no extract {extract.name}")
        if path.endswith(".parquet"):
            return self.spark.read.schema(extract.schema).parquet(path)
        table = self._once(path, lambda: TextTable(self.spark, path, TAB))
        if not extract.ordered:
            return table.scan(extract.columns).drop(RECORD_ORDER)
        if LINE_NO in table.columns:
            return table.scan([LINE_NO, *extract.columns]).select(
                col(LINE_NO).cast("long"), *extract.columns
            )
        return table.scan(extract.columns).select(
            col(RECORD_ORDER).alias(LINE_NO), *extract.columns
        )

    def records(self, extract: Extract) -> DataFrame:
        """Return records that have all required fields, with other missing values converted to null."""
        return self._once(
            extract, lambda: extract.clean(self.raw(extract), self.missing_markers)
        )

    def _once(self, key: Hashable, open_scan: Callable[[], Opened]) -> Opened:
        """Memoize a scan by key, since opening an extract requires a file listing and, for text, a full pass."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._scans:
                self._scans[key] = open_scan()
            return self._scans[key]


# A path to raw extracts, or an ExtractFolder configured with read options.
ExtractSource = str | PathLike | ExtractFolder


def open_extracts(spark: SparkSession, source: ExtractSource) -> ExtractFolder:
    """Resolve ``source`` to an :class:`ExtractFolder`, using default options if it is a path."""
    return (
        source
        if isinstance(source, ExtractFolder)
        else ExtractFolder(spark, fspath(source))
    )


def read_year_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``event`` label with the highest ID per ``topic`` and ``year``; empty if the lookup is missing."""
    schema = "event_id bigint, topic string, event_year int, label string"
    if files.exists(spark, f"{folder}/year_events.parquet"):
        events = spark.read.schema(schema).parquet(f"{folder}/year_events.parquet")
    elif files.exists(spark, f"{folder}/year_events.csv"):
        exprs = [
            "bigint(event_id) AS event_id",
            "topic",
            "int(event_year) AS event_year",
            "ifnull(label, '') AS label",
        ]
        events = scan_text(spark, f"{folder}/year_events.csv", COMMA).selectExpr(*exprs)
    else:
        events = create_literal_df(spark, [], schema)
    latest_events = last_record(events, ["topic", "event_year"], "event_id")
    return latest_events.select(
        "topic", col("event_year").alias("year"), col("label").alias("event")
    )
