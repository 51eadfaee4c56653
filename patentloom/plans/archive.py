"""Queries over an archive of previously published reports.

The archive is a table, ``report_files.parquet``, with one file per row: ``file_id``, ``run_id`` (the
folder it was published to), ``file_name`` and ``content``. Any file may be missing or malformed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from patentloom.functions.labels import SECTION_TITLES, section_label_or_code
from patentloom.functions.text import to_number
from patentloom.operators.records import last_record
from patentloom.operators.series import YearBound, clamp_years
from patentloom.sources.documents import (
    parse_documents,
    parse_records,
    scan_csv_documents,
    scan_section,
)
from patentloom.warehouse.schema import FIRST_PLAUSIBLE_YEAR

MAIN_REPORT = "report.json"
SECTION_REPORT = "cpc_report.json"

# The last selectable year when a report has no yearly trend.
DEFAULT_LAST_YEAR = 2024

# Typical start and end URL parameters: omitted, reversed and non-numeric.
TYPICAL_REQUESTS = {
    "none": (None, None),
    "reversed": ("2019", "1800"),
    "invalid": ("2022", "soon"),
}

_TREND_FIELDS = {
    "year": "int",
    "patents": "double",
    "growth_pct": "double",
    "rolling_5yr_avg": "double",
}
_SECTION_COUNT_FIELDS = {"cpc_section": "string", "decade": "int", "patents": "bigint"}
SECTION_LEADER_FIELDS = {
    "cpc_section": "string",
    "company_name": "string",
    "patents": "bigint",
}
_AI_PROJECTION_FIELDS = {
    "year": "int",
    "us_projected": "bigint",
    "cn_projected": "bigint",
}


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived files of all runs."""
    schema = "file_id bigint, run_id bigint, file_name string, content string"
    return spark.read.schema(schema).parquet(f"{archive_dir}/report_files.parquet")


def _parse_latest_main_reports(documents: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse each run's latest complete main report into ``extra_fields`` and a ``trend`` of valid yearly records."""
    schema = "struct<{}>".format(
        ", ".join(["yearly_trends array<string>", *extra_fields])
    )
    records = parse_records(col("content.yearly_trends"), _TREND_FIELDS)
    valid = F.filter(
        records,
        lambda record: record["year"].isNotNull() & record["patents"].isNotNull(),
    )
    reports = parse_documents(documents.filter(col("file_name") == MAIN_REPORT), schema)
    return last_record(
        reports.select("run_id", "file_id", "content.*", valid.alias("trend")),
        ["run_id"],
        "file_id",
    )


def _year_bounds() -> tuple[Column, Column]:
    min_year = greatest(array_min("trend.year"), lit(FIRST_PLAUSIBLE_YEAR))
    return min_year, coalesce(array_max("trend.year"), lit(DEFAULT_LAST_YEAR))


def _with_year_range(reports: DataFrame, start: YearBound, end: YearBound) -> DataFrame:
    start_year, end_year = clamp_years(start, end, *_year_bounds())
    return reports.withColumns({"start_year": start_year, "end_year": end_year})


def _trend_in_range() -> Column:
    return F.filter(
        "trend",
        lambda record: record["year"].between(col("start_year"), col("end_year")),
    )


def extract_yearly_trend(
    documents: DataFrame, start: YearBound = None, end: YearBound = None
) -> DataFrame:
    """Extract each run's stored yearly trend within a year range. Growth and rolling means are not recomputed."""
    reports = _with_year_range(_parse_latest_main_reports(documents), start, end)
    return reports.select(
        "run_id", "start_year", "end_year", inline(_trend_in_range())
    ).drop("position")


def headlines(
    documents: DataFrame, start: YearBound = None, end: YearBound = None
) -> DataFrame:
    """Extract each run's stored total and peak year, and its latest yearly record within a year range."""
    reports = _parse_latest_main_reports(
        documents,
        "total_patents string",
        "peak_year struct<year: string, patents: string>",
    )
    sortable_records = transform(
        _trend_in_range(),
        lambda record: struct(
            record["year"], record["position"], record.alias("record")
        ),
    )
    return (
        _with_year_range(reports, start, end)
        .withColumn("latest", array_max(sortable_records)["record"])
        .select(
            "run_id",
            to_number(col("total_patents"), "bigint").alias("total_patents"),
            to_number(col("peak_year.year"), "int").alias("peak_year"),
            to_number(col("peak_year.patents"), "bigint").alias("peak_year_patents"),
            col("latest.year").alias("latest_year"),
            col("latest.patents").try_cast("bigint").alias("latest_year_patents"),
            col("latest.rolling_5yr_avg")
            .try_cast("bigint")
            .alias("latest_rolling_5yr_avg"),
        )
    )


def resolve_year_ranges(
    documents: DataFrame, requests: Mapping[str, tuple[YearBound, YearBound]]
) -> DataFrame:
    """Return each run's selectable years, ``year_min`` to ``year_max``, and the resolved range per ``request``."""
    min_year, max_year = _year_bounds()
    ranges = [
        struct(lit(name), min_year, max_year, *clamp_years(*bounds, min_year, max_year))
        for name, bounds in requests.items()
    ]
    schema = "array<struct<request: string, year_min: int, year_max: int, start_year: int, end_year: int>>"
    return _parse_latest_main_reports(documents).select(
        "run_id", inline(array(*ranges).cast(schema))
    )


def extract_section_counts(documents: DataFrame) -> DataFrame:
    """Extract each run's patent counts per section, overall and by decade, preferring the main report if it has any."""
    array_cols = ("cpc_sections", "cpc_growth_by_decade")
    file_name = col("file_name")
    reports = documents.filter(file_name.isin(MAIN_REPORT, SECTION_REPORT))
    priority = struct(file_name == MAIN_REPORT, "file_id").alias("priority")
    candidates = (
        parse_documents(
            reports, ", ".join(f"{name} array<string>" for name in array_cols)
        )
        .select("run_id", file_name.alias("source_file"), priority, "content.*")
        .filter(greatest(*map(array_size, array_cols)) > 0)
    )
    is_by_decade = col("section") == "cpc_growth_by_decade"
    return (
        last_record(candidates, ["run_id"], "priority")
        .unpivot(["run_id", "source_file"], list(array_cols), "section", "records")
        .select("*", inline(parse_records(col("records"), _SECTION_COUNT_FIELDS)))
        .dropna(subset=["cpc_section", "patents"])
        .filter(~is_by_decade | (col("decade") >= FIRST_PLAUSIBLE_YEAR))
        .withColumn("decade", when(is_by_decade, col("decade")))
        .select("run_id", "section", "position", "source_file", *_SECTION_COUNT_FIELDS)
    )


def section_leaders(documents: DataFrame) -> DataFrame:
    """Extract each run's top company per section with the section's full title, dropping incomplete records."""
    csv_files = documents.filter(col("file_name") == "cpc_top_companies.csv")
    label = section_label_or_code(col("cpc_section"), SECTION_TITLES).alias(
        "cpc_section_label"
    )
    records = scan_csv_documents(csv_files, SECTION_LEADER_FIELDS).dropna(
        subset=list(SECTION_LEADER_FIELDS)
    )
    return records.select("run_id", "cpc_section", label, "company_name", "patents")


def dashboard_trend_window(
    spark: SparkSession,
    archive_dir: str,
    start: YearBound = 1800,
    end: YearBound = 2019,
) -> DataFrame:
    """Return the yearly trend of each archived run, by default up to the last complete filing year."""
    return extract_yearly_trend(read_archive(spark, archive_dir), start, end)


def dashboard_headlines(
    spark: SparkSession,
    archive_dir: str,
    start: YearBound = 1900,
    end: YearBound = 2019,
) -> DataFrame:
    """Return the headline metrics of each archived run, by default up to the last complete filing year."""
    return headlines(read_archive(spark, archive_dir), start, end)


def dashboard_controls(
    spark: SparkSession,
    archive_dir: str,
    requests: Mapping[str, tuple[YearBound, YearBound]] = TYPICAL_REQUESTS,
) -> DataFrame:
    """Return each archived run's year selector values for each named request, with the CPC section legend."""
    legend = lit(list(SECTION_TITLES.values()))
    return resolve_year_ranges(read_archive(spark, archive_dir), requests).withColumn(
        "cpc_legend", legend
    )


def scan_report_sections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the patent counts per CPC section for each archived run."""
    return extract_section_counts(read_archive(spark, archive_dir))


def scan_report_csv(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top company per CPC section for each archived run."""
    return section_leaders(read_archive(spark, archive_dir))


def archived_ai_projections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the AI projection published by each archived run, to track how the forecast has changed."""
    reports = read_archive(spark, archive_dir).filter(
        col("file_name") == "predictive_report.json"
    )
    projections = scan_section(reports, "p1_ai_race.projection", _AI_PROJECTION_FIELDS)
    return projections.dropna(subset=["year"]).select(
        "run_id", "position", *_AI_PROJECTION_FIELDS
    )
