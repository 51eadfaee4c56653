"""End-to-end pipelines from raw extracts to published reports and dashboard datasets."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from patentloom.jobs import reports
from patentloom.jobs.etl import build_warehouse, clean_extracts, load_warehouse
from patentloom.jobs.workspace import Root, Workspace
from patentloom.operators.records import create_literal_df, union_all
from patentloom.operators.series import YearBound
from patentloom.plans.companies import IBM_VS_SAMSUNG, MIN_COMPANY_PATENTS, Rivals
from patentloom.plans.countries import MIN_COUNTRY_PATENTS
from patentloom.plans.dashboard import dashboard_datasets
from patentloom.session import run_concurrently
from patentloom.sources.documents import section_schema
from patentloom.sources.extracts import ExtractSource, open_extracts
from patentloom.sources.reports import Output, ReportFolder, open_reports
from patentloom.warehouse import Source, StoredWarehouse, open_warehouse
from patentloom.warehouse.bucketed import for_many_analyses
from patentloom.warehouse.schema import TABLES

logger = logging.getLogger(__name__)

Report = Callable[[SparkSession, Source, Output], DataFrame]

DEFAULT_ANALYSES = (
    "core",
    "cpc",
    "weighted",
    "displacement",
    "geopolitical",
    "trends",
    "country",
    "company",
    "fin",
    "trend-other",
)
DASHBOARD_ANALYSES = (
    "core",
    "weighted",
    "displacement",
    "geopolitical",
    "country",
    "company",
    "trend-other",
    "forecast",
)

_RUN_SUMMARY_SCHEMA = "kind string, name string, position int, produced bigint"


@dataclass(frozen=True)
class ReportOptions:
    """Corpus-specific report settings. The defaults suit the full set of granted US patents."""

    rivals: Rivals = IBM_VS_SAMSUNG
    min_company_patents: int = MIN_COMPANY_PATENTS
    min_country_patents: int = MIN_COUNTRY_PATENTS


def report_jobs(options: ReportOptions = ReportOptions()) -> dict[str, Report]:
    """Return a mapping of analysis keys to report jobs."""
    return {
        "core": reports.core_report,
        "cpc": reports.cpc_report,
        "weighted": reports.weighted_report,
        "displacement": reports.displacement_report,
        "geopolitical": reports.geopolitical_report,
        "trends": reports.trend_report,
        "country": partial(
            reports.country_report, min_patents=options.min_country_patents
        ),
        "company": partial(
            reports.company_report,
            rivals=options.rivals,
            min_patents=options.min_company_patents,
        ),
        "fin": reports.guard_report,
        "trend-other": reports.media_energy_report,
        "forecast": reports.linear_forecast_report,
        "impact-forecast": reports.impact_forecast_report,
    }


def parse_analyses(analyses: str | Sequence[str] | None) -> list[str]:
    """Parse keys from a list or comma-separated string, defaulting to ``DEFAULT_ANALYSES``. Raise on unknown keys."""
    if not analyses:
        return list(DEFAULT_ANALYSES)
    parts = analyses.split(",") if isinstance(analyses, str) else analyses
    keys = [part.strip() for part in parts if part.strip()]
    if unknown := [key for key in keys if key not in report_jobs()]:
        raise ValueError(
            f"unknown analyses: {', '.join(unknown)}; choose from {', '.join(report_jobs())}"
        )
    return keys


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    analyses: str | Sequence[str] | None = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Publish the selected reports in order, stopping at the first failure. Return the CSV file count per report."""
    keys = parse_analyses(analyses)
    jobs = report_jobs(options)
    summary_rows = []
    with for_many_analyses(open_warehouse(spark, source)) as warehouse:
        for position, key in enumerate(keys, start=1):
            logger.info("publishing %s", key)
            folder = ReportFolder(spark, output)
            jobs[key](spark, warehouse, folder)
            file_count = len(folder.tables_written)
            summary_rows.append(
                {
                    "kind": "analysis",
                    "name": key,
                    "position": position,
                    "produced": file_count,
                }
            )
    return create_literal_df(spark, summary_rows, _RUN_SUMMARY_SCHEMA)


def run_end_to_end(
    spark: SparkSession,
    raw: ExtractSource,
    root: Root = None,
    analyses: str | Sequence[str] | None = None,
    skip_analysis: bool = False,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Clean the extracts, load the warehouse, and publish the selected reports from the stored tables.

    The six cleaned tables are only used by the load step, so they are staged as gzipped CSV part files.
    Returns one row per table with its row count, and one row per analysis with its CSV file count.
    """
    keys = parse_analyses(analyses)
    folder = open_extracts(spark, raw)
    workspace = Workspace.at(spark, root)
    clean_extracts(spark, folder, workspace.root, compression="gzip")
    load_warehouse(spark, folder, workspace.root)
    warehouse = StoredWarehouse(spark, workspace.warehouse)
    if skip_analysis:
        report_summary_df = create_literal_df(spark, [], _RUN_SUMMARY_SCHEMA)
    else:
        report_summary_df = publish_reports(
            spark, warehouse, workspace.reports, keys, options
        )
    row_count_dfs = [
        getattr(warehouse, table.name).agg(
            lit("table").alias("kind"),
            lit(table.name).alias("name"),
            count("*").alias("produced"),
        )
        for table in TABLES
    ]
    return union_all([report_summary_df, *row_count_dfs])


def publish_event_labels(
    spark: SparkSession, source: Source, root: Root = None
) -> DataFrame:
    """Build the warehouse with its event labels and publish the labelled reports using only the stored tables.

    Returns every ``label`` by ``report``, ``topic`` and ``year``, read back from the published documents.
    """
    workspace = Workspace.at(spark, root)
    build_warehouse(spark, source, workspace.root)
    jobs = (reports.country_report, reports.guard_report, reports.media_energy_report)
    folder = ReportFolder(spark, workspace.reports)
    run_concurrently(spark, lambda job: job(spark, workspace.warehouse, folder), jobs)

    def read_labels(report: str, topic: str, path: str) -> DataFrame:
        document_df = folder.read_document(
            report, section_schema(path, "map<string, string>")
        )
        return document_df.select(lit(report), lit(topic), explode(path)).toDF(
            "report", "topic", "year", "label"
        )

    sections = [
        (report, *section)
        for report, topics in reports.EVENT_SECTIONS.items()
        for section in topics.items()
    ]
    return union_all(read_labels(*section) for section in sections).withColumn(
        "year", col("year").cast("int")
    )


def refresh_dashboard(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    start_year: YearBound = None,
    end_year: YearBound = None,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Publish the dashboard's reports concurrently and return its datasets."""
    folder = open_reports(spark, output)
    jobs = report_jobs(options)
    tables = ("inventors", "companies", "cpc", "cpc_detail", "patent_citations")
    views = (
        "authorship",
        "ownership",
        "inventor_names",
        "patent_titles",
        "patent_years",
    )
    with open_warehouse(spark, source).sharing(*views, *tables) as base, base.sharing(
        "origins"
    ) as warehouse:
        run_concurrently(
            spark, lambda key: jobs[key](spark, warehouse, folder), DASHBOARD_ANALYSES
        )
    return dashboard_datasets(spark, folder.path, start_year, end_year, options.rivals)
