"""Datasets for the dashboard's charts, tables and summary metrics, built from published reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    from_json,
    inline_outer,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from patentloom.functions.labels import SECTION_TITLES, section_label_or_code
from patentloom.functions.strict_json import is_strict_document, to_strict_json
from patentloom.functions.text import null_if_missing, to_number
from patentloom.operators.records import create_literal_df, union_all
from patentloom.operators.series import YearBound
from patentloom.plans import archive
from patentloom.plans.companies import IBM_VS_SAMSUNG, Rivals
from patentloom.sources.delimited import COMMA, scan_text
from patentloom.sources.documents import read_documents, cast_columns
from patentloom.sources.reports import ReportFolder
from patentloom.sources.stitching import RECORD_ORDER
from patentloom.storage import files
from patentloom.storage.scratch import pin_physical_plan


class Dataset(NamedTuple):
    """Source location and field mapping for a dashboard dataset.

    ``origin`` is a CSV file, ``<JSON file>#<dotted path>``, or one of the derived tables below.
    ``label`` and ``detail`` name the label and description fields; ``values`` lists the numeric fields.
    A record is dropped if its label or any of the first ``required`` values is null.
    """

    dataset: str
    origin: str
    values: Sequence[str]
    label: str = "year"
    detail: str | None = None
    required: int = 0


_DATASET_SCHEMA = "dataset string, origin string, values array<string>, label string, detail string, required int"

DATASETS = (
    Dataset(
        "overall_figures",
        "headlines",
        ["total_patents", "peak_year", "peak_year_patents"],
        label="origin",
    ),
    Dataset(
        "latest_figures",
        "headlines",
        ["latest_year_patents", "latest_rolling_5yr_avg"],
        label="latest_year",
    ),
    Dataset(
        "year_range",
        "year_range",
        ["year_min", "year_max", "start_year", "end_year"],
        label="origin",
    ),
    Dataset("cpc_legend", "legend", [], label="title", detail="cpc_section"),
    Dataset("trend", "trend", ["patents", "rolling_5yr_avg", "growth_pct"]),
    Dataset(
        "cpc_sections", "cpc_sections", ["patents"], label="title", detail="cpc_section"
    ),
    Dataset(
        "cpc_growth_by_decade",
        "cpc_growth_by_decade",
        ["patents"],
        label="title",
        detail="cpc_section",
    ),
    Dataset(
        "cpc_top_companies",
        "section_leaders",
        ["patents"],
        label="company_name",
        detail="cpc_section_label",
    ),
    Dataset(
        "top_companies_raw",
        "report.json#top_companies",
        ["patents"],
        label="name",
        required=1,
    ),
    Dataset(
        "top_inventors_raw",
        "report.json#top_inventors",
        ["patents"],
        label="name",
        required=1,
    ),
    Dataset(
        "top_countries",
        "report.json#top_countries",
        ["patents"],
        label="country",
        required=1,
    ),
    Dataset(
        "inventor_company_pairs",
        "report.json#inventor_company_pairs",
        ["shared_patents", "inventor_patents", "company_patents"],
        label="inventor_name",
        detail="company_name",
    ),
    Dataset(
        "top_inventor_per_country",
        "report.json#top_inventor_per_country",
        ["patents"],
        label="inventor_name",
        detail="country",
    ),
    Dataset(
        "top_companies_weighted",
        "weighted_report.json#weighted_companies_citations",
        ["avg_citations_per_patent"],
        label="name",
        required=1,
    ),
    Dataset(
        "top_inventors_weighted",
        "weighted_report.json#weighted_inventors_hindex",
        ["h_index"],
        label="name",
        required=1,
    ),
    Dataset(
        "smartphones_vs_telephony",
        "displacement_report.json#diag_smartphones_vs_telephony",
        ["wireless_patents", "telephony_patents"],
    ),
    Dataset(
        "ev_vs_combustion",
        "displacement_report.json#diag_ev_vs_combustion",
        ["ev_patents", "combustion_patents"],
    ),
    Dataset(
        "ai_vs_software",
        "displacement_report.json#diag_ai_vs_software",
        ["ai_patents", "software_patents"],
    ),
    Dataset(
        "us_vs_china",
        "geopolitical_report.json#geo_us_vs_china_overall",
        ["us_patents", "cn_patents"],
    ),
    Dataset(
        "korea_vs_japan",
        "geopolitical_report.json#geo_korea_vs_japan_h01l",
        ["jp_h01l", "kr_h01l"],
    ),
    Dataset(
        "trade_war",
        "geopolitical_report.json#geo_trade_war_semiconductors",
        ["us_h01l", "cn_h01l", "kr_h01l", "tw_h01l", "jp_h01l"],
    ),
    Dataset(
        "streaming_vs_optical",
        "media_streaming_vs_optical.csv",
        ["streaming_patents", "optical_disc_patents"],
        required=2,
    ),
    Dataset(
        "renewables_vs_fossil",
        "energy_renewables_vs_fossil.csv",
        ["total_renewable_patents", "fossil_extraction_patents"],
        required=2,
    ),
    Dataset(
        "battery_vs_oil",
        "energy_battery_vs_oil.csv",
        ["battery_patents", "oil_extraction_patents"],
        required=2,
    ),
    Dataset("china_growth", "country_china_growth.csv", ["cn_patents"], required=1),
    Dataset(
        "innovation_efficiency",
        "country_innovation_efficiency.csv",
        [
            "total_patents",
            "avg_citations_per_patent",
            "total_citations",
            "max_citations",
        ],
        label="country",
        detail="quadrant",
        required=2,
    ),
    Dataset(
        "method",
        "predictive_report.json#methodology",
        ["forecast_to"],
        label="model",
        detail="training_window",
    ),
    Dataset(
        "method_limitation",
        "predictive_report.json#methodology",
        [],
        label="limitation",
    ),
    Dataset(
        "ai_crossover",
        "predictive_report.json#p1_ai_race",
        ["predicted_crossover_year"],
        label="description",
    ),
    Dataset(
        "ai_history",
        "predictive_report.json#p1_ai_race.historical",
        ["us_ai_patents", "cn_ai_patents"],
    ),
    Dataset(
        "ai_projection",
        "predictive_report.json#p1_ai_race.projection",
        ["us_projected", "cn_projected"],
    ),
    Dataset(
        "energy_crossover",
        "predictive_report.json#p2_energy_future",
        ["predicted_crossover_year"],
        label="description",
    ),
    Dataset(
        "energy_history",
        "predictive_report.json#p2_energy_future.historical",
        ["fossil_patents", "total_renewable_patents"],
    ),
    Dataset(
        "energy_projection",
        "predictive_report.json#p2_energy_future.projection",
        ["fossil_projected", "renewable_projected"],
    ),
)


def dashboard_datasets(
    spark: SparkSession,
    reports: str,
    start: YearBound = None,
    end: YearBound = None,
    rivals: Rivals = IBM_VS_SAMSUNG,
) -> DataFrame:
    """Build all datasets from the ``reports`` directory, one row per data point. Missing reports yield no rows.

    Each row has ``dataset``, the record's ``position``, ``label``, ``detail`` and ``year``, and one numeric
    field as ``series`` and ``value``. ``start`` and ``end`` filter the trend and its latest-year metrics.
    """
    volume_cols = [f"{prefix}_patents" for prefix in rivals.prefixes]
    datasets = [
        *DATASETS,
        Dataset(
            "company_rivalry", f"company_{rivals.title}.csv", volume_cols, required=2
        ),
    ]
    dataset_specs = broadcast(
        create_literal_df(
            spark, (dataset._asdict() for dataset in datasets), _DATASET_SCHEMA
        )
    )
    documents = _read_json_reports(spark, reports)
    csv_files = [
        dataset.origin for dataset in datasets if dataset.origin.endswith(".csv")
    ]
    record_dfs = [
        _extract_json_records(documents, dataset_specs),
        *_build_derived_records(documents, start, end),
        *_read_section_leaders(spark, reports),
        *(
            _read_csv_records(spark, reports, name)
            for name in csv_files
            if files.exists(spark, f"{reports}/{name}")
        ),
    ]
    return _extract_data_points(union_all(record_dfs).join(dataset_specs, "origin"))


def _extract_data_points(records: DataFrame) -> DataFrame:
    """Extract and cast each dataset's fields from the ``record`` string map, then unpivot to one row per series."""
    record = col("record")
    year = to_number(coalesce(record["year"], record["decade"]), "int")
    label = when(col("label") == "year", year.cast("string")).otherwise(
        record[col("label")]
    )
    points = transform(
        "values",
        lambda name: struct(
            name.alias("series"), to_number(record[name]).alias("value")
        ),
    )
    has_required_values = forall(
        F.slice("points", 1, col("required")), lambda point: point["value"].isNotNull()
    )
    return (
        records.withColumns(
            {
                "label": label,
                "detail": record[col("detail")],
                "year": year,
                "points": points,
            }
        )
        .filter(col("label").isNotNull() & has_required_values)
        .select(
            "dataset",
            col("position").cast("int"),
            "label",
            "detail",
            "year",
            inline_outer("points"),
        )
    )


def _read_json_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the JSON reports, skipping their large tables where possible since no dataset reads those from JSON."""
    names = {
        dataset.origin.partition("#")[0]
        for dataset in DATASETS
        if "#" in dataset.origin
    }
    existing_names = [
        name
        for name in sorted({*names, archive.SECTION_REPORT})
        if files.exists(spark, f"{reports_dir}/{name}")
    ]
    paths = list(
        map(ReportFolder(spark, reports_dir).without_long_tables, existing_names)
    )
    return read_documents(spark, paths or reports_dir, "*.json")


def _extract_json_records(documents: DataFrame, dataset_specs: DataFrame) -> DataFrame:
    origins = dataset_specs.select(
        "origin", substring_index("origin", "#", 1).alias("file_name")
    ).distinct()
    section = expr("get_json_object(content, '$.' || substring_index(origin, '#', -1))")
    json_array = when(
        section.startswith("{"), concat(lit("["), section, lit("]"))
    ).otherwise(section)
    return (
        documents.withColumn("content", to_strict_json(col("content")))
        .filter(is_strict_document(col("content")))
        .join(origins, "file_name")
        .select(
            "origin",
            posexplode(from_json(json_array, "array<map<string, string>>")).alias(
                "index", "record"
            ),
        )
        .select("origin", (col("index") + 1).alias("position"), "record")
    )


def _read_csv_records(
    spark: SparkSession, reports_dir: str, file_name: str
) -> DataFrame:
    records = scan_text(spark, f"{reports_dir}/{file_name}", COMMA)
    table = records.coalesce(1).sortWithinPartitions(RECORD_ORDER).drop(RECORD_ORDER)
    return _as_records(
        table.withColumns({name: null_if_missing(name) for name in table.columns}),
        lit(file_name),
    )


def _read_section_leaders(spark: SparkSession, reports_dir: str) -> list[DataFrame]:
    """Read the top companies per CPC section, if the report exists and has the expected columns.

    The report includes all ties and can be large, so it is read and numbered in parallel.
    """
    path = f"{reports_dir}/cpc_top_companies.csv"
    fields = archive.SECTION_LEADER_FIELDS
    if not files.exists(spark, path) or (
        table := scan_text(spark, path, COMMA)
    ).columns != [*fields, RECORD_ORDER]:
        return []
    top_companies = _with_position(
        table.withColumns(cast_columns(fields)).dropna(subset=list(fields))
    )
    label = section_label_or_code(col("cpc_section"), SECTION_TITLES)
    return [
        _as_records(
            top_companies.withColumn("cpc_section_label", label), lit("section_leaders")
        )
    ]


def _with_position(records: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` in file order. Only per-partition row counts are collected to the driver."""
    sorted_records = pin_physical_plan(records.orderBy(RECORD_ORDER).drop(RECORD_ORDER))
    partition_id = spark_partition_id()
    row_counts = dict(
        sorted_records.select(partition_id.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    )
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    return sorted_records.withColumn(
        "position", lit(offsets)[partition_id] + monotonically_increasing_id() % 2**33
    )


def _build_derived_records(
    documents: DataFrame, start: YearBound, end: YearBound
) -> list[DataFrame]:
    """Build the derived tables, which need year range resolution, fallback between reports or section titles."""
    run_documents = documents.withColumns({"run_id": lit(0), "file_id": lit(0)})
    code = col("cpc_section")
    title = when(code == "", "Unknown").otherwise(
        section_label_or_code(code, SECTION_TITLES)
    )
    year_range = archive.resolve_year_ranges(run_documents, {"applied": (start, end)})
    sections = year_range.select(
        explode(lit(list(SECTION_TITLES))).alias("cpc_section")
    )
    return [
        _as_records(year_range, lit("year_range")),
        _as_records(sections.withColumn("title", title), lit("legend")),
        _as_records(archive.headlines(run_documents, start, end), lit("headlines")),
        _as_records(
            archive.extract_yearly_trend(run_documents, start, end).orderBy("year"),
            lit("trend"),
        ),
        _as_records(
            archive.extract_section_counts(run_documents).withColumn("title", title),
            col("section"),
        ),
    ]


def _as_records(report_table: DataFrame, origin: Column) -> DataFrame:
    """Convert the rows of a single report's table to string maps, adding ``position`` in row order if missing."""
    df = report_table.withColumn("origin", origin)
    if "position" not in df.columns:
        df = df.coalesce(1).withColumn("position", monotonically_increasing_id() + 1)
    record = from_json(to_json(struct("*")), "map<string, string>")
    return df.select("origin", "position", record.alias("record"))
