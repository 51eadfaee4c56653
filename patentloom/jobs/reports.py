"""Report jobs. Each writes its CSV files and JSON document, and returns its key findings.

Inputs shared by several of a report's tables are computed once, then the tables are built concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, get

from patentloom.functions.numbers import round_half_even
from patentloom.plans import (
    citations,
    companies,
    countries,
    forecasts,
    leaderboards,
    rivalries,
    technology,
    volume,
)
from patentloom.plans.tables import flat_links_preview
from patentloom.session import run_concurrently
from patentloom.sources.reports import JsonEntries, Output, ReportFolder, open_reports
from patentloom.storage.scratch import materialize
from patentloom.warehouse import Source, Warehouse, open_warehouse

Analysis = Callable[[SparkSession, Source], DataFrame]

# Overrides of the default sort order (position for rankings, year for time series). A "-" prefix means descending.
ROW_ORDER = {
    "solo_vs_team": ("-patents", "inventor_type"),
    "top_company_per_decade": ("decade", "company_name"),
    "inventors_by_country": ("country", "country_rank", "inventor_name"),
    "patents_full_join": ("patent_id", "inventor_id", "company_id"),
    "cpc_sections": ("-patents", "cpc_section"),
    "cpc_growth_by_decade": ("decade", "-patents", "cpc_section"),
    "cpc_top_companies": ("-patents", "cpc_section", "company_name"),
    "weighted_companies_normalized": (
        "-normalized_score",
        "cpc_section",
        "company_name",
    ),
    "country_top3_per_section": ("cpc_section", "rnk", "country"),
    "country_top_per_section": ("-patents", "cpc_section", "country"),
    "company_quality_ranking": ("-avg_citations_per_patent", "position"),
}

# These rankings keep all ties, so their row count is unbounded.
_LONG_TABLES = {
    "inventors_by_country",
    "top_company_per_decade",
    "cpc_top_companies",
    "weighted_companies_normalized",
}

# For each report, maps an event topic to the path of its labels in the JSON document.
EVENT_SECTIONS = {
    "country_report": {"china": "country_china_events"},
    "guard_report": {
        topic: f"policy_annotations.{topic}"
        for topic in ("fintech", "genomics", "ecommerce")
    },
    "media_energy_report": {
        topic: f"policy_annotations.{topic}" for topic in ("media", "energy", "battery")
    },
}

_LINK_TABLES = ("authorship", "ownership")

_SECTION_TABLES = {
    "cpc_sections": technology.cpc_sections,
    "cpc_growth_by_decade": technology.cpc_growth_by_decade,
    "cpc_top_companies": technology.cpc_top_companies,
}


def _write(folder: ReportFolder, name: str, rows: DataFrame) -> DataFrame:
    sort_keys = ROW_ORDER.get(
        name, ["position" if "position" in rows.columns else "year"]
    )
    write = folder.write_long_table if name in _LONG_TABLES else folder.write_table
    return write(
        name, rows, [desc(key[1:]) if key.startswith("-") else key for key in sort_keys]
    )


def _write_all(folder: ReportFolder, **tables: DataFrame) -> dict[str, DataFrame]:
    return dict(
        zip(
            tables,
            run_concurrently(
                folder.spark, lambda name: _write(folder, name, tables[name]), tables
            ),
        )
    )


def _run_all(
    folder: ReportFolder, warehouse: Warehouse, **analyses: Analysis
) -> dict[str, DataFrame]:
    def run_analysis(name: str) -> DataFrame:
        return _write(folder, name, analyses[name](folder.spark, warehouse))

    return dict(zip(analyses, run_concurrently(folder.spark, run_analysis, analyses)))


def _collect_rows_by_key(findings: DataFrame, key: str) -> dict[str, Row]:
    """Collect findings to the driver by ``key``. There is one row per configured series, regardless of input size."""
    return {row[key]: row for row in findings.collect()}


def _get_event_entries(warehouse: Warehouse, topic: str) -> JsonEntries:
    return JsonEntries(
        warehouse.year_events.filter(col("topic") == topic), "year", "event"
    )


def core_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report totals, leaderboards, yearly growth, team sizes and CPC sections. Return a summary of ``report.json``."""
    folder = open_reports(spark, output)
    shared_tables = (
        *_LINK_TABLES,
        "inventors",
        "inventor_names",
        "companies",
        "patent_titles",
        "patent_years",
        "cpc",
    )
    with open_warehouse(spark, source).sharing(*shared_tables) as warehouse:
        tables = _run_all(
            folder,
            warehouse,
            patents_full_join=flat_links_preview,
            country_trends=volume.patents_per_year,
            top_inventors=leaderboards.top_inventors,
            top_companies=leaderboards.top_companies,
            top_countries=leaderboards.top_countries,
            growth_rate=volume.growth_rate,
            solo_vs_team=volume.solo_vs_team,
            top_company_per_decade=leaderboards.top_company_per_decade,
            top_inventor_per_country=leaderboards.top_inventor_per_country,
            inventor_company_pairs=leaderboards.inventor_company_pairs,
            inventors_by_country=leaderboards.inventors_by_country,
            **_SECTION_TABLES,
        )
        metrics = [volume.total_patents, volume.peak_filing_year]
        total, peak = run_concurrently(
            spark, lambda metric: metric(spark, warehouse).first().asDict(), metrics
        )

    del tables["country_trends"], tables["patents_full_join"]
    sections = {
        "yearly_trends" if name == "growth_rate" else name: table
        for name, table in tables.items()
    }
    folder.write_document("report", {**total, "peak_year": peak, **sections})

    summary_schema = """
        total_patents bigint,
        peak_year struct<year: int, patents: bigint>,
        top_inventors array<struct<name: string>>,
        top_companies array<struct<name: string>>,
        top_countries array<struct<country: string>>
    """
    return folder.read_document("report", summary_schema).select(
        "total_patents",
        col("peak_year.year").alias("peak_year"),
        col("peak_year.patents").alias("peak_year_patents"),
        get("top_inventors.name", 0).alias("top_inventor"),
        get("top_companies.name", 0).alias("top_company"),
        get("top_countries.country", 0).alias("top_country"),
    )


def cpc_report(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Report patent counts and top companies per CPC section. Return the top three sections per decade."""
    folder = open_reports(spark, output)
    with open_warehouse(spark, source).sharing("cpc") as warehouse:
        tables = _run_all(folder, warehouse, **_SECTION_TABLES)
    folder.write_document("cpc_report", tables)
    return technology.select_top_sections(tables["cpc_growth_by_decade"])


def weighted_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report citation-weighted rankings. Return the top inventors by patent count and by h-index, side by side."""
    folder = open_reports(spark, output)
    with open_warehouse(spark, source).sharing(
        *_LINK_TABLES, "inventor_names", "companies", "patent_citations"
    ) as warehouse:
        tables = _run_all(
            folder,
            warehouse,
            weighted_inventors_hindex=citations.weighted_inventors_hindex,
            weighted_inventors_raw=citations.weighted_inventors_raw,
            weighted_companies_citations=citations.weighted_companies_citations,
            weighted_companies_normalized=citations.weighted_companies_normalized,
        )
    folder.write_document("weighted_report", tables)
    return citations.align_rankings(
        tables["weighted_inventors_raw"], tables["weighted_inventors_hindex"]
    )


def geopolitical_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report country rivalries. Return the year China first led the US and the Korea-Japan chip share correlation."""
    folder = open_reports(spark, output)
    with open_warehouse(spark, source).sharing("origins", "patent_years") as warehouse:
        tables = _run_all(
            folder,
            warehouse,
            geo_us_vs_china_overall=countries.geo_us_vs_china_overall,
            geo_trade_war_semiconductors=countries.geo_trade_war_semiconductors,
            geo_korea_vs_japan_h01l=countries.geo_korea_vs_japan_h01l,
        )
    findings = countries.summarize_country_rivalry(
        tables["geo_us_vs_china_overall"], tables["geo_korea_vs_japan_h01l"]
    )
    (correlation,) = findings.select("korea_japan_correlation").first()
    folder.write_document(
        "geopolitical_report", {**tables, "geo_korea_japan_correlation": correlation}
    )
    return findings


def country_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    min_patents: int = countries.MIN_COUNTRY_PATENTS,
) -> DataFrame:
    """Report China's growth, section leaders and efficiency. Return China's filings before and after two policies."""
    folder = open_reports(spark, output)
    with open_warehouse(spark, source).sharing("origins", "patent_years") as warehouse:
        tables = _run_all(
            folder,
            warehouse,
            country_china_growth=countries.country_china_growth,
            country_top3_per_section=countries.country_leaders_per_section,
            country_innovation_efficiency=partial(
                countries.country_innovation_efficiency, min_patents=min_patents
            ),
        )
    top_per_section = (
        tables["country_top3_per_section"].filter(col("rnk") == 1).drop("rnk")
    )
    tables |= _write_all(folder, country_top_per_section=top_per_section)
    findings = countries.compute_policy_effects(tables["country_china_growth"])
    by_policy = _collect_rows_by_key(findings, "policy")
    folder.write_document(
        "country_report",
        {
            **tables,
            "country_china_events": _get_event_entries(warehouse, "china"),
            **{
                f"country_china_{policy}_multiplier": effect.multiplier
                for policy, effect in by_policy.items()
            },
        },
    )
    return findings


def company_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    rivals: companies.Rivals = companies.IBM_VS_SAMSUNG,
    min_patents: int = companies.MIN_COMPANY_PATENTS,
) -> DataFrame:
    """Report on two rivals, the largest companies and Korea vs. China. Return the volume-quality correlations."""
    folder = open_reports(spark, output)
    shared_tables = ("ownership", "companies", "patent_years", "patent_citations")
    with open_warehouse(spark, source).sharing(*shared_tables) as warehouse:
        analyses = {
            f"company_{rivals.title}": partial(
                companies.company_rivalry, rivals=rivals
            ),
            "company_volume_vs_quality": partial(
                companies.company_volume_vs_quality, min_patents=min_patents
            ),
            "company_kr_vs_cn_citations": companies.company_kr_vs_cn_citations,
        }
        rivalry, volume_ranking, kr_vs_cn = _run_all(
            folder, warehouse, **analyses
        ).values()
    quality_ranking = _write(folder, "company_quality_ranking", volume_ranking)

    rounded_avgs = {
        name: round_half_even(col(name), 2) for name in ("early_avg", "late_avg")
    }
    summaries = _collect_rows_by_key(
        companies.summarize_rivalry(rivalry, rivals).withColumns(rounded_avgs),
        "company",
    )
    metrics = {}
    for name, prefix in zip(rivals.names, rivals.prefixes):
        metrics[f"{prefix}_peak_patent_year"] = summaries[name].peak_year
        metrics[f"{prefix}_quality_direction"] = summaries[name].direction
        for column, (first, last) in {
            "early_avg": companies.EARLY_YEARS,
            "late_avg": companies.LATE_YEARS,
        }.items():
            metrics[f"{prefix}_avg_citations_{first}_{last}"] = summaries[name][column]

    findings = companies.correlate_volume_and_quality(volume_ranking, kr_vs_cn)
    by_analysis = _collect_rows_by_key(findings, "analysis")
    folder.write_document(
        "company_report",
        {
            "rivals": dict(zip(rivals.prefixes, rivals.names)),
            rivals.title: rivalry,
            **metrics,
            "volume_vs_quality": volume_ranking,
            "quality_ranking": quality_ranking,
            "volume_quality_correlation": by_analysis["volume_vs_quality"].correlation,
            "kr_vs_cn_citations": kr_vs_cn,
            "kr_cn_correlation": by_analysis["kr_vs_cn"].correlation,
        },
    )
    return findings


def _build_wide_tables(
    series: DataFrame, comparisons: Sequence[rivalries.Rivalry]
) -> dict[str, DataFrame]:
    return {
        rivalry.name: rivalries.pivot_rivalry(series, rivalry)
        for rivalry in comparisons
    }


def _materialize_single_partition(yearly: DataFrame) -> DataFrame:
    """Materialize a small table of yearly series or models. Coalesce to one partition to avoid downstream shuffles."""
    return materialize(yearly).coalesce(1)


def displacement_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report four technologies vs. the incumbents they displace. Return each challenger's crossover year."""
    folder = open_reports(spark, output)
    series = _materialize_single_partition(
        rivalries.rivalry_series(spark, source, rivalries.DISPLACEMENT_RIVALRIES)
    )
    folder.write_document(
        "displacement_report",
        _write_all(
            folder, **_build_wide_tables(series, rivalries.DISPLACEMENT_RIVALRIES)
        ),
    )
    challengers = [
        spec.name
        for rivalry in rivalries.DISPLACEMENT_RIVALRIES
        for spec in rivalry.series
        if spec.rival
    ]
    findings = rivalries.compute_series_diagnostics(
        series, rivalries.DISPLACEMENT_RIVALRIES
    )
    return findings.filter(col("series").isin(challengers)).select(
        "analysis", "crossover_year"
    )


def trend_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report enabling vs. dependent technologies and the wireless forecast. Return peaks, lags and the slope."""
    folder = open_reports(spark, output)
    with open_warehouse(spark, source).sharing("patent_years") as warehouse:
        inputs = [
            rivalries.rivalry_series(spark, warehouse, rivalries.LEAD_LAG_RIVALRIES),
            forecasts.trend_wireless_history(spark, warehouse),
        ]
        series, history = run_concurrently(spark, _materialize_single_partition, inputs)
    tables = _write_all(
        folder,
        **_build_wide_tables(series, rivalries.LEAD_LAG_RIVALRIES),
        trend_wireless_forecast=history,
        trend_wireless_forecast_5yr=forecasts.wireless_forecast(history),
    )
    findings = forecasts.summarize_lead_lag(series, history)
    folder.write_document(
        "trend_report",
        {
            **{
                rivalry.name: tables[rivalry.name]
                for rivalry in rivalries.LEAD_LAG_RIVALRIES
            },
            "trend_wireless_history": tables["trend_wireless_forecast"],
            "trend_wireless_forecast": tables["trend_wireless_forecast_5yr"],
            "trend_lag_analysis": findings.first().asDict(),
        },
    )
    return findings


def guard_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report technology shifts in finance, medicine and retail. Return crossovers, inflection years and multipliers."""
    folder = open_reports(spark, output)
    warehouse = open_warehouse(spark, source)
    series = _materialize_single_partition(
        rivalries.rivalry_series(spark, warehouse, rivalries.SUCCESSION_RIVALRIES)
    )
    wide_tables = _build_wide_tables(series, rivalries.SUCCESSION_RIVALRIES)
    finance_counts = wide_tables[rivalries.FINTECH.name].select(
        "year",
        col("traditional_banking_patents").alias("banking_patents"),
        col("digital_finance_patents").alias("secure_comms_patents"),
    )
    tables = _write_all(folder, **wide_tables, guard_fintech_detail=finance_counts)
    findings = rivalries.compute_series_diagnostics(
        series, rivalries.SUCCESSION_RIVALRIES
    ).drop("peak_year")
    by_series = _collect_rows_by_key(findings, "series")
    folder.write_document(
        "guard_report",
        {
            "fintech_vs_banking": tables[rivalries.FINTECH.name],
            "fintech_crossover_year": by_series["digital_finance"].crossover_year,
            "fintech_inflection_year": by_series["digital_finance"].inflection_year,
            "banking_multiplier_post_2015": by_series["traditional_banking"].multiplier,
            "digital_multiplier_post_2015": by_series["digital_finance"].multiplier,
            "genomics_vs_pharma": tables[rivalries.GENOMICS.name],
            "genomics_crossover_year": by_series["genomics"].crossover_year,
            "genomics_inflection_year": by_series["genomics"].inflection_year,
            "pharma_multiplier_post_crispr": by_series["chemical_pharma"].multiplier,
            "genomics_multiplier_post_crispr": by_series["genomics"].multiplier,
            "ecommerce_vs_retail": tables[rivalries.ECOMMERCE.name],
            "drone_inflection_year": by_series["drone"].inflection_year,
            "commerce_multiplier_post_amazon": by_series["commerce"].multiplier,
            "drone_multiplier_post_amazon": by_series["drone"].multiplier,
            "policy_annotations": {
                topic: _get_event_entries(warehouse, topic)
                for topic in EVENT_SECTIONS["guard_report"]
            },
        },
    )
    return findings


def media_energy_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report disruption in media and energy. Return peaks, crossovers, inflection years and multipliers."""
    folder = open_reports(spark, output)
    warehouse = open_warehouse(spark, source)
    series = _materialize_single_partition(
        rivalries.rivalry_series(spark, warehouse, rivalries.MEDIA_ENERGY_RIVALRIES)
    )
    tables = _write_all(
        folder, **_build_wide_tables(series, rivalries.MEDIA_ENERGY_RIVALRIES)
    )
    findings = rivalries.compute_series_diagnostics(
        series, rivalries.MEDIA_ENERGY_RIVALRIES
    )
    by_series = _collect_rows_by_key(findings, "series")
    folder.write_document(
        "media_energy_report",
        {
            "media_streaming_vs_optical": tables[rivalries.STREAMING.name],
            "media_optical_peak_year": by_series["optical_disc"].peak_year,
            "media_streaming_inflection_year": by_series["streaming"].inflection_year,
            "media_crossover_year": by_series["streaming"].crossover_year,
            "media_optical_multiplier_post_netflix": by_series[
                "optical_disc"
            ].multiplier,
            "media_streaming_multiplier_post_netflix": by_series[
                "streaming"
            ].multiplier,
            "energy_renewables_vs_fossil": tables[rivalries.RENEWABLES.name],
            "energy_fossil_peak_year": by_series["fossil_extraction"].peak_year,
            "energy_solar_inflection_year": by_series["solar"].inflection_year,
            "energy_crossover_year": by_series["total_renewable"].crossover_year,
            "energy_fossil_multiplier_post_paris": by_series[
                "fossil_extraction"
            ].multiplier,
            "energy_solar_multiplier_post_paris": by_series["solar"].multiplier,
            "energy_wind_multiplier_post_paris": by_series["wind"].multiplier,
            "battery_vs_oil": tables[rivalries.BATTERIES.name],
            "battery_inflection_year": by_series["battery"].inflection_year,
            "battery_crossover_year": by_series["battery"].crossover_year,
            "battery_multiplier_post_paris": by_series["battery"].multiplier,
            "oil_multiplier_post_paris": by_series["oil_extraction"].multiplier,
            "policy_annotations": {
                topic: _get_event_entries(warehouse, topic)
                for topic in EVENT_SECTIONS["media_energy_report"]
            },
        },
    )
    return findings


def impact_forecast_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report citation-weighted projections for AI and energy. Return model fit and predicted crossovers."""
    models = _materialize_single_partition(forecasts.impact_models(spark, source))
    _write_all(
        open_reports(spark, output),
        ai_race_projections=forecasts.project_impact(models, forecasts.AI_IMPACT),
        energy_future_projections=forecasts.project_impact(
            models, forecasts.ENERGY_IMPACT
        ),
    )
    return forecasts.summarize_impact_models(models)


def linear_forecast_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Report linear projections of AI and energy filings. Return slopes, model fit, crossovers and recent growth."""
    folder = open_reports(spark, output)
    ai_history, energy_history = _run_all(
        folder,
        open_warehouse(spark, source),
        pred_ai_historical=countries.pred_ai_historical,
        pred_energy_historical=forecasts.pred_energy_historical,
    ).values()
    models = _materialize_single_partition(
        forecasts.fit_filings_models(ai_history, energy_history)
    )
    ai_projection, energy_projection = _write_all(
        folder,
        pred_ai_projection=forecasts.project_filings(models, "us", "cn"),
        pred_energy_projection=forecasts.project_filings(models, "fossil", "renewable"),
    ).values()
    findings = forecasts.filings_outlook(ai_history, energy_history, models)
    by_series = _collect_rows_by_key(findings, "series")
    folder.write_document(
        "predictive_report",
        {
            "methodology": {
                "model": "Least-squares straight line",
                "training_window": "{} to {}".format(*forecasts.LINEAR_TREND.years),
                "forecast_to": forecasts.HORIZON[1],
                "limitation": "Past trends are extended as they are; policy changes and shocks are not foreseen.",
            },
            "p1_ai_race": {
                "description": "China against the US in AI filings",
                **{f"{name}_slope": by_series[name].slope for name in ("us", "cn")},
                **{f"{name}_r_squared": by_series[name].r2 for name in ("us", "cn")},
                "predicted_crossover_year": by_series["cn"].crossover_year,
                **{
                    f"{name}_growth_rate_2015_2019": by_series[
                        name
                    ].growth_2015_2019_pct
                    for name in ("us", "cn")
                },
                "historical": ai_history,
                "projection": ai_projection,
            },
            "p2_energy_future": {
                "description": "Renewables against fossil extraction in filings",
                **{
                    f"{name}_slope": by_series[name].slope
                    for name in ("fossil", "renewable", "solar")
                },
                **{
                    f"{name}_r_squared": by_series[name].r2
                    for name in ("fossil", "renewable")
                },
                "predicted_crossover_year": by_series["renewable"].crossover_year,
                "fossil_multiplier_post_paris": by_series["fossil"].multiplier,
                "renew_multiplier_post_paris": by_series["renewable"].multiplier,
                "historical": energy_history,
                "projection": energy_projection,
            },
        },
    )
    return findings
