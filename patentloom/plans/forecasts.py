"""Trends and forecasts of filings and impact, where a filing's impact is 1 plus its citation count.

Training ends in 2019: a patent appears only once granted, so later filing years are incomplete.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from patentloom.functions.labels import bucket_label
from patentloom.functions.numbers import change_pct, round_half_even, zero_below
from patentloom.operators.aggregates import sum_if
from patentloom.operators.forecast import (
    EXPONENTIAL,
    LINEAR,
    Trend,
    fit_trends,
    forecast_linear,
    project_trends,
    find_crossovers,
)
from patentloom.operators.records import create_literal_df, union_all
from patentloom.operators.series import (
    YearRange,
    crossover_year,
    peak_year,
    period_mean,
    period_multiplier,
    rolling_mean,
)
from patentloom.plans import rivalries
from patentloom.plans.countries import (
    ARTIFICIAL_INTELLIGENCE,
    get_country_patents,
    pred_ai_historical,
)
from patentloom.plans.technology import subclass_series
from patentloom.warehouse import Source, Warehouse, open_warehouse

HISTORY = (1995, 2022)
HORIZON = (2020, 2035)

# A linear trend suits mature fields; an exponential trend over the last decade suits emerging ones.
LINEAR_TREND = Trend(LINEAR, (1995, 2019))
EXPONENTIAL_TREND = Trend(EXPONENTIAL, (2010, 2019))

WIRELESS = "H04W"
FOSSIL_EXTRACTION = ("E21B",)
RENEWABLES = ("H02S", "F03D")


class Race(NamedTuple):
    """Competing series to forecast. ``series`` maps each name to its history column and trend."""

    name: str
    series: Mapping[str, tuple[str, Trend]]
    incumbent: str


AI_IMPACT = Race(
    "ai",
    {
        "us": ("us_ai_impact", EXPONENTIAL_TREND),
        "cn": ("cn_ai_impact", EXPONENTIAL_TREND),
    },
    incumbent="us",
)
ENERGY_IMPACT = Race(
    "energy",
    {
        "fossil": ("fossil_impact", LINEAR_TREND),
        "renewable": ("renew_impact", EXPONENTIAL_TREND),
    },
    incumbent="fossil",
)
AI_FILINGS = Race(
    "ai",
    {"us": ("us_ai_patents", LINEAR_TREND), "cn": ("cn_ai_patents", LINEAR_TREND)},
    incumbent="us",
)
ENERGY_FILINGS = Race(
    "energy",
    {
        "fossil": ("fossil_patents", LINEAR_TREND),
        "renewable": ("total_renewable_patents", LINEAR_TREND),
        "solar": ("solar_patents", LINEAR_TREND),
    },
    incumbent="fossil",
)


def unpivot_race_history(history: DataFrame, race: Race) -> DataFrame:
    """Unpivot a wide history to one ``value`` per ``race``, ``series`` and ``year``.

    Each series also gets a placeholder row with a null year, so it is still modelled if it has no history.
    """
    padded = union_all(
        [history, create_literal_df(history.sparkSession, [{}], "year int")]
    )
    renamed = padded.select(
        "year", *(col(column).alias(name) for name, (column, _) in race.series.items())
    )
    return renamed.unpivot("year", None, "series", "value").withColumn(
        "race", lit(race.name)
    )


def fit_race_models(history: DataFrame, race: Race) -> DataFrame:
    """Fit one model per series in the race. ``challenger`` is true for every series except the incumbent."""
    trends = list(dict.fromkeys(trend for _, trend in race.series.values()))
    configured_model = coalesce(
        *(
            when(col("series") == name, trend.model)
            for name, (_, trend) in race.series.items()
        )
    )
    models = fit_trends(
        unpivot_race_history(history, race), col("value"), ["race", "series"], trends
    )
    return models.filter(col("model") == configured_model).withColumn(
        "challenger", col("series") != race.incumbent
    )


def build_projection_table(
    models: DataFrame, columns: Mapping[str, str], data_type: str
) -> DataFrame:
    """Pivot projections to one row per forecast year. ``columns`` maps each series to its output column."""
    projected = col("projected").cast(data_type)
    pivot_exprs = [
        F.max(when(col("series") == series, projected)).alias(column)
        for series, column in columns.items()
    ]
    return project_trends(models, HORIZON).groupBy("year").agg(*pivot_exprs)


def project_impact(models: DataFrame, race: Race) -> DataFrame:
    """Project the impact of each series in a race. Despite their names, the columns are not patent counts."""
    return build_projection_table(
        models,
        {series: f"projected_patents_{series}" for series in race.series},
        "double",
    )


def project_filings(models: DataFrame, *series_names: str) -> DataFrame:
    """Project filing counts for the given series."""
    return build_projection_table(
        models, {name: f"{name}_projected" for name in series_names}, "long"
    )


def _impact_weight() -> Column:
    return col("citation_count") + 1


def _aggregate_us_cn_impact(
    warehouse: Warehouse, patents: DataFrame, *group_cols: str
) -> DataFrame:
    impact = col("links") * _impact_weight()
    agg_exprs = [
        sum_if(col("country") == code, impact).alias(code.lower())
        for code in ("US", "CN")
    ]
    return (
        warehouse.country_links(warehouse.with_citations(patents))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def ai_impact_history(
    spark: SparkSession, source: Source, years: YearRange = HISTORY
) -> DataFrame:
    """Sum the impact of US and Chinese links to AI patents for each year in which any country has such a link."""
    warehouse = open_warehouse(spark, source).focused_on(ARTIFICIAL_INTELLIGENCE)
    patents = warehouse.subclasses_filed_in(years, ARTIFICIAL_INTELLIGENCE)
    return _aggregate_us_cn_impact(warehouse, patents, "year").toDF(
        "year", "us_ai_impact", "cn_ai_impact"
    )


def energy_impact_history(
    spark: SparkSession, source: Source, years: YearRange = HISTORY
) -> DataFrame:
    """Sum the impact of fossil extraction and renewables for each year with any classified patent."""
    warehouse = open_warehouse(spark, source)
    subclass = col("cpc_subclass")
    counts_by_patent = warehouse.cpc_detail.groupBy("patent_id").agg(
        count_if(subclass.isin(*FOSSIL_EXTRACTION)).alias("fossil"),
        count_if(subclass.isin(*RENEWABLES)).alias("renew"),
    )
    return (
        warehouse.with_citations(
            counts_by_patent.join(warehouse.filed_in(years), "patent_id")
        )
        .groupBy("year")
        .agg(
            *(
                F.sum(col(field) * _impact_weight()).alias(f"{field}_impact")
                for field in ("fossil", "renew")
            )
        )
    )


def ai_race_projections(spark: SparkSession, source: Source) -> DataFrame:
    """Project US and Chinese AI impact through 2035 using exponential trends."""
    return project_impact(
        fit_race_models(
            ai_impact_history(spark, source, EXPONENTIAL_TREND.years), AI_IMPACT
        ),
        AI_IMPACT,
    )


def energy_future_projections(spark: SparkSession, source: Source) -> DataFrame:
    """Project energy impact through 2035: a linear trend for fossil extraction, exponential for renewables."""
    history = energy_impact_history(spark, source, LINEAR_TREND.years)
    return project_impact(fit_race_models(history, ENERGY_IMPACT), ENERGY_IMPACT)


def impact_models(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the four models for the AI and energy impact races."""
    warehouse = open_warehouse(spark, source)
    ai_models = fit_race_models(ai_impact_history(spark, warehouse), AI_IMPACT)
    return ai_models.unionByName(
        fit_race_models(energy_impact_history(spark, warehouse), ENERGY_IMPACT)
    )


def summarize_impact_models(models: DataFrame) -> DataFrame:
    """Return the goodness of fit and projected crossover for each race in :func:`impact_models`."""
    return find_crossovers(models, ["race"], col("challenger"), HORIZON)


def forecast_crossovers(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast when China overtakes the US in AI impact, and when renewables overtake fossil extraction."""
    return summarize_impact_models(impact_models(spark, source))


def pred_energy_historical(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly filings for fossil extraction, solar, wind, and solar and wind combined."""
    fossil_patents = col("fossil_extraction_patents").alias("fossil_patents")
    yearly_counts = rivalries.renewables_vs_fossil(spark, source)
    return yearly_counts.select(
        "year",
        fossil_patents,
        "solar_patents",
        "wind_patents",
        "total_renewable_patents",
    )


def pred_ai_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project US and Chinese AI link counts through 2035 using linear trends."""
    return project_filings(
        fit_race_models(pred_ai_historical(spark, source), AI_FILINGS), "us", "cn"
    )


def pred_energy_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Project fossil and renewable filings through 2035 using linear trends."""
    return project_filings(
        fit_race_models(pred_energy_historical(spark, source), ENERGY_FILINGS),
        "fossil",
        "renewable",
    )


def fit_filings_models(ai_history: DataFrame, energy_history: DataFrame) -> DataFrame:
    """Fit the five linear models for the AI and energy filings races."""
    return fit_race_models(ai_history, AI_FILINGS).unionByName(
        fit_race_models(energy_history, ENERGY_FILINGS)
    )


def linear_race_projections(spark: SparkSession, source: Source) -> DataFrame:
    """Project unweighted AI filings by country and energy filings by field through 2035, in long format."""
    warehouse = open_warehouse(spark, source)
    models = fit_filings_models(
        pred_ai_historical(spark, warehouse), pred_energy_historical(spark, warehouse)
    )
    projected = col("projected").cast("long").alias("projected_patents")
    return project_trends(models, HORIZON).select("race", "series", "year", projected)


def filings_outlook(
    ai_history: DataFrame, energy_history: DataFrame, models: DataFrame
) -> DataFrame:
    """Summarize the linear fit, crossover year and recent growth of each series in :func:`fit_filings_models`."""
    projections = project_trends(models, HORIZON)
    incumbents = projections.filter(~col("challenger")).select(
        "race", "year", col("projected").alias("bar")
    )
    model_stats = (
        projections.join(incumbents, ["race", "year"])
        .groupBy("race", "series")
        .agg(
            round_half_even(F.max("slope"), 2).alias("slope"),
            round_half_even(F.max("r2"), 4).alias("r2"),
            crossover_year(col("projected"), col("bar")).alias("crossover_year"),
        )
    )
    value = col("value")
    growth = change_pct(
        period_mean(value, (2019, 2019)), period_mean(value, (2015, 2015))
    )
    multiplier = round_half_even(
        period_multiplier(value, (2010, 2014), (2016, 2019)), 2
    )
    recent_growth = (
        union_all(
            [
                unpivot_race_history(ai_history, AI_FILINGS),
                unpivot_race_history(energy_history, ENERGY_FILINGS),
            ]
        )
        .groupBy("race", "series")
        .agg(growth.alias("growth_2015_2019_pct"), multiplier.alias("multiplier"))
    )
    return model_stats.join(recent_growth, ["race", "series"])


def trend_wireless_history(
    spark: SparkSession, source: Source, years: YearRange = HISTORY
) -> DataFrame:
    """Return yearly wireless patent counts with a three-year rolling mean."""
    patent_count = col("patents")
    return subclass_series(open_warehouse(spark, source), years, WIRELESS).select(
        "year",
        patent_count.alias("wireless_patents"),
        rolling_mean(patent_count, 3, ["cpc_subclass"]).alias("rolling_3yr"),
    )


def _forecast_wireless_linear(history: DataFrame, horizon: int) -> DataFrame:
    return forecast_linear(
        history, col("wireless_patents"), [], LINEAR_TREND.years, horizon
    )


def wireless_forecast(history: DataFrame, horizon: int = 5) -> DataFrame:
    """Linearly extrapolate :func:`trend_wireless_history` past its last training year."""
    return _forecast_wireless_linear(history, horizon).select(
        "year",
        col("projected").cast("long").alias("forecast_patents"),
        lit("forecast").alias("type"),
    )


def trend_wireless_forecast_5yr(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast wireless filings for the five years after training ends. Empty with fewer than two training years."""
    return wireless_forecast(trend_wireless_history(spark, source, LINEAR_TREND.years))


def summarize_lead_lag(series: DataFrame, wireless_history: DataFrame) -> DataFrame:
    """Summarize the lead-lag series in one row: peak years, the lags between them, and the wireless slope."""

    def get_peak_year(series_name: str) -> Column:
        return peak_year(when(col("series") == series_name, col("patents")))

    slope = (
        _forecast_wireless_linear(wireless_history, horizon=1)
        .select(round_half_even(col("slope"), 2))
        .scalar()
    )
    return series.agg(
        get_peak_year("semiconductor").alias("h01l_peak_year"),
        get_peak_year("computing").alias("g06f_peak_year"),
        (get_peak_year("computing") - get_peak_year("semiconductor")).alias(
            "chips_to_software_lag"
        ),
        get_peak_year("transmission").alias("h04l_peak_year"),
        get_peak_year("wireless").alias("h04w_peak_year"),
        (get_peak_year("wireless") - get_peak_year("transmission")).alias(
            "infra_to_mobile_lag"
        ),
    ).withColumn("forecast_slope", slope)


def trend_lag_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how many years computing peaked after chips, and wireless after data transmission."""
    warehouse = open_warehouse(spark, source)
    return summarize_lead_lag(
        rivalries.trend_series(spark, warehouse),
        trend_wireless_history(spark, warehouse),
    )


def company_trend_models(spark: SparkSession, source: Source) -> DataFrame:
    """Fit linear and exponential models to each known company's yearly impact, counting each patent once."""
    warehouse = open_warehouse(spark, source)
    yearly_impact = (
        warehouse.company_links(
            warehouse.with_citations(warehouse.filed_in(LINEAR_TREND.years))
        )
        .groupBy("company_id", "year")
        .agg(F.sum(_impact_weight()).alias("impact"))
        .join(warehouse.known_companies, "company_id")
    )
    fit_cols = [
        zero_below(col(name), 1e-6).alias(name) for name in ("slope", "intercept", "r2")
    ]
    models = fit_trends(
        yearly_impact, col("impact"), ["company_id"], [LINEAR_TREND, EXPONENTIAL_TREND]
    )
    return models.select("company_id", "model", "points", *fit_cols)


def subclass_country_forecasts(
    spark: SparkSession, source: Source, horizon: int = 5
) -> DataFrame:
    """Forecast distinct patent counts per subclass and known country using linear trends."""
    warehouse = open_warehouse(spark, source)
    group_cols = ["cpc_subclass", "country"]
    filings = get_country_patents(warehouse, LINEAR_TREND.years).join(
        warehouse.cpc_detail, "patent_id"
    )
    yearly_counts = filings.groupBy(*group_cols, "year").count()
    return forecast_linear(
        yearly_counts, col("count"), group_cols, LINEAR_TREND.years, horizon
    ).select(
        *group_cols,
        "year",
        col("projected").cast("long").alias("forecast_patents"),
        zero_below(col("slope"), 1e-9).alias("slope"),
    )


def subclass_race_crossovers(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast when China overtakes the US in impact, for each subclass with at least three training years."""
    warehouse = open_warehouse(spark, source)
    yearly_impact = (
        _aggregate_us_cn_impact(
            warehouse, warehouse.filed_in(EXPONENTIAL_TREND.years), "patent_id", "year"
        )
        .join(warehouse.cpc_detail, "patent_id")
        .groupBy("cpc_subclass", "year")
        .agg(F.sum("us").alias("us"), F.sum("cn").alias("cn"))
        .unpivot(["cpc_subclass", "year"], None, "series", "impact")
    )
    models = fit_trends(
        yearly_impact, col("impact"), ["cpc_subclass", "series"], [EXPONENTIAL_TREND]
    ).filter(col("points") >= 3)
    crossovers = find_crossovers(
        models, ["cpc_subclass"], col("series") == "cn", HORIZON
    )
    return crossovers.withColumnsRenamed(
        {"challenger_r2": "cn_r2", "incumbent_r2": "us_r2"}
    )


def forecast_backtest(
    spark: SparkSession,
    source: Source,
    train_years: YearRange = (2005, 2014),
    test_years: YearRange = (2015, 2019),
) -> DataFrame:
    """Compute both models' mean absolute error on held-out years and pick the better model per subclass."""
    yearly_counts = subclass_series(
        open_warehouse(spark, source),
        (min(train_years + test_years), max(train_years + test_years)),
    )
    trends = [Trend(LINEAR, train_years), Trend(EXPONENTIAL, train_years)]
    models = fit_trends(yearly_counts, col("patents"), ["cpc_subclass"], trends).filter(
        col("points") >= 3
    )

    def absolute_error(model: str) -> Column:
        return when(col("model") == model, F.abs(col("projected") - col("patents")))

    better_model = bucket_label(
        {EXPONENTIAL: col("exponential_mae") < col("linear_mae")}, default=LINEAR
    )
    return (
        project_trends(models, test_years)
        .join(yearly_counts, ["cpc_subclass", "year"])
        .groupBy("cpc_subclass")
        .agg(
            count(absolute_error(LINEAR)).cast("int").alias("test_years"),
            avg(absolute_error(LINEAR)).alias("linear_mae"),
            avg(absolute_error(EXPONENTIAL)).alias("exponential_mae"),
        )
        .withColumn("better_model", better_model)
    )
