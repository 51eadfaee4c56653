"""Yearly comparisons of competing technologies: crossovers, peak years, and changes before and after an event.

Rivalries are declarative, so a new comparison needs no new query. Series count patents per subclass:
a patent in two subclasses of one series counts twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from patentloom.functions.numbers import change_pct, round_half_even, share_pct
from patentloom.functions.text import match_codes
from patentloom.operators.records import create_literal_df, union_all
from patentloom.operators.series import (
    YearRange,
    crossover_year,
    growth_factor,
    peak_year,
    period_multiplier,
    previous_value,
    in_year_range,
)
from patentloom.warehouse import Source, open_warehouse

_SERIES_KEY = ["analysis", "series"]


@dataclass(frozen=True)
class Series:
    """A technology defined by its CPC subclasses, with an optional rival series for crossover detection."""

    name: str
    codes: Sequence[str] = ()
    prefixes: Sequence[str] = ()
    rival: str | None = None


@dataclass(frozen=True)
class Rivalry:
    """A set of series to compare over a range of years.

    ``periods`` holds the year ranges before and after an event. ``columns`` adds columns to the wide table,
    mapping each output name to a series and the :func:`rivalry_series` column to select for it.
    """

    name: str
    years: YearRange
    series: Sequence[Series]
    periods: tuple[YearRange, YearRange] | None = None
    columns: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    growth: Callable[[Column, Column], Column] = change_pct


def _growth_columns(**series_by_column: str) -> dict[str, tuple[str, str]]:
    return {column: (name, "growth_pct") for column, name in series_by_column.items()}


def _change_in_basis_points(value: Column, base: Column) -> Column:
    """Compute percent change like ``change_pct``, but round before scaling to percent."""
    return round_half_even(try_divide(value, base) - 1, 4) * 100


AROUND_2015 = ((2010, 2014), (2016, 2020))

SMARTPHONES = Rivalry(
    "diag_smartphones_vs_telephony",
    (1990, 2022),
    [Series("wireless", ["H04W"], rival="telephony"), Series("telephony", ["H04M"])],
)
ELECTRIC_VEHICLES = Rivalry(
    "diag_ev_vs_combustion",
    (1990, 2022),
    [
        Series("ev", ["B60L"], rival="combustion"),
        Series("combustion", ["F02D", "F02M"]),
    ],
)
AI = Rivalry(
    "diag_ai_vs_software",
    (1990, 2022),
    [Series("ai", ["G06N"]), Series("software", ["G06F"])],
    columns={"total_computing": ("ai", "total"), "ai_share_pct": ("ai", "share_pct")},
)
CLEAN_ENERGY = Rivalry(
    "diag_clean_vs_fossil",
    (1990, 2022),
    [
        Series("clean_energy", ["Y02E"], rival="fossil_fuel"),
        Series("fossil_fuel", prefixes=["F02", "C10"]),
    ],
)
CHIPS = Rivalry(
    "trend_chips_before_software",
    (1976, 2022),
    [Series("semiconductor", ["H01L"]), Series("computing", ["G06F"])],
    columns=_growth_columns(semi_growth="semiconductor", comp_growth="computing"),
    growth=_change_in_basis_points,
)
INFRASTRUCTURE = Rivalry(
    "trend_infra_before_mobile",
    (1990, 2022),
    [Series("transmission", ["H04L"]), Series("wireless", ["H04W"])],
    growth=_change_in_basis_points,
)
FINTECH = Rivalry(
    "guard_fintech_vs_banking",
    (1995, 2022),
    [
        Series("traditional_banking", ["G06Q"], rival="digital_finance"),
        Series("digital_finance", ["H04L"], rival="traditional_banking"),
    ],
    periods=AROUND_2015,
    columns=_growth_columns(
        banking_growth="traditional_banking", digital_growth="digital_finance"
    ),
)
GENOMICS = Rivalry(
    "guard_genomics_vs_pharma",
    (1990, 2022),
    [
        Series("chemical_pharma", ["A61K"], rival="genomics"),
        Series("genomics", ["C12N"], rival="chemical_pharma"),
    ],
    periods=((2005, 2011), (2013, 2019)),
    columns=_growth_columns(
        pharma_growth="chemical_pharma", genomics_growth="genomics"
    ),
)
ECOMMERCE = Rivalry(
    "guard_ecommerce_vs_retail",
    (2000, 2022),
    [
        Series("commerce", ["G06Q"], rival="drone"),
        Series("drone", ["B64U"], rival="commerce"),
    ],
    periods=((2008, 2011), (2013, 2018)),
    columns=_growth_columns(commerce_growth="commerce", drone_growth="drone"),
)
STREAMING = Rivalry(
    "media_streaming_vs_optical",
    (1995, 2022),
    [
        Series("optical_disc", ["G11B"]),
        Series("streaming", ["H04L"], rival="optical_disc"),
    ],
    periods=((2002, 2006), (2009, 2014)),
    columns=_growth_columns(
        optical_growth="optical_disc", streaming_growth="streaming"
    ),
)
RENEWABLES = Rivalry(
    "energy_renewables_vs_fossil",
    (1995, 2022),
    [
        Series("fossil_extraction", ["E21B"]),
        Series("solar", ["H02S"], rival="fossil_extraction"),
        Series("wind", ["F03D"], rival="fossil_extraction"),
        Series("total_renewable", ["H02S", "F03D"], rival="fossil_extraction"),
    ],
    periods=AROUND_2015,
    columns=_growth_columns(
        fossil_growth="fossil_extraction",
        solar_growth="solar",
        wind_growth="wind",
        renewable_growth="total_renewable",
    ),
)
BATTERIES = Rivalry(
    "energy_battery_vs_oil",
    (1995, 2022),
    [
        Series("oil_extraction", ["E21B"]),
        Series("battery", ["H01M"], rival="oil_extraction"),
    ],
    periods=AROUND_2015,
    columns=_growth_columns(oil_growth="oil_extraction", battery_growth="battery"),
)

DISPLACEMENT_RIVALRIES = (SMARTPHONES, ELECTRIC_VEHICLES, AI, CLEAN_ENERGY)
LEAD_LAG_RIVALRIES = (CHIPS, INFRASTRUCTURE)
SUCCESSION_RIVALRIES = (FINTECH, GENOMICS, ECOMMERCE)
MEDIA_ENERGY_RIVALRIES = (STREAMING, RENEWABLES, BATTERIES)
RIVALRIES = (
    DISPLACEMENT_RIVALRIES
    + LEAD_LAG_RIVALRIES
    + SUCCESSION_RIVALRIES
    + MEDIA_ENERGY_RIVALRIES
)


def _matches_any_series(series_list: Sequence[Series]) -> Column:
    codes = sorted({code for series in series_list for code in series.codes})
    prefixes = sorted({prefix for series in series_list for prefix in series.prefixes})
    return match_codes(col("cpc_subclass"), codes, prefixes)


def _build_series_structs(rivalry: Rivalry) -> list[Column]:
    counts = {
        series.name: count_if(_matches_any_series([series]))
        for series in rivalry.series
    }
    analysis = lit(rivalry.name).alias("analysis")
    total = count_if(
        _matches_any_series(rivalry.series) & in_year_range(rivalry.years)
    ).alias("total")
    return [
        struct(
            analysis,
            lit(series.name).alias("series"),
            counts[series.name].alias("patents"),
            (counts[series.rival] if series.rival else lit(None).cast("long")).alias(
                "rival_patents"
            ),
            total,
        )
        for series in rivalry.series
    ]


def rivalry_series(
    spark: SparkSession, source: Source, rivalries: Sequence[Rivalry]
) -> DataFrame:
    """Compute the given rivalries in a single scan, with one row per ``analysis``, ``series`` and ``year``.

    Each row has the series' ``patents`` and ``rival_patents``, the analysis ``total``, ``share_pct`` and
    ``growth_pct``. A year is included if any series in the analysis has filings; series with none show 0.
    """
    year_range = (
        min(rivalry.years[0] for rivalry in rivalries),
        max(rivalry.years[1] for rivalry in rivalries),
    )
    patent_count = col("patents")
    previous_count = col("earlier")
    growth_exprs = [
        when(
            col("analysis") == rivalry.name,
            rivalry.growth(patent_count, previous_count),
        )
        for rivalry in rivalries
    ]
    return (
        open_warehouse(spark, source)
        .subclasses_filed_in(year_range)
        .filter(
            _matches_any_series(
                [series for rivalry in rivalries for series in rivalry.series]
            )
        )
        .groupBy("year")
        .agg(
            array(
                *(
                    entry
                    for rivalry in rivalries
                    for entry in _build_series_structs(rivalry)
                )
            ).alias("entries")
        )
        .select("year", inline("entries"))
        .filter(col("total") > 0)
        .withColumn("earlier", previous_value(patent_count, _SERIES_KEY))
        .withColumns(
            {
                "share_pct": share_pct(patent_count, "total"),
                "growth_pct": coalesce(*growth_exprs),
            }
        )
        .drop("earlier")
    )


def pivot_rivalry(series_df: DataFrame, rivalry: Rivalry) -> DataFrame:
    """Pivot one rivalry from :func:`rivalry_series` to one row per year and one count column per series."""
    columns = {
        f"{series.name}_patents": (series.name, "patents") for series in rivalry.series
    } | dict(rivalry.columns)
    pivot_exprs = [
        F.max(when(col("series") == name, col(value))).alias(alias)
        for alias, (name, value) in columns.items()
    ]
    return (
        series_df.filter(col("analysis") == rivalry.name)
        .groupBy("year")
        .agg(*pivot_exprs)
    )


def compute_series_diagnostics(
    series_df: DataFrame, rivalries: Sequence[Rivalry]
) -> DataFrame:
    """Compute peak, crossover and inflection years and the before/after multiplier from :func:`rivalry_series`.

    Every series gets a row, with nulls where no year qualifies.
    """
    series_keys = [
        {"analysis": rivalry.name, "series": series.name}
        for rivalry in rivalries
        for series in rivalry.series
    ]
    placeholders = create_literal_df(
        series_df.sparkSession, series_keys, "analysis string, series string"
    )
    patent_count = col("patents")
    multipliers = [
        when(
            col("analysis") == rivalry.name,
            period_multiplier(patent_count, *rivalry.periods),
        )
        for rivalry in rivalries
        if rivalry.periods
    ]
    return (
        union_all([series_df, placeholders])
        .withColumn("factor", growth_factor(patent_count, _SERIES_KEY))
        .groupBy(*_SERIES_KEY)
        .agg(
            peak_year(patent_count).alias("peak_year"),
            crossover_year(patent_count, col("rival_patents")).alias("crossover_year"),
            peak_year(col("factor")).alias("inflection_year"),
            round_half_even(coalesce(*multipliers, lit(None).cast("double")), 2).alias(
                "multiplier"
            ),
        )
    )


def rivalry_table(spark: SparkSession, source: Source, rivalry: Rivalry) -> DataFrame:
    """Build the wide table for a rivalry, with one row per year and one count column per series."""
    return pivot_rivalry(rivalry_series(spark, source, [rivalry]), rivalry)


def rivalry_diagnostics(
    spark: SparkSession, source: Source, rivalries: Sequence[Rivalry] = RIVALRIES
) -> DataFrame:
    """Return rivalry diagnostics in long format: one ``value`` per analysis, series and ``metric``."""
    diagnostics = compute_series_diagnostics(
        rivalry_series(spark, source, rivalries), rivalries
    )
    return diagnostics.unpivot(_SERIES_KEY, None, "metric", "value")


def displacement_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly counts and shares for wireless, electric vehicles, AI and clean energy versus their incumbents."""
    return rivalry_series(spark, source, DISPLACEMENT_RIVALRIES).select(
        *_SERIES_KEY, "year", "patents", "share_pct"
    )


def trend_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly counts and growth for chips versus computing and data transmission versus wireless."""
    return rivalry_series(spark, source, LEAD_LAG_RIVALRIES).select(
        *_SERIES_KEY, "year", "patents", "growth_pct"
    )


def guard_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly counts and growth for digital finance, genomics and drones versus their incumbents."""
    return rivalry_series(spark, source, SUCCESSION_RIVALRIES).select(
        *_SERIES_KEY, "year", "patents", "growth_pct"
    )


def media_energy_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly counts and growth for streaming versus discs, and renewables and batteries versus fossil extraction."""
    return rivalry_series(spark, source, MEDIA_ENERGY_RIVALRIES).select(
        *_SERIES_KEY, "year", "patents", "growth_pct"
    )


def smartphones_vs_telephony(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in wireless networks and traditional telephony."""
    return rivalry_table(spark, source, SMARTPHONES)


def ev_vs_combustion(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in electric propulsion with combustion engine control and fuel supply."""
    return rivalry_table(spark, source, ELECTRIC_VEHICLES)


def ai_vs_software(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in AI and general data processing, including AI's share of the combined total."""
    return rivalry_table(spark, source, AI)


def clean_vs_fossil(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in clean energy with engines and fuels. Y02E is rarely an inventional class, so expect zeros."""
    return rivalry_table(spark, source, CLEAN_ENERGY)


def chips_before_software(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in semiconductors and data processing."""
    return rivalry_table(spark, source, CHIPS)


def infra_before_mobile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in data transmission and wireless networks."""
    return rivalry_table(spark, source, INFRASTRUCTURE)


def fintech_vs_banking(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings in business methods and digital transmission, as proxies for banking and fintech."""
    return rivalry_table(spark, source, FINTECH)


def genomics_vs_pharma(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in medicinal preparations and genetic engineering."""
    return rivalry_table(spark, source, GENOMICS)


def ecommerce_vs_retail(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in business methods and drones."""
    return rivalry_table(spark, source, ECOMMERCE)


def streaming_vs_optical(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in optical storage and digital transmission."""
    return rivalry_table(spark, source, STREAMING)


def renewables_vs_fossil(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in drilling with solar, wind, and solar and wind combined."""
    return rivalry_table(spark, source, RENEWABLES)


def battery_vs_oil(spark: SparkSession, source: Source) -> DataFrame:
    """Compare yearly filings and growth in drilling and batteries."""
    return rivalry_table(spark, source, BATTERIES)
