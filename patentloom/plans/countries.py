"""Country comparisons. Each link is attributed to its inventor's country, and the yearly tables count links."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    median,
    struct,
    try_divide,
)

from patentloom.functions.labels import bucket_label, section_label
from patentloom.functions.numbers import (
    change_pct,
    round_half_even,
    round_half_up,
    share_pct,
)
from patentloom.operators.aggregates import correlation, sum_if
from patentloom.operators.impact import impact_profile, quadrant
from patentloom.operators.ranking import top_ranks_per_group, top_k
from patentloom.operators.series import (
    YearRange,
    crossover_year,
    period_mean,
    previous_value,
)
from patentloom.warehouse import Source, Warehouse, open_warehouse

SEMICONDUCTORS = "H01L"
ARTIFICIAL_INTELLIGENCE = "G06N"

# Year ranges before and after China's World Trade Organization accession and the launch of Made in China 2025.
CHINA_POLICIES = {
    "wto": ((1995, 2000), (2002, 2007)),
    "mic": ((2010, 2014), (2016, 2020)),
}

MIN_COUNTRY_PATENTS = 1000


def _count_yearly_links(
    warehouse: Warehouse,
    patents: DataFrame,
    countries: Sequence[str],
    suffix: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot yearly link counts into ``<country>_<suffix>`` columns, omitting years with no links in ``countries``."""
    country = col("country")
    counts = [
        sum_if(country == code, col("links")).alias(f"{code.lower()}_{suffix}")
        for code in countries
    ]
    return (
        warehouse.country_links(patents)
        .filter(country.isin(*countries))
        .groupBy("year")
        .agg(*counts, *extra_aggs)
    )


def _share_columns(
    countries: Sequence[str], suffix: str, total_col: str
) -> dict[str, Column]:
    return {
        f"{code}_share_pct": share_pct(f"{code}_{suffix}", total_col)
        for code in countries
    }


def geo_us_vs_china_overall(
    spark: SparkSession, source: Source, years: YearRange = (1990, 2022)
) -> DataFrame:
    """Return yearly link counts for the five leading countries, with the US and Chinese shares of their total."""
    warehouse = open_warehouse(spark, source)
    total = F.sum("links").alias("total")
    yearly_counts = _count_yearly_links(
        warehouse,
        warehouse.filed_in(years),
        ["US", "CN", "JP", "KR", "DE"],
        "patents",
        total,
    )
    return yearly_counts.withColumns(_share_columns(["us", "cn"], "patents", "total"))


def geo_trade_war_semiconductors(
    spark: SparkSession, source: Source, years: YearRange = (2010, 2022)
) -> DataFrame:
    """Return yearly semiconductor link counts for the US, China, Korea, Taiwan and Japan."""
    warehouse = open_warehouse(spark, source).focused_on(SEMICONDUCTORS)
    patents = warehouse.subclasses_filed_in(years, SEMICONDUCTORS)
    return _count_yearly_links(
        warehouse, patents, ["US", "CN", "KR", "TW", "JP"], "h01l"
    )


def geo_korea_vs_japan_h01l(
    spark: SparkSession, source: Source, years: YearRange = (1985, 2022)
) -> DataFrame:
    """Return yearly semiconductor link counts and shares for Japan and Korea.

    Shares divide links by the two countries' distinct patent count, so they can exceed 100%.
    """
    warehouse = open_warehouse(spark, source).focused_on(SEMICONDUCTORS)
    patents = warehouse.subclasses_filed_in(years, SEMICONDUCTORS)
    yearly_counts = _count_yearly_links(
        warehouse,
        patents,
        ["JP", "KR"],
        "h01l",
        count_distinct("patent_id").alias("total_h01l"),
    )
    return yearly_counts.withColumns(_share_columns(["jp", "kr"], "h01l", "total_h01l"))


def summarize_country_rivalry(
    us_vs_china: DataFrame, korea_vs_japan: DataFrame
) -> DataFrame:
    """Aggregate two yearly tables into one row: the China-US crossover year and the Korea-Japan share correlation."""
    cn_crossover_year = us_vs_china.agg(
        crossover_year(col("cn_patents"), col("us_patents"))
    ).scalar()
    r = col("r")
    return korea_vs_japan.agg(
        correlation(col("jp_share_pct"), col("kr_share_pct")).alias("r")
    ).select(
        cn_crossover_year.alias("cn_crossover_year"),
        round_half_even(r, 4).alias("korea_japan_correlation"),
        bucket_label({"strong": r < -0.7, "moderate": r < -0.4}, default="weak").alias(
            "strength"
        ),
    )


def geo_diagnostics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first year China had more links than the US, and the Korea-Japan semiconductor share correlation."""
    warehouse = open_warehouse(spark, source)
    return summarize_country_rivalry(
        geo_us_vs_china_overall(spark, warehouse),
        geo_korea_vs_japan_h01l(spark, warehouse),
    )


def pred_ai_historical(
    spark: SparkSession, source: Source, years: YearRange = (1995, 2022)
) -> DataFrame:
    """Return yearly AI link counts for five countries, with the US and Chinese shares of the US-China total."""
    warehouse = open_warehouse(spark, source).focused_on(ARTIFICIAL_INTELLIGENCE)
    patents = warehouse.subclasses_filed_in(years, ARTIFICIAL_INTELLIGENCE)
    return (
        _count_yearly_links(
            warehouse, patents, ["US", "CN", "KR", "JP", "DE"], "ai_patents"
        )
        .withColumn("us_cn_total", col("us_ai_patents") + col("cn_ai_patents"))
        .withColumns(_share_columns(["us", "cn"], "ai_patents", "us_cn_total"))
    )


def country_china_growth(
    spark: SparkSession, source: Source, years: YearRange = (1985, 2022)
) -> DataFrame:
    """Return China's yearly link count, share and growth rate alongside four other countries.

    Shares use the distinct patent count as the denominator.
    """
    warehouse = open_warehouse(spark, source)
    countries = ["CN", "US", "JP", "KR", "DE"]
    total = count_distinct("patent_id").alias("total_patents")
    cn_patents = col("cn_patents")
    return (
        _count_yearly_links(
            warehouse, warehouse.filed_in(years), countries, "patents", total
        )
        .select(
            "year", "total_patents", *(f"{code.lower()}_patents" for code in countries)
        )
        .withColumns(_share_columns(["cn", "us"], "patents", "total_patents"))
        .withColumn("cn_growth_pct", change_pct(cn_patents, previous_value(cn_patents)))
    )


def compute_policy_effects(
    china_growth: DataFrame,
    policies: Mapping[str, tuple[YearRange, YearRange]] = CHINA_POLICIES,
) -> DataFrame:
    """Compute mean ``cn_patents`` before and after each policy, and their ratio, from :func:`country_china_growth`."""
    cn_patents = col("cn_patents")
    means = [
        struct(
            lit(policy).alias("policy"),
            period_mean(cn_patents, pre_period).alias("pre_mean"),
            period_mean(cn_patents, post_period).alias("post_mean"),
        )
        for policy, (pre_period, post_period) in policies.items()
    ]
    effects = china_growth.agg(array(*means).alias("means")).select(inline("means"))
    return effects.withColumn(
        "multiplier", round_half_even(try_divide("post_mean", "pre_mean"), 2)
    )


def country_policy_multipliers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the growth multiplier of China's mean yearly link count for each of the two policy changes."""
    return compute_policy_effects(country_china_growth(spark, source))


def get_country_patents(warehouse: Warehouse, years: YearRange) -> DataFrame:
    """Return the distinct ``patent_id``, ``year`` and known ``country`` of linked patents filed in ``years``."""
    return (
        warehouse.known_country_links(warehouse.filed_in(years))
        .select("patent_id", "year", "country")
        .distinct()
    )


def country_leaders_per_section(
    spark: SparkSession, source: Source, ranks: int = 3, years: YearRange = (1976, 2022)
) -> DataFrame:
    """Return the top countries per CPC section by distinct linked patent count, including ties."""
    warehouse = open_warehouse(spark, source)
    counts = (
        get_country_patents(warehouse, years)
        .join(warehouse.cpc, "patent_id")
        .groupBy("country", "cpc_section")
        .agg(count("*").alias("patents"))
    )
    top_countries = top_ranks_per_group(
        counts, ["cpc_section"], "patents", ranks
    ).withColumnRenamed("rank", "rnk")
    return top_countries.withColumn("cpc_label", section_label(col("cpc_section")))


def country_top_per_section(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top-ranked country per CPC section, including ties."""
    return country_leaders_per_section(spark, source, ranks=1).drop("rnk")


def country_innovation_efficiency(
    spark: SparkSession,
    source: Source,
    min_patents: int = MIN_COUNTRY_PATENTS,
    k: int = 30,
    years: YearRange = (1976, 2019),
) -> DataFrame:
    """Return the top ``k`` countries by cited patent count, each with a volume/quality quadrant.

    Quadrants are split at the medians of the returned countries. Citations are summed and averaged
    over links. Recent years are excluded by default because their patents have few citations so far.
    """
    warehouse = open_warehouse(spark, source)
    country_patents = (
        warehouse.known_country_links(
            warehouse.filed_in(years).join(warehouse.patent_citations, "patent_id")
        )
        .groupBy("country", "patent_id", "citation_count")
        .agg(F.sum("links").alias("links"))
    )
    country_metrics = impact_profile(
        country_patents, ["country"], col("citation_count"), col("links")
    )
    volume = col("works")
    quality = round_half_up(col("avg_citations"), 2)
    global_window = Window.partitionBy()
    return top_k(
        country_metrics.filter(volume >= min_patents), k, [volume.desc(), "country"]
    ).select(
        "position",
        "country",
        volume.alias("total_patents"),
        "total_citations",
        quality.alias("avg_citations_per_patent"),
        "max_citations",
        quadrant(
            volume,
            median(volume).over(global_window),
            quality,
            median(quality).over(global_window),
        ).alias("quadrant"),
    )
