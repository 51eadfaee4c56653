"""CPC analyses by section (e.g. H) and subclass (e.g. H04W). Codes are compared without normalization."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from patentloom.functions.labels import section_label_or_code
from patentloom.functions.numbers import decade, zero_below
from patentloom.operators.aggregates import correlation
from patentloom.operators.ranking import top_n_per_group, top_ranks_per_group, top_k
from patentloom.operators.series import (
    YearRange,
    join_events,
    crossover_year,
    growth_factor,
    peak_year,
    period_multiplier,
)
from patentloom.warehouse import Source, Warehouse, open_warehouse
from patentloom.warehouse.schema import FIRST_PLAUSIBLE_YEAR


class Topic(NamedTuple):
    """A tracked subclass and its topic name in the events lookup. Empty ``milestones`` includes all years."""

    name: str
    subclass: str
    milestones: tuple[int, ...] = ()


TOPICS = (
    Topic("wireless", "H04W"),
    Topic("fintech", "H04L", (1995, 2000, 2005, 2009, 2012, 2015, 2018, 2020, 2022)),
    Topic("battery", "H01M", (1995, 2000, 2005, 2010, 2012, 2015, 2018, 2020, 2022)),
)


def cpc_sections(spark: SparkSession, source: Source) -> DataFrame:
    """Count patents per CPC section. A patent in multiple sections is counted in each."""
    return (
        open_warehouse(spark, source)
        .cpc.groupBy("cpc_section")
        .agg(F.count("*").alias("patents"))
    )


def cpc_growth_by_decade(
    spark: SparkSession, source: Source, since: int = FIRST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Count patents per CPC section and filing decade."""
    warehouse = open_warehouse(spark, source)
    return (
        warehouse.cpc.join(
            warehouse.patent_years.filter(col("year") >= since), "patent_id"
        )
        .groupBy("cpc_section", decade(col("year")).alias("decade"))
        .agg(F.count("*").alias("patents"))
    )


def select_top_sections(decade_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` sections per decade from :func:`cpc_growth_by_decade` output, with labels."""
    label = section_label_or_code(col("cpc_section")).alias("cpc_label")
    top_sections = top_n_per_group(
        decade_counts, ["decade"], [desc("patents"), "cpc_section"], n
    )
    return top_sections.select("decade", "position", "cpc_section", label, "patents")


def cpc_leaders_per_decade(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the top ``n`` sections per decade by patent count, dropping ties beyond position ``n``."""
    return select_top_sections(cpc_growth_by_decade(spark, source), n)


def cpc_top_companies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the company name with the most distinct linked patents in each section, including ties."""
    warehouse = open_warehouse(spark, source)
    company_patents = warehouse.known_company_links(warehouse.cpc)
    company_counts = company_patents.groupBy(
        "cpc_section", col("name").alias("company_name")
    ).agg(count_distinct("patent_id").alias("patents"))
    return top_ranks_per_group(company_counts, ["cpc_section"], "patents").drop("rank")


def top_subclasses(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` subclasses by patent count. A subclass stored under two sections yields two rows."""
    group_cols = ["cpc_subclass", "cpc_section"]
    counts = (
        open_warehouse(spark, source)
        .cpc_detail.groupBy(*group_cols)
        .agg(F.count("*").alias("patents"))
    )
    return top_k(counts, k, [desc("patents"), *group_cols]).select(
        "position", *group_cols, "patents"
    )


def subclass_series(warehouse: Warehouse, years: YearRange, *codes: str) -> DataFrame:
    """Count ``patents`` per ``cpc_subclass`` and ``year``, optionally filtered to the given subclass codes."""
    filings = warehouse.subclasses_filed_in(years, *codes)
    return filings.groupBy("cpc_subclass", "year").agg(F.count("*").alias("patents"))


def subclass_diagnostics(
    spark: SparkSession,
    source: Source,
    years: YearRange = (1995, 2022),
    baseline_period: YearRange = (2010, 2014),
    comparison_period: YearRange = (2016, 2020),
) -> DataFrame:
    """Compute each subclass's peak, year of fastest growth, and ratio of yearly means between two periods."""
    count = col("patents")
    return (
        subclass_series(open_warehouse(spark, source), years)
        .withColumn("factor", growth_factor(count, ["cpc_subclass"]))
        .groupBy("cpc_subclass")
        .agg(
            F.sum(count).alias("patents"),
            peak_year(count).alias("peak_year"),
            F.max(count).alias("peak_patents"),
            peak_year(col("factor")).alias("inflection_year"),
            period_multiplier(count, baseline_period, comparison_period).alias(
                "multiplier"
            ),
        )
    )


def subclass_pair_rivalries(
    spark: SparkSession, source: Source, years: YearRange = (1990, 2022)
) -> DataFrame:
    """Compute crossover years, peak lag and correlation for every pair of subclasses.

    Each pair covers the years in which either subclass has filings. Patents are pre-aggregated into one
    array of yearly counts per subclass, then compared in a block-partitioned self-join, so the join
    scales with the number of subclasses rather than the number of patents.
    """
    counts_by_year = map_from_entries(collect_list(struct("year", "patents")))
    num_blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism) + 1
    series = (
        subclass_series(open_warehouse(spark, source), years)
        .groupBy("cpc_subclass")
        .agg(peak_year(col("patents")).alias("peak"), counts_by_year.alias("by_year"))
        .select(
            "cpc_subclass",
            "peak",
            transform(
                sequence(*map(lit, years)),
                lambda year: coalesce(col("by_year")[year], lit(0)),
            ),
            pmod(F.hash("cpc_subclass"), lit(num_blocks)),
            explode(lit(list(range(num_blocks)))),
        )
    )
    # Repartition explicitly: the input is so small that Spark would otherwise run the join in one task.
    left_df = series.toDF("subclass_a", "peak_a", "counts_a", "block_a", "block_b")
    left_df = left_df.repartition(num_blocks**2, "block_a", "block_b")
    right_df = series.toDF("subclass_b", "peak_b", "counts_b", "block_b", "block_a")
    count_a = col("a")
    count_b = col("counts_b")[col("offset")]
    return (
        left_df.join(right_df, ["block_a", "block_b"])
        .filter(col("subclass_a") < col("subclass_b"))
        .select("*", posexplode("counts_a").alias("offset", "a"))
        .withColumn("year", col("offset") + years[0])
        .filter(count_a + count_b > 0)
        .groupBy("block_a", "block_b", "subclass_a", "subclass_b")
        .agg(
            F.count("*").cast("int").alias("years"),
            crossover_year(count_a, count_b).alias("a_leads_year"),
            crossover_year(count_b, count_a).alias("b_leads_year"),
            F.max(col("peak_b") - col("peak_a")).alias("peak_lag"),
            zero_below(correlation(count_a, count_b), 1e-9).alias("correlation"),
        )
        .drop("block_a", "block_b")
    )


def annotate_years(
    spark: SparkSession,
    source: Source,
    topics: Sequence[Topic] = TOPICS,
    years: YearRange = (1995, 2022),
) -> DataFrame:
    """Return each topic's patent counts for its milestone years, joined with any matching event label."""

    def topic_name_if_matched(topic: Topic) -> Column:
        year_filter = (
            col("year").isin(*topic.milestones) if topic.milestones else lit(True)
        )
        return when((col("cpc_subclass") == topic.subclass) & year_filter, topic.name)

    warehouse = open_warehouse(spark, source)
    counts = subclass_series(warehouse, years, *(topic.subclass for topic in topics))
    topic_names = explode(array_compact(array(*map(topic_name_if_matched, topics))))
    return join_events(
        counts.select(topic_names.alias("topic"), "year", "patents"),
        warehouse.year_events,
        ["topic"],
    )
