"""Build the warehouse tables from cleaned extract records.

Deduplication keeps the entire first record for each id, even if a later record is more complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, year

from patentloom.functions.text import full_name, iso_date
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import first_record_per_key, first_record_per_source
from patentloom.sources.extracts import LINE_NO
from patentloom.warehouse.schema import (
    NO_ABSTRACT,
    NO_TITLE,
    UNKNOWN_COMPANY,
    UNKNOWN_COUNTRY,
    UNKNOWN_INVENTOR,
)

# CPC type for classes of the invention itself. Section Y tags are nearly always "additional", so most are filtered out.
INVENTIONAL = "inventional"


def first_filings(applications: DataFrame) -> DataFrame:
    """Return the ``line_no``, ``filing_date`` and ``year`` of each patent's first application."""
    # Parse before deduplicating: a fixed-width date allows hash aggregation, while a string forces sort aggregation.
    parsed_df = applications.withColumn("filing_date", iso_date(col("filing_date")))
    return first_record_per_key(parsed_df, ["patent_id"], LINE_NO).withColumn(
        "year", year("filing_date")
    )


def first_patent_records(
    titles: DataFrame, abstracts: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return the first ``grant``, ``summary`` and ``filing`` record for each patent id in any of the three extracts."""
    return first_record_per_source(
        {"grant": titles, "summary": abstracts, "filing": applications},
        "patent_id",
        LINE_NO,
    )


def build_patent_rows(first_records: DataFrame) -> DataFrame:
    """Convert the output of :func:`first_patent_records` to :func:`patents` rows."""
    granted_df = first_records.filter(col("grant").isNotNull()).select(
        "patent_id",
        coalesce("grant.patent_title", lit(NO_TITLE)).alias("title"),
        coalesce("summary.patent_abstract", lit(NO_ABSTRACT)).alias("abstract"),
        iso_date(col("filing.filing_date")).alias("filing_date"),
    )
    return granted_df.withColumn("year", year("filing_date"))


def patents(
    titles: DataFrame, abstracts: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return one row per patent in the title extract, with its abstract and filing date."""
    return build_patent_rows(first_patent_records(titles, abstracts, applications))


def patent_titles(titles: DataFrame) -> DataFrame:
    """Return one ``title`` per patent."""
    return first_record_per_key(titles, ["patent_id"], LINE_NO).select(
        "patent_id", coalesce("patent_title", lit(NO_TITLE)).alias("title")
    )


def patent_years(titles: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the filing ``year`` of every patent that has one."""
    years_df = (
        first_filings(applications)
        .filter(col("year").isNotNull())
        .select("patent_id", "year")
    )
    return years_df.join(titles.select("patent_id").distinct(), "patent_id")


def build_company_rows(first_records: DataFrame) -> DataFrame:
    """Select ``company_id`` and ``name`` from each assignee's first record."""
    return first_records.select(
        col("assignee_id").alias("company_id"),
        coalesce("disambig_assignee_organization", lit(UNKNOWN_COMPANY)).alias("name"),
    )


def companies(assignees: DataFrame) -> DataFrame:
    """Return one row per assignee, with its name. Different ids with the same name are not merged."""
    return build_company_rows(
        first_record_per_key(assignees.drop("patent_id"), ["assignee_id"], LINE_NO)
    )


def locations(location_records: DataFrame) -> DataFrame:
    """Return the ``country`` of each location."""
    return first_record_per_key(location_records, ["location_id"], LINE_NO).select(
        "location_id", col("disambig_country").alias("country")
    )


def first_inventor_records(inventor_records: DataFrame) -> DataFrame:
    """Return each inventor's first record. Supports streaming DataFrames."""
    return first_record_per_key(
        inventor_records.drop("patent_id"), ["inventor_id"], LINE_NO
    )


def _inventor_name() -> Column:
    name = full_name("disambig_inventor_name_first", "disambig_inventor_name_last")
    return coalesce(name, lit(UNKNOWN_INVENTOR)).alias("name")


def inventor_names(inventor_records: DataFrame) -> DataFrame:
    """Return one ``name`` per inventor."""
    return first_inventor_records(inventor_records).select(
        "inventor_id", _inventor_name()
    )


def build_inventor_rows(first_records: DataFrame, countries: DataFrame) -> DataFrame:
    """Derive ``name`` and ``country`` from each inventor's first record, keeping its ``line_no``."""
    return lookup_join(first_records, countries, "location_id", "left").select(
        "inventor_id",
        _inventor_name(),
        coalesce("country", lit(UNKNOWN_COUNTRY)).alias("country"),
        LINE_NO,
    )


def inventors(inventor_records: DataFrame, location_records: DataFrame) -> DataFrame:
    """Return one row per inventor, with a single country that applies to all of their patents."""
    return build_inventor_rows(
        first_inventor_records(inventor_records), locations(location_records)
    ).drop(LINE_NO)


def inventor_pairs(inventor_records: DataFrame) -> DataFrame:
    """Return distinct (patent, inventor) pairs. Supports streaming DataFrames."""
    return inventor_records.select("patent_id", "inventor_id").distinct()


def owner_pairs(assignees: DataFrame) -> DataFrame:
    """Return distinct (patent, company) pairs. Supports streaming DataFrames."""
    return assignees.select(
        "patent_id", col("assignee_id").alias("company_id")
    ).distinct()


def relationships(patent_inventors: DataFrame, patent_owners: DataFrame) -> DataFrame:
    """Link each inventor of a patent to each of its owners. Both inputs must be deduplicated."""
    return lookup_join(patent_inventors, patent_owners, "patent_id").select(
        "patent_id", "inventor_id", "company_id"
    )


def cpc(classes: DataFrame, cpc_type: str = INVENTIONAL) -> DataFrame:
    """Return one row per patent and CPC section."""
    pairs = (
        classes.filter(col("cpc_type") == cpc_type)
        .select("patent_id", "cpc_section")
        .distinct()
    )
    return pairs.withColumn("cpc_type", lit(cpc_type))


def cpc_detail(subclasses: DataFrame, cpc_type: str = INVENTIONAL) -> DataFrame:
    """Return one row per patent and CPC subclass, taking the section from the first record."""
    filtered_df = subclasses.filter(col("cpc_type") == cpc_type).drop("cpc_type")
    return first_record_per_key(
        filtered_df, ["patent_id", "cpc_subclass"], LINE_NO
    ).drop(LINE_NO)


def citation_counts(citations: DataFrame) -> DataFrame:
    """Count records per cited id, including duplicates and self-citations. Supports streaming DataFrames."""
    cited_id = col("citation_patent_id").alias("patent_id")
    return citations.groupBy(cited_id).agg(count("*").alias("citation_count"))
