"""Warehouse table schemas and placeholder values. Ids are strings, and a row may reference a missing patent."""

from __future__ import annotations

from patentloom.sources.tables import Table

PATENTS = Table(
    "patents",
    "patent_id string, title string, abstract string, filing_date date, year int",
    ("patent_id",),
)
INVENTORS = Table(
    "inventors", "inventor_id string, name string, country string", ("inventor_id",)
)
COMPANIES = Table("companies", "company_id string, name string", ("company_id",))
RELATIONSHIPS = Table(
    "relationships",
    "patent_id string, inventor_id string, company_id string",
    ("patent_id", "inventor_id", "company_id"),
)
CPC = Table(
    "cpc",
    "patent_id string, cpc_section string, cpc_type string",
    ("patent_id", "cpc_section"),
)
CPC_DETAIL = Table(
    "cpc_detail",
    "patent_id string, cpc_subclass string, cpc_section string",
    ("patent_id", "cpc_subclass"),
    sort_by=("cpc_subclass",),
)
PATENT_CITATIONS = Table(
    "patent_citations", "patent_id string, citation_count bigint", ("patent_id",)
)

TABLES = (
    PATENTS,
    INVENTORS,
    COMPANIES,
    RELATIONSHIPS,
    CPC,
    CPC_DETAIL,
    PATENT_CITATIONS,
)

# Auxiliary tables stored alongside the seven core tables.
YEAR_EVENTS = Table(
    "year_events", "topic string, year int, event string", ("topic", "year")
)
QUALITY_INDICATORS = Table(
    "quality_indicators",
    "patent_id string, year int, citer_count bigint, reference_count bigint, early_citers bigint, "
    "cohort_score double, generality double, originality double, disruption double",
    ("patent_id",),
)

# Earlier filing years are data entry errors. They are stored unchanged, but some analyses filter them out.
FIRST_PLAUSIBLE_YEAR = 1900

# Placeholders stored for missing string values. Any other name or country is considered "known".
NO_TITLE = "No Title"
NO_ABSTRACT = "No Abstract"
UNKNOWN_INVENTOR = "Unknown Inventor"
UNKNOWN_COMPANY = "Unknown Company"
UNKNOWN_COUNTRY = "Unknown"
