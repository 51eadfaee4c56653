"""Stream from an inbox: a landing folder where new Parquet files arrive in one subfolder per extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patentloom.sources import extracts
from patentloom.sources.extracts import (
    Extract,
    ExtractFolder,
    ExtractSource,
    open_extracts,
)
from patentloom.sources.tables import StoredTable
from patentloom.streaming import tables
from patentloom.streaming.runner import stream_extract
from patentloom.warehouse import DerivedWarehouse, schema

STREAMING_TABLES = {
    table.name: table
    for table in (
        schema.PATENT_CITATIONS,
        schema.RELATIONSHIPS,
        tables.INVENTORS_WITH_ORDER,
        tables.FILINGS_PER_YEAR,
        tables.SUBCLASS_YEARS,
    )
}


def follow(
    spark: SparkSession,
    table_name: str,
    inbox: str,
    static_source: ExtractSource | None,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the named table under ``output`` from the inbox, and return its rows.

    Resumes from the last checkpoint. If ``interval`` is set, keeps polling until interrupted.
    ``static_source`` provides the static extracts: locations for inventors, and patents for the yearly counts.
    Only the citation counts can resume from a batch-loaded table; the other streams reject one.
    """

    def read_stream(extract: Extract) -> DataFrame:
        return stream_extract(
            spark, f"{inbox}/{extract.name}", extract, files_per_batch
        )

    def open_static_extracts() -> ExtractFolder:
        if static_source is None:
            raise ValueError(f"{table_name} needs a folder of static extracts")
        return open_extracts(spark, static_source)

    match STREAMING_TABLES[table_name]:
        case schema.PATENT_CITATIONS:
            query = tables.maintain_citation_counts(
                read_stream(extracts.CITATIONS), output, interval
            )
        case schema.RELATIONSHIPS:
            streams = read_stream(extracts.INVENTORS), read_stream(extracts.ASSIGNEES)
            query = tables.maintain_relationships(*streams, output, interval)
        case tables.INVENTORS_WITH_ORDER:
            locations = open_static_extracts().records(extracts.LOCATIONS)
            query = tables.maintain_inventors(
                read_stream(extracts.INVENTORS), locations, output, interval
            )
        case tables.FILINGS_PER_YEAR:
            patents = open_static_extracts().records(extracts.TITLES)
            applications = read_stream(extracts.APPLICATIONS)
            query = tables.maintain_filings_per_year(
                applications, patents, output, interval
            )
        case tables.SUBCLASS_YEARS:
            patent_years = DerivedWarehouse(open_static_extracts()).patent_years
            query = tables.maintain_subclass_years(
                read_stream(extracts.SUBCLASSES), patent_years, output, interval
            )
    query.awaitTermination()
    return StoredTable(spark, output, STREAMING_TABLES[table_name]).read()
