"""Read incremental deliveries of new and corrected titles from TSV files named ``<anything>_<number>.tsv``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from patentloom.operators.records import clean_records
from patentloom.sources.delimited import TAB
from patentloom.sources.stitching import RECORD_ORDER, read_records

_DELIVERY_COLUMNS = (
    "patent_id",
    "patent_type",
    "patent_date",
    "patent_title",
    "num_claims",
)


def read_deliveries(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``patent_id`` and the given columns as strings, dropping records without an ID.

    ``file_id`` is the number in the file name and is higher for newer deliveries. ``record_order``
    increases within a file. Files are parsed independently, so a malformed file cannot affect the others.
    """
    file_id = regexp_extract(f"{RECORD_ORDER}.file_name", r"((?<=_)-\d+|\d+)\.tsv$", 1)
    column_indices = {
        name: _DELIVERY_COLUMNS.index(name) for name in ("patent_id", *columns)
    }
    raw_df = read_records(spark, folder, TAB, "*[0-9].tsv").fields(column_indices)
    records = raw_df.select(
        file_id.cast("long").alias("file_id"), RECORD_ORDER, *column_indices
    )
    return clean_records(records, ["patent_id"], columns)


def scan_title_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the patent ID, grant date, title and ``file_id`` of each delivered record, without deduplicating."""
    return read_deliveries(spark, folder, ["patent_date", "patent_title"]).drop(
        RECORD_ORDER
    )
