"""Read and write TSV and CSV files with a header row.

Double-quoted fields may contain separators, line breaks and doubled quotes. Backslashes are
literal and whitespace is not trimmed, so any text survives a round trip.
A path is either a single file or a folder of part files, each with its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from patentloom.sources.stitching import read_records

TAB = "\t"
COMMA = ","

# Quotes are escaped by doubling. Without the second option, Spark treats NUL as an escape character.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def get_csv_options(separator: str) -> dict[str, str]:
    """Return the Spark CSV options shared by readers and writers."""
    return {
        "sep": separator,
        "header": "true",
        **_QUOTE_OPTIONS,
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_header(spark: SparkSession, path: str, separator: str) -> list[str]:
    """Return the column names of a file, or of one part file if ``path`` is a folder."""
    return (
        spark.read.options(**get_csv_options(separator))
        .csv(path, multiLine=False)
        .columns
    )


def require_columns(path: str, header: Sequence[str], columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing from the header."""
    missing_columns = [column for column in columns if column not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")


class TextTable:
    """A delivered file, opened once for any number of scans. Parts with different headers are an error."""

    def __init__(self, spark: SparkSession, path: str, separator: str):
        self._path = path
        self._records = read_records(spark, path, separator)
        if not self._records.headers_agree:
            raise ValueError(f"the parts of {path} have different headers")
        self.columns = [name for name in dict.fromkeys(self._records.header) if name]

    def scan(self, columns: Sequence[str]) -> DataFrame:
        """Read the given columns as strings, plus ``record_order``. Empty fields become null.

        Short records are padded with nulls and extra fields are ignored. Mixed line endings are supported.
        For duplicate column names, the first occurrence is used.
        """
        require_columns(self._path, self.columns, columns)
        return self._records.fields(
            {name: self._records.header.index(name) for name in columns}
        )


def scan_text(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read all columns of a delimited source file; see :meth:`TextTable.scan`."""
    table = TextTable(spark, path, separator)
    return table.scan(table.columns)


def scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read :func:`write_delimited` output with ``schema``, matching columns by name and failing on malformed values."""
    fields_by_name = {field.name: field for field in StructType.fromDDL(schema)}
    header = read_header(spark, path, COMMA)
    require_columns(path, header, list(fields_by_name))
    file_schema = StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in header]
    )
    reader = spark.read.options(**get_csv_options(COMMA))
    return reader.csv(path, file_schema, mode="FAILFAST", enforceSchema=False).select(
        *fields_by_name
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = COMMA, compression: str = "none"
) -> None:
    """Write part files in parallel, overwriting existing output. Nulls are written as empty fields."""
    df.write.options(**get_csv_options(separator)).csv(
        path, mode="overwrite", compression=compression
    )
