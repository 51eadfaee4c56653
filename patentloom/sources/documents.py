"""Read and write small documents, one ``content`` value per row, and parse them into typed records.

Published files are read defensively. Every field is parsed as a string and then cast, so an
invalid value becomes null and an incomplete document is skipped without failing the read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
)

from patentloom.functions.quoting import parse_fields, split_records
from patentloom.functions.strict_json import is_strict_document, to_strict_json
from patentloom.functions.text import null_if_missing, to_number
from patentloom.sources.delimited import COMMA
from patentloom.storage import files

# Ordered mapping of field names to Spark types.
Fields = Mapping[str, str]

# Writing small files is I/O-bound, so each task uses several threads.
_WRITERS_PER_TASK = 8


def read_documents(
    spark: SparkSession, folder: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Read ``file_name`` and full ``content`` for each file in a folder or path list that matches a glob pattern."""
    raw_df = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    # The metadata column is percent-encoded except for plus signs, so escape those before decoding.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return raw_df.select(file_name.alias("file_name"), col("value").alias("content"))


def write_documents(
    documents: DataFrame, folder: str, path: Column, content: Column
) -> None:
    """Write one UTF-8 file per row from the executors. ``path`` is an array of folder names and a file name.

    Path segments come from the data, so they are percent-encoded to prevent traversal outside ``folder``.
    Files are renamed into place, so a failed or retried task leaves no partial output. Spark's writers
    cannot set file names, so this uses Arrow file systems: local, HDFS, S3, GCS or Azure.
    """
    files.make_folder(documents.sparkSession, folder)
    root_uri = re.sub(
        r"^s3[an]:", "s3:", files.qualify_path(documents.sparkSession, folder)
    )

    # These functions are nested so that they are serialized to the executors by value.
    def escape_segment(segment: str) -> str:
        encoded = re.sub(r"[%/\\\x00]", lambda match: quote(match[0], safe=""), segment)
        return encoded if encoded.strip(".") else encoded.replace(".", "%2E") or "%"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)

        def write_file(parent: str, segments: list[str], text: pa.Scalar) -> None:
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(text.as_buffer())
            fs.move(temp_path, f"{parent}/{escape_segment(segments[-1])}")

        with ThreadPoolExecutor(_WRITERS_PER_TASK) as pool:
            for batch in batches:
                paths = batch["path"].to_pylist()
                parents = [
                    "/".join([base_path, *map(escape_segment, segments[:-1])])
                    for segments in paths
                ]
                list(pool.map(fs.create_dir, set(parents)))
                list(pool.map(write_file, parents, paths, batch["content"]))
                yield batch.select(["path"])

    written_df = documents.select(
        path.alias("path"), content.alias("content")
    ).mapInArrow(write_partition, "path array<string>")
    written_df.write.format("noop").mode("append").save()


def parse_documents(documents: DataFrame, schema: str) -> DataFrame:
    """Parse ``content``, keeping only rows with a single complete JSON object. Bare NaN and Infinity become null."""
    content = col("content")
    is_valid = content.rlike(r"\A\s*\{") & is_strict_document(content)
    # Filter with explode so Spark does not parse once for the filter and again for the projection.
    parsed = explode(when(is_valid, array(from_json(content, schema))))
    return documents.withColumn("content", to_strict_json(content)).withColumn(
        "content", parsed
    )


def section_schema(path: str, data_type: str) -> str:
    """Build a nested DDL schema that selects only the field at a dotted path."""
    for name in reversed(path.split(".")):
        data_type = f"struct<`{name}`: {data_type}>"
    return data_type


def _text_schema(fields: Fields) -> str:
    """Build a DDL schema that reads every field as a string."""
    return "struct<{}>".format(", ".join(f"`{name}`: string" for name in fields))


def cast_record(record: Column, fields: Fields) -> Column:
    """Cast a struct's string fields to their declared types. Invalid numbers become null."""
    typed_fields = {
        name: record[name] if dtype == "string" else to_number(record[name], dtype)
        for name, dtype in fields.items()
    }
    return struct(*(value.alias(name) for name, value in typed_fields.items()))


def parse_records(section: Column, fields: Fields) -> Column:
    """Parse an array of JSON strings into typed records, each with a 1-based ``position``."""
    records = transform(
        section, lambda element: from_json(element, _text_schema(fields))
    )
    return transform(
        records,
        lambda record, index: cast_record(record, fields).withField(
            "position", index + 1
        ),
    )


def scan_section(documents: DataFrame, path: str, fields: Fields) -> DataFrame:
    """Explode the JSON array at ``path`` (e.g. ``p1_ai_race.projection``) into typed rows, keeping other columns.

    Documents that are incomplete or lack the array produce no rows.
    """
    parsed_df = parse_documents(documents, section_schema(path, "array<string>"))
    return parsed_df.select(
        "*", inline(parse_records(col(f"content.{path}"), fields))
    ).drop("content")


def cast_columns(fields: Fields) -> dict[str, Column]:
    """Build expressions that cast CSV string columns to their declared types. Missing-value markers become null."""
    return {
        name: (
            null_if_missing(name) if dtype == "string" else to_number(col(name), dtype)
        )
        for name, dtype in fields.items()
    }


def scan_csv_documents(documents: DataFrame, fields: Fields) -> DataFrame:
    """Parse CSV documents whose header matches ``fields`` into typed rows, keeping other columns.

    Missing-value markers become null. Documents that are empty or have a different header produce no rows.
    """
    records = split_records(ltrim("content", lit("\ufeff")), COMMA)
    header_matches = get("content", 0) == lit(list(fields))
    return (
        documents.withColumn(
            "content", transform(records, lambda record: parse_fields(record, COMMA))
        )
        .withColumn(
            "content",
            explode(when(header_matches, F.slice("content", 2, size("content")))),
        )
        .withColumns({name: get("content", index) for index, name in enumerate(fields)})
        .withColumns(cast_columns(fields))
        .drop("content")
    )
