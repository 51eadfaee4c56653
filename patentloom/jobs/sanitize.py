"""Sanitize JSON reports so that strict parsers, such as a browser's, accept them."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, when

from patentloom.functions.strict_json import (
    count_non_finite,
    is_strict_document_unbounded,
    to_strict_json,
)
from patentloom.plans.archive import read_archive
from patentloom.sources.documents import read_documents, write_documents
from patentloom.storage.scratch import materialize, new_scratch_path

logger = logging.getLogger(__name__)


def sanitize(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with ``strict_json``, a ``readable`` flag and the number of values ``replaced``.

    NaN, Infinity and -Infinity become null at any nesting depth; all other characters are preserved.
    For empty or truncated content, ``strict_json`` and ``replaced`` are null.
    """
    content = col("content")
    strict = col("strict_json")
    readable = col("readable")
    return (
        documents.withColumn("strict_json", to_strict_json(content))
        .withColumn("readable", is_strict_document_unbounded(strict))
        .withColumns(
            {
                "replaced": when(readable, count_non_finite(content)),
                "strict_json": when(readable, strict),
            }
        )
        .drop("content")
    )


def _write_sanitized(documents: DataFrame, output: str, path: Column) -> DataFrame:
    sanitized = materialize(sanitize(documents))
    write_documents(sanitized.filter("readable"), output, path, col("strict_json"))
    if unreadable_count := sanitized.filter(~col("readable")).count():
        logger.warning(
            "%d files are not complete JSON documents; nothing was written for them",
            unreadable_count,
        )
    return sanitized


def sanitize_reports(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Write every readable JSON file in the archive to ``<output>/<run_id>/<file_name>`` as strict JSON."""
    documents = read_archive(spark, archive).filter(col("file_name").endswith(".json"))
    path = array(col("run_id").cast("string"), "file_name")
    sanitized = _write_sanitized(
        documents, output or new_scratch_path(spark, "strict-reports"), path
    )
    return sanitized.select("file_id", "readable", "replaced", "strict_json")


def sanitize_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write every readable JSON file in ``folder`` to ``output`` as strict JSON. The two paths may be the same."""
    sanitized = _write_sanitized(
        read_documents(spark, folder, "*.json"), output, array("file_name")
    )
    return sanitized.select("file_name", "readable", "replaced")
