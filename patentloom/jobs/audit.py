"""Pre-load data quality checks that flag records the load would drop, leave orphaned or override."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from patentloom.functions.text import iso_date
from patentloom.jobs.workspace import Root, Workspace
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import clean_records, has_required_fields, union_all
from patentloom.session import run_concurrently
from patentloom.sources import extracts
from patentloom.sources.extracts import (
    LINE_NO,
    Extract,
    ExtractFolder,
    ExtractSource,
    open_extracts,
)
from patentloom.sources.tables import StoredTable, Table
from patentloom.storage.scratch import ScratchFolder

FINDINGS = Table(
    "findings",
    f"extract_name string, {LINE_NO} bigint, patent_id string, problem string",
    key=(),
)

# Maps each extract to its deduplication key (the first record is kept) and the columns checked for conflicts.
_CONFLICT_CHECKS = {
    extracts.TITLES: ("patent_id", ["patent_title"]),
    extracts.ABSTRACTS: ("patent_id", ["patent_abstract"]),
    extracts.APPLICATIONS: ("patent_id", ["filing_date"]),
    extracts.LOCATIONS: ("location_id", ["disambig_country"]),
    extracts.ASSIGNEES: ("assignee_id", ["disambig_assignee_organization"]),
    extracts.INVENTORS: (
        "inventor_id",
        ["disambig_inventor_name_first", "disambig_inventor_name_last"],
    ),
}
_AUDITED_EXTRACTS = (
    *_CONFLICT_CHECKS,
    extracts.SUBCLASSES,
    replace(extracts.CITATIONS, optional=("patent_id",)),
)

_DIGEST_BYTES = 32
_REPEAT_CHUNK_SIZE = 10_000


def audit_extracts(
    spark: SparkSession, raw: ExtractSource, root: Root = None
) -> DataFrame:
    """Store and return one finding per record and ``problem``, overwriting any previous audit.

    - ``missing_key``: a required id is missing. The record is excluded from the other checks.
    - ``orphan``: the record's patent (for citations, the citing patent) is not among the granted patents.
    - ``bad_date``: an application's filing date is missing or invalid, so no year can be derived.
    - ``unlisted_location``: an inventor's location has no matching location record.
    - ``overruled``: the title, abstract, date, country or name conflicts with the first record for the same id.

    Records are identified by ``extract_name``, ``line_no`` and ``patent_id``, where available. Duplicates are
    reported individually. Findings are written to ``audit/findings`` in the workspace; nothing else is modified.
    """
    folder = open_extracts(spark, raw)
    findings_table = StoredTable(spark, Workspace.at(spark, root).audit, FINDINGS)
    with ScratchFolder(spark) as scratch:

        def get_distinct_ids(extract: Extract) -> DataFrame:
            return scratch.materialize(
                folder.records(extract).select(*extract.required).distinct()
            )

        patent_ids_df, location_ids_df = run_concurrently(
            spark, get_distinct_ids, (extracts.TITLES, extracts.LOCATIONS)
        )
        findings_dfs = run_concurrently(
            spark,
            lambda extract: _audit_extract(
                folder, extract, patent_ids_df, location_ids_df, scratch
            ),
            _AUDITED_EXTRACTS,
        )
        findings_table.replace(union_all(findings_dfs))
    return findings_table.read()


def summarise_findings(findings_df: DataFrame) -> DataFrame:
    """Count ``records`` per extract and problem, with the first ``line_no`` and ``patent_id`` as an example."""
    counts_df = findings_df.groupBy("extract_name", "problem").agg(
        F.count("*").alias("records"),
        F.min(struct(LINE_NO, "patent_id")).alias("example"),
    )
    return counts_df.select("extract_name", "problem", "records", "example.*")


def _audit_extract(
    folder: ExtractFolder,
    extract: Extract,
    patent_ids_df: DataFrame,
    location_ids_df: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return the findings for one extract, reading it once and keeping only the columns the checks need."""
    df = clean_records(folder.raw(extract), (), extract.columns, folder.missing_markers)
    key, conflict_cols = _CONFLICT_CHECKS.get(extract, (None, []))
    if extract == extracts.APPLICATIONS:
        df = df.withColumn("filed", iso_date(col("filing_date")))
    if key:
        df = df.withColumn("value", _comparison_key(conflict_cols)).drop(*conflict_cols)
    df = scratch.materialize(df)

    id_cols = [
        name
        for name in (LINE_NO, "patent_id")
        if dict(df.dtypes).get(name) in ("bigint", "string")
    ]
    has_key = has_required_fields(extract.required, markers=())
    violations = {"missing_key": df.filter(~has_key)}
    keyed_df = df.filter(has_key)
    if "patent_id" in extract.columns and extract != extracts.TITLES:
        violations["orphan"] = _find_unmatched_records(
            patent_ids_df, keyed_df, "patent_id", id_cols
        )
    if extract == extracts.APPLICATIONS:
        violations["bad_date"] = keyed_df.filter(col("filed").isNull())
    if extract == extracts.INVENTORS:
        violations["unlisted_location"] = _find_unmatched_records(
            location_ids_df, keyed_df, "location_id", id_cols
        )
    if key:
        violations["overruled"] = _find_conflicting_records(keyed_df, key)

    findings_df = union_all(
        failed_df.select(*id_cols, lit(problem).alias("problem"))
        for problem, failed_df in violations.items()
    )
    null_cols = {
        name: lit(None) for name in (LINE_NO, "patent_id") if name not in id_cols
    }
    return FINDINGS.conform(
        findings_df.withColumns({"extract_name": lit(extract.name), **null_cols})
    )


def _comparison_key(columns: Sequence[str]) -> Column:
    """Build a binary key for null-safe equality checks on the columns. Long values are hashed with SHA-256."""
    serialized = to_json(array(*columns)).cast("binary")
    return when(length(serialized) < _DIGEST_BYTES, serialized).otherwise(
        unhex(sha2(serialized, 256))
    )


def _find_unmatched_records(
    lookup_df: DataFrame, df: DataFrame, join_key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return ``id_cols`` for every record whose non-null join key has no match in ``lookup_df``.

    Records without a line number are aggregated to counts before the anti join and expanded afterwards. Otherwise,
    runs of identical rows compress so well that Spark assigns tens of millions of them to a single sort task.
    """
    projected_df = df.filter(col(join_key).isNotNull()).select(
        *dict.fromkeys([*id_cols, join_key])
    )
    if LINE_NO in id_cols:
        return lookup_join(projected_df, lookup_df, join_key, "left_anti")
    unmatched_df = lookup_join(
        projected_df.groupBy(*projected_df.columns).count(),
        lookup_df,
        join_key,
        "left_anti",
    )
    count = col("count")
    chunks_df = unmatched_df.withColumn(
        "done", explode(sequence(lit(0), count - 1, lit(_REPEAT_CHUNK_SIZE)))
    )
    chunk_size = least(count - col("done"), lit(_REPEAT_CHUNK_SIZE))
    return chunks_df.withColumn("repeat", explode(sequence(lit(1), chunk_size))).select(
        *id_cols
    )


def _find_conflicting_records(df: DataFrame, key: str) -> DataFrame:
    """Return records whose ``value`` differs from the first for their key. Only keys with conflicts are joined."""
    first_values_df = df.groupBy(key).agg(
        min_by("value", LINE_NO).alias("first_value"),
        (F.min("value") < F.max("value")).alias("is_contested"),
    )
    return lookup_join(df, first_values_df.filter("is_contested"), key).filter(
        "value != first_value"
    )
