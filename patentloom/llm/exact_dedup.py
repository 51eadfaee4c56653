"""Exact deduplication using a three-stage salted aggregation to avoid skew from large duplicate groups.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
Rows are aggregated first within each input partition, then per salt, and finally across salts.
All three stages group by the full content, never by its digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
)

from patentloom.llm.columns import text_or_empty
from patentloom.llm.frames import (
    deduplicate_by_key,
    pack_rows,
    split_by_bloom_filter,
    unpack_rows,
)
from patentloom.operators.joins import lookup_join
from patentloom.storage.scratch import materialize

NUM_SALTS = 1024

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def sha256(content: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Add ``keep_id`` (the duplicate group's smallest id), ``group_size``, ``kept`` and the content ``digest``.

    Null and empty texts form one group. A row with a null id is kept only if its group has no non-null id.
    Duplicate rows all count towards ``group_size``, and rows that tie for the smallest id are all
    marked as kept. The ``digest`` function does not affect the grouping.
    """
    rows, group_stats = _group_duplicates(docs, salts, digest)
    marked = lookup_join(rows, group_stats, "group").withColumn("kept", _is_kept())
    return unpack_rows(
        marked,
        **{name: col(name) for name in ("keep_id", "group_size", "kept", "digest")},
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return exactly one unmodified row per duplicate group, even if several tie for the smallest id.

    Rows that the Bloom filter proves unique bypass the join and are not shuffled for it.
    """
    rows, group_stats = _group_duplicates(docs, salts, digest)
    dup_groups = group_stats.filter(col("group_size") > 1)
    candidates, unique = split_by_bloom_filter(rows, dup_groups, "group")
    retained = lookup_join(candidates, dup_groups, "group", "left").filter(
        col("group_size").isNull() | _is_kept()
    )
    return deduplicate_by_key(retained, "group", may_repeat=lit(True)).unionByName(
        unpack_rows(unique)
    )


def _is_kept() -> Column:
    return col("doc_id").eqNullSafe(col("keep_id"))


def _group_duplicates(
    docs: DataFrame, salts: int, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with a ``group`` key, and a table of ``keep_id`` and ``group_size`` per group."""
    content = regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")
    # Keep the digest non-nullable, or joining on it would add a null filter that normalises every text again.
    rows = pack_rows(docs, doc_id=col("doc_id"), content=content).withColumn(
        "digest", coalesce(digest(col("content")), lit(""))
    )
    groups = _aggregate_salted_groups(rows, salts)

    # The aggregation compared full contents, so one group per digest proves there are no hash collisions.
    # In that case, use the digest as the join key to avoid shuffling the text again.
    group_stats = materialize(groups.drop("content"))
    join_key = "digest"
    if not group_stats.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        group_stats, join_key = groups, "content"
    group_stats = group_stats.select(
        col(join_key).alias("group"), "keep_id", "group_size"
    )
    return rows.withColumn("group", col(join_key)).drop("content"), group_stats


def _aggregate_salted_groups(rows: DataFrame, salts: int) -> DataFrame:
    # The salt is constant within a partition, so map-side partial aggregation acts as the per-partition stage.
    salted = rows.withColumn("salt", spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    partial_aggs = salted.agg(
        F.min("doc_id").alias("winner"), count("*").alias("copies")
    )
    return partial_aggs.groupBy("digest", "content").agg(
        F.min("winner").alias("keep_id"), F.sum("copies").alias("group_size")
    )
