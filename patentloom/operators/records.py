"""Cleaning, deduplicating and combining records."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from patentloom.functions.text import MISSING_MARKERS, is_present, null_if_missing


def has_required_fields(
    columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Return a predicate that is true where none of the given string columns has a missing value."""
    return reduce(and_, (is_present(column, markers) for column in columns), lit(True))


def clean_records(
    df: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Drop records with a missing required field, and set missing optional fields to null.

    Required columns are not modified, so later filters on them can still be pushed down to the scan.
    """
    valid_df = df.filter(has_required_fields(required, markers))
    return valid_df.withColumns(
        {column: null_if_missing(column, markers) for column in optional}
    )


def first_record_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the record with the lowest ``order_col``, which must be unique within a key.

    Partial aggregation reduces each task's records before the shuffle, even for heavily skewed keys.
    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_cols = [column for column in df.columns if column not in (*keys, order_col)]
    return df.groupBy(*keys).agg(
        *(min_by(column, order_col).alias(column) for column in value_cols),
        F.min(order_col).alias(order_col),
    )


def first_record_per_source(
    sources: Mapping[str, DataFrame], key: str, order_col: str
) -> DataFrame:
    """Return one row per key in any source, with each source's :func:`first_record_per_key` as a struct column.

    Each struct is named after its source and is null if that source lacks the key. This takes a single
    shuffle, whereas outer-joining the deduplicated sources would add one per join.
    """

    def pack_as_struct(name: str, df: DataFrame) -> DataFrame:
        is_order_null = col(order_col).isNull()
        value_cols = [
            when(~is_order_null, col(c)).alias(c)
            for c in df.columns
            if c not in (key, order_col)
        ]
        return df.select(
            key,
            struct(is_order_null.alias("_unordered"), order_col, *value_cols).alias(
                name
            ),
        )

    first_record_aggs = (
        F.min(name).dropFields("_unordered").alias(name) for name in sources
    )
    return (
        union_all(map(pack_as_struct, sources, sources.values()))
        .groupBy(key)
        .agg(*first_record_aggs)
    )


def last_record(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the record with the highest ``order_col``. See :func:`first_record_per_key`."""
    value_cols = [column for column in df.columns if column not in (*keys, order_col)]
    return df.groupBy(*keys).agg(
        *(max_by(column, order_col).alias(column) for column in value_cols),
        F.max(order_col).alias(order_col),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, it needs no Python worker to run."""
    literal = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(literal))
