"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    spark_partition_id,
)

from patentloom.operators.records import create_literal_df, union_all

# Per-task sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 100


def approx_distinct(value: Column | str) -> Column:
    """Estimate the distinct count using HyperLogLog, with a standard error of about 0.8%."""
    return hll_sketch_estimate(hll_sketch_agg(value, 14))


def heavy_hitters(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Return each frequent string ``item``, its count ``estimate``, and the exact ``total`` number of values.

    The frequency threshold is 1 / ``inverse_support``. Estimates never undercount, and overcount by less
    than half the threshold, so every item at or above the threshold is returned and none below half
    of it is. Only sketches are shuffled, not the items.
    """
    # A frequent-items sketch with m counters overestimates by at most 2.7 / m of the total.
    num_counters = lit(8 * inverse_support)
    # Spark cannot merge zero sketches, so add a null row to guarantee at least one.
    padded = union_all(
        [
            df.select(column),
            create_literal_df(df.sparkSession, [{}], f"`{column}` string"),
        ]
    )
    partial_sketches = padded.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col(column), num_counters).alias(
            "sketch"
        ),
        count(column).alias("total"),
    )
    merged_sketch = partial_sketches.agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    items = merged_sketch.select(inline(candidates).alias("item", "estimate"), "total")
    return items.filter(
        col("item").isNotNull() & (col("estimate") * inverse_support >= col("total"))
    )
