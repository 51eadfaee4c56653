"""Joins that handle skewed keys.

``how`` may be inner, left, left semi or left anti. Neither input gets a join hint: Spark broadcasts
an input if its measured size is small enough, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType

from patentloom.storage.scratch import materialize

ROWS_PER_LANE = 1_000_000

# Below this many partitions, waiting for a skewed one is cheaper than an extra pass to find the hot keys.
MIN_PARTITIONS_TO_SALT = 100

# Above this many partitions Spark averages their sizes, which hides skew unless configured otherwise.
_MAX_EXACTLY_MEASURED_PARTITIONS = 2000

_MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a string, binary or integer key, distributing the rows of a hot key across many tasks.

    Adaptive query execution (AQE) does this automatically, but only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A lookup table just aggregated by
    the same key silently disables it, so the join uses a derived copy of the key. Falls back to a salted
    join if the session's configuration would not detect the skew.
    """
    if _misses_skewed_keys(rows.sparkSession):
        return salted_join(rows, lookup, key, how)
    derive_key = (
        bitwise_not if isinstance(rows.schema[key].dataType, IntegralType) else concat
    )
    join_condition = derive_key(key) == derive_key("_lookup_key")
    return rows.join(
        lookup.withColumnRenamed(key, "_lookup_key"), join_condition, how
    ).drop("_lookup_key")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt value.

    Hot keys are counted eagerly, which takes an extra pass over ``rows``.
    """
    salts_per_key = ceil(count("*") / ROWS_PER_LANE).alias("_lanes")
    hot_keys = materialize(
        rows.groupBy(col(key).alias("_hot_key"))
        .agg(salts_per_key)
        .filter(col("_lanes") > 1)
    )
    if hot_keys.count() <= _MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        is_hot_key = col(key).eqNullSafe(col("_hot_key"))
        return df.join(hot_keys, is_hot_key, "left").select(
            *df.columns, salt.alias("_lane")
        )

    num_salts = coalesce("_lanes", lit(1))
    # Hash the partition ID too, to spread exact duplicates. Unlike row position, it is stable across task retries.
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_rows = add_salt(
        rows, pmod(xxhash64(*hash_cols, spark_partition_id()), num_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    joined = salted_rows.join(replicated_lookup, [key, "_lane"], how).drop("_lane")
    return joined.select(*dict.fromkeys(rows.columns + joined.columns))


def _misses_skewed_keys(spark: SparkSession) -> bool:
    get_conf = spark.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    if num_partitions < MIN_PARTITIONS_TO_SALT:
        return False
    if any(
        get_conf(f"spark.sql.{flag}.enabled").lower() != "true"
        for flag in ("adaptive", "adaptive.skewJoin")
    ):
        return True
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return (
        num_partitions > _MAX_EXACTLY_MEASURED_PARTITIONS and not tracks_skewed_blocks
    )


def row_count_subquery(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use as a denominator in another DataFrame."""
    return rows.agg(count("*")).scalar()
