"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed partitions in every join, and prefer hash joins to sort-merge when all partitions are small.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # IDs compress well, so even a small shuffle has enough rows for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A run has hundreds of similar stages, so reuse generated code and reduce planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INPUT_BYTES_PER_PARTITION = 256 * 2**20
MAX_CONCURRENT_JOBS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master and memory settings are left to ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("patentloom").config(map=conf).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never adds partitions to an aggregation.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if all(
        spark.conf.get(key, None) is None
        for key in (conf_key, "spark.sql.shuffle.partitions")
    ):
        min_partitions = 2 * spark.sparkContext.defaultParallelism
        spark.conf.set(
            conf_key, max(input_bytes // INPUT_BYTES_PER_PARTITION, min_partitions)
        )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so straggler tasks overlap with other jobs.

    Results preserve the order of ``items``. The first failure is raised after running jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
