"""Intermediate tables on shared storage.

A materialized table truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patentloom.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The tables are mostly IDs and free text, which compress poorly with Spark's default codec.
PARQUET_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="patentloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    path = new_scratch_path(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _materialize_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append", compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows to Parquet. The result is read lazily, so its files are kept until the application exits."""
    return _materialize_parquet(
        rows.sparkSession, rows, temporary_folder(rows.sparkSession, "result")
    )


def pin_physical_plan(rows: DataFrame) -> DataFrame:
    """Return the DataFrame with its physical plan fixed, without persisting it.

    All subsequent jobs see the same partitions and reuse the upstream shuffle output.
    """
    spark = rows.sparkSession
    execution = rows._jdf.queryExecution()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), rows._jdf.schema(), False
        ),
        spark,
    )


class ScratchFolder:
    """Context manager that creates a uniquely named folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = f"{parent or shared_folder(spark)}/_scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchFolder:
        files.make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows to Parquet. The result is readable until the ``with`` block exits.

        The result is bound to this folder's session, which re-enables adaptive execution for a streaming micro-batch.
        """
        return _materialize_parquet(self._spark, rows, self.new_path())

    def bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like :meth:`materialize`, but bucketed by ``key`` so that grouping by it needs no shuffle.

        Joining on the key to a table with the same bucket count also avoids a shuffle. Spark only reads
        bucketing metadata from the catalog, so the table is registered there until it has been opened.
        """
        table_name = f"patentloom_scratch_{uuid.uuid4().hex}"
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table_name, "parquet", path=self.new_path(), compression=PARQUET_CODEC
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def all_tables(self, schema: StructType) -> DataFrame:
        """Read all tables materialized so far in one scan. Unlike a union, the plan does not grow with each table."""
        return self._spark.read.schema(schema).parquet(f"{self._folder}/*")
