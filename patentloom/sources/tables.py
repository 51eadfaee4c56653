"""Parquet tables with a declared schema and primary key."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from patentloom.operators.records import create_literal_df, last_record, union_all
from patentloom.storage import files
from patentloom.storage.scratch import PARQUET_CODEC, ScratchFolder

ROLLUP_INTERVAL = 16

_UNLIMITED_PARTITIONS = 2**31 - 1


def _compaction_start_batch(batch_id: int) -> int:
    """Return the earliest batch compacted into this one. Readers can skip the compacted batches.

    Every 16th batch compacts 16 batches, every 256th compacts 256, and so on. Read and write
    amplification therefore both grow only logarithmically with the number of batches.
    """
    span = 1
    while (batch_id + 1) % (span * ROLLUP_INTERVAL) == 0:
        span *= ROLLUP_INTERVAL
    return batch_id + 1 - span


def label_marker(label: str) -> str:
    """Return the name of an empty marker folder that tags its parent with any label. Spark's readers ignore it."""
    return f"_label={label.encode().hex()}"


class DuplicateKeyError(ValueError):
    """Raised when multiple rows share a key that must be unique."""


class OccupiedTableError(ValueError):
    """Raised when the target table has existing rows that the job cannot resume from."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and primary key.

    Files are sorted by ``sort_by`` so that filters on those columns can skip Parquet pages. An upserted
    row that fails the SQL predicate ``present`` acts as a tombstone and deletes its key from the table.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    present: str = "true"

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to their declared types."""
        fields = StructType.fromDDL(self.schema)
        return rows.select(
            *(col(field.name).cast(field.dataType.simpleString()) for field in fields)
        )

    def check_key(self, rows: DataFrame) -> None:
        """Raise :class:`DuplicateKeyError` if the rows contain a duplicate key."""
        duplicate = (
            rows.groupBy(*self.key)
            .count()
            .filter(col("count") > 1)
            .select(*self.key)
            .first()
        )
        if duplicate is not None:
            raise DuplicateKeyError(f"{self.name} repeats the key {duplicate.asDict()}")


class StoredTable:
    """A merge-on-read table stored in its own subfolder.

    The base rows from the last full load are plain Parquet files. An upsert never rewrites them: it adds a
    numbered batch under ``_upserts``, which :meth:`read` merges with them. New loads and batches become
    visible only once complete, so an interrupted write changes nothing and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.table = table
        self._folder = folder
        self._home = f"{folder}/{table.name}"
        self._outgoing = f"{folder}/{table.name}.outgoing"
        swap_interrupted = files.exists(spark, self._outgoing) and not files.exists(
            spark, self._home
        )
        self.path = self._outgoing if swap_interrupted else self._home
        self._own_batches: set[int] = set()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return files.exists(self.spark, self.path)

    def create(self, *batches: DataFrame) -> None:
        """Create or replace the table from these batches, matching columns by name.

        The batches are written to a staging folder while the table stays readable, and then swapped in.
        The previous contents are never deleted: they are archived under ``_replaced`` in the same folder.
        """
        with files.rewriting(self.spark, self._home), ScratchFolder(
            self.spark, self._folder
        ) as scratch:
            staging_path = scratch.new_path()
            for rows in batches or [
                create_literal_df(self.spark, [], self.table.schema)
            ]:
                self._write(rows, staging_path, "append")
            if files.exists(self.spark, self._home):
                self._retire_outgoing()
                files.move(self.spark, self._home, self._outgoing)
            files.move(self.spark, staging_path, self._home)
            self.path = self._home
            self._retire_outgoing()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with these rows, creating it if it does not exist."""
        self.create(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        self._write(rows, self.path, "append")

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows, one per key. Reusing the latest ``batch_id`` overwrites that batch."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        previous_ids = self._live_batches(batch_id)
        self._write(
            self._rolled_up(rows, batch_id, previous_ids),
            self._batch_path(batch_id),
            "overwrite",
        )
        # Keep the previous live batches in case this one is replayed. This writer's other batches are obsolete.
        for obsolete_id in self._own_batches - {batch_id, *previous_ids}:
            fs, batch_path = files.resolve_hadoop_path(
                self.spark, self._batch_path(obsolete_id)
            )
            fs.delete(batch_path, True)
        self._own_batches = self._own_batches.intersection(previous_ids) | {batch_id}

    def batch_labelled(self, label: str) -> int | None:
        """Return the ID of the batch that :meth:`upsert_once` wrote with this label, or ``None``."""
        return min(self._batch_numbers(f"/{label_marker(label)}"), default=None)

    def upsert_once(self, label: str, rows: DataFrame) -> int:
        """Upsert idempotently, skipping the write if a batch with this label exists. Return the batch ID."""
        if (existing_id := self.batch_labelled(label)) is not None:
            return existing_id
        batch_id = max(self._batch_numbers(""), default=-1) + 1
        with ScratchFolder(self.spark, f"{self.path}/_upserts") as scratch:
            staging_path = scratch.new_path()
            self._write(
                self._rolled_up(rows, batch_id, self._live_batches(batch_id)),
                staging_path,
                "append",
            )
            files.make_folder(self.spark, f"{staging_path}/{label_marker(label)}")
            files.move(self.spark, staging_path, self._batch_path(batch_id))
        return batch_id

    def next_batch(self) -> int:
        """Return the ID that follows the latest committed batch."""
        return max(self._live_batches(), default=-1) + 1

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` a batch, optionally filtered to ``keys``.

        ``keys`` contains either all primary key columns or a prefix of them.
        """
        base_df = self._scan_loaded()
        batch_ids = self._live_batches(before)
        if not batch_ids:
            return self._matching(base_df, keys)
        changes = self._matching(self._scan_batches(batch_ids), keys)
        upserted_df = (
            self._latest(changes) if len(batch_ids) > 1 else changes.drop("batch")
        ).filter(self.table.present)
        if not base_df.inputFiles():
            return self.table.conform(upserted_df)
        unchanged_df = self._matching(base_df, keys).join(
            changes, list(self.table.key), "left_anti"
        )
        # Spark 4.1 assumes a union of two key-partitioned inputs is key-partitioned too and skips the next shuffle,
        # but may only concatenate their partitions. This coalesce merges none, but drops the partitioning guarantee.
        return unchanged_df.unionByName(upserted_df.coalesce(_UNLIMITED_PARTITIONS))

    def loaded(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the base rows from the last full load, without applying upserts."""
        return self._matching(self._scan_loaded(), keys)

    def upserted(self, batch_id: int | None = None) -> DataFrame:
        """Return the latest row for each key upserted since the last full load, or the rows of a single batch."""
        if batch_id is not None:
            return self.table.conform(self._scan_batches([batch_id]))
        return self.table.conform(
            self._latest(self._scan_batches(self._live_batches()))
        )

    def _matching(self, rows: DataFrame, keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return rows
        return rows.join(
            keys,
            [column for column in self.table.key if column in keys.columns],
            "left_semi",
        )

    def _retire_outgoing(self) -> None:
        if files.exists(self.spark, self._outgoing):
            files.make_folder(self.spark, f"{self._folder}/_replaced")
            files.move(
                self.spark,
                self._outgoing,
                f"{self._folder}/_replaced/{self.table.name}-{time.time_ns()}",
            )

    def _batch_path(self, batch_id: int | str) -> str:
        return f"{self.path}/_upserts/batch={batch_id}"

    def _batch_numbers(self, suffix: str) -> list[int]:
        paths = files.glob_paths(self.spark, self._batch_path("*") + suffix)
        return [int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths]

    def _live_batches(self, before: int | None = None) -> list[int]:
        live_ids = []
        for batch_id in sorted(self._batch_numbers("/_SUCCESS"), reverse=True):
            if before is None or batch_id < before:
                live_ids.append(batch_id)
                before = _compaction_start_batch(batch_id)
        return live_ids

    def _rolled_up(
        self, rows: DataFrame, batch_id: int, previous_ids: list[int]
    ) -> DataFrame:
        ids_to_compact = [
            prev_id
            for prev_id in previous_ids
            if prev_id >= _compaction_start_batch(batch_id)
        ]
        if not ids_to_compact:
            return rows
        incoming_df = self.table.conform(rows).withColumn("batch", lit(batch_id))
        return self._latest(
            union_all([self._scan_batches(ids_to_compact), incoming_df])
        )

    def _scan_loaded(self) -> DataFrame:
        if not self.exists():
            files.require_finished(self.spark, self.path)
        return self.spark.read.schema(self.table.schema).parquet(self.path)

    def _scan_batches(self, batch_ids: list[int]) -> DataFrame:
        schema = f"{self.table.schema}, batch bigint"
        if not batch_ids:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/_upserts"
        )
        return reader.parquet(*map(self._batch_path, batch_ids))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_record(changes, self.table.key, "batch").drop("batch")

    def _write(self, rows: DataFrame, path: str, mode: str) -> None:
        rows = self.table.conform(rows)
        if self.table.sort_by:
            rows = rows.sortWithinPartitions(*self.table.sort_by)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, mode=mode, compression=PARQUET_CODEC)
