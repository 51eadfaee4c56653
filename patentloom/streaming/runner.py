"""Read extracts as streams, and write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patentloom.sources.extracts import Extract
from patentloom.sources.tables import OccupiedTableError, StoredTable, Table
from patentloom.storage import files

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so it is kept on executor disks rather than in memory.
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def stream_extract(
    spark: SparkSession,
    folder: str,
    extract: Extract,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an extract's cleaned records from the Parquet files that arrive in a folder."""
    reader = spark.readStream.schema(extract.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return extract.clean(reader.parquet(folder))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless the session already sets a state store provider."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    keys_to_set = unset_keys if _STATE_STORE_PROVIDER_KEY in unset_keys else []
    for key in keys_to_set:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)


def open_streaming_table(
    spark: SparkSession, output: str, table: Table, allow_base_rows: bool = False
) -> StoredTable:
    """Open a table as a streaming sink, rejecting it if the stream would overwrite or miscount existing rows."""
    sink = StoredTable(spark, output, table)
    files.make_folder(spark, sink.path)
    has_external_upserts = sink.next_batch() > 0 and not is_streamed(sink)
    if has_external_upserts or not (allow_base_rows or sink.loaded().isEmpty()):
        raise OccupiedTableError(
            f"{sink.path} holds rows that no stream wrote; follow into a folder of its own"
        )
    return sink


def is_streamed(table: StoredTable) -> bool:
    """Return whether a streaming query has ever been started on the table."""
    return files.exists(table.spark, _checkpoint_path(table))


def stream_static(sink: StoredTable, table: Table, rows: DataFrame) -> DataFrame:
    """Expose static rows as a stream, so they enter the query's state once instead of being read every micro-batch.

    The rows are copied into the sink table's folder. On restart, only rows with new keys are appended.
    """
    static_table = StoredTable(sink.spark, f"{sink.path}/_static", table)
    files.make_folder(sink.spark, static_table.path)
    static_table.append(rows.join(static_table.loaded(), list(table.key), "left_anti"))
    return sink.spark.readStream.schema(table.schema).parquet(static_table.path)


def _checkpoint_path(table: StoredTable) -> str:
    return f"{table.path}/_checkpoint"


def start(
    changes: DataFrame,
    table: StoredTable,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Upsert each micro-batch of ``changes`` into the table, or pass it with its batch ID to ``process_batch``.

    The query triggers at an ``interval`` such as '10 minutes'; without one it processes all available data
    and stops. The checkpoint is stored in the table's folder to keep the two in sync. A batch replayed
    after a restart has the same ID, so it overwrites the previous attempt.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        changes.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch or table.upsert)
    )
    with _use_rocksdb_state_store(changes.sparkSession):
        return writer.option("checkpointLocation", _checkpoint_path(table)).start()
