"""Assign documents to batches that fit in a single task, keyed by ``lot`` so lookup results can be routed back.

An operator that queries corpus-wide tables shuffles its texts into batches once. Each batch looks up
its distinct n-grams and receives the results. That single shuffle is reused by every pass of a query.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from patentloom.storage.scratch import materialize

# Per-row overhead on top of the text size, so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64
_MIN_BATCH_BYTES = 2**18


def assign_batches(rows: DataFrame, lot_bytes: int) -> tuple[DataFrame, int]:
    """Return the packed rows with a ``lot`` batch id, and their total text size in bytes including row overhead.

    Batches are assigned by hashing id and text, so task retries are deterministic. If duplicates of one row
    would overflow a batch, rows are assigned by position instead, which is nondeterministic and must be materialized.
    """
    row_hash = xxhash64("row.doc_id", "row.text")
    size = coalesce(octet_length("row.text"), lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    groups = rows.groupBy(row_hash).agg(
        F.sum(size).alias("bytes"), (F.sum(size) - F.max(size)).alias("repeated")
    )
    total_bytes, max_duplicate_bytes = (
        groups.agg(F.sum("bytes"), F.max("repeated")).fillna(0).first()
    )

    min_batches = min(
        2 * rows.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_BATCH_BYTES,
    )
    n_batches = lit(max(math.ceil(total_bytes / lot_bytes), min_batches, 1))
    if max_duplicate_bytes <= lot_bytes:
        return (
            rows.withColumn("lot", pmod(row_hash, n_batches).cast("int")),
            total_bytes,
        )
    position_hash = xxhash64(monotonically_increasing_id())
    return (
        materialize(rows.withColumn("lot", pmod(position_hash, n_batches).cast("int"))),
        total_bytes,
    )
