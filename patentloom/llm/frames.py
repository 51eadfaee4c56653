"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from patentloom.operators.joins import lookup_join
from patentloom.storage.scratch import ScratchFolder

MAX_BROADCAST_ROWS = 1_000_000

# Keys per 64-bit Bloom filter word, which gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 2**21

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = Lock()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide a scratch folder for a multi-step job.

    While any workspace is open, each step's shuffle files are deleted as soon as it finishes, unless the session
    configures shuffle cleanup explicitly. Otherwise they would accumulate until the next garbage collection.
    """
    with _cleanup_lock:
        manages_cleanup = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_cleanup:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with ScratchFolder(spark) as scratch:
            yield scratch
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= manages_cleanup
            if manages_cleanup and not _cleanup_ref_counts[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP)


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct so they cannot collide with the added working columns."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and append ``extra_columns``, replacing fields with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {name: col("row")[name] for name in names} | extra_columns
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def deduplicate_by_key(rows: DataFrame, key: str, may_repeat: Column) -> DataFrame:
    """Deterministically keep and unpack one ``row`` per key. Only rows matching ``may_repeat`` are shuffled."""
    deduplicated = (
        rows.filter(may_repeat)
        .groupBy(key)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return unpack_rows(
        rows.filter(~may_repeat).select("row").unionByName(deduplicated.select("row"))
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow, fixed-width lookup table, broadcasting it if its row count is small and shuffling otherwise."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    return lookup_join(rows, lookup, key, how)


def flag_matching_keys(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key is in ``lookup``. Null keys never match.

    If there are too many keys to broadcast, only the rows that pass a Bloom filter of those keys are shuffled.
    """
    lookup = lookup.select(key).distinct().withColumn(flag_col, lit(True))
    if lookup.count() <= MAX_BROADCAST_ROWS:
        flagged = rows.join(broadcast(lookup), key, "left")
    else:
        candidates, unmatched = split_by_bloom_filter(rows, lookup, key)
        flagged = lookup_join(candidates, lookup, key, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``lookup``, without shuffling them.

    The broadcast Bloom filter is capped at two million words. Beyond eight million keys its false
    positive rate rises, but it never produces false negatives.
    """
    n_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    # Equal numbers of different widths hash differently, so cast both sides to the common type a join would use.
    key_hash = xxhash64(
        col(key).cast(rows.select(key).union(lookup.select(key)).schema[0].dataType)
    )
    word_index = shiftrightunsigned(key_hash, 18) % n_words
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("known")
    )
    probed = pack_rows(rows, word=word_index, bits=bitmask).join(
        broadcast(bloom_filter), "word", "left"
    )
    might_contain = col("known").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return unpack_rows(probed.filter(might_contain)), unpack_rows(
        probed.filter(~might_contain)
    )
