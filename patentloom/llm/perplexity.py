"""Quality classification by perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1999).

The model is byte-level, so it needs no vocabulary and works for any script. The only preprocessing step
replaces each consecutive repeat of a word with a single symbol that is rare in trusted text, since an
n-gram model would otherwise score such repetition as fluent prose. The symbol also replaces the
whitespace between the two words, which is so predictable that it would halve the mean surprisal.
Subsequent repeats use a separate symbol, so doubled words in the training data do not make long runs likely.

Texts are hashed into two folds, and each is scored with the counts of the other fold. Out-of-fold scoring
gives trusted documents no advantage over unseen ones, so all of them can be used to calibrate the thresholds.

The counts remain in a distributed table. Each batch of documents (``lot``) joins its distinct n-grams against it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    pmod,
    shiftright,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.arrays import (
    SLICE_BYTES,
    Words,
    concat_ranges,
    segment_sums,
    sliced_udf,
    iter_slices,
    sliding_byte_windows,
)
from patentloom.llm.columns import category_key, text_or_empty
from patentloom.llm.frames import join_lookup, pack_rows, unpack_rows, workspace
from patentloom.llm.lots import assign_batches
from patentloom.operators.joins import lookup_join
from patentloom.storage.scratch import materialize

# An n-gram is packed into one long, one byte per symbol.
MAX_ORDER = 7
ALPHABET_SIZE = 256
NUM_FOLDS = 2
BATCH_BYTES = 48 * 2**20

# Sentinel bytes that never occur in valid UTF-8.
STUTTER = 0xFC
REPEAT = 0xFD
END = 0xFE
START = 0xFF

# Bounds the list of batch IDs collected for a single n-gram.
_BATCHES_PER_BUCKET = 1024
_BINS_PER_NAT = 1000

# A pseudo-observation this many nats above the median keeps the tail scale positive, even with one trusted row.
_ASSUMED_EXCESS = 0.5


@dataclass(frozen=True)
class KneserNeyModel:
    """An n-gram model of the given ``order``. ``contexts`` has one row per fold, context and n-gram ``length``.

    Each row holds the discounted ``probabilities`` of the symbols seen after the context, and the
    ``backoff`` weight: the probability mass that discounting reserves for the next shorter context.
    """

    order: int
    contexts: DataFrame


def text_fold_id() -> Column:
    """Return the fold ID derived from the hash of a row's text."""
    return pmod(xxhash64(text_or_empty()), lit(NUM_FOLDS)).cast("int")


def train_kneser_ney(trusted_docs: DataFrame, order: int = 5) -> KneserNeyModel:
    """Train a model on all n-grams of the non-null trusted texts. Duplicate rows are counted each time."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order lies between 1 and {MAX_ORDER}")
    texts = trusted_docs.where(col("text").isNotNull()).select(
        text_fold_id().alias("fold"), "text"
    )
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "fold int, gram long, count long"
    )
    with workspace(trusted_docs.sparkSession) as scratch:
        highest_order_counts = scratch.materialize(
            partial_counts.groupBy("fold", "gram").agg(F.sum("count").alias("count"))
        )
        counts = highest_order_counts.withColumn("length", lit(order)).unionByName(
            _continuation_counts(highest_order_counts, order)
        )
        return KneserNeyModel(
            order, materialize(_discount_counts(scratch.materialize(counts)))
        )


def score_perplexity(
    docs: DataFrame, model: KneserNeyModel, lot_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_symbols`` and per-symbol ``perplexity`` to each row, and drop ``text``.

    The end-of-text symbol is also predicted, so a null or empty text has one symbol. If the other
    fold has no trusted text, the distribution is uniform over all 256 symbols.
    """
    batched_rows, _ = assign_batches(
        pack_rows(docs, fold=(text_fold_id() + 1) % NUM_FOLDS), lot_bytes
    )
    compressed_text = sliced_udf(_compress, "binary")("row.text")
    rows = batched_rows.select(
        "lot",
        "fold",
        col("row").dropFields("text").alias("row"),
        compressed_text.alias("zipped"),
    )
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("n_symbols long, perplexity double")]
    )
    by_batch = rows.groupBy("lot", "fold")
    order = model.order
    arrow_schema = to_arrow_schema(schema)

    batch_ngrams = by_batch.applyInArrow(
        lambda batch: _distinct_ngrams(batch, order), "lot int, fold int, gram long"
    )
    log_probs_by_batch = _log_probabilities(batch_ngrams, model).groupBy("lot", "fold")
    scored = by_batch.cogroup(log_probs_by_batch).applyInArrow(
        lambda batch, log_probs: _score_batch(batch, log_probs, order).cast(
            arrow_schema
        ),
        schema,
    )
    return unpack_rows(scored, n_symbols=col("n_symbols"), perplexity=col("perplexity"))


def threshold_by_language(
    scored: DataFrame, is_trusted: Column, quantile: float = 0.99
) -> DataFrame:
    """Add ``threshold``, the estimated perplexity ``quantile`` of unseen trusted rows per language, and ``kept``.

    Each language is calibrated on its own trusted rows, using the same estimator for any sample size.
    If there are too few to observe the quantile, it is extrapolated beyond their maximum, so a small
    sample errs towards keeping rows. A language with no trusted rows has a null threshold and keeps all rows.
    Null is treated as its own language. The threshold is rounded up by at most 0.1%, so ties are kept.
    """
    if not 0 < quantile < 1:
        raise ValueError("the quantile lies strictly between 0 and 1")
    rows = materialize(
        pack_rows(scored, language=category_key("lang"), trusted=is_trusted)
    )
    perplexity = col("row.perplexity")
    bin_edge = (floor(log(perplexity) * _BINS_PER_NAT) + 1).alias("edge")
    histogram = (
        rows.where(col("trusted") & perplexity.isNotNull())
        .groupBy("language", bin_edge)
        .count()
    )
    rows = join_lookup(
        rows, _estimate_quantiles(histogram, quantile), "language", "left"
    )
    threshold = col("threshold")
    return unpack_rows(
        rows, threshold=threshold, kept=coalesce(perplexity <= threshold, lit(True))
    )


def _estimate_quantiles(histogram: DataFrame, quantile: float) -> DataFrame:
    """Estimate the perplexity quantile per language, assuming an exponential tail beyond the sample maximum.

    A new row exceeds the k-th highest of n observations with probability k / (n + 1).
    """
    language_window = Window.partitionBy("language")
    bin_edge = col("edge")
    cumulative_count = col("so_far")
    total = col("total")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("count").over(language_window.orderBy(bin_edge)),
            "total": F.sum("count").over(language_window),
        }
    ).withColumn(
        "median",
        F.min(when(2 * cumulative_count >= total, bin_edge)).over(language_window),
    )
    empirical_quantile = F.min(
        when(cumulative_count >= least(total, quantile * (total + 1)), bin_edge)
    )
    excess = F.sum(col("count") * greatest(bin_edge - col("median"), lit(0)))
    tail_scale = (excess + _ASSUMED_EXCESS * _BINS_PER_NAT) / (total / 2 + 1)
    tail_offset = tail_scale * greatest(-log((total + 1) * (1 - quantile)), lit(0.0))
    threshold = exp((empirical_quantile + tail_offset) / _BINS_PER_NAT).alias(
        "threshold"
    )
    return (
        cumulative_histogram.groupBy("language", "total").agg(threshold).drop("total")
    )


def _last_symbols(ngram: Column, length: Column) -> Column:
    return ngram % F.pow(lit(ALPHABET_SIZE), length).cast("long")


def _context(ngram: Column) -> Column:
    """Build the context join key from the fold and all but the last symbol of an n-gram."""
    return shiftright(ngram, 8) * NUM_FOLDS + col("fold")


def _continuation_counts(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram."""
    ngram, length = col("gram"), col("length")
    with_lengths = highest_order_counts.withColumn(
        "length", explode(lit(list(range(1, order))).cast("array<int>"))
    )
    left_extensions = with_lengths.select(
        "fold", "length", _last_symbols(ngram, length + 1).alias("gram")
    ).distinct()
    return left_extensions.groupBy(
        "fold", "length", _last_symbols(ngram, length).alias("gram")
    ).count()


def _discount_counts(counts: DataFrame) -> DataFrame:
    """Apply modified Kneser-Ney discounts for counts of 1, 2 and 3+, estimated from the counts of counts."""
    count = col("count")
    counts_of_counts = {k: count_if(count == k) for k in range(1, 5)}
    ratio = try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    estimates = {
        k: k
        - (k + 1) * ratio * try_divide(counts_of_counts[k + 1], counts_of_counts[k])
        for k in (1, 2, 3)
    }
    valid_discounts = [
        when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in estimates.items()
    ]
    discounts = counts.groupBy("fold", "length").agg(
        array(*valid_discounts).alias("discounts")
    )

    # At most NUM_FOLDS * MAX_ORDER rows are broadcast, and a context collects at most ALPHABET_SIZE entries.
    discount = col("discounts")[least(count, lit(3)).cast("int") - 1]
    rows = counts.join(broadcast(discounts), ["fold", "length"])
    contexts = rows.groupBy("length", _context(col("gram")).alias("context")).agg(
        map_from_entries(
            collect_list(struct(col("gram") % ALPHABET_SIZE, count - discount))
        ).alias("left"),
        F.sum(discount).alias("taken"),
        F.sum(count).alias("total"),
    )
    probabilities = transform_values(
        "left", lambda _, discounted_count: discounted_count / col("total")
    )
    backoff = col("taken") / col("total")
    return contexts.select(
        "length",
        "context",
        probabilities.alias("probabilities"),
        backoff.alias("backoff"),
    )


def _log_probabilities(batch_ngrams: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Compute each batch's n-gram log probabilities, interpolating from unigrams up with one join per order."""
    ngram = col("gram")
    bucket = floor(col("lot") / _BATCHES_PER_BUCKET).alias("lane")
    ngrams = batch_ngrams.groupBy("fold", "gram", bucket).agg(
        collect_list("lot").alias("lots")
    )
    ngrams = ngrams.withColumn("probability", lit(1 / ALPHABET_SIZE))
    for length in range(1, model.order + 1):
        contexts = model.contexts.where(col("length") == length)
        ngrams = ngrams.withColumn(
            "context", _context(_last_symbols(ngram, lit(length)))
        )
        if (
            length <= 2
        ):  # Broadcast the most skewed join keys; each fold has at most ALPHABET_SIZE of them.
            ngrams = ngrams.join(broadcast(contexts), "context", "left")
        else:
            ngrams = lookup_join(ngrams, contexts, "context", "left")
        discounted_probability = coalesce(
            try_element_at("probabilities", ngram % ALPHABET_SIZE), lit(0.0)
        )
        interpolated = discounted_probability + coalesce("backoff", lit(1.0)) * col(
            "probability"
        )
        ngrams = ngrams.select(
            "fold", "gram", "lots", interpolated.alias("probability")
        )
    return ngrams.select(
        explode("lots").alias("lot"),
        "fold",
        "gram",
        log("probability").cast("float").alias("log"),
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol, and the offsets that delimit each text's n-grams."""
    words = Words(texts)
    hashes = words.hashes()
    repeat_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, words.first, assume_unique=True
    )
    symbols = words.data.copy()
    separator_positions = words.ends[repeat_indices - 1]
    symbols[separator_positions] = np.where(
        np.diff(repeat_indices, prepend=-1) == 1, STUTTER, REPEAT
    )
    drop_positions = concat_ranges(
        separator_positions + 1, words.ends[repeat_indices] - separator_positions - 1
    )
    offsets = words.offsets - np.searchsorted(drop_positions, words.offsets)

    boundary = [END] + [START] * (order - 1)
    symbols = np.insert(
        np.delete(symbols, drop_positions),
        np.repeat(offsets, order),
        np.tile(boundary, len(offsets)),
    )[1:]
    ngrams = sliding_byte_windows(symbols, ">u8")[
        : len(symbols) - order + 1
    ] >> np.uint64(64 - 8 * order)
    return ngrams[symbols[order - 1 :] != START].view(np.int64), offsets + np.arange(
        len(offsets)
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold in range(NUM_FOLDS):
            for texts in iter_slices(
                batch["text"].filter(batch["fold"].to_numpy() == fold)
            ):
                ngrams, counts = (
                    pa.array(_extract_ngrams(texts, order)[0]).value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "fold": np.full(len(ngrams), fold, np.int32),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _compress(texts: pa.Array) -> pa.Array:
    """Compress texts with zstd. They dominate the shuffle and end up a third smaller than with the shuffle codec."""
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        [compress(text or b"") for text in texts.cast(pa.binary()).to_pylist()],
        pa.binary(),
    )


def _iter_batch_ngrams(
    batch: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for compressed_texts in iter_slices(batch["zipped"], SLICE_BYTES // 2):
        yield _extract_ngrams(
            pa.array(map(decompress, compressed_texts.to_pylist()), pa.binary()), order
        )


def _distinct_ngrams(batch: pa.Table, order: int) -> pa.Table:
    distinct, pending = np.empty(0, np.int64), []
    for ngrams, _ in _iter_batch_ngrams(batch, order):
        pending.append(pa.array(ngrams).unique().to_numpy())
        if sum(map(len, pending)) > 4 * len(distinct):
            distinct, pending = pd.unique(np.concatenate([distinct, *pending])), []
    distinct = np.sort(pd.unique(np.concatenate([distinct, *pending])))
    return pa.table(
        {key: pa.repeat(batch[key][0], len(distinct)) for key in ("lot", "fold")}
        | {"gram": distinct}
    )


def _score_batch(batch: pa.Table, log_prob_table: pa.Table, order: int) -> pa.Table:
    ngram_index = pd.Index(log_prob_table["gram"].to_numpy())
    log_probs = log_prob_table["log"].to_numpy().astype(np.float64)
    symbol_counts, log_likelihoods = [], []
    for ngrams, offsets in _iter_batch_ngrams(batch, order):
        symbol_counts.append(np.diff(offsets))
        log_likelihoods.append(
            segment_sums(log_probs[ngram_index.get_indexer(ngrams)], offsets)
        )
    symbol_counts = np.concatenate(symbol_counts)
    log_likelihoods = np.concatenate(log_likelihoods)
    return pa.table(
        {
            "row": batch["row"],
            "n_symbols": symbol_counts,
            "perplexity": np.exp(-log_likelihoods / symbol_counts),
        }
    )
