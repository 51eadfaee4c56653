"""Quality filtering with count-based heuristics and a likelihood ratio of trusted text to the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. Their counts define one
multinomial for the trusted documents and one for the full corpus (as in Xie et al., 2023). A document's
score is the log-likelihood ratio of the two, divided by its number of n-grams.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from patentloom.llm.columns import let, index_range, text_or_empty, words
from patentloom.llm.frames import pack_rows, unpack_rows

NUM_BUCKETS = 2**14
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Punctuation is tokenised separately, so markup is detected regardless of the adjacent word.
# The characters are listed individually so that Java's regex engine can match them with a single table lookup.
_PUNCTUATION = "".join(f"\\{character}" for character in string.punctuation)
_TOKEN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    n_buckets: int = NUM_BUCKETS,
    prior: float = 2.0,
) -> list[float]:
    """Return, per bucket, the log ratio of its probability in trusted rows to its probability in all rows.

    Every n-gram of every row is counted; a null ``is_trusted`` means untrusted. Trusted counts are smoothed with
    ``prior`` pseudo-counts per bucket, distributed like the raw counts, so without trusted text all ratios are 0.
    """
    ngrams = docs.select(
        is_trusted.alias("trusted"),
        explode(_ngram_buckets(text_or_empty(), n_buckets)).alias("bucket"),
    )
    counts = (
        ngrams.groupBy("bucket")
        .agg(count("*").alias("raw"), count_if("trusted").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    prior_total = prior * n_buckets
    log_ratios = [0.0] * n_buckets
    for bucket, raw_count, target_count in counts:
        raw_probability = raw_count / raw_total
        target_probability = (target_count + prior_total * raw_probability) / (
            target_total + prior_total
        )
        log_ratios[bucket] = math.log(target_probability / raw_probability)
    return log_ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.25,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Evaluate each document independently, without a shuffle. Adds:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once;
    - ``base_failed``: true if there are too few words or too many repeated words;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's n-grams;
    - ``kept``: true if the base rules pass and ``log_ratio >= min_log_ratio``.

    A null or empty text has zero counts and a log ratio of 0, and fails the minimum word count.
    """
    rows = pack_rows(
        docs,
        counts=_compute_text_stats(text_or_empty()),
        log_ratio=_mean_log_ratio(text_or_empty(), log_ratios),
    )
    counts = {name: col("counts")[name].cast("long") for name in COUNTS}
    base_failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    passes_rules = ~base_failed & (col("log_ratio") >= min_log_ratio)
    return unpack_rows(
        rows,
        **counts,
        base_failed=base_failed,
        kept=passes_rules,
        log_ratio=col("log_ratio"),
    )


def _ngram_buckets(text: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram, pairing the last token with an end-of-text marker."""

    def hash_to_bucket(*parts: Column) -> Column:
        return pmod(F.hash(*parts), lit(n_buckets))

    def hash_ngrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigram_buckets = zip_with(
            tokens,
            next_tokens,
            lambda token, next_token: hash_to_bucket(
                token, coalesce(next_token, lit(" "))
            ),
        )
        return concat(
            transform(tokens, lambda token: hash_to_bucket(token)), bigram_buckets
        )

    return let(regexp_extract_all(text, lit(_TOKEN), 0), hash_ngrams)


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # Use one string that the optimiser constant-folds into an array, instead of thousands of literals.
    ratio_lookup = split(
        lit(",".join(f"{ratio:.5f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def compute_mean(ngrams: Column) -> Column:
        total = aggregate(
            ngrams, lit(0.0), lambda acc, bucket: acc + ratio_lookup[bucket]
        )
        return total / greatest(size(ngrams), lit(1))

    return let(_ngram_buckets(text, len(log_ratios)), compute_mean)


def _compute_text_stats(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    without_symbols = reduce(replace, map(lit, _SYMBOLS), text)

    def build_stats(word_array: Column) -> Column:
        return struct(
            size(word_array).alias("n_words"),
            length(concat_ws("", word_array)).alias("word_chars"),
            (octet_length(text) - octet_length(without_symbols)).alias("n_symbols"),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ).alias("n_dup_lines"),
            _count_repeated_words(word_array).alias("n_repeat_words"),
        )

    return let(words(text), build_stats)


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are prefiltered by hash, then compared exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            word_array[start],
            *(word_array[start + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    hashed_ngrams = transform(
        index_range(size(word_array) - _REPEAT_WINDOW + 1), pack_hash_and_start
    )
    candidates = _find_duplicate_entries(
        hashed_ngrams, lambda entry: shiftright(entry, 32)
    )
    candidate_starts = transform(
        candidates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    repeated_starts = _find_duplicate_entries(
        candidate_ngrams, lambda entry: entry["words"]
    )["start"]
    spans = transform(
        repeated_starts, lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(spans)))


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by key first, so that duplicates are adjacent."""

    def select_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (get(keys, i - 1) == keys[i]) | (get(keys, i + 1) == keys[i]),
        )

    return let(
        sort_array(entries),
        lambda sorted_entries: let(
            transform(sorted_entries, key),
            lambda keys: select_duplicates(sorted_entries, keys),
        ),
    )
