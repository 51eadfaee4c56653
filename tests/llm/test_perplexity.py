"""Tests for Kneser-Ney perplexity scoring and per-language thresholds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, concat_ws, cos, exp, explode, lit, log, sqrt

from patentloom.llm import queries
from patentloom.llm.columns import hash_uniform
from patentloom.llm.perplexity import (
    END,
    REPEAT,
    START,
    STUTTER,
    text_fold_id,
    score_perplexity,
)
from patentloom.llm.perplexity import threshold_by_language, train_kneser_ney
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    random_words,
    table,
    words_of,
)


def ngrams(text, order):
    parts = re.split(rb"([^\x20\x09-\x0D]+)", (text or "").encode())
    words = parts[1::2]
    for n in range(1, len(words)):
        if words[n] == words[n - 1]:
            parts[2 * n : 2 * n + 2] = b"", bytes(
                [STUTTER if n > 1 and words[n] == words[n - 2] else REPEAT]
            )
    symbols = bytes([START] * (order - 1)) + b"".join(parts) + bytes([END])
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            for freq in (1, 2, 3):
                can_estimate = (
                    count_of_counts[freq] and count_of_counts[1] + count_of_counts[2]
                )
                ratio = can_estimate and count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                discount = (
                    can_estimate
                    and freq
                    - (freq + 1)
                    * ratio
                    * count_of_counts[freq + 1]
                    / count_of_counts[freq]
                )
                self.discounts[length, freq] = (
                    discount if 0 < discount < freq else freq / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        counts = self.followers.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram), min(count, 3)]
            for symbol, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def score(self, text):
        log_probs = [
            math.log(self.probability(ngram)) for ngram in ngrams(text, self.order)
        ]
        return len(log_probs), pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-5
        )


@pytest.mark.parametrize("order", [1, 5, 7])
def test_perplexity_matches_out_of_fold_reference_model(spark, order):
    rng = random.Random(15)
    texts = [" ".join(random_words(rng, rng.randint(1, 40), "aabé")) for _ in range(90)]
    docs = documents(
        spark, EDGE_CASE_TEXTS + ["no no\nno way", "way way", "way"] + texts
    )
    rows = collect_by_id(docs.withColumn("fold", text_fold_id()), "text", "fold")
    trusted_rows = [
        row for n, row in enumerate(rows) if n % 4 < 3 and row[0] is not None
    ]
    models = [
        ReferenceKneserNeyModel(
            [text for text, text_fold in trusted_rows if text_fold != fold], order
        )
        for fold in (0, 1)
    ]

    scored_df = score_perplexity(
        docs, train_kneser_ney(docs.filter("doc_id % 4 < 3"), order), lot_bytes=5000
    )
    assert collect_by_id(scored_df, "n_symbols", "perplexity") == [
        models[fold].score(text) for text, fold in rows
    ]
    assert "ReusedExchange" in executed_plan(scored_df)


def test_context_probabilities_and_backoff_sum_to_one(spark):
    model = train_kneser_ney(
        documents(spark, [" ".join(random_words(random.Random(16), 300, "abc"))]),
        order=3,
    )
    for row in model.contexts.collect():
        assert row.backoff > 0 and sum(
            row.probabilities.values()
        ) + row.backoff == pytest.approx(1)


def test_thresholds_are_per_language_and_skip_languages_without_trusted_rows(spark):
    trusted_rows = (
        [("en", float(n)) for n in range(1, 12)]
        + [(None, 100.0 * n) for n in range(1, 12)]
        + [("de", 2.0)]
    )
    unlabeled_rows = [
        ("en", 9.0),
        ("en", 9.1),
        (None, 900.0),
        ("de", 2.5),
        ("de", 2.6),
        ("fr", 810.0),
    ]
    rows = [
        (n, *row, n >= len(unlabeled_rows) or None)
        for n, row in enumerate(unlabeled_rows + trusted_rows)
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, perplexity double, good boolean"
    )
    result = collect_by_id(
        threshold_by_language(scored_df, col("good"), quantile=0.75),
        "threshold",
        "kept",
    )
    expected = [
        (9, True),
        (9, False),
        (900, True),
        (2 ** (4 / 3), True),
        (2 ** (4 / 3), False),
        (None, True),
    ]
    assert result[:6] == [
        (threshold and pytest.approx(threshold, rel=1.1e-3), is_kept)
        for threshold, is_kept in expected
    ]


def test_false_rejection_rate_stays_low_across_trusted_sample_sizes(spark):
    sample_sizes = (1, 2, 5, 19, 20, 98, 99, 100, 400)
    num_trials = 40
    df = spark.range(num_trials * 600).withColumn(
        "n_trusted", explode(lit(list(sample_sizes)))
    )
    normal = sqrt(-2 * log(hash_uniform("id"))) * cos(
        2 * math.pi * hash_uniform("id", "id")
    )
    lang = concat_ws("/", "n_trusted", col("id") % num_trials)
    is_trusted = col("id") < num_trials * col("n_trusted")
    scored_df = df.withColumns(
        {"lang": lang, "perplexity": exp(2 + normal / 5), "good": is_trusted}
    )
    holdout_df = threshold_by_language(scored_df, col("good")).filter("NOT good")
    rejection_rates = dict(
        holdout_df.groupBy("n_trusted").agg(avg(1 - col("kept").cast("int"))).collect()
    )
    assert (
        max(rejection_rates.values()) < 0.015
        and abs(rejection_rates[19] - rejection_rates[20]) < 0.002
        and rejection_rates[400] > 0.005
    )


def test_keeps_all_documents_without_trusted_text(spark):
    docs = documents(spark, ["some text", None]).withColumn("lang", lit("en"))
    result_df = threshold_by_language(
        score_perplexity(docs, train_kneser_ney(docs.limit(0))), lit(False)
    )
    assert (
        collect_by_id(result_df, "perplexity", "threshold", "kept")
        == [(pytest.approx(256), None, True)] * 2
    )


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    keep_flags = collect_by_id(queries.perplexity_quality(spark, sample), "kept")
    low_quality, high_quality = (
        [
            keep_flags[row["doc_id"]]
            for row in table(sample, "labels")
            if row["quality"] == n
        ]
        for n in (0, 1)
    )
    assert sum(high_quality) >= 0.98 * len(high_quality) and sum(
        low_quality
    ) <= 0.15 * len(low_quality)


def test_query_drops_documents_dominated_by_consecutive_repeated_words(spark, sample):
    def is_repetitive(text):
        words = words_of(text or "")
        return 2 * sum(
            word == previous for word, previous in zip(words[1:], words)
        ) > len(words)

    keep_flags = collect_by_id(queries.perplexity_quality(spark, sample), "kept")
    repetitive_keep_flags = [
        keep_flags[doc["doc_id"]]
        for doc in table(sample, "documents")
        if is_repetitive(doc["text"])
    ]
    assert repetitive_keep_flags and not any(repetitive_keep_flags)
