"""Tests for count-based quality rules and the hashed n-gram likelihood ratio."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from patentloom.llm import queries
from patentloom.llm.quality_rules import COUNTS, apply_quality_rules, fit_log_ratios
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    table,
    words_of,
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    parts = [
        "a ",
        "a ",
        "b ",
        "a\x00 ",
        "a\x08",
        "é|",
        "\n",
        "\n",
        "\r",
        "<🙂> ",
        "a1 ",
        "\t",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)
    ]
    result_df = apply_quality_rules(documents(spark, texts), [0.0])
    assert collect_by_id(result_df, *COUNTS, "base_failed") == list(
        map(brute_force, texts)
    )


def test_thresholds_are_inclusive(spark):
    unique = [f"w{n}" for n in range(60)]
    texts = [
        unique[:49],
        unique[:50],
        unique[:45] + unique[:15],
        unique[:44] + unique[:15],
    ]
    result_df = apply_quality_rules(documents(spark, map(" ".join, texts)), [-0.25])
    assert collect_by_id(result_df, "kept") == [False, True, True, False]


def test_log_ratio_matches_unhashed_multinomials(spark):
    texts = ["a b a", "a, b", "c c c b", ""]
    num_buckets = 2**14
    tokens = [text.replace(",", " ,").split() for text in texts]
    ngrams = [
        doc_tokens + list(zip(doc_tokens, doc_tokens[1:] + [None]))
        for doc_tokens in tokens
    ]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(ngrams[0] + ngrams[1])

    def log_ratio(ngram):
        raw_prob = raw_counts[ngram] / raw_counts.total()
        return math.log(
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    docs = documents(spark, texts)
    ratios = fit_log_ratios(docs, col("doc_id") < 2, num_buckets, prior=1 / num_buckets)
    expected = [
        sum(map(log_ratio, doc_ngrams)) / max(len(doc_ngrams), 1)
        for doc_ngrams in ngrams
    ]
    assert collect_by_id(
        apply_quality_rules(docs, ratios), "log_ratio"
    ) == pytest.approx(expected, abs=1e-5)


def test_only_base_rules_apply_without_trusted_text(spark):
    docs = documents(spark, [" ".join(random_words(random.Random(4), 80)), "short"])
    ratios = fit_log_ratios(docs, lit(None).cast("boolean"))
    assert collect_by_id(apply_quality_rules(docs, ratios), "log_ratio", "kept") == [
        (0.0, True),
        (0.0, False),
    ]


def test_filter_on_kept_column_scales_linearly_with_text_length(spark):
    docs = documents(
        spark, ["a b " * 50_000, " ".join(random_words(random.Random(5), 100_000))]
    )
    assert collect_by_id(
        apply_quality_rules(docs, [0.0]).filter("kept"), "n_words"
    ) == [100_000]


def test_query_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    result = collect_by_id(
        queries.quality_rules(spark, sample), *COUNTS, "base_failed", "kept"
    )
    assert [row[:-1] for row in result] == [
        brute_force(doc["text"]) for doc in table(sample, "documents")
    ]
    labeled_rows = [
        (result[label["doc_id"]], label["quality"]) for label in table(sample, "labels")
    ]
    label_matches = [
        row[-1] == bool(quality) for row, quality in labeled_rows if not row[-2]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
