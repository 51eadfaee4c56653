"""Tests for exact substring deduplication."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patentloom.llm import queries, substring_dedup
from patentloom.llm.arrays import Words, mix64
from patentloom.llm.frames import pack_rows
from patentloom.llm.lots import assign_batches
from patentloom.llm.statements import REPEATED_PASSAGES
from patentloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    random_words,
    words_of,
)
from tests.support import assert_matches_sql


def brute_force(texts, window):
    tokenized = list(map(words_of, texts))
    ngrams = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for words, doc_ngrams in zip(tokenized, ngrams):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        boundaries = sorted(removed_indices ^ {index + 1 for index in removed_indices})
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        yield len(words), len(removed_indices), list(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining_words


def collect_dedup_results(deduped_df):
    rows = collect_by_id(deduped_df, "n_words", "n_removed", "removed_spans", "text")
    return [
        (n_words, n_removed, list(map(tuple, spans)), words_of(text))
        for n_words, n_removed, spans, text in rows
    ]


@pytest.mark.parametrize(
    ("window", "letters"), [(1, "abcdefghijklmnop"), (2, "ab"), (5, "a"), (6, "a")]
)
def test_dedup_matches_brute_force_on_random_text(spark, window, letters):
    rng = random.Random(window)
    texts = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, rng.randint(0, 60), letters)) for _ in range(150)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, texts), window, lot_bytes=4000
    )
    assert collect_dedup_results(deduped_df) == list(brute_force(texts, window))


def test_detects_passage_at_any_offset_iff_at_least_window_length(spark):
    rng, texts = random.Random(13), []
    for length in (34, 35, 36, 53):
        for offset in range(19):
            passage = random_words(rng, length)
            texts += [
                random_words(rng, offset) + passage,
                random_words(rng, 5) + passage + random_words(rng, offset),
            ]
    split_passage = random_words(rng, 40)
    repeated_passage = random_words(rng, 35)
    long_word = "x" * 30
    texts += [
        split_passage[:20],
        split_passage[20:],
        split_passage,
        repeated_passage + ["and"] + repeated_passage,
        ["a"] * 35,
        ["b"] * 36,
    ]
    texts += [[f"{long_word}{n}"] + repeated_passage[:34] for n in range(2)]
    texts = list(map(" ".join, texts))
    deduped_df = remove_repeated_passages(documents(spark, texts), lot_bytes=10_000)
    assert collect_dedup_results(deduped_df) == list(brute_force(texts, 35))


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    colliding_words = ["responsibilities", "NX6qx5wlvllhkqom"]
    assert len(set(Words(pa.array(colliding_words)).hashes())) == 1
    context = random_words(random.Random(33), 34)
    texts = [" ".join([*context[:17], word, *context[17:]]) for word in colliding_words]
    assert (
        collect_by_id(remove_repeated_passages(documents(spark, texts)), "text")
        == texts
    )


@pytest.mark.parametrize("hash_values", [1, 3])
def test_weak_hash_does_not_change_results(spark, settings, monkeypatch, hash_values):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: mix64(np.uint64((words.ends - words.starts) % hash_values)),
    )
    rng = random.Random(34)
    texts = EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, rng.randint(0, 60), "a")) for _ in range(150)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, texts + texts[-5:]), 6, lot_bytes=4000
    )
    assert collect_dedup_results(deduped_df) == list(brute_force(texts + texts[-5:], 6))


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, ["é\tx  y z\n\nend ", "x y\nz", None]), window=3
    )
    assert collect_by_id(deduped_df, "text") == ["é\tend ", "", None]


def test_duplicate_rows_exceeding_batch_size_are_split_across_batches_and_all_emptied(
    spark,
):
    docs = documents(
        spark, ["one two three"] * 600 + ["four five six"], ids=[7] * 600 + [8]
    )
    batched_df, _ = assign_batches(pack_rows(docs), lot_bytes=5000)
    assert batched_df.groupBy("lot").count().agg(F.max("count")).first()[0] < 100
    assert collect_by_id(
        remove_repeated_passages(docs, 3, lot_bytes=5000), "n_removed"
    ) == [3] * 600 + [0]


def test_overlapping_spans_are_compacted_before_shuffle():
    page = random_words(random.Random(42), 300)
    spans = sorted(
        (page[start:end] for start in range(0, 100, 3) for end in range(200, 301, 3)),
        key=len,
        reverse=True,
    )
    spans_table = pa.Table.from_pylist(
        [{"witness": 7, "words": " ".join(words).encode()} for words in spans]
    )
    search = substring_dedup._SubstringSearch(35, 1, 1, spans_table.schema)
    assert sum(map(len, search.condense(spans_table.to_batches(100)))) == 3


def test_query_matches_reference_sql_and_scans_input_once(spark, sample):
    result_df = queries.repeated_passages(spark, sample)
    assert_matches_sql(result_df, sample, REPEATED_PASSAGES)
    assert executed_plan(result_df).count("FileScan") == 1
