"""Tests for exact deduplication."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, length, when

from patentloom.llm import queries
from patentloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from patentloom.llm.statements import EXACT_DUPLICATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    count_output_and_shuffled_rows,
    sha256,
)
from tests.support import assert_matches_sql, assert_rows


def brute_force(texts):
    normalized = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    return [
        (normalized.index(text), normalized.count(text), normalized.index(text) == n)
        for n, text in enumerate(normalized)
    ]


def generate_text_variants():
    rng = random.Random(1)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices("aA \t\n\r\xa0", k=rng.randint(0, 4))) for _ in range(300)
    ]


@pytest.mark.parametrize("salts", [1, 2, 1024])
def test_duplicate_groups_match_brute_force(spark, salts):
    marked_df = mark_exact_duplicates(documents(spark, generate_text_variants()), salts)
    assert collect_by_id(marked_df, "keep_id", "group_size", "kept") == brute_force(
        generate_text_variants()
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, generate_text_variants()),
        digest=lambda text: length(text).cast("string"),
    )
    assert collect_by_id(marked_df, "keep_id", "group_size", "kept") == brute_force(
        generate_text_variants()
    )


def test_hash_collisions_do_not_drop_distinct_texts(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, generate_text_variants()),
        digest=lambda text: length(text).cast("string"),
    )
    reference_results = zip(
        generate_text_variants(), brute_force(generate_text_variants())
    )
    assert_rows(
        deduped_df,
        [
            (keep_id, text)
            for text, (keep_id, _, is_kept) in reference_results
            if is_kept
        ],
    )


def test_unique_rows_are_not_shuffled_when_dropping_duplicates(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(spark, ["again"] * 50 + [f"text {n}" for n in range(5000)])
    n_rows, n_shuffled = count_output_and_shuffled_rows(drop_exact_duplicates(docs))
    assert n_rows == 5001 and 0 < n_shuffled < 500


def test_digest_uses_normalized_text_without_trimming(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, ["a\r\n b", "a b", " a b", None])
    )
    assert collect_by_id(marked_df, "keep_id", "digest") == [(0, sha256("a b"))] * 2 + [
        (2, sha256(" a b")),
        (3, sha256("")),
    ]


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark,
        ["a", "a", "a", "b", "b", "c", "c", "d"],
        ids=[4, 4, 9, None, None, None, 7, 4],
    )
    assert_rows(
        drop_exact_duplicates(docs), [(4, "a"), (None, "b"), (7, "c"), (4, "d")]
    )


def test_group_size_is_correct_for_skewed_key(spark):
    text = when(col("id") % 3 == 2, "again").otherwise(col("id").cast("string"))
    marked_df = mark_exact_duplicates(
        spark.range(30_000, numPartitions=12).select("id", text).toDF("doc_id", "text")
    )
    assert_rows(
        marked_df.filter("group_size > 1").groupBy("keep_id", "group_size").count(),
        [(2, 10_000, 10_000)],
    )


def test_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample), sample, EXACT_DUPLICATES
    )
