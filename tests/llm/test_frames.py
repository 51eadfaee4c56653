"""Tests for key lookups that avoid shuffling unmatched rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from patentloom.llm import frames, queries
from patentloom.llm.frames import flag_matching_keys, split_by_bloom_filter
from tests.llm.support import collect_by_id
from tests.support import assert_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 5).select(col("id").cast("int"))
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(50_000).withColumn("word", lit("own")), keys_df, "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        candidate_ids >= set(range(0, 50_000, 5))
        and len(candidate_ids) < 10_000 + 0.02 * 40_000
    )
    assert unmatched_df.filter("word = 'own'").count() == 50_000 - len(candidate_ids)


@pytest.mark.parametrize(
    "keys", [[], [1, 1, 3, None, *range(100, 400)]], ids=["none", "overfull filter"]
)
@pytest.mark.parametrize("max_broadcast", [-1, 1000], ids=["shuffled", "broadcast"])
def test_flags_are_exact_with_null_and_duplicate_keys(
    spark, monkeypatch, keys, max_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", 2)
    ids = [None, 1, 1, 2, 2, 3, *range(90, 110)]
    df, keys_df = (
        spark.createDataFrame([(n,) for n in values], "id long").coalesce(2)
        for values in (ids, keys)
    )
    assert_rows(
        flag_matching_keys(df, keys_df, "id", "flag"),
        [(n, n is not None and n in keys) for n in ids],
    )


def test_quality_results_are_unchanged_when_labels_exceed_broadcast_limit(
    spark, sample, monkeypatch
):
    expected = collect_by_id(queries.quality_rules(spark, sample), "log_ratio", "kept")
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_by_id(queries.quality_rules(spark, sample), "log_ratio", "kept")
        == expected
    )
