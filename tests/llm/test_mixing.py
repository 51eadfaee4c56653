"""Tests for resampling sources to match target weights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from patentloom.llm import queries
from patentloom.llm.columns import hash_uniform
from patentloom.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tests.llm.support import collect_by_id, table, words_of
from tests.support import assert_rows


def corpus(spark, sizes_by_source):
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


def weighted(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def reference_target_sizes(sizes, weights):
    targets, remaining_budget = {}, Fraction(sum(sizes.values()))
    while True:
        uncapped = sizes.keys() - targets.keys()
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = corpus(
        spark, dict.fromkeys(["b", None, "🙂", "", "B", "￿", "a10", "a2"], [1])
    )
    expected_order = ["", "B", "a10", "a2", "b", "￿", "🙂", None]
    assert_rows(
        cyclic_weights(docs),
        [(source, n % 3 + 1.0) for n, source in enumerate(expected_order)],
    )


def test_mix_matches_reference_pareto_sampling_per_source(spark):
    rng = random.Random(2)
    counts = {"hot": 400, "tiny": 2, "small": 40, None: 90, "other": 120}
    sizes = {
        source: [rng.choice([0, 1, 5, 20, 90]) for _ in range(count)]
        for source, count in counts.items()
    }
    weights = {"hot": 1, "tiny": 4, "small": 2, None: 3, "other": 2}
    docs = corpus(spark, sizes).withColumn(
        "draw", hash_uniform(lit(0), "doc_id", "text")
    )
    mixed_rows = mix_sources(
        docs,
        weighted(spark, {source: float(weight) for source, weight in weights.items()}),
    ).collect()

    targets = reference_target_sizes(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    )
    assert targets["tiny"] == 3 * sum(sizes["tiny"]) and targets["small"] == 3 * sum(
        sizes["small"]
    )
    for source, target in targets.items():
        rows = [row for row in mixed_rows if row.source == source and row.size]
        base_copies, remaining_budget = divmod(target, sum(sizes[source]))
        probability_scale = remaining_budget / sum(row.size**1.5 for row in rows)

        def compute_pareto_rank(row):
            inclusion_prob = min(probability_scale * row.size**0.5, 1)
            return (
                row.draw / (1 - row.draw) * (1 - inclusion_prob) / inclusion_prob
                if inclusion_prob
                else 0
            )

        for row in sorted(rows, key=compute_pareto_rank):
            assert row.target == pytest.approx(float(target))
            assert row.copies == base_copies + (row.size / 2 <= remaining_budget)
            remaining_budget -= row.size
    assert all(row.copies == 0 for row in mixed_rows if not row.size)


@pytest.mark.parametrize(
    ("length_bias", "short", "long"), [(0.0, 0.5, 0.5), (1.0, 5 / 34, 20 / 34)]
)
def test_sampling_rates_match_inclusion_probabilities(spark, length_bias, short, long):
    docs = corpus(spark, {"only": [1, 4] * 4000})
    mixed_df = mix_sources(
        docs, weighted(spark, {"only": 1.0}), share=0.5, length_bias=length_bias
    )
    rates = dict(mixed_df.groupBy("size").avg("copies").collect())
    assert rates == pytest.approx({1: short, 4: long}, abs=0.025)


def test_mix_is_deterministic_regardless_of_partitioning(spark):
    docs = corpus(spark, {"a": range(60), "b": range(40)})
    weights_df = cyclic_weights(docs)
    assert collect_by_id(mix_sources(docs, weights_df), "copies") == collect_by_id(
        mix_sources(docs.repartition(5), weights_df), "copies"
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavily_duplicated_rows_are_sampled_only_up_to_target(spark, partitions):
    rows = (
        [(7, "a", "one two")] * 500
        + [(None, None, "one two three four")] * 250
        + [(8, "a", None)]
    )
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).repartition(partitions)
    mixed_df = mix_sources(docs, weighted(spark, {"a": 3.0, None: 7.0}))
    expected = [(7, 0, 200), (7, 1, 300), (None, 1, 150), (None, 2, 100), (8, 0, 1)]
    assert_rows(mixed_df.groupBy("doc_id", "copies").count(), expected)


def test_drops_unweighted_sources_and_upsamples_capped_sources(spark):
    docs = corpus(
        spark, {"wanted": [1, 0], "zero": [50], "unlisted": [50], "empty": [0]}
    )
    mixed_df = mix_sources(
        docs, weighted(spark, {"wanted": 1.0, "zero": 0.0, "empty": 1.0, "absent": 9.0})
    )
    assert_rows(
        explode_copies(mixed_df).select("doc_id", "target", "copy"),
        [(0, 3.0, copy) for copy in range(3)],
    )


def test_query_samples_each_source_close_to_target_size(spark, sample):
    docs = table(sample, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = reference_target_sizes(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted(sizes))}
    )

    sampled_by_source = defaultdict(list)
    result = collect_by_id(
        queries.source_mix(spark, sample), "size", "source_size", "target", "taken"
    )
    for doc, (size, source_size, target, sampled_size) in zip(
        docs, result, strict=True
    ):
        assert (size, source_size) == (len(words_of(doc["text"])), sizes[doc["source"]])
        assert target == pytest.approx(float(targets[doc["source"]]))
        assert sampled_size in (0, size, 2 * size, 3 * size)
        sampled_by_source[doc["source"]].append((size, sampled_size))
    for source, rows in sampled_by_source.items():
        assert (
            abs(sum(sampled_size for _, sampled_size in rows) - targets[source])
            <= max(size for size, _ in rows) / 2
        )
