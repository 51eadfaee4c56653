"""Tests for record, ranking, aggregate and impact operators against worked examples and brute force."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, lit

from patentloom.operators import aggregates, impact, joins, ranking, records
from tests.support import assert_rows, collect_sorted_rows


def test_first_and_last_record_select_entire_row(spark):
    df = spark.createDataFrame(
        [("a", 9, "late", 1), ("a", 2, None, 2), ("b", 5, "only", 3)],
        ["id", "n", "x", "y"],
    )
    assert_rows(
        records.first_record_per_key(df, ["id"], "n"),
        [("a", None, 2, 2), ("b", "only", 3, 5)],
    )
    assert_rows(
        records.last_record(df, ["id"], "n"), [("a", "late", 1, 9), ("b", "only", 3, 5)]
    )


def test_clean_records(spark):
    df = spark.createDataFrame(
        [("1", "NA"), ("nan", "x"), (None, "x"), (" ", "x")], "id string, name string"
    )
    assert_rows(records.clean_records(df, ["id"], ["name"]), [("1", None), (" ", "x")])


@pytest.mark.parametrize("join", [joins.lookup_join, joins.salted_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_plain_join(spark, monkeypatch, join, how):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    join_keys = ["a"] * 9 + ["unmatched"] * 5 + [None] * 5 + ["", "b"]
    df = spark.createDataFrame([*enumerate(join_keys), (0, "a")], "x int, key string")
    lookup_df = spark.createDataFrame(
        [("a", 10), ("a", 11), ("c", 30), (None, 40), ("", 50)], "key string, y int"
    )
    joined_df = join(df, lookup_df, "key", how)
    assert joined_df.columns[:2] == df.columns
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how).select(joined_df.columns)
    )


def test_top_ranks_keep_ties_and_row_limits_break_ties(spark):
    df = spark.createDataFrame(
        [("g", "b", 9), ("g", "a", 9), ("g", "c", 7), ("g", "d", 5)],
        ["group", "id", "score"],
    )
    order_by = [desc("score"), "id"]
    assert_rows(
        ranking.top_ranks_per_group(df, ["group"], "score", 3).select("rank"),
        [(1,), (1,), (3,)],
    )
    assert_rows(
        ranking.top_ranks_per_group(df, ["group"], "score", 3, dense=True).select(
            "rank"
        ),
        [(1,), (1,), (2,), (3,)],
    )
    assert_rows(
        ranking.top_n_per_group(df, ["group"], order_by, 1).select("id", "position"),
        [("a", 1)],
    )
    assert_rows(
        ranking.top_k(df, 3, order_by).select("id", "position"),
        [("a", 1), ("b", 2), ("c", 3)],
    )


def test_conditional_aggregates_handle_no_matching_rows(spark):
    df = spark.createDataFrame([("x", 10, 2), ("x", 1, 1)], ["kind", "value", "weight"])
    value, weight = col("value"), col("weight")
    agg_exprs = [
        agg_expr
        for condition in (col("kind") == "x", col("kind") == "y")
        for agg_expr in (
            aggregates.sum_if(condition, weight),
            aggregates.mean_if(condition, value, weight),
        )
    ]
    assert_rows(df.agg(*agg_exprs), [(3, 7.0, 0, None)])


def test_correlation_requires_variance_in_both_columns(spark):
    points = [("line", x, 5.0 - x) for x in range(4)] + [
        ("line", 9, None),
        ("single", 1, 1.0),
    ]
    points += [("flat", x, 0.1) for x in range(7)] + [("flat", None, 3.0)]
    df = spark.createDataFrame(points, "kind string, x int, y double")
    result_df = df.groupBy("kind").agg(aggregates.correlation(col("x"), col("y")))
    assert_rows(result_df, [("line", -1.0), ("single", None), ("flat", None)])


@pytest.mark.parametrize("accuracy", [10, 50, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        f"{size} values": [rng.paretovariate(1) for _ in range(size)]
        for size in [*range(1, 70), 1000, 5001]
    }
    groups["two halves"] = [1.0] * 500 + [100.0] * 500
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("1000 values", None)
    ] * 600
    rng.shuffle(rows)
    medians_df = aggregates.exact_medians(
        spark.createDataFrame(rows, "name string, x double"), "name", ["x"], accuracy
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_h_index_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (f"k{rng.randrange(40)}", int(rng.expovariate(0.15)), rng.randint(1, 4))
        for _ in range(600)
    ]
    rows += [("example", count, 1) for count in (10, 8, 5, 4, 3)] + [("uncited", 0, 3)]
    expected = []
    for key in {row[0] for row in rows}:
        citations = sorted(
            (
                count
                for name, count, weight in rows
                if name == key
                for _ in range(weight)
            ),
            reverse=True,
        )
        h_core = [
            count for rank, count in enumerate(citations, start=1) if count >= rank
        ]
        expected.append((key, len(h_core), sum(h_core), len(citations), sum(citations)))
    assert ("example", 4, 27, 5, 30) in expected
    df = spark.createDataFrame(rows, ["key", "cited", "weight"])
    assert_rows(impact.h_index(df, ["key"], col("cited"), col("weight")), expected)


def test_quadrant_labels_values_equal_to_median_as_low(spark):
    df = spark.createDataFrame([(1, 3), (2, 2), (3, 1)], ["volume", "quality"])
    label = impact.quadrant(col("volume"), lit(2), col("quality"), lit(2))
    expected = [
        (1, "Low Volume High Quality"),
        (2, "Low Volume Low Quality"),
        (3, "High Volume Low Quality"),
    ]
    assert_rows(df.select("volume", label), expected)
