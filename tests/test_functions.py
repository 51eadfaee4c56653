"""Edge case tests for column expressions."""

from __future__ import annotations

import json
import math
import random
from datetime import date

from pyspark.sql.functions import col, lit

from patentloom.functions import labels, numbers, text
from patentloom.functions.strict_json import nullify_non_finite
from patentloom.jobs.sanitize import sanitize
from tests.support import evaluate


def test_rounding_modes_differ_only_on_ties(spark):
    values = [15.625, 0.135, -0.125, 1.015, None]
    half_up = evaluate(spark, numbers.round_half_up(col("x"), 2), values, "double")
    half_even = evaluate(spark, numbers.round_half_even(col("x"), 2), values, "double")
    assert half_up == [15.63, 0.14, -0.13, 1.01, None]
    assert half_even == [15.62, 0.14, -0.12, 1.01, None]


def test_ratios_are_null_for_zero_denominator(spark):
    assert evaluate(spark, numbers.share_pct(lit(1), "x"), [3, 0], "int") == [
        33.33,
        None,
    ]
    assert evaluate(spark, numbers.change_pct(lit(74), "x"), [64, 0, None], "int") == [
        15.62,
        None,
        None,
    ]


def test_decade(spark):
    assert evaluate(spark, numbers.decade(col("x")), [1999, 2000, None], "int") == [
        1990,
        2000,
        None,
    ]


def test_floor_to_count_tolerates_float_error_and_preserves_large_values(spark):
    values = [15.5, 4.9999999, -3.0, 1e30, None]
    assert evaluate(spark, numbers.floor_to_count(col("x")), values, "double") == [
        15.0,
        5.0,
        0.0,
        1e30,
        None,
    ]


def test_null_if_missing_requires_exact_marker_match(spark):
    assert not any(
        evaluate(spark, text.null_if_missing("x"), [None, *text.MISSING_MARKERS])
    )
    non_markers = ["Null", " NA", "na", " ", "0"]
    assert evaluate(spark, text.null_if_missing("x"), non_markers) == non_markers


def test_null_if_missing_accepts_custom_markers(spark):
    cleaned = evaluate(
        spark, text.null_if_missing("x", ["it's", "\\N"]), ["NA", "it's", "\\N", ""]
    )
    assert cleaned == ["NA", None, None, None]


def test_full_name_trims_only_leading_and_trailing_whitespace(spark):
    first_names = ["Ada", None, "\t\u3000Ada\xa0", "\n"]
    full_name_expr = text.full_name("x", lit("Kay\xa0"))
    assert evaluate(spark, full_name_expr, first_names) == [
        "Ada Kay",
        "Kay",
        "Ada\xa0 Kay",
        "Kay",
    ]
    assert evaluate(spark, text.full_name("x", lit(None)), first_names) == [
        "Ada",
        None,
        "Ada",
        None,
    ]


def test_iso_date_parses_only_valid_dates_in_range(spark):
    valid = ["1677-09-22", "1682-01-01", "2000-02-29", "2262-04-11"]
    invalid = [
        "1677-09-21",
        "2262-04-12",
        "1074-08-14",
        "1990-02-30",
        "1900-02-29",
        "2001-1-1",
        "19850412",
        "2001",
    ]
    suffixed = ["2001-01-01 ", "2001-01-01\n", "2001-01-01T00:00", None]
    assert evaluate(spark, text.iso_date(col("x")), valid) == list(
        map(date.fromisoformat, valid)
    )
    assert not any(evaluate(spark, text.iso_date(col("x")), invalid + suffixed))


def test_to_number_parses_only_finite_decimals(spark):
    assert evaluate(
        spark, text.to_number(col("x"), "int"), ["1990.0", " 12 ", "-2.9", "1e3"]
    ) == [1990, 12, -2, 1000]
    invalid = [
        "1,204",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "0x10",
        "12d",
        "tbd",
        "",
        None,
    ]
    assert evaluate(spark, text.to_number(col("x")), invalid) == [None] * len(invalid)
    assert evaluate(spark, text.to_number(col("x"), "int"), ["1e12"]) == [None]


def test_match_codes_ignores_case_only_for_prefixes(spark):
    is_match = text.match_codes(col("x"), ["Y02E"], ["F02"])
    assert evaluate(spark, is_match, ["Y02E", "y02e", "Y02E ", "f02d", "F03D"]) == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_labels_fall_back_for_unmatched_values(spark):
    codes = ["G", "g", None]
    assert evaluate(spark, labels.section_label(col("x")), codes) == [
        "Physics",
        None,
        None,
    ]
    assert evaluate(spark, labels.section_label_or_code(col("x")), codes) == [
        "Physics",
        "g",
        None,
    ]
    size_label = labels.bucket_label(
        {"small": col("x") < 2, "medium": col("x") < 5}, "other"
    )
    assert evaluate(spark, size_label, [1, 2, 5, None], "int") == [
        "small",
        "medium",
        "other",
        "other",
    ]


def test_non_finite_numbers_become_null_at_any_depth(spark):
    schema = "x double, nested struct<items: array<float>, by_year: map<int, double>>, name string"
    rows = [
        (math.nan, ([1.5, math.inf], {1999: -math.inf, 2000: 2.0}), "NaN"),
        (1.0, None, None),
    ]
    assert [
        row.asDict(recursive=True)
        for row in nullify_non_finite(spark.createDataFrame(rows, schema)).collect()
    ] == [
        {
            "x": None,
            "nested": {"items": [1.5, None], "by_year": {"1999": None, "2000": 2.0}},
            "name": "NaN",
        },
        {"x": 1.0, "nested": None, "name": None},
    ]


def _random_json(rng: random.Random, depth: int = 0) -> object:
    strings = ["NaN", 'say "NaN", -Infinity', "\\", '\\"Infinity', "é\n𝛌", ""]
    if depth < 3 and rng.random() < 0.6:
        members = [_random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
        return (
            members
            if rng.random() < 0.5
            else dict(zip(rng.sample(strings, 4), members))
        )
    return rng.choice(
        [math.nan, math.inf, -math.inf, -1, 2.5e-7, 10**30, None, True, *strings]
    )


def test_sanitize_matches_stdlib_json_parser(spark):
    # Synthetic JSON documents, plus intentionally corrupted copies.
    rng = random.Random(1)
    documents = [
        json.dumps(_random_json(rng), indent=rng.choice([None, 1]), ensure_ascii=False)
        for _ in range(400)
    ]
    for document in documents[:400]:
        offset = rng.randrange(len(document))
        documents += [
            document[:offset],
            document[:offset] + rng.choice('"[]{},:-N \\') + document[offset:],
        ]
    documents += [
        "",
        " ",
        "{} {}",
        "{},{}",
        "{}] [",
        "1],[2",
        "{'a': 1}",
        '{"a": 1, "a": NaN}',
    ]
    documents += ["[-NaN]", "[+Infinity]"]
    documents.append(
        json.dumps({"long": 'NaN \\ " ' * 100_000, "many": [math.nan] * 100_000})
    )

    df = spark.createDataFrame(list(enumerate(documents)), "number int, content string")
    for row in sanitize(df).collect():
        non_finite_tokens = []
        try:
            expected = json.loads(
                documents[row.number], parse_constant=non_finite_tokens.append
            )
        except json.JSONDecodeError:
            assert (row.readable, row.replaced, row.strict_json) == (
                False,
                None,
                None,
            ), documents[row.number]
        else:
            assert (row.readable, row.replaced) == (
                True,
                len(non_finite_tokens),
            ), documents[row.number]
            assert json.loads(row.strict_json) == expected
