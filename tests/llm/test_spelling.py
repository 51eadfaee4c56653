"""Tests for grouping spelling variants."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode, length, lit

from patentloom.llm import spelling
from patentloom.llm.spelling import (
    group_spelling_variants,
    find_single_edit_pairs,
    word_occurrences,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows


def is_one_edit_apart(a, b):
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] in (b, b[1:]) or a == b[1:])


def brute_force(words, min_length):
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbors = {
        word: sorted(
            (-n, other) for other, n in counts.items() if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def create_words_df(spark, counts):
    counts_df = spark.createDataFrame(
        list(counts.items()), "word string, times int"
    ).coalesce(2)
    return counts_df.select(explode(array_repeat("word", "times")).alias("word"))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.text("ab🙂", min_size=1, max_size=6)),
        min_size=1,
        max_size=80,
    )
)
def test_finds_exactly_the_pairs_at_edit_distance_one(entries):
    blocks, words = zip(*sorted(entries))
    actual = zip(
        *find_single_edit_pairs(
            pa.array(words), np.array(blocks), np.arange(len(words))
        )
    )
    candidates = [
        (a, b)
        for a in range(len(words))
        for b in range(len(words))
        if blocks[a] == blocks[b]
    ]
    assert sorted(actual) == [
        (a, b, words[b].startswith(words[a]))
        for a, b in candidates
        if is_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("block_letters", [spelling.BLOCK_LETTERS, 150])
def test_dense_vocabulary_matches_brute_force_with_bounded_block_size(
    spark, monkeypatch, block_letters
):
    rng = random.Random(30)
    block_sizes = []
    original_blocks = spelling._blocks
    stems = ["".join(rng.choices("aabé", k=rng.randint(1, 8))) for _ in range(500)]
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 20, 200])
        for stem in stems
        for word in (stem, f"hotprefix{stem}")
    }

    def record_block_sizes(*args):
        blocks_df = original_blocks(*args)
        block_sizes.extend(
            row[1]
            for row in blocks_df.groupBy("shared").agg(F.sum(length("word"))).collect()
        )
        return blocks_df

    monkeypatch.setattr(spelling, "_blocks", record_block_sizes)
    variants_df = group_spelling_variants(
        create_words_df(spark, counts), min_length=1, block_letters=block_letters
    )
    assert_rows(variants_df, brute_force(counts, 1))
    assert max(block_sizes) <= 2 * block_letters


def test_preferred_forms_require_10x_count_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    long_prefix = "x" * 5000
    counts = {
        "abcdefg": 2,
        "abcdefgh": 20,
        "abcdefghi": 200,
        "abcdefghij": 2000,
        "abcdefgé": 20,
        "abcdef": 900,
    }
    counts |= {
        "ninefold": 2,
        "ninefolds": 19,
        "ninefoldx": 1,
        f"{long_prefix}a": 2,
        f"{long_prefix}b": 20,
        None: 5,
        "": 5,
    }
    expected = [
        ("abcdefg", "abcdefgh", "abcdefghij", 2, 2, 20),
        ("abcdefgh", "abcdefghi", "abcdefghij", 20, 3, 200),
        ("abcdefghi", "abcdefghij", "abcdefghij", 200, 2, 2000),
        ("abcdefghij", None, "abcdefghij", 2000, 1, None),
        ("abcdefgé", None, "abcdefgé", 20, 2, None),
        ("ninefold", None, "ninefold", 2, 1, None),
        ("ninefolds", None, "ninefolds", 19, 1, None),
        (f"{long_prefix}a", f"{long_prefix}b", f"{long_prefix}b", 2, 1, 20),
        (f"{long_prefix}b", None, f"{long_prefix}b", 20, 1, None),
    ]
    conflicting_columns = {
        name: lit(1) for name in ("n", "form", "root", "start", "block")
    }
    assert_rows(
        group_spelling_variants(
            create_words_df(spark, counts).withColumns(conflicting_columns)
        ),
        expected,
    )


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS[:4], "ÉTÉ's A×B x1Yz", "ĀBC", "ĀBC"],
        ids=[0, 1, 2, 3, 4, None, None],
    )
    assert_rows(
        word_occurrences(docs, 2),
        [(4, "ÉtÉ"), (4, "a×b"), (4, "yz"), (None, "bc"), (None, "bc")],
    )


def test_empty_input_returns_empty_result(spark):
    variants_df = group_spelling_variants(word_occurrences(documents(spark, [])))
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )
