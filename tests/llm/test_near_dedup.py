"""Tests for similarity sketches and near-duplicate detection."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patentloom.llm import near_dedup, queries
from patentloom.llm.arrays import Words
from patentloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from patentloom.llm.prefix_search import PrefixSearch
from patentloom.llm.shingles import count_exact_overlaps, compute_similarity_sketches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    table,
    words_of,
)
from tests.support import assert_rows


def shingle_set(text, width):
    words = words_of((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force(texts, width):
    shingle_sets = [shingle_set(text, width) for text in texts]
    components = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                min_id, max_id = sorted([components[a], components[b]])
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return [
        (len(shingles), component, component == n)
        for n, (shingles, component) in enumerate(zip(shingle_sets, components))
    ]


def edited(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_near_duplicates():
    """Generate edited copies of a page, a chain of cumulative edits, texts sharing a passage, and short texts."""
    rng = random.Random(8)
    page = random_words(rng, 90)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 70)]
    for _ in range(40):
        edit_chain.append(edited(rng, edit_chain[-1], 1))
    page_variants = [edited(rng, page, rng.randint(0, 7)) for _ in range(150)]
    passage_variants = [
        random_words(rng, rng.randint(0, 30)) + passage for _ in range(80)
    ]
    texts = (
        list(map(" ".join, page_variants + edit_chain + passage_variants))
        + 2 * EDGE_CASE_TEXTS
        + ["A B", "a\nb", "É", "é", "a a a a a a"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1, 7, 400])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    n_pairs, n_bins = 150, 60
    elements = np.random.default_rng(size).integers(
        2**63, size=(n_pairs, 5 * size), dtype=np.uint64
    )
    left, right = (
        compute_similarity_sketches(
            np.repeat(np.arange(n_pairs), 4 * size), subset.ravel(), n_pairs, n_bins
        )
        for subset in (elements[:, size:], elements[:, :-size])
    )
    assert left.max() < np.iinfo(np.uint64).max
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.6, abs=0.02)
    assert estimates.std() <= 1.15 * (0.6 * 0.4 / n_bins) ** 0.5


def test_overlap_counts_are_exact():
    texts = (
        generate_near_duplicates()
        + [" ".join(random_words(random.Random(9), 5000))] * 12
    )
    shingle_sets = [shingle_set(text, 4) for text in texts]
    assert count_exact_overlaps(pa.array(texts), 4).tolist() == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(shingle_words=4, block_seats=2)]
)
def test_connected_components_match_brute_force(spark, similarity):
    marked_df = mark_near_duplicates(
        documents(spark, generate_near_duplicates()), similarity
    )
    assert collect_by_id(
        marked_df, "n_shingles", "component_id", "kept"
    ) == brute_force(generate_near_duplicates(), similarity.shingle_words)


def test_threshold_is_inclusive_and_identical_rows_are_deduplicated(spark):
    first_words = random_words(random.Random(10), 104)
    second_words = random_words(random.Random(11), 104)
    first_text, at_threshold, second_text, below_threshold = map(
        " ".join, [first_words, first_words[:84], second_words, second_words[:83]]
    )
    texts = [
        first_text,
        first_text,
        at_threshold,
        second_text,
        below_threshold,
        "no id",
        "NO ID",
        "",
        "",
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, texts, ids=[1, 1, 2, 3, 4, None, None, 5, 6])
    )
    assert_rows(
        deduped_df,
        [
            (1, first_text),
            (3, second_text),
            (4, below_threshold),
            (None, "NO ID"),
            (5, ""),
            (6, ""),
        ],
    )


@pytest.fixture
def tiles(monkeypatch):
    """Record the row count of every generated tile, separately for text tiles and token tiles."""
    tile_sizes = {"texts": [], "tokens": []}

    def spy_on_tiles(kind, target, *key_columns):
        def wrapper(*args, original=target._tiles):
            tiles_df = original(*args)
            tile_sizes[kind] += [
                row["count"] for row in tiles_df.groupBy(*key_columns).count().collect()
            ]
            return tiles_df

        monkeypatch.setattr(target, "_tiles", wrapper)

    spy_on_tiles("texts", near_dedup, "partner", "block")
    spy_on_tiles("tokens", PrefixSearch, "group", "low", "high")
    return tile_sizes


def test_large_groups_have_bounded_tile_sizes_and_linear_cost(spark, tiles):
    rng = random.Random(12)
    page = random_words(rng, 60)
    passage = random_words(rng, 60)
    texts = [page + random_words(rng, 2) for _ in range(1500)] + [
        random_words(rng, 25) + passage for _ in range(1500)
    ]
    marked_df = mark_near_duplicates(
        documents(spark, map(" ".join, texts)), SimilarityConfig(block_seats=50)
    )
    assert collect_by_id(marked_df, "component_id") == [0] * 1500 + list(
        range(1500, 3000)
    )
    assert (
        max(tiles["texts"]) <= 100
        and sum(tiles["texts"]) <= 2 * len(texts)
        and not tiles["tokens"]
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tiles):
    rng = random.Random(27)
    passage = random_words(rng, 80)
    texts = [
        passage + body + [suffix]
        for body in (random_words(rng, 40) for _ in range(500))
        for suffix in "xy"
    ]
    marked_df = mark_near_duplicates(
        documents(spark, map(" ".join, texts)), SimilarityConfig(block_seats=20)
    )
    assert collect_by_id(marked_df, "component_id") == [n - n % 2 for n in range(1000)]
    # One tile row per text, a second for the lower ID of each pair, and one partner row per block of an oversized group.
    assert (
        sum(tiles["texts"]) <= len(texts) + 500 + 500 / 20
        and sum(tiles["tokens"]) < len(texts) / 4
    )


def generate_template_pages(n_pages):
    """Return 200-word pages with 13 six-valued fields, and their component IDs. Pages differing in at most five fields are linked."""
    page = random_words(random.Random(35), 200)
    field_values = np.random.default_rng(35).integers(
        6, size=(n_pages, 13), dtype=np.int8
    )
    template = " ".join(
        f"{word}{{}}" if position % 15 == 7 else word
        for position, word in enumerate(page)
    )
    components = np.arange(n_pages)
    for index, values in enumerate(field_values):
        linked_components = components[: index + 1][
            (field_values[: index + 1] != values).sum(axis=1) <= 5
        ]
        components[np.isin(components, linked_components)] = linked_components.min()
    return [template.format(*values) for values in field_values], components.tolist()


def test_template_pages_cluster_correctly_with_bounded_replication(spark, tiles):
    texts, components = generate_template_pages(6000)
    marked_df = mark_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_by_id(marked_df, "component_id") == components
    assert sum(tiles["texts"]) < 3 * len(texts) and sum(tiles["tokens"]) <= 6 * len(
        texts
    )


def test_false_edges_from_hash_collisions_are_rejected_and_replaced(spark):
    base_word = "responsibilities"
    colliding_word = "NX6qx5wlvllhkqom"
    assert len(set(Words(pa.array([base_word, colliding_word])).hashes())) == 1
    page = random_words(random.Random(36), 90)
    patterns = [
        [base_word] * 10,
        [colliding_word] * 10,
        [base_word, colliding_word] * 5,
    ]
    texts = [
        " ".join(
            [
                *(
                    word
                    for n, marker in enumerate(pattern)
                    for word in [*page[9 * n : 9 * n + 9], marker]
                ),
                suffix,
            ]
        )
        for pattern in patterns
        for suffix in "xy"
    ]
    texts.append(f"a b c d {base_word} a b c d {colliding_word}")
    marked_df = mark_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_seats=1)
    )
    assert collect_by_id(marked_df, "n_shingles", "component_id") == [
        (97, n - n % 2) for n in range(6)
    ] + [(6, 6)]


def test_query_matches_brute_force(spark, sample):
    expected = brute_force([doc["text"] for doc in table(sample, "documents")], 4)
    assert (
        collect_by_id(
            queries.near_duplicates(spark, sample), "n_shingles", "component_id", "kept"
        )
        == expected
    )
