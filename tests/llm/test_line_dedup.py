"""Tests for template-based line deduplication."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from patentloom.llm import queries
from patentloom.llm.line_dedup import drop_recurring_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    count_output_and_shuffled_rows,
    sha256,
    table,
    words_of,
)


def line_token_keys(line):
    words = words_of(line)
    masked = ["<*>" if re.search("[0-9@]", word) else word for word in words]
    tokens = tuple(masked if masked.count("<*>") < len(words) else words)
    return tuple((len(tokens), tokens[:3], n, token) for n, token in enumerate(tokens))


def brute_force(texts):
    keys_by_line = {
        line: line_token_keys(line)
        for text in texts
        for line in (text or "").split("\n")
        if words_of(line)
    }
    support = Counter(
        key for token_keys in set(keys_by_line.values()) for key in token_keys
    )

    def extract_template(token_keys):
        n_required = min(len(token_keys), 3 + math.ceil((len(token_keys) - 3) * 0.6))
        support_threshold = sorted((support[key] for key in token_keys), reverse=True)[
            n_required - 1
        ]
        constant_keys = frozenset(
            key
            for key in token_keys
            if support[key] >= 3 and 2 * support[key] > support_threshold
        )
        return constant_keys if support_threshold >= 3 else token_keys

    templates = {
        line: extract_template(token_keys) for line, token_keys in keys_by_line.items()
    }
    docs_by_template = defaultdict(set)
    for text in texts:
        for line in filter(words_of, (text or "").split("\n")):
            docs_by_template[templates[line]].add(tuple(words_of(text)))
    recurring_lines = {
        line
        for line, template in templates.items()
        if len(docs_by_template[template]) >= 3
    }
    return [
        text
        and "\n".join(line for line in text.split("\n") if line not in recurring_lines)
        for text in texts
    ]


def test_drops_lines_differing_only_in_variable_fields(spark):
    rng = random.Random(6)
    bodies = [" ".join(random_words(rng, 12)) for _ in range(8)]
    usernames = ["ann", "ann", "ann", "bob", "cy", "di", "ed", "flo"]
    texts = [
        f"Page {n} of 9\n{body}\n\nPosted by user {username} in the {random_words(rng, 1)[0]} forum of this site"
        for n, (body, username) in enumerate(zip(bodies, usernames))
    ]
    dissimilar_line = "Posted by user groups are a poor way to share news"
    cleaned_df = drop_recurring_lines(documents(spark, [*texts, dissimilar_line]))
    expected = [(f"{body}\n", 4, [0, 3]) for body in bodies] + [
        (dissimilar_line, 1, [])
    ]
    assert collect_by_id(cleaned_df, "text", "n_lines", "dropped_lines") == expected


@pytest.mark.parametrize("length", [64, 50_000])
def test_long_lines_are_compared_token_by_token(spark, length):
    rng = random.Random(8)
    template = random_words(rng, length)

    def generate_line(step):
        tokens = list(template)
        tokens[4::step] = random_words(rng, len(tokens[4::step]))
        return " ".join(tokens)

    similar_lines = [generate_line(10) for _ in range(5)]
    dissimilar_line = generate_line(2)
    cleaned_df = drop_recurring_lines(
        documents(spark, [*similar_lines, dissimilar_line])
    )
    assert collect_by_id(cleaned_df, "dropped_lines") == [[0]] * 5 + [[]]


def test_keeps_duplicate_documents_intra_document_repeats_and_numeric_lines(spark):
    texts = ["same\ntext"] * 4 + [
        "again\nagain\nagain",
        "twice\nx",
        "twice\ny",
        "1 2 3",
        "4 5 6",
        "7 8 9",
    ]
    assert collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == texts


def test_detects_template_with_mostly_variable_tokens(spark):
    bodies = [" ".join(random_words(random.Random(n), 12)) for n in range(50)]
    texts = [
        f"Posted 2024-01-{n:02d} 12:{n:02d}\n{body}" for n, body in enumerate(bodies)
    ]
    assert (
        collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == bodies
    )


def test_keeps_lines_of_documents_differing_only_in_whitespace(spark):
    page = "\n".join(" ".join(random_words(random.Random(n), 8)) for n in range(10))
    texts = [
        page,
        f"{page} ",
        f"{page}  ",
        page.replace(" ", "\t"),
        page.replace("\n", " ", 1),
    ]
    assert collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == texts


def test_unchanged_documents_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [f"Page {n} of 50" for n in range(50)] + list(map(str, range(5000)))
    n_rows, n_shuffled = count_output_and_shuffled_rows(
        drop_recurring_lines(documents(spark, texts))
    )
    assert n_rows == 5050 and 0 < n_shuffled < 500


def test_highly_overlapping_random_lines_match_brute_force(spark):
    rng = random.Random(7)

    def generate_line():
        length = rng.choice([0, 1, 4, 7, 9, 20, 40])
        return " ".join(
            rng.choices(
                ["a", "b", "c", "7", *random_words(rng, 1)], [40, 3, 1, 2, 3], k=length
            )
        )

    texts = EDGE_CASE_TEXTS + [
        "\n".join(generate_line() for _ in range(4)) for _ in range(150)
    ]
    assert collect_by_id(
        drop_recurring_lines(documents(spark, texts)), "text"
    ) == brute_force(texts)


def test_lines_with_mixed_whitespace_and_symbols_match_brute_force(spark):
    rng = random.Random(9)
    fragments = [
        "a",
        "a",
        "b",
        "7",
        "@",
        "<*>",
        "\xa0",
        "\x85",
        "\U0001f600",
        *"    \t\v\f\r\n\n\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    assert collect_by_id(
        drop_recurring_lines(documents(spark, texts)), "text"
    ) == brute_force(texts)


def test_lower_tree_depth_detects_variable_third_token(spark):
    rng = random.Random(10)
    texts = [
        f"Posted by {name} in the general forum of this site"
        for name in sorted(set(random_words(rng, 50)))
    ]
    assert collect_by_id(
        drop_recurring_lines(documents(spark, texts), depth=2), "text"
    ) == [""] * len(texts)


def test_query_matches_brute_force(spark, sample):
    expected = brute_force([doc["text"] for doc in table(sample, "documents")])
    assert collect_by_id(queries.recurring_lines(spark, sample), "kept_sha256") == list(
        map(sha256, expected)
    )
