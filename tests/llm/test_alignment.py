"""Test cross-tokenizer alignment against a brute-force reference using the tokenizer libraries on full texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.alignment import (
    Tokens,
    align_tokens,
    parse_groups,
    find_shared_boundaries,
)
from patentloom.llm.tokenizing import ByteLevelTokenizer, Pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    executed_plan,
    random_words,
    sha256,
    table,
)
from tests.llm.test_bpe import load_ranks
from tests.support import assert_rows

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

both = cache(queries.default_tokenizers)


@cache
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer_a = tokenizers.Tokenizer.from_file(f"{folder}/{queries.BYTE_LEVEL_FILE}")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=f"{folder}/{queries.SENTENCEPIECE_FILE}"
    )
    return (
        tokenizer_a,
        tokenizer_b,
        {rank: token for token, rank in load_ranks(queries.RANKS_FILE).items()},
    )


def tokens_of(text):
    """Return each tokenizer's (token id, bytes) pairs, or None where they do not round-trip to the text."""
    tokenizer_a, tokenizer_b, a_bytes_by_id = libraries()
    if not text:
        return [], []

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[1:-1], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    encodings = (
        [
            (token_id, a_bytes_by_id[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text)
        ],
    )
    return tuple(
        seq if b"".join(token for _, token in seq) == f" {text}".encode() else None
        for seq in encodings
    )


def brute_force(texts):
    aligned = []
    for a, b in map(tokens_of, texts):
        a, b = (a, b) if a and b else ([], [])
        byte_to_token = [
            [index for index, (_, token) in enumerate(seq) for _ in token]
            for seq in (a, b)
        ]
        links = sorted(set(zip(*byte_to_token)))
        starts = [
            link
            for prev, link in pairwise([(-1, -1), *links])
            if link == (prev[0] + 1, prev[1] + 1)
        ]
        groups = [
            (a[i:next_i], b[j:next_j])
            for (i, j), (next_i, next_j) in pairwise([*starts, (len(a), len(b))])
        ]
        serialized = ";".join(
            "|".join(",".join(str(n) for n, _ in seq) for seq in group)
            for group in groups
        )
        aligned.append(
            (
                len(a),
                len(b),
                len(groups),
                [(a[i][0], b[j][0]) for i, j in links],
                serialized,
            )
        )
    counts = Counter(pair for row in aligned for pair in row[3])
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    is_best = {pair: count == max_counts[pair[1]] for pair, count in counts.items()}
    rows = [
        (
            *sizes,
            len(pairs),
            sum(map(is_best.get, pairs)),
            sum(map(counts.get, pairs)),
            serialized,
        )
        for *sizes, pairs, serialized in aligned
    ]
    return rows, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


def assert_same_ids(texts):
    pieces = Pieces.of(pa.array(texts, pa.string()))
    for tokenizer, expected in zip(both(), zip(*map(tokens_of, texts))):
        assert tokenizer.encode(pieces).to_pylist() == [
            seq and [token_id for token_id, _ in seq] for seq in expected
        ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text("as'   \n1.é日▁\x1c\x85\xa0　"),
        min_size=1,
        max_size=30,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(texts):
    assert_same_ids(texts)


def test_piecewise_encoding_matches_for_any_character_before_space():
    code_points = [*range(0x3100), *range(0xD700, 0xD800), *range(0xFE00, 0x10000)]
    assert_same_ids(
        [
            f"{chr(code_point) * 2}  x{chr(code_point)} \n{chr(code_point)} "
            for code_point in code_points
        ]
    )


@pytest.mark.parametrize("common_share", [0, 0.001, 0.3, 1])
def test_finds_all_shared_boundaries(common_share):
    rng = np.random.default_rng(31)
    boundary_flags = np.where(
        rng.random(60_000) < common_share, 3, rng.integers(1, 3, 60_000)
    )
    text_ends = np.array([0, 0, 1, 5, 5, 900, 60_000])
    boundary_flags[text_ends[2:] - 1] = 3
    token_ends = [np.flatnonzero(boundary_flags & mask) + 1 for mask in (1, 2)]
    last_tokens = find_shared_boundaries(
        *(
            Tokens(ends, ends, np.searchsorted(ends, text_ends, side="right"))
            for ends in token_ends
        )
    )
    assert all(
        np.array_equal(ends[last], np.intersect1d(*token_ends))
        for ends, last in zip(token_ends, last_tokens)
    )


def test_edge_case_texts_match_brute_force_and_are_tokenized_once(spark):
    rng = random.Random(32)
    texts = [
        " ".join(random_words(rng, rng.randint(1, 60), "etaoinsé1.\n"))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a ▁ mark",
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "a" * 30_001,
        texts[0],
        texts[0],
    ]
    aligned, (rows, pairs) = align_tokens(
        documents(spark, texts), *both(), lot_bytes=5000
    ), brute_force(texts)
    assert collect_by_id(aligned.documents, *METRIC_COLUMNS, "groups") == rows
    assert rows[texts.index("a ▁ mark")] == (0, 0, 0, 0, 0, 0, "")
    assert_rows(aligned.pairs, pairs)
    assert executed_plan(aligned.documents).count("ArrowEvalPython") == 1


def test_parse_groups_returns_token_ids(spark):
    docs = documents(spark, ["1,2|3;4|5,6", ""])
    assert collect_by_id(docs.withColumn("ids", parse_groups(docs.text)), "ids") == [
        [([1, 2], [3]), ([4], [5, 6])],
        [],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_token_alignment_query_matches_brute_force(spark, sample):
    rows, _ = brute_force([doc["text"] for doc in table(sample, "documents")])
    expected = [(*metrics, groups and sha256(groups)) for *metrics, groups in rows]
    assert (
        collect_by_id(
            queries.token_alignment(spark, sample), *METRIC_COLUMNS, "groups_sha256"
        )
        == expected
    )
