"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import queries
from patentloom.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
    round_trip,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, sha256, table


def build_tokenizers(ranks):
    return Vocabulary(ranks), tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_ranks(filename):
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def tokenizers():
    return build_tokenizers(load_ranks(queries.RANKS_FILE))


def assert_same_tokens(tokenizers, texts):
    vocabulary, reference = tokenizers
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.text("aes' \n\t1.é\x1c\x85\xa0"), min_size=1, max_size=30
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizers, texts):
    assert_same_tokens(tokenizers, texts)


def test_code_point_splitting_matches_tiktoken(tokenizers):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[n : n + 1000])
        for n in range(0, len(code_points), 1000)
    ]
    assert_same_tokens(tokenizers, texts)


def test_merges_leftmost_first_across_piece_lengths(tokenizers):
    rng = random.Random(14)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "=", " ", "0", "ether", "日本")
    ]
    assert_same_tokens(tokenizers, [*texts, "<|endoftext|>"])


def test_multilingual_vocabulary_matches_tiktoken():
    assert_same_tokens(
        build_tokenizers(load_ranks("byte_bpe_multi_50k.tiktoken")),
        ["Привет, 世界! مرحبا", *EDGE_CASE_TEXTS],
    )


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"abc": 256,
        b"xyz": 257,
        b"yz": 300,
    }
    assert_same_tokens(
        build_tokenizers(ranks), ["abc", "abcabc", "xyzxyz", "xyz" * 300]
    )


def test_decode_allows_partial_characters_and_rejects_unknown_ids(spark, tokenizers):
    vocabulary, reference = tokenizers
    partial_ids = reference.encode_ordinary("🙂")[:1]
    tokens_df = spark.createDataFrame(
        [(0, partial_ids), (1, None), (2, [])], "doc_id long, token_ids array<int>"
    )
    assert collect_by_id(decode_documents(tokens_df, vocabulary), "decoded") == [
        reference.decode_bytes(partial_ids),
        b"",
        b"",
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[60_000]]))


def test_edge_case_texts_round_trip(spark, tokenizers):
    vocabulary, _ = tokenizers
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )
    assert collect_by_id(decoded_df, "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    round_trip_rows = collect_by_id(
        decoded_df.withColumn("both", round_trip(decoded_df.text, vocabulary)),
        "token_ids",
        "both",
    )
    assert all(result == (ids, True) for ids, result in round_trip_rows)


def test_query_matches_tiktoken(spark, sample, tokenizers):
    texts = [doc["text"] for doc in table(sample, "documents")]
    encoded = map(tokenizers[1].encode_ordinary, texts)
    expected = [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for text, ids in zip(texts, encoded)
    ]
    assert (
        collect_by_id(
            queries.token_round_trip(spark, sample),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
