"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

The distinct pre-tokenized pieces in a batch of texts are bucketed by length and padded into matrices, one
piece per row. At each step, every row merges its leftmost lowest-rank pair and shifts the remaining ids left.
Only the two pairs adjacent to the merge change, and their ranks are looked up in a hash table of mergeable pairs.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from patentloom.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sliced_udf,
)

# GPT-2's published pre-tokenization pattern. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The number of merge steps grows with row width, so the rare pieces that exceed the largest bucket use a heap instead.
_BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512)
_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens are encoded as ordinary text."""
    return docs.withColumn(
        "token_ids", sliced_udf(vocabulary.encode, "array<int>")("text")
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, empty for a null list. Unknown ids raise an error.

    The column is binary rather than string because a slice of a document's ids can end mid-character.
    """
    return docs.withColumn(
        "decoded", sliced_udf(vocabulary.decode, "binary")("token_ids")
    )


def round_trip(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one Python worker, returning ``token_ids`` and ``intact`` (true if lossless)."""

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = vocabulary.encode(texts)
        intact = pc.equal(vocabulary.decode(ids), texts.fill_null("").cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, intact], ["token_ids", "intact"])

    return sliced_udf(encode_and_verify, "token_ids array<int>, intact boolean")(text)


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairTable(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _unsupported_chars_pattern()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = texts.fill_null("")
        sanitised_texts = pc.replace_substring_regex(texts, self._too_new, "\ufffd")
        pieces = list(map(self._split, texts.to_pylist(), sanitised_texts.to_pylist()))
        dict_encoded = pa.array(
            list(chain.from_iterable(pieces)), pa.binary()
        ).dictionary_encode()
        ids, starts, counts = self._encode_pieces(dict_encoded.dictionary)
        piece_indices = dict_encoded.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[piece_indices])[
            lengths_to_offsets(list(map(len, pieces)))
        ]
        return to_list_array(
            ids[concat_ranges(starts[piece_indices], counts[piece_indices])],
            text_offsets,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        offsets = token_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(id_lists),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def _split(self, text: str, sanitised_text: str) -> list[str]:
        if sanitised_text == text:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(sanitised_text)
        ]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat ids and each piece's start offset and token count. Merged ids overwrite byte ids in place."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(counts > 1, np.searchsorted(_BUCKET_WIDTHS, counts), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 1), _PADDING, np.int32)
            matrix[np.arange(width + 1) < counts[indices, None]] = ids[
                concat_ranges(starts[indices], counts[indices])
            ]
            merged = _merge_rows(matrix, self._pairs)
            counts[indices] = (merged != _PADDING).sum(axis=1)
            ids[concat_ranges(starts[indices], counts[indices])] = merged[
                merged != _PADDING
            ]
        long_pieces = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
        pair_ranks = self._pairs.as_dict() if len(long_pieces) else {}
        for piece in long_pieces:
            piece_ids = ids[starts[piece] : starts[piece] + counts[piece]]
            merged = _merge_long_piece(piece_ids, pair_ranks)
            piece_ids[: len(merged)], counts[piece] = merged, len(merged)
        return ids, starts, counts


def _unsupported_chars_pattern() -> str:
    """Build a pattern matching the letters and digits that ``regex`` recognises but Arrow does not.

    ``regex`` ships newer Unicode tables than Arrow and tiktoken, which treat these code points as unassigned.
    Treating them as symbols when splitting produces the same pieces as tiktoken.
    """
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    code_points = {
        ord(char)
        for char, printable in zip(chars, pc.utf8_is_printable(chars).to_pylist())
        if not printable
    }
    bounds = sorted(code_points ^ {code_point + 1 for code_point in code_points})
    return (
        "[\ufffd"
        + "".join(
            f"{chr(start)}-{chr(end - 1)}"
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        + "]"
    )


class _PairTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.int64)
        self._ranks = np.full(2**self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_MERGE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank, returning ``_NO_MERGE`` if the pair is not mergeable or includes padding."""
        keys, slots = self._hashed(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        probing = np.flatnonzero((ranks != _NO_MERGE) & (self._keys[slots] != keys))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            ranks[probing] = self._ranks[slots[probing]]
            probing = probing[
                (ranks[probing] != _NO_MERGE)
                & (self._keys[slots[probing]] != keys[probing])
            ]
        return ranks.reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a dict for scalar lookups."""
        occupied = self._ranks != _NO_MERGE
        keys = self._keys[occupied].tolist()
        ranks = self._ranks[occupied].tolist()
        return {divmod(key, 2**32): rank for key, rank in zip(keys, ranks)}

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _merge_rows(matrix: np.ndarray, pair_table: _PairTable) -> np.ndarray:
    """Apply all BPE merges to each row. The last column must be padding, which is also the sentinel at index -1."""
    result = np.full_like(matrix, _PADDING)
    row_ids = np.arange(len(matrix))
    ranks = pair_table.ranks(matrix, np.roll(matrix, -1, axis=1))
    while len(matrix):
        pos = ranks.argmin(axis=1)
        merged = ranks[np.arange(len(matrix)), pos]
        active = merged != _NO_MERGE
        result[row_ids[~active], : matrix.shape[1]] = matrix[~active]
        matrix, ranks, row_ids, pos, merged = (
            values[active] for values in (matrix, ranks, row_ids, pos, merged)
        )

        left_of_merge = np.arange(matrix.shape[1] - 1) < pos[:, None]
        matrix, ranks = (
            np.where(left_of_merge, values[:, :-1], values[:, 1:])
            for values in (matrix, ranks)
        )
        rows = np.arange(len(matrix))
        matrix[rows, pos] = merged
        ranks[rows, pos - 1] = pair_table.ranks(matrix[rows, pos - 1], merged)
        ranks[rows, pos] = pair_table.ranks(merged, matrix[rows, pos + 1])
    return result


def _merge_long_piece(
    byte_ids: np.ndarray, pair_ranks: Mapping[tuple[int, int], int]
) -> list[int]:
    """Merge one piece in O(n log n) using a heap and a linked list, in the same order as :func:`_merge_rows`."""
    ids = [_PADDING, *byte_ids.tolist(), _PADDING]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted(
        (pair_ranks[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in pair_ranks
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if pair_ranks.get((ids[pos], ids[right])) != rank:
            continue
        ids[pos], ids[right] = rank, _PADDING
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if (pair := (ids[left], ids[next_pos[left]])) in pair_ranks:
                heapq.heappush(heap, (pair_ranks[pair], left))
    return [token for token in ids if token != _PADDING]
