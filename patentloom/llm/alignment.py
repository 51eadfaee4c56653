"""Align the tokens of two tokenizers, A and B, to transfer scores or embeddings between models.

A *shared boundary* is a byte offset at which both end a token, and the tokens between two consecutive
shared boundaries form a *group*. Boundaries are found by divide and conquer: binary search locates one
near the middle, both halves are then searched, and an interval without one is a group. An A token and
a B token whose byte ranges overlap are *linked*.

Texts are tokenized once and their token ids are shuffled into batches (the ``lot`` column). Each batch
counts its links, then looks up the corpus-wide counts of its distinct pairs with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    shiftright,
    split,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.arrays import (
    SLICE_BYTES,
    flatten_bytes,
    lengths_to_offsets,
    segment_sums,
    sliced_udf,
    iter_slices,
)
from patentloom.llm.frames import pack_rows, unpack_rows
from patentloom.llm.lots import assign_batches
from patentloom.llm.tokenizing import Pieces, Tokenizer
from patentloom.operators.joins import lookup_join

BATCH_BYTES = 6 * 2**20

# Larger slices have a higher share of repeated words, which add no tokenization cost.
_TOKENIZED_BYTES = 6 * 2**20
_MIN_PROBES = 1024
_RESULT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

# Delimiter after an id in ``groups``: within one side, between the sides, between groups, and at the end.
_DELIMITERS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """The aligned ``documents``, and all linked ``pairs`` of ids: ``a_id``, ``b_id``, ``count`` and ``is_best``."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    docs: DataFrame, a: Tokenizer, b: Tokenizer, lot_bytes: int = BATCH_BYTES
) -> Alignment:
    """Align the tokens of every text, encoded with a prefix space. Special tokens are treated as plain text.

    Drops ``text`` and adds ``groups``, such as ``a1,a2|b1;a3|b2,b3``, and the counts ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``. ``count_sum`` sums the corpus-wide frequency of each link's id pair.
    ``n_best`` counts the links whose pair is the most frequent for its B id, including ties.

    A text that is null or empty, or that either tokenizer cannot encode losslessly, has no tokens: it gets
    zero counts and an empty ``groups``. Duplicate rows are counted separately.
    """
    aligner = _Aligner(a, b)

    def tokenize(texts: pa.Array) -> pa.StructArray:
        pieces = Pieces.of(texts)
        return aligner.pack(a.encode(pieces), b.encode(pieces))

    batched_docs, _ = assign_batches(pack_rows(docs), lot_bytes)
    ids = sliced_udf(tokenize, "a binary, b binary", _TOKENIZED_BYTES)(
        try_validate_utf8("row.text")
    )
    tokenized = batched_docs.select(
        "lot", col("row").dropFields("text").alias("row"), ids.alias("ids")
    )
    batches = tokenized.groupBy("lot")

    batch_counts = batches.applyInArrow(
        lambda batch: aligner.count(batch), "lot int, pair long, count long"
    )
    a_id = shiftright("pair", 32).cast("int").alias("a_id")
    b_id = (col("pair") % 2**32).cast("int").alias("b_id")
    totals = (
        batch_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .select("pair", a_id, b_id, "count")
    )
    # Each window partition has at most one row per A token id.
    pairs = totals.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )
    pair_stats = lookup_join(
        batch_counts.select("lot", "pair"),
        pairs.select("pair", "count", "is_best"),
        "pair",
    )

    schema = StructType([tokenized.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    cogrouped = batches.cogroup(pair_stats.groupBy("lot"))
    scored = cogrouped.applyInArrow(
        lambda batch, stats: aligner.score(batch, stats, arrow_schema), schema
    )
    return Alignment(
        unpack_rows(scored, **{name: col(name) for name in schema.names[1:]}),
        pairs.drop("pair"),
    )


def parse_groups(groups: Column) -> Column:
    """Parse a document's ``groups`` string into an array of structs with the token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


class Tokens(NamedTuple):
    """One tokenizer's output for concatenated texts: token ids, end byte offsets and each text's first token index."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_shared_boundaries(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the last A token and the last B token in every group.

    All intervals at the same depth are split in one vectorized step. Each probes its A end offsets from the
    middle outwards, binary searching the B end offsets for a match. Its halves exclude offsets already probed.
    """
    a_to_b = np.full(len(a.ends), -1)
    non_empty = np.diff(a.first) > 0
    a_to_b[a.first[1:][non_empty] - 1] = b.first[1:][non_empty] - 1
    low, high, n_probed = (
        a.first[:-1],
        a.first[1:] - 1,
        np.zeros(len(non_empty), np.int64),
    )
    while len(active := np.flatnonzero(low + n_probed < high)):
        low, high, n_probed = low[active], high[active], n_probed[active]
        # With few intervals left, probe many offsets at once so a long one with no shared boundary finishes quickly.
        width, middle = max(_MIN_PROBES // len(low), 1), (low + high) >> 1
        steps = np.minimum(n_probed + np.arange(width)[:, None], high - low - 1)
        probes = middle + ((steps >> 1) ^ -(steps & 1))
        target_ends = a.ends[probes]
        b_indices = np.searchsorted(b.ends, target_ends)
        is_shared = b.ends[b_indices] == target_ends

        to_split = np.flatnonzero(is_shared.any(axis=0))
        nearest = (
            is_shared[:, to_split].argmax(axis=0) * len(low) + to_split
            if width > 1
            else to_split
        )
        a_to_b[probes.take(nearest)], step = b_indices.take(nearest), steps.take(
            nearest
        )
        repeats, left = np.ones(len(low), np.int64), to_split + np.arange(len(to_split))
        repeats[to_split] = 2
        low, high, n_probed = (
            np.repeat(values, repeats) for values in (low, high, n_probed + width)
        )
        high[left], low[left + 1] = (
            middle[to_split] - ((step + 1) >> 1),
            middle[to_split] + (step >> 1) + 1,
        )
        n_probed[left] = n_probed[left + 1] = 0
    last_a = np.flatnonzero(a_to_b >= 0)
    return last_a, a_to_b[last_a]


def _links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair as one int64, and each text's first link index. Links end at every A or B boundary."""
    end_flags = np.zeros(a.ends.max(initial=0) + 1, np.uint8)
    end_flags[a.ends] = 1
    end_flags[b.ends] |= 2
    ends = np.flatnonzero(end_flags > 0)
    flags = end_flags[ends]
    pairs = (
        a.ids.astype(np.int64)[lengths_to_offsets(flags & 1)[:-1]] << 32
        | b.ids[lengths_to_offsets(flags >> 1)[:-1]]
    )
    return pairs, np.searchsorted(ends, np.append(0, a.ends)[a.first], side="right")


class _Aligner:
    """The count and score passes over a batch, with ids packed in the smallest dtype that fits both vocabularies."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._lengths = a.lengths, b.lengths
        vocab_size = max(map(len, self._lengths))
        self._id_type = np.min_scalar_type(vocab_size - 1)
        self._spellings = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(vocab_size)
                for sep in _DELIMITERS
            ]
        )

    def pack(self, *sides: pa.ListArray) -> pa.StructArray:
        """Pack both sides' token ids as bytes. Both are empty for a text that either tokenizer failed to encode."""
        is_valid = pc.and_(*(side.is_valid() for side in sides))
        fields = []
        for side in sides:
            sizes = (
                pc.if_else(is_valid, side.value_lengths(), 0).to_numpy()
                * self._id_type.itemsize
            )
            buffers = lengths_to_offsets(sizes).astype(np.int32), side.filter(
                is_valid
            ).flatten().to_numpy().astype(self._id_type)
            fields.append(
                pa.Array.from_buffers(
                    pa.binary(), len(side), [None, *map(pa.py_buffer, buffers)]
                )
            )
        return pa.StructArray.from_arrays(fields, ["a", "b"])

    def count(self, batch: pa.Table) -> pa.Table:
        """Count how often each pair of token ids is linked in the batch."""
        chunks = pa.chunked_array(
            [pa.array(_links(*sides)[0]).value_counts() for sides in self._sides(batch)]
        )
        sums = (
            pa.table(chunks.flatten(), ["pair", "n"])
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return pa.table(
            {
                "lot": pa.repeat(batch["lot"][0], len(sums)),
                "pair": sums["pair"],
                "count": sums["n_sum"],
            }
        )

    def score(
        self, batch: pa.Table, pair_stats: pa.Table, schema: pa.Schema
    ) -> pa.Table:
        """Return every row with its alignment metrics and groups, given the corpus-wide counts of the batch's pairs."""
        pair_index = pd.Index(pair_stats["pair"].to_numpy())
        is_best, counts = (
            pair_stats[name].to_numpy().astype(np.int64)
            for name in ("is_best", "count")
        )
        chunks = []
        for a, b in self._sides(batch):
            (last_a, last_b), (pairs, first_link) = find_shared_boundaries(
                a, b
            ), _links(a, b)
            indices = pair_index.get_indexer(pairs)
            sizes = map(
                np.diff,
                (a.first, b.first, np.searchsorted(last_a, a.first), first_link),
            )
            sums = (
                segment_sums(values[indices], first_link)
                for values in (is_best, counts)
            )
            chunks.append([*sizes, *sums, self._spell(a, b, last_a, last_b)])
        return pa.table(
            [batch["row"], *map(pa.chunked_array, zip(*chunks))], schema.names
        ).cast(schema)

    def _sides(self, batch: pa.Table) -> Iterator[tuple[Tokens, Tokens]]:
        ids, offset = batch["ids"].combine_chunks(), 0
        for chunk in iter_slices(ids.field("a"), SLICE_BYTES // 4):
            yield tuple(
                map(
                    self._tokens,
                    ids[offset : offset + len(chunk)].flatten(),
                    self._lengths,
                )
            )
            offset += len(chunk)

    def _tokens(self, packed_ids: pa.Array, lengths: np.ndarray) -> Tokens:
        data, offsets = flatten_bytes(packed_ids)
        ids = data.view(self._id_type)
        return Tokens(
            ids, np.cumsum(lengths.take(ids)), offsets // self._id_type.itemsize
        )

    def _spell(
        self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray
    ) -> pa.Array:
        side_ends = last_a + np.append(0, last_b + 1)[:-1]
        group_ends = last_a + last_b + 1
        side_changes = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
        side_changes[side_ends + 1] = side_changes[group_ends + 1] = True
        is_b = np.logical_xor.accumulate(side_changes)[:-1]
        starts = a.first + b.first
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a.ids, b.ids
        codes *= len(_DELIMITERS)
        codes[side_ends] += 1
        codes[group_ends] += 2
        codes[starts[1:][np.diff(starts) > 0] - 1] += 1
        data, offsets = flatten_bytes(self._spellings.take(codes))
        return pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(offsets[starts]), pa.py_buffer(data)
        )
