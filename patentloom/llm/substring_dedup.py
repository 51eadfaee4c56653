"""Exact substring deduplication using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so that every window contains one whole block. The blocks
are indexed, and every word n-gram of the same length probes the index. Each hit is then extended to all
windows that contain it, and their fingerprints identify the candidate duplicates.

Consecutive candidates are merged into spans and verified word for word. Each fingerprint selects one of its
texts as a representative (``witness``). Spans are shuffled by that key and compared with the first spans
in their group. Hash collisions therefore affect only how much is compared, never what is removed.

Occurrences are never compared pairwise: a passage in a million documents costs a million lookups. The index
is sharded, and a task keeps one shard's blocks in memory while streaming the far more numerous probes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, shiftleft
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    mix64,
    iter_slices,
)
from patentloom.llm.frames import pack_rows, unpack_rows
from patentloom.llm.lots import assign_batches

BATCH_BYTES = 8 * 2**20

# About two million blocks per shard, so one probe in 2,000 is a false positive. The window lookup discards those.
_TEXT_BYTES_PER_ANCHOR_SHARD = 256 * 2**20

# About two million windows per shard in the worst case, where every window is a candidate.
_TEXT_BYTES_PER_WINDOW_SHARD = 16 * 2**20

_LOOKUP_SCHEMA = "lot int, shard int, probe boolean, prints array<{}>"
_SPANS_SCHEMA = "lot int, start long, windows long, witness long, words binary"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_HALF_WIDTH_BITS = np.uint64(32)


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, lot_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position in any document.

    Duplicates are detected on the original input, and all occurrences are removed. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``: the maximal ranges of removed words, zero-based and end-exclusive.
    Whitespace in the remaining text is preserved.

    Words are compared without normalisation. Null texts stay null, texts shorter than the window are
    unchanged, and a duplicate row counts as another occurrence of its text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows, total_bytes = assign_batches(pack_rows(docs), lot_bytes)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType([rows.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    search = _SubstringSearch(
        window,
        anchor_shards=max(total_bytes // _TEXT_BYTES_PER_ANCHOR_SHARD, 4 * partitions),
        window_shards=max(total_bytes // _TEXT_BYTES_PER_WINDOW_SHARD, 4 * partitions),
        result_schema=to_arrow_schema(schema),
    )

    batches = rows.groupBy("lot")
    hits = _look_up_repeated_fingerprints(
        batches.applyInArrow(
            lambda batch: search.probe(batch), _LOOKUP_SCHEMA.format("int")
        )
    )
    window_requests = batches.cogroup(hits.groupBy("lot")).applyInArrow(
        lambda batch, matches: search.extend(batch, matches),
        _LOOKUP_SCHEMA.format("long"),
    )
    candidates = _look_up_repeated_fingerprints(window_requests, witness_bits=32)
    spans = batches.cogroup(candidates.groupBy("lot")).applyInArrow(
        lambda batch, matches: search.spans(batch, matches), _SPANS_SCHEMA
    )
    flagged_spans = spans.selectExpr(
        "lot", "start", "windows", "true AS repeats"
    ).unionByName(_find_false_positives(spans, search))
    result = batches.cogroup(flagged_spans.groupBy("lot")).applyInArrow(
        lambda batch, matches: search.cut(batch, matches), schema
    )
    return unpack_rows(result, **{name: col(name) for name in schema.names[1:]})


def _find_false_positives(spans: DataFrame, search: _SubstringSearch) -> DataFrame:
    """Return the candidate windows whose exact word sequence occurs only once.

    Identical spans are aggregated, and redundant ones pruned per partition, before the shuffle by ``witness``.
    """

    def sort_longest_first(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("witness", length("words").desc())

    position = F.max(shiftleft(col("lot").cast("long"), 32) + col("start")).alias(
        "place"
    )
    distinct_spans = spans.groupBy("witness", "words").agg(
        count("*").alias("times"), position
    )
    pruned_spans = sort_longest_first(distinct_spans).mapInArrow(
        search.condense, distinct_spans.schema
    )
    return (
        sort_longest_first(pruned_spans.repartition("witness"))
        .mapInArrow(search.refute, "place long")
        .selectExpr(
            "int(shiftright(place, 32)) AS lot",
            "place % 4294967296 AS start",
            "1L AS windows",
            "false AS repeats",
        )
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """Search stages for a document batch (``lot``). Word positions follow sorted text order, so row order is irrelevant."""

    window: int
    anchor_shards: int
    window_shards: int
    result_schema: pa.Schema

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, batch: pa.Table) -> pa.Table:
        """Build index entries for the aligned blocks and probes for the n-grams at all other positions."""
        blocks, probes = [], []
        for words in map(Words, iter_slices(_get_texts(batch))):
            starts = words.window_starts(self.block)
            anchors = _keys(
                _rolling_reduce(words.hashes(), self.block)[starts], self.anchor_shards
            )
            text_starts = np.repeat(words.first[:-1], words.counts)[starts]
            aligned = (starts - text_starts) % self.block == 0
            blocks.append(anchors[aligned])
            probes.append(anchors[~aligned])
        requests = []
        for is_probe, parts in ((False, blocks), (True, probes)):
            anchors = np.sort(np.concatenate(parts))
            requests.append(
                _build_lookup_requests(
                    batch, anchors, anchors.astype(np.int32), is_probe
                )
            )
        return pa.concat_tables(requests)

    def extend(self, batch: pa.Table, hits: pa.Table) -> pa.Table:
        """Build one index entry per window that contains any hit, using its text's hash as the representative id."""
        hit_index = pd.Index(
            _expand_shard_ids(hits) << _HALF_WIDTH_BITS
            | _flatten_fingerprints(hits).view(np.uint32)
        ).unique()
        keys, text_hashes = [], []
        for words in map(Words, iter_slices(_get_texts(batch))):
            word_hashes = words.hashes()
            block_hashes = _rolling_reduce(word_hashes, self.block)
            hits_before = lengths_to_offsets(
                hit_index.get_indexer(_keys(block_hashes, self.anchor_shards)) >= 0
            )
            starts = words.window_starts(self.window)
            starts = starts[
                hits_before[starts + self.window - self.block + 1] > hits_before[starts]
            ]
            keys.append(self._window_keys(block_hashes, starts))
            text_hashes.append(
                np.repeat(
                    segment_sums(word_hashes, words.first) >> _HALF_WIDTH_BITS,
                    words.counts,
                )[starts]
            )
        keys = np.concatenate(keys)
        text_hashes = np.concatenate(text_hashes)
        order = np.lexsort([text_hashes, keys])
        return _build_lookup_requests(
            batch,
            keys[order],
            (keys << _HALF_WIDTH_BITS | text_hashes)[order].view(np.int64),
            is_probe=False,
        )

    def spans(self, batch: pa.Table, candidates: pa.Table) -> pa.Table:
        """Merge consecutive candidate ``windows`` with the same representative into maximal spans, with their ``words``."""
        entries = _flatten_fingerprints(candidates).view(np.uint64)
        keys, first = np.unique(
            _expand_shard_ids(candidates) << _HALF_WIDTH_BITS
            | entries >> _HALF_WIDTH_BITS,
            return_index=True,
        )
        index = pd.Index(keys)
        representatives = entries[first].astype(np.uint32).astype(np.int64)
        spans, word_offset = [], 0
        for words in map(Words, iter_slices(_get_texts(batch).sort())):
            starts = words.window_starts(self.window)
            positions = index.get_indexer(
                self._window_keys(_rolling_reduce(words.hashes(), self.block), starts)
            )
            starts = starts[positions >= 0]
            representative = representatives[positions[positions >= 0]]
            is_span_start = (np.diff(starts, prepend=0) > 1) | (
                np.diff(representative, prepend=-1) != 0
            )
            is_span_start |= np.isin(starts, words.first)
            first = starts[is_span_start]
            last = starts[np.roll(is_span_start, -1)]
            byte_ranges = zip(words.starts[first], words.ends[last + self.window - 1])
            span_bytes = [words.data[start:end].tobytes() for start, end in byte_ranges]
            columns = [
                word_offset + first,
                last - first + 1,
                representative[is_span_start],
                pa.array(span_bytes, pa.binary()),
            ]
            spans.append(
                pa.table(
                    [pa.repeat(batch["lot"][0], len(first)), *columns],
                    _SPANS_SCHEMA.split()[::2],
                )
            )
            word_offset += len(words.starts)
        return pa.concat_tables(spans)

    def condense(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the spans that contain one of a window's first two occurrences; the rest are confirmed duplicates.

        Input must be sorted by ``witness``. A ``witness`` group is never split across output batches.
        """
        pending = []
        for batch in _split_batches(batches):
            spans = pa.concat_batches([*pending, batch])
            span_indices, _, window_codes = self._spelled_windows(spans)
            retained = spans.take(
                pd.Series(span_indices).groupby(window_codes).head(2).unique()
            )
            last_group_start = np.searchsorted(
                retained["witness"], retained["witness"][-1].as_py()
            )
            yield retained[:last_group_start]
            pending = [retained[last_group_start:]]
        yield from pending

    def refute(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position (``place``) of each window with no exact duplicate. Input must be sorted by ``witness``."""
        for spans in filter(len, self.condense(batches)):
            span_indices, offsets, window_codes = self._spelled_windows(spans)
            is_unique = (
                np.bincount(window_codes, spans["times"].to_numpy()[span_indices])[
                    window_codes
                ]
                == 1
            )
            yield pa.record_batch(
                {
                    "place": spans["place"].to_numpy()[span_indices[is_unique]]
                    + offsets[is_unique]
                }
            )

    def cut(self, batch: pa.Table, flagged_spans: pa.Table) -> pa.Table:
        """Remove the candidate windows from the texts, skipping false positives."""
        first, windows, is_duplicate = (
            flagged_spans[name].to_numpy() for name in ("start", "windows", "repeats")
        )
        starts = np.sort(
            np.setdiff1d(
                concat_ranges(first[is_duplicate], windows[is_duplicate]),
                first[~is_duplicate],
                assume_unique=True,
            )
        )
        batch = batch.take(pc.sort_indices(_get_texts(batch)))
        results = []
        word_offset = 0
        for texts in iter_slices(_get_texts(batch)):
            words = Words(texts)
            slice_starts = starts[
                slice(
                    *np.searchsorted(
                        starts, [word_offset, word_offset + len(words.starts)]
                    )
                )
            ]
            results.append(
                _remove_windows(texts, words, slice_starts - word_offset, self.window)
            )
            word_offset += len(words.starts)
        cleaned, *stats = map(pa.concat_arrays, zip(*results))
        rows = batch["row"].combine_chunks()
        fields = [
            cleaned if field.name.lower() == "text" else rows.field(i)
            for i, field in enumerate(rows.type)
        ]
        rows = pa.StructArray.from_arrays(fields, rows.type.names)
        return pa.table([rows, *stats], self.result_schema.names).cast(
            self.result_schema
        )

    def _spelled_windows(
        self, spans: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's span index, its offset in that span, and a collision-free code for its words."""
        words = Words(spans["words"])
        starts = words.window_starts(self.window)
        span_indices = np.repeat(np.arange(len(spans)), words.counts)[starts]
        window_codes = _rolling_reduce(
            words.codes().astype(np.int64), self.window, _encode_pairs
        )[starts]
        return span_indices, starts - words.first[span_indices], window_codes

    def _window_keys(self, block_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _keys(
            _combine_hashes(
                block_hashes[starts], block_hashes[starts + self.window - self.block]
            ),
            self.window_shards,
        )


def _get_texts(batch: pa.Table) -> pa.ChunkedArray:
    names = [name.lower() for name in batch["row"].type.names]
    return pc.struct_field(batch["row"], names.index("text"))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            accumulate(map(len, iter_slices(batch["words"])), initial=0)
        ):
            yield batch[start:end]


def _keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Build keys with the shard id in the upper 32 bits and a fingerprint in the lower 32."""
    return (hashes >> _HALF_WIDTH_BITS) * np.uint64(
        n_shards
    ) >> _HALF_WIDTH_BITS << _HALF_WIDTH_BITS | hashes.astype(np.uint32)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * HASH_MULTIPLIER + right)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a unique code to each distinct pair of small integers."""
    return pd.factorize(left << 32 | right)[0]


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray] = _combine_hashes
) -> np.ndarray:
    """Reduce each sliding window of ``width`` words to one value by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _remove_windows(
    texts: pa.Array, words: Words, starts: np.ndarray, window: int
) -> list[pa.Array]:
    """Remove the given windows and return the cleaned texts, word counts, removed word counts and removed spans."""
    text_indices = np.searchsorted(words.first, starts, side="right") - 1
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    first, end, text_indices = (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
        text_indices[is_span_start],
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    next_word = np.minimum(
        np.append(words.starts, len(words.data))[end], words.offsets[text_indices + 1]
    )
    removed_bytes = next_word - words.starts[first]
    data = np.delete(words.data, concat_ranges(words.starts[first], removed_bytes))
    offsets = words.offsets - lengths_to_offsets(sum_per_text(removed_bytes))
    cleaned = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    spans = pa.StructArray.from_arrays(
        [first - words.first[text_indices], end - words.first[text_indices]],
        ["start", "end"],
    )
    return [
        pc.if_else(texts.is_valid(), cleaned, None),
        pa.array(words.counts),
        pa.array(sum_per_text(end - first)),
        to_list_array(spans, np.searchsorted(text_indices, np.arange(len(texts) + 1))),
    ]


def _build_lookup_requests(
    batch: pa.Table, keys: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.Table:
    """Group the fingerprints of sorted keys into one row per shard. Keeps at most two per key, enough to detect a duplicate."""
    keep_mask = np.ones(len(keys), bool)
    keep_mask[2:] = keys[2:] != keys[:-2]
    shards = (keys[keep_mask] >> _HALF_WIDTH_BITS).astype(np.int32)
    fingerprints = fingerprints[keep_mask]
    shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return pa.table(
        {
            "lot": pa.repeat(batch["lot"][0], len(shard_starts)),
            "shard": shards[shard_starts],
            "probe": pa.repeat(is_probe, len(shard_starts)),
            "prints": to_list_array(
                fingerprints, np.append(shard_starts, len(fingerprints))
            ),
        }
    )


def _flatten_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["prints"]).to_numpy()


def _expand_shard_ids(rows: pa.Table) -> np.ndarray:
    return np.repeat(
        rows["shard"].to_numpy(), pc.list_value_length(rows["prints"]).to_numpy()
    ).astype(np.uint64)


def _look_up_repeated_fingerprints(
    requests: DataFrame, witness_bits: int = 0
) -> DataFrame:
    """Filter the lookup requests to fingerprints that are indexed and occur more than once.

    The lowest ``witness_bits`` bits are ignored when matching and replaced with their minimum for that fingerprint.
    """
    sorted_requests = requests.repartition("shard").sortWithinPartitions(
        "shard", "probe"
    )
    return sorted_requests.mapInArrow(
        lambda batches: _process_shard_lookups(batches, witness_bits), requests.schema
    )


def _process_shard_lookups(
    batches: Iterable[pa.RecordBatch], witness_bits: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _split_by_shard_and_kind(batches), key=lambda batch: batch["shard"][0].as_py()
    ):
        by_kind = groupby(shard_batches, key=lambda batch: batch["probe"][0].as_py())
        only_probes, index_batches = next(by_kind)
        if only_probes:
            continue
        index_batches = list(index_batches)
        entries = np.sort(
            np.concatenate([_flatten_fingerprints(batch) for batch in index_batches])
        )
        distinct, first, counts = np.unique(
            entries >> witness_bits, return_index=True, return_counts=True
        )
        index = pd.Index(distinct)
        min_entries = entries[first]
        is_duplicate = counts > 1
        for _, probes in by_kind:
            for batch in probes:
                positions = index.get_indexer(
                    _flatten_fingerprints(batch) >> witness_bits
                )
                is_duplicate[positions[positions >= 0]] = True
                yield _build_lookup_results(
                    batch, min_entries[positions], positions >= 0
                )
        for batch in index_batches:
            positions = index.get_indexer(_flatten_fingerprints(batch) >> witness_bits)
            yield _build_lookup_results(
                batch, min_entries[positions], is_duplicate[positions]
            )


def _split_by_shard_and_kind(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split the record batches wherever the shard or the request kind (index entry or probe) changes."""
    for batch in batches:
        group_keys = 2 * batch["shard"].to_numpy().astype(np.int64) + batch[
            "probe"
        ].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)).tolist(), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _build_lookup_results(
    requests: pa.RecordBatch, fingerprints: np.ndarray, is_match: np.ndarray
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(is_match)[
        lengths_to_offsets(pc.list_value_length(requests["prints"]).to_numpy())
    ]
    results = requests.drop_columns("prints").append_column(
        "prints", to_list_array(fingerprints[is_match], offsets)
    )
    return results.filter(np.diff(offsets) > 0)
