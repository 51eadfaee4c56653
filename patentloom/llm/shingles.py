"""Similarity sketches and exact overlap counts for sets of word shingles.

ASCII letters are lowercased. A text's shingle set contains its distinct word n-grams of a fixed width.
A shorter text has a single shingle containing all its words, and a text with no words has no shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from patentloom.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_PASS_BITS = 12
_SETS_PER_CHUNK = 64


def _extract_shingles(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's text index and one array of values per word position, zero-padded past the text's end."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.first[:-1], counts)
    ends = np.repeat(words.first[1:], counts)
    columns = [
        values.take(starts + offset, mode="clip") * (starts + offset < ends)
        for offset in range(width)
    ]
    return np.repeat(np.arange(len(counts)), counts), columns


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle sets as parallel arrays of text indices and 64-bit shingle hashes. Set sizes are exact."""
    words = Words(pc.ascii_lower(texts))
    text_ids, columns = _extract_shingles(words, words.hashes(), width)
    hashes = np.zeros(len(text_ids), np.uint64)
    for column in columns:
        hashes = mix64(hashes * HASH_MULTIPLIER + column)
    is_first = ~pd.Index(hashes + text_ids.astype(np.uint64)).duplicated()
    if (
        has_duplicates := np.bincount(text_ids[~is_first], minlength=len(texts)) > 0
    ).any():
        is_first[has_duplicates[text_ids]] = _encode_exact_shingles(
            texts.filter(has_duplicates), width
        )[2]
    return text_ids[is_first], hashes[is_first]


def compute_similarity_sketches(
    set_ids: np.ndarray, elements: np.ndarray, n_sets: int, n_bins: int
) -> np.ndarray:
    """Compute the fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) of each set, one per row.

    Each of the first ``n_bins`` passes hashes every element to a bin, and a bin keeps the minimum value
    from the earliest pass that fills it. Pass ``n_bins + j`` assigns all elements to bin ``j``, so a non-empty
    set ends with no empty bins. A set is skipped once its sketch is full, which takes one pass for large sets.
    Two sketches match in a bin with probability equal to the sets' Jaccard similarity, and the number
    of matches is as concentrated as for independent MinHashes.
    """
    if 2 * n_bins >= 2**_PASS_BITS:
        raise ValueError(f"a sketch has fewer than {2**_PASS_BITS // 2} bins")
    sketches = np.full((n_sets, n_bins), _EMPTY_BIN, np.uint64)
    unfinished = np.bincount(set_ids, minlength=n_sets) > 0
    for pass_idx, seed in enumerate(
        mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64))
    ):
        if not len(set_ids):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            (hashes.astype(np.uint32).astype(np.int64) * n_bins) >> 32
            if pass_idx < n_bins
            else pass_idx - n_bins
        )
        values = np.uint64(pass_idx << (64 - _PASS_BITS)) | hashes >> np.uint64(
            _PASS_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bins, values)
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        is_active = unfinished[set_ids]
        set_ids = set_ids[is_active]
        elements = elements[is_active]
    return sketches


def band_hashes(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per sketch and LSH band of adjacent bins. Different bands only collide by chance."""
    hashes = np.tile(np.arange(1, n_bands + 1, dtype=np.uint64), (len(sketches), 1))
    for column in sketches.reshape(len(sketches), n_bands, -1).transpose(2, 0, 1):
        hashes = mix64(hashes * HASH_MULTIPLIER + column)
    return hashes


def _encode_exact_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's text index, collision-free id, and whether it is the first occurrence in its text."""
    words = Words(pc.ascii_lower(texts))
    text_ids, columns = _extract_shingles(words, words.codes() + 1, width)
    packed = pa.Array.from_buffers(
        pa.binary(4 * width),
        len(text_ids),
        [None, pa.py_buffer(np.stack(columns, axis=1))],
    )
    shingle_ids = packed.dictionary_encode().indices.to_numpy()
    return (
        text_ids,
        shingle_ids,
        ~pd.Index(text_ids * len(text_ids) + shingle_ids).duplicated(),
    )


def count_exact_overlaps(texts: pa.Array, width: int) -> np.ndarray:
    """Return the matrix of pairwise shingle intersection sizes, with set sizes on the diagonal. Shingles are not hashed."""
    text_ids, shingle_ids, is_first = _encode_exact_shingles(texts, width)
    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    for chunk, counts in iter_overlap_chunks(
        text_ids[is_first],
        shingle_ids[is_first],
        np.ones(is_first.sum(), np.int32),
        len(texts),
    ):
        overlaps[chunk, : chunk.stop], overlaps[: chunk.stop, chunk] = counts, counts.T
    return overlaps


def iter_overlap_chunks(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of sets with its weighted overlaps against all sets up to the end of that chunk.

    Overlaps use the element weights of the set in the chunk. ``set_ids`` must be sorted ascending and elements
    numbered from 0. Frequent elements are counted with a matrix product, and rare ones with an inverted index.
    """
    frequencies = np.bincount(elements)
    is_frequent = frequencies > max(n_sets // 16, 1)
    frequent = is_frequent[elements]
    rare = np.flatnonzero(~is_frequent[elements])
    weight_matrix = np.zeros((n_sets, is_frequent.sum()), np.float32)
    weight_matrix[
        set_ids[frequent], (np.cumsum(is_frequent) - 1)[elements[frequent]]
    ] = weights[frequent]
    membership = np.sign(weight_matrix)
    set_ids = set_ids[rare]
    elements = elements[rare]
    weights = weights[rare]
    postings = set_ids[np.argsort(elements, kind="stable")]
    offsets = lengths_to_offsets(frequencies * ~is_frequent)

    for start in range(0, n_sets, _SETS_PER_CHUNK):
        chunk = slice(start, min(start + _SETS_PER_CHUNK, n_sets))
        span = slice(*np.searchsorted(set_ids, [chunk.start, chunk.stop]))
        counts = frequencies[elements[span]]
        cells = (
            np.repeat((set_ids[span] - start) * n_sets, counts)
            + postings[concat_ranges(offsets[elements[span]], counts)]
        )
        sums = np.bincount(
            cells, np.repeat(weights[span], counts), (chunk.stop - start) * n_sets
        ).reshape(-1, n_sets)
        yield chunk, sums[:, : chunk.stop] + weight_matrix[chunk] @ membership[
            : chunk.stop
        ].T
