"""NumPy views of a batch of texts, for operators that process documents in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate input size per kernel call, which bounds temporary arrays and keeps them in the CPU cache.
SLICE_BYTES = 2**20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def iter_slices(
    values: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or elements, without splitting any string or list."""
    for chunk in values.chunks if isinstance(values, pa.ChunkedArray) else [values]:
        if len(chunk):
            split_points = np.flatnonzero(np.diff(_offsets(chunk)[:-1] // size)) + 1
            for start, end in pairwise([0, *split_points.tolist(), len(chunk)]):
                yield chunk.slice(start, end - start)


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to each input batch, one slice at a time."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, size))

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from evaluating it twice.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()


def _offsets(values: pa.Array) -> np.ndarray:
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.fill_null(b"") if texts.null_count else texts
    offsets = _offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The whitespace-delimited words in a batch of texts, indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words starting at index
    ``first[t]``, and its bytes start at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.astype(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra)
        offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        blocks = self._eight_bytes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += segment_sums(
            mix64(mix64(blocks) + offsets.astype(np.uint64)),
            lengths_to_offsets(n_extra),
        )
        return hashes

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share a code if and only if they are equal."""
        boundaries = np.stack([self.starts, self.ends], axis=1).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries), buffers
        )
        return words_and_gaps.dictionary_encode().indices.to_numpy()[::2]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_byte_windows(self.data, "<u8")[starts]
            & _BYTE_MASKS[np.minimum(lengths, 8)]
        )


def sliding_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight-byte window at every offset as a single integer, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
