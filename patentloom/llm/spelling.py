"""Find spelling variants at edit distance 1 and map rare variants to their common form.

A single edit leaves one half of a word unchanged, so the vocabulary is grouped into *blocks* of words that
share a half, and oversized blocks are bisected again. Within a block, each word is compared against the sorted
word list using a banded edit-distance matrix. Matrix rows are reused for the prefix a candidate shares with the
previous one, and once a prefix is more than one edit away, all candidates with that prefix are pruned.
"""

from __future__ import annotations

import math
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from patentloom.llm.arrays import lengths_to_offsets, concat_ranges
from patentloom.llm.frames import join_lookup, workspace
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import union_all
from patentloom.storage.scratch import ScratchFolder, materialize

LETTER = r"[A-Za-zÀ-ÿ]"
BLOCK_LETTERS = 500_000

_EDIT_DISTANCE_CAP = np.uint8(2)


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing ASCII only.

    Null or empty texts produce no rows. Duplicate rows are counted separately, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    word = col("word")
    is_ascii = octet_length(word) == F.length(word)
    lowercased = when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` of at least ``min_count``.

    ``n_near`` counts its neighbours: other such words that differ by one inserted, deleted or substituted code point.
    The most frequent neighbour, with ties broken by code-point order, becomes the word's ``form`` if its
    count ``form_n`` is at least ``min_ratio`` times ``n``. Otherwise both are null. Resolving forms
    transitively gives the ``root``, which identifies the word's group.

    Null words, empty words and other columns are ignored, and empty input produces empty output.
    Words are never truncated for comparison. ``block_letters`` limits memory per task without affecting results.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    spark, n = occurrences.sparkSession, col("n")
    word_counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with workspace(spark) as scratch:
        vocabulary = scratch.materialize(word_counts.filter(n >= min_count))
        total_chars = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
        n_buckets = max(
            math.ceil(4 * total_chars / block_letters),
            spark.sparkContext.defaultParallelism,
        )
        entries = _blocks(vocabulary, block_letters, scratch)
        by_bucket = entries.withColumn(
            "lot", pmod(xxhash64("shared"), lit(n_buckets))
        ).groupBy("lot")
        matches = by_bucket.applyInArrow(
            lambda lot: _find_near_words(lot),
            "word string, n_near long, best string, best_n long",
        )
        best = F.min(struct((-col("best_n")).alias("rarity"), "best")).alias("best")
        neighbour_stats = matches.groupBy("word").agg(
            F.sum("n_near").alias("n_near"), best
        )
        form_n = when(-col("best.rarity") >= min_ratio * n, -col("best.rarity"))
        words = scratch.materialize(
            vocabulary.join(neighbour_stats, "word", "left").select(
                "word",
                when(form_n.isNotNull(), col("best.best")).alias("form"),
                n,
                coalesce("n_near", lit(0)).alias("n_near"),
                form_n.alias("form_n"),
            )
        )
        with_roots = words.join(
            _resolve_roots(words, scratch), "word", "left"
        ).withColumn("root", coalesce("root", "word"))
        return materialize(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def _resolve_roots(words: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops per iteration."""
    roots = words.select("word", col("form").alias("root")).dropna()
    while True:
        joined = scratch.materialize(
            lookup_join(roots, roots.toDF("root", "further"), "root", "left")
        )
        if joined.dropna().isEmpty():
            return roots
        roots = joined.select("word", coalesce("further", "root").alias("root"))


def _blocks(
    vocabulary: DataFrame, block_letters: int, scratch: ScratchFolder
) -> DataFrame:
    """Return one row per word and block, with the blocking key (``shared``) and the substring to compare (``rest``).

    A block covers pairs whose shorter word has length ``shorter`` and whose edit falls between ``start`` and
    ``end`` in that word. The size of a single-position block is bounded by the alphabet size.
    """
    length = F.length("word")
    start = col("start")
    end = col("end")
    unsplit = vocabulary.withColumn("shorter", explode(array(length, length - 1)))
    entries = _bisect_blocks(
        unsplit.withColumns({"start": lit(0), "end": col("shorter")})
    )
    completed = []
    while True:
        sizes = (
            entries.filter(end - start > 1)
            .groupBy("block")
            .agg((F.sum(length) - 2 * F.max(length)).alias("size"))
        )
        oversized = scratch.materialize(sizes.filter(col("size") > block_letters))
        if oversized.isEmpty():
            break
        completed.append(join_lookup(entries, oversized, "block", "left_anti"))
        entries = scratch.materialize(
            _bisect_blocks(join_lookup(entries, oversized, "block", "left_semi"))
        )
    length_diff = length - col("shorter")
    return union_all([*completed, entries]).select(
        _blocking_key().alias("shared"),
        substr("word", start + 1, end - start + length_diff).alias("rest"),
        (length_diff == 0).alias("is_shorter"),
        (end == col("shorter")).alias("is_last"),
        "word",
        "n",
    )


def _blocking_key() -> Column:
    return concat_ws(
        ":",
        "start",
        "end",
        left("word", "start"),
        right("word", col("shorter") - col("end")),
    )


def _bisect_blocks(entries: DataFrame) -> DataFrame:
    start = col("start")
    end = col("end")
    half = col("half")
    middle = shiftright(start + end, 1)
    halves = entries.withColumn(
        "half", explode(array(array(start, middle), array(middle, end)))
    )
    non_empty = (
        halves.withColumns({"start": half[0], "end": half[1]})
        .drop("half")
        .filter(start < end)
    )
    return non_empty.withColumn("block", xxhash64(_blocking_key()))


def _find_near_words(lot: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each matched entry in a bucket of blocks."""
    lot = lot.sort_by([("shared", "ascending"), ("rest", "ascending")])
    block_ids = lot["shared"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_shorter, is_last, counts = (
        lot[name].to_numpy() for name in ("is_shorter", "is_last", "n")
    )
    queries, matches, is_append = find_single_edit_pairs(
        lot["rest"].combine_chunks(), block_ids, np.flatnonzero(is_shorter)
    )

    # A character appended to ``rest`` belongs to the next block, so each pair is counted in exactly one block.
    in_block = ~is_append | is_last[queries]
    queries = queries[in_block]
    matches = matches[in_block]
    is_longer = ~is_shorter[matches]
    word_ids = np.append(queries, matches[is_longer])
    neighbour_ids = np.append(matches, queries[is_longer])
    order = np.lexsort(
        [
            pc.rank(lot["word"]).to_numpy()[neighbour_ids],
            -counts[neighbour_ids],
            word_ids,
        ]
    )
    word_ids, first_idx, n_near = np.unique(
        word_ids[order], return_index=True, return_counts=True
    )
    best_ids = neighbour_ids[order[first_idx]]
    take_words = lot["word"].take
    return pa.table(
        {
            "word": take_words(word_ids),
            "n_near": n_near,
            "best": take_words(best_ids),
            "best_n": counts[best_ids],
        }
    )


def find_single_edit_pairs(
    words: pa.Array, block_ids: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the words at edit distance 1 from each query word within its block.

    Returns parallel arrays of query indices, match indices, and whether the match only appends a character.

    ``block_ids`` must be ascending, and words must be non-empty, distinct and sorted within each block. The scan is
    vectorized across queries, each with its own cursor and stack of matrix rows. A row stores the three cells
    around the diagonal.
    """
    chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    starts = lengths_to_offsets(lengths)
    lcp, skips = _build_prefix_index(chars, lengths, block_ids)

    stack_offsets = lengths_to_offsets(lengths + 3)
    rows = np.empty((3, stack_offsets[-1]), np.uint8)
    rows[:, stack_offsets[:-1]] = [[_EDIT_DISTANCE_CAP], [0], [1]]
    cursor, stop = (
        np.searchsorted(block_ids, block_ids[queries], side)
        for side in ("left", "right")
    )
    depth, pairs = np.zeros_like(queries), [
        (queries[:0], queries[:0], np.zeros(0, bool))
    ]
    while len(queries):
        candidate_pos = starts[cursor] + depth
        top = stack_offsets[queries] + depth
        query_pos = starts[queries] + depth
        remaining = lengths[queries] - depth
        char = chars[candidate_pos]
        prev_row = [*rows[:, top], _EDIT_DISTANCE_CAP]
        row = [_EDIT_DISTANCE_CAP]
        for cell in range(3):
            substitution_cost = prev_row[cell] + (
                chars.take(query_pos + cell - 1, mode="clip") != char
            )
            distance = np.minimum(
                substitution_cost, np.minimum(prev_row[cell + 1], row[-1]) + 1
            )
            row.append(
                np.where(
                    cell <= remaining,
                    np.minimum(distance, _EDIT_DISTANCE_CAP),
                    _EDIT_DISTANCE_CAP,
                )
            )
        rows[:, top + 1] = row = np.stack(row[1:])

        at_word_end = depth + 1 == lengths[cursor]
        is_pruned = row.min(axis=0) == _EDIT_DISTANCE_CAP
        matched = np.flatnonzero(at_word_end & (remaining >= 0) & (remaining < 3))
        matched = matched[row[remaining[matched], matched] == 1]
        pairs.append(
            (
                queries[matched],
                cursor[matched],
                (remaining[matched] == 0) & (prev_row[1][matched] == 0),
            )
        )

        cursor = np.where(is_pruned, skips[candidate_pos], cursor + at_word_end)
        depth = np.where(is_pruned | at_word_end, lcp[cursor], depth + 1)
        is_active = cursor < stop
        queries, cursor, stop, depth = (
            values[is_active] for values in (queries, cursor, stop, depth)
        )
    return tuple(map(np.concatenate, zip(*pairs)))


def _build_prefix_index(
    chars: np.ndarray, lengths: np.ndarray, block_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's longest common prefix (LCP) length with the previous word, and per-character skip pointers.

    A skip pointer is the index of the next word that differs at or before that character.
    """
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    depth = concat_ranges(np.zeros_like(lengths), lengths)
    prev_lengths = (np.append(0, lengths[:-1]) * (np.diff(block_ids, prepend=-1) == 0))[
        word_ids
    ]
    is_match = (depth < prev_lengths) & (
        chars == chars[np.arange(len(chars)) - prev_lengths]
    )
    lcp = np.append(
        np.minimum.reduceat(
            np.where(is_match, lengths[word_ids], depth),
            lengths_to_offsets(lengths)[:-1],
        ),
        0,
    )

    skips = np.empty(len(chars), np.int64)
    depth_order = np.argsort(depth, kind="stable")
    levels = np.unique(lcp)
    for level, (start, end) in zip(
        levels, pairwise([*np.searchsorted(depth[depth_order], levels), len(chars)])
    ):
        positions = depth_order[start:end]
        boundaries = np.flatnonzero(lcp <= level)
        skips[positions] = boundaries[
            np.searchsorted(boundaries, word_ids[positions], side="right")
        ]
    return lcp, skips
