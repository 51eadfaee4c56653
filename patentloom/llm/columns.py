"""Column expressions for document text. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, as a compact key for equality comparisons."""
    # Keep the key non-nullable, or joining on it would add a null filter that hashes every text again.
    return coalesce(substring(unhex(sha2(text_or_empty(), 256)), 1, 16), lit(b""))


def category_key(column_name: str) -> Column:
    """Build a fixed-width, null-safe join key for a categorical column such as source or language."""
    return coalesce(unhex(sha2(col(column_name).cast("string"), 256)), lit(b""))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An intermediate column is not enough: the optimiser may inline it into a lambda, where it
    would be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array of integers in ``[0, count)``, which is empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
