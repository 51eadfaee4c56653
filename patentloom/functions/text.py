"""Clean and parse raw text fields: missing-value markers, names, dates, numbers and codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_replace,
    when,
)

# Values treated as missing when they match the entire field. Note that NA is also Namibia's country code.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Date range of a 64-bit nanosecond timestamp; dates outside it are treated as data entry errors.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

_ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
_DECIMAL_NUMBER = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def is_present(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return true where the column is not null, empty or a missing-value marker."""
    # A SQL string needs a single JVM call, whereas ``isin`` makes several per marker.
    escaped = (
        marker.replace("\\", "\\\\").replace("'", "\\'")
        for marker in dict.fromkeys(("", *markers))
    )
    literals = ", ".join(f"'{marker}'" for marker in escaped)
    return expr(f"`{column}` IS NOT NULL AND `{column}` NOT IN ({literals})")


def null_if_missing(column: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers in the column with null."""
    return when(is_present(column, markers), col(column))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the names with a space and trim Unicode whitespace, returning null if the result is empty."""
    return nullif(
        regexp_replace(concat_ws(" ", first_name, last_name), _OUTER_WHITE_SPACE, ""),
        lit(""),
    )


def iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid or out of range."""
    return when(
        text.between(EARLIEST_DATE, LATEST_DATE) & text.rlike(_ISO_DATE_PATTERN),
        text.try_cast("date"),
    )


def to_number(text: Column, data_type: str = "double") -> Column:
    """Parse a finite decimal number, or return null. Integer types truncate, so '1990.0' becomes 1990."""
    double_value = text.try_cast("double")
    # Try the direct cast first because a double cannot represent every 64-bit integer.
    cast_value = coalesce(text.try_cast(data_type), double_value.try_cast(data_type))
    return when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(double_value) < float("inf")), cast_value
    )


def match_codes(
    code: Column, exact_codes: Sequence[str], prefixes: Sequence[str] = ()
) -> Column:
    """Return true where the code is in ``exact_codes`` or, ignoring ASCII case, starts with one of ``prefixes``."""
    # Enumerate all case variants: Parquet predicate pushdown can skip pages by prefix, but not by regex.
    char_cases = [
        [{char.lower(), char.upper()} if char.isascii() else {char} for char in prefix]
        for prefix in prefixes
    ]
    prefix_variants = sorted(
        "".join(chars) for choices in char_cases for chars in product(*choices)
    )
    return reduce(or_, map(code.startswith, prefix_variants), code.isin(*exact_codes))
