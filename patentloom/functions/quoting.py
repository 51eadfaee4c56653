"""Shared column expressions for parsing delimited text with the same rules as Python's ``csv`` module.

A field that starts with a double quote extends to its closing quote and can contain separators, line
breaks and escaped (doubled) quotes. Quotes elsewhere are literal. Outside quotes, LF, CR or CRLF
terminates a record. Values are not trimmed, and there are no limits on counts or lengths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

# Quote state transitions: a line preserves the state, toggles it, always ends outside quotes or always ends inside.
KEEPS, FLIPS, CLOSES, OPENS = range(4)

_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def _field_pattern(separator: str) -> str:
    return rf'(?:"[^"]*"?)*+(?>[^{separator}\r\n]*)'


def split_records(text: Column, separator: str) -> Column:
    """Split text into records, dropping line terminators and empty lines."""
    field_pattern = _field_pattern(separator)
    return regexp_extract_all(
        text, lit(rf"(?=[^\r\n]){field_pattern}(?:{separator}{field_pattern})*+"), 0
    )


def split_line(text: Column, separator: str) -> Column:
    """The records of a text without a line feed outside quotes. Only a carriage return can part them."""
    line = when(text.endswith("\r"), substring(text, 1, length(text) - 1)).otherwise(
        text
    )
    return when(
        (line == "") | line.contains("\r"), split_records(text, separator)
    ).otherwise(array(line))


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    regex_fields = regexp_extract_all(
        concat(lit(separator), record), lit(f"{separator}({_field_pattern(separator)})")
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, separator))


def is_complete_field(fragment: Column) -> Column:
    """Return true only if a fragment between separators is null or definitely ends outside quotes. Uses no regex."""
    has_closing_quote = (
        fragment.endswith('"') & ~fragment.endswith('""') & (fragment != '"')
    )
    return (
        fragment.isNull()
        | ~fragment.startswith('"')
        | has_closing_quote
        | (fragment == '""')
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    quoted_text, trailing_text = (
        regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    up_to_second_quote = substring_index(field, '"', 2)
    return (
        when(field.isin("", '"', '""'), None)
        .when(~field.startswith('"'), field)
        .when(
            octet_length(up_to_second_quote) + 1 == octet_length(field),
            substr(up_to_second_quote, lit(2)),
        )
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), trailing_text))
    )


def parse_fields(record: Column, separator: str) -> Column:
    """Parse a record into an array of unquoted field values."""
    return transform(split_fields(record, separator), unquote)


def quote_state_transition(line: Column, separator: str) -> Column:
    """Classify a line's effect on the quote state as ``KEEPS``, ``FLIPS``, ``CLOSES`` or ``OPENS``.

    An escaped (doubled) quote has no effect. An unescaped quote toggles the state where a field could start;
    elsewhere it either closes a field or is literal. The last quote therefore determines the result for most lines.
    """
    opening_markers = (f'{separator}"', '\r"')
    suffix = substring_index(line, '"', -2)
    marked_line = replace(concat(lit(separator), line), lit('""'))
    for marker in opening_markers:
        marked_line = replace(marked_line, lit(marker), lit("\n"))
    toggle_parity = regexp_count(substring_index(marked_line, '"', -1), lit("\n")) % 2
    ends_with_unescaped_quote = (
        line.endswith('"') & ~line.endswith('""') & (line != '"')
    )
    return (
        when(
            ends_with_unescaped_quote
            & ~line.endswith(opening_markers[0])
            & ~line.endswith(opening_markers[1]),
            CLOSES,
        )
        .when(~line.contains('"'), KEEPS)
        .when(
            ~suffix.startswith('"')
            & ~suffix.contains(opening_markers[0])
            & ~suffix.contains(opening_markers[1]),
            CLOSES,
        )
        .otherwise(
            when(marked_line.contains('"'), CLOSES).otherwise(KEEPS) + toggle_parity
        )
    )
