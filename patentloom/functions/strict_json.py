"""Validate strict JSON and replace NaN and infinite values with null in DataFrames and JSON text."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    concat,
    from_json,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from patentloom.functions.numbers import finite_or_null

# Spark's JSON reader accepts these non-standard extensions by default.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Each match resumes where the previous one ended and skips string literals, so NaN and Infinity
# inside strings are never matched. Possessive quantifiers keep the scan linear.
_UP_TO_NON_FINITE = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!Infinity))*+)(?:NaN|-?Infinity)'
)

# Matches a string, another scalar, or any other non-whitespace character.
_TOKEN = re.compile(
    r'(?P<string>"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*)*")'
    r"|(?P<scalar>true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|[^ \t\r\n]"
)

# JSON parse table: maps each parser state to its allowed tokens, and each token to the states expected next.
_VALUE_TRANSITIONS = {"string": [], "scalar": [], "[": ["element"], "{": ["member"]}
_GRAMMAR = {
    "value": _VALUE_TRANSITIONS,
    "element": {
        "]": [],
        **{
            token: [*states, "next element"]
            for token, states in _VALUE_TRANSITIONS.items()
        },
    },
    "next element": {"]": [], ",": ["value", "next element"]},
    "member": {"}": [], "string": ["colon", "value", "next member"]},
    "next member": {"}": [], ",": ["key", "colon", "value", "next member"]},
    "key": {"string": []},
    "colon": {":": []},
    "end": {},
}


def to_strict_json(document: Column) -> Column:
    """Replace unquoted NaN, Infinity and -Infinity in JSON text with null, leaving the rest unchanged."""
    return regexp_replace(document, _UP_TO_NON_FINITE, "$1null")


def count_non_finite(document: Column) -> Column:
    """Count the values that :func:`to_strict_json` replaces."""
    return regexp_count(document, lit(_UP_TO_NON_FINITE)).cast("long")


def is_strict_document(text: Column) -> Column:
    """Check whether the text is exactly one complete, strict JSON value that Spark can parse.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped
    in an array twice, once alone and once with an extra element: only a single value gives lengths 1 and 2.
    """

    def parsed_length(suffix: str) -> Column:
        return array_size(
            from_json(
                concat(lit("["), text, lit(suffix)), "array<string>", STRICT_OPTIONS
            )
        )

    return parsed_length("]").eqNullSafe(1) & parsed_length(",0]").eqNullSafe(2)


def is_strict_document_unbounded(text: Column) -> Column:
    """Like :func:`is_strict_document`, but without the parser's limits on nesting depth and key or number length.

    Only documents that Spark rejects are revalidated in Python.
    """

    # These functions are nested so they are serialized to the executors by value.
    def is_valid(document: str) -> bool:
        stack = ["end", "value"]
        for token in _TOKEN.finditer(document):
            next_states = _GRAMMAR[stack.pop()].get(token.lastgroup or token[0])
            if next_states is None:
                return False
            stack += reversed(next_states)
        return stack == ["end"]

    @arrow_udf("boolean")
    def recheck(documents: pa.Array) -> pa.Array:
        return pa.array(
            [is_valid(document or "") for document in documents.to_pylist()], pa.bool_()
        )

    return recheck(when(is_strict_document(text), "true").otherwise(text))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Recursively replace NaN and infinite values with null and cast map keys to strings."""
    return df.withColumns(
        {
            field.name: _to_json_safe(df[f"`{field.name}`"], field.dataType)
            for field in df.schema
        }
    )


def _to_json_safe(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _to_json_safe(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        safe_values = transform_values(
            value, lambda _, entry: _to_json_safe(entry, data_type.valueType)
        )
        return transform_keys(safe_values, lambda key, _: key.cast("string"))
    if isinstance(data_type, StructType):
        fields = (
            _to_json_safe(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return value
