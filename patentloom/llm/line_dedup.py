"""Boilerplate line removal using a fixed-depth log-template tree (based on He et al., 2017).

Words containing a digit or an ``@`` are masked as variables. Each line is then assigned to a leaf by its
token count and leading tokens. Within a leaf, a token that is much rarer than the rest of its line
also becomes a wildcard, so "Posted by user ann in the forum" and "Posted by user bob in the
forum" share a template. Unlike an online log parser, this does not depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    get,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from patentloom.llm.columns import let, index_range, text_digest
from patentloom.llm.frames import (
    join_lookup,
    pack_rows,
    split_by_bloom_filter,
    unpack_rows,
    workspace,
)
from patentloom.operators.joins import lookup_join
from patentloom.storage.scratch import ScratchFolder, materialize

_WILDCARD = "<*>"
_VARIABLE_CHARS = "0-9@"
_VARIABLE_WORD = f"(?<![^ ])[^ {_VARIABLE_CHARS}]*+[{_VARIABLE_CHARS}][^ ]*+"
# ASCII whitespace other than space and line feed.
_INLINE_WHITESPACE = "\t\v\f\r"


def drop_recurring_lines(
    docs: DataFrame, min_docs: int = 3, depth: int = 3, similarity: float = 0.6
) -> DataFrame:
    """Remove from ``text`` every line whose template occurs in at least ``min_docs`` distinct texts.

    Adds ``n_lines`` and ``dropped_lines``, the zero-based indices of the removed lines. The first ``depth``
    tokens determine the leaf, and ``similarity`` is the minimum fraction of the rest that a template must retain.

    Lines are split on line feeds, and blank lines are always kept. Texts that differ only in whitespace
    count once, so duplicate rows, duplicate documents and repetition within a single text do not
    make a line boilerplate. Null text stays null and, like empty text, counts as one line.
    Lines and templates are identified by 64-bit hashes.
    """
    with workspace(docs.sparkSession) as scratch:
        lines = scratch.materialize(_parse_lines(docs, depth))
        templates = scratch.materialize(
            _extract_templates(lines, min_docs, depth, similarity, scratch)
        )
        occurrences = scratch.materialize(
            lookup_join(
                lines.select("key", "content", "number", "line"),
                templates,
                "line",
                "left",
            ).select(
                "key",
                "content",
                "number",
                coalesce("template", "line").alias("template"),
            )
        )
        doc_freqs = occurrences.groupBy("template").agg(
            count_distinct("content").alias("texts")
        )
        recurring = lookup_join(
            occurrences,
            doc_freqs.filter(col("texts") >= min_docs),
            "template",
            "left_semi",
        )
        line_numbers = sort_array(collect_set("number")).alias("dropped")
        lines_to_drop = materialize(recurring.groupBy("key").agg(line_numbers))

    candidates, unmatched = split_by_bloom_filter(
        pack_rows(docs, key=text_digest()), lines_to_drop, "key"
    )
    rows = lookup_join(candidates, lines_to_drop, "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    text = col("row.text")
    dropped = coalesce("dropped", array().cast("array<int>"))
    all_lines = split(coalesce(text, lit("")), "\n")
    remaining = let(
        all_lines,
        lambda arr: transform(
            array_except(index_range(size(arr)), dropped), lambda i: arr[i]
        ),
    )
    cleaned = when(col("dropped").isNull(), text).otherwise(array_join(remaining, "\n"))
    return unpack_rows(
        rows, text=cleaned, n_lines=size(all_lines).cast("long"), dropped_lines=dropped
    )


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line with ``key``, ``content``, ``number``, ``leaf``, ``line`` and ``tokens``."""
    texts = docs.select(
        text_digest().alias("key"), _split_normalised_lines(col("text")).alias("lines")
    )
    texts = texts.withColumn(
        "content", xxhash64(array_join(array_remove("lines", ""), " "))
    )
    # Use an outer explode, since an inner one would add a filter that parses every text again.
    lines = texts.select(
        "key", "content", posexplode_outer("lines").alias("number", "words")
    )
    lines = lines.filter(col("words") != "").withColumn(
        "tokens", _mask_variables(col("words"))
    )
    n_spaces = octet_length("tokens") - octet_length(replace("tokens", lit(" ")))
    leaf = xxhash64(n_spaces, substring_index("tokens", " ", depth))
    return lines.select(
        "key",
        "content",
        "number",
        leaf.alias("leaf"),
        xxhash64("tokens").alias("line"),
        "tokens",
    )


def _split_normalised_lines(text: Column) -> Column:
    """Split text into whitespace-normalised lines. They stay strings because most never need to be tokenized."""
    for whitespace_char in _INLINE_WHITESPACE:
        text = replace(text, lit(whitespace_char), lit(" "))
    return transform(
        split(text, "\n"),
        lambda line: trim(
            when(line.contains("  "), regexp_replace(line, " +", " ")).otherwise(line)
        ),
    )


def _mask_variables(line: Column) -> Column:
    """Mask the variables in a single-spaced line. A line with only variables is treated as data and left unchanged."""

    def join_unless_all_masked(tokens: Column) -> Column:
        return when(
            size(array_remove(tokens, _WILDCARD)) > 0, array_join(tokens, " ")
        ).otherwise(line)

    masked = split(regexp_replace(line, _VARIABLE_WORD, _WILDCARD), " ")
    return when(
        line.rlike(f"[{_VARIABLE_CHARS}]"), let(masked, join_unless_all_masked)
    ).otherwise(line)


def _extract_templates(
    lines: DataFrame,
    min_docs: int,
    depth: int,
    similarity: float,
    scratch: ScratchFolder,
) -> DataFrame:
    """Map each ``line`` to a ``template`` if enough of its tokens occur in ``min_docs`` distinct lines of its leaf."""
    # Skip tokenizing leaves with fewer than min_docs distinct lines, where no token can reach the minimum support.
    leaves = lines.groupBy("leaf").agg(count_distinct("line").alias("variants"))
    candidate_leaves = scratch.materialize(
        leaves.filter(col("variants") >= min_docs).select("leaf")
    )
    line_tokens = lines.select("leaf", "line", "tokens")
    variants = scratch.materialize(
        join_lookup(line_tokens, candidate_leaves, "leaf", "left_semi").distinct()
    )
    tokenized = variants.withColumn("tokens", split("tokens", " ")).withColumn(
        "n_tokens", size("tokens")
    )
    cells = tokenized.select("leaf", "line", "n_tokens", posexplode("tokens")).select(
        "line", "n_tokens", xxhash64("leaf", "pos", "col").alias("cell")
    )
    support_counts = cells.groupBy("cell").agg(count("*").alias("support"))
    frequent_cells = scratch.materialize(
        support_counts.filter(col("support") >= min_docs)
    )
    by_support_desc = sort_array(collect_list(struct("support", "cell")), asc=False)
    supported = (
        lookup_join(cells, frequent_cells, "cell")
        .groupBy("line", "n_tokens")
        .agg(by_support_desc.alias("cells"))
    )

    # The least frequent required token sets the reference support. Tokens with at most half of it become wildcards.
    n_tokens = col("n_tokens")
    n_required = least(n_tokens, depth + ceil((n_tokens - depth) * similarity)).cast(
        "int"
    )
    reference_support = get("cells", n_required - 1)["support"]
    constant_cells = let(
        reference_support,
        lambda ref: F.filter("cells", lambda cell: 2 * cell["support"] > ref),
    )
    template = xxhash64(sort_array(constant_cells["cell"]))
    return supported.filter(size("cells") >= n_required).select(
        "line", template.alias("template")
    )
