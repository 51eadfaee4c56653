"""Read delimited files in parallel blocks, with support for multiline quoted fields.

A block alone cannot tell whether it starts inside a quoted field. A first pass therefore reduces each block
to the few lines that determine its final quote state, and a window per file propagates that state across
blocks. The resulting block metadata stays on the executors, and is joined in to drop headers and separate out
records that span block boundaries. No other text is shuffled, and nothing is written to storage.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    greatest,
    inline_outer,
    lit,
    ltrim,
    max_by,
    min_by,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from patentloom.functions import quoting
from patentloom.functions.quoting import CLOSES, FLIPS, OPENS
from patentloom.storage.scratch import pin_physical_plan

# Sort key that restores the input order of records. Part files in a folder are ordered by file name.
RECORD_ORDER = "record_order"

MAX_BROADCAST_BLOCKS = 500_000

# Number of trailing lines per block retained by the first pass. The pass is rerun once if a block needs more.
TAIL_LINES = 256

_NO_ROW_SENTINEL = 2**63 - 1


class Records(NamedTuple):
    """Data rows (``record`` and ``record_order``), one file's header, and whether all files share that header."""

    rows: DataFrame
    separator: str
    header: list[str | None]
    headers_agree: bool

    def fields(self, positions: Mapping[str, int]) -> DataFrame:
        """Extract the fields at the given positions as named columns, along with ``record_order``.

        Records are split on the separator, and only fully parsed if that may have split a required field.
        """
        num_fields = max(positions.values(), default=0) + 1
        record = col("record")
        is_simple = reduce(
            and_,
            (
                quoting.is_complete_field(get("pieces", index))
                for index in range(num_fields)
            ),
        )
        fields = when(is_simple, col("pieces")).otherwise(
            quoting.split_fields(record, self.separator)
        )
        values = struct(
            *(
                quoting.unquote(get("fields", index)).alias(name)
                for name, index in positions.items()
            )
        )
        split_df = self.rows.withColumn(
            "pieces", split(record, self.separator, num_fields + 1)
        )
        parsed_df = split_df.withColumn("fields", fields).withColumn(
            "values", array(values)
        )
        # Exploding prevents Spark from re-parsing a field for every filter on it.
        return (
            parsed_df.select(inline_outer("values"), RECORD_ORDER)
            if positions
            else self.rows.select(RECORD_ORDER)
        )


def read_records(
    spark: SparkSession, path: str, separator: str, pattern: str = "*"
) -> Records:
    """Read a file, or the files in a folder that match a glob pattern. Each file is parsed independently."""
    raw_df = spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
    position_cols = (
        "_metadata.file_path file",
        "_metadata.file_block_start block",
        "monotonically_increasing_id() row",
    )
    # All passes must see the same blocks, even if the cluster is resized between them.
    lines = pin_physical_plan(raw_df.selectExpr(*position_cols, "value AS text"))
    blocks, stats = _outline(lines, separator, TAIL_LINES)
    if stats.longest_tail > TAIL_LINES:
        blocks, stats = _outline(lines, separator, stats.longest_tail)
    records = quoting.split_line(col("text"), separator)
    header = (
        lines.filter(col("row") == stats.header_row)
        .select(quoting.parse_fields(records[0], separator))
        .first()
    )

    if stats.n_cut:
        in_block_df, cross_block_df = _split_at_block_boundaries(
            lines, blocks.filter("is_cut"), stats.n_cut
        )
        lines = _merge_multiline_records(in_block_df, separator).unionByName(
            cross_block_df
        )
    elif stats.has_line_breaks:
        lines = _merge_multiline_records(lines, separator)
    header_rows = blocks.select("header_row").dropna()
    data_df = lines.select("*", posexplode(records).alias("part", "record")).join(
        (
            broadcast(header_rows)
            if stats.n_headers <= MAX_BROADCAST_BLOCKS
            else header_rows
        ),
        expr("row = header_row AND part = 0"),
        "left_anti",
    )
    sort_key = struct(
        substring_index("file", "/", -1).alias("file_name"), "block", "row", "part"
    )
    rows = data_df.select("record", sort_key.alias(RECORD_ORDER))
    return Records(rows, separator, header[0] if header else [], stats.headers_agree)


def _outline(
    lines: DataFrame, separator: str, tail_lines: int
) -> tuple[DataFrame, Row]:
    """Return block metadata and summary statistics. Only ``longest_tail`` is valid if it exceeds ``tail_lines``."""
    blocks = pin_physical_plan(
        _resolve_block_boundaries(
            _select_quote_state_lines(_summarize_blocks(lines, separator, tail_lines))
        )
    )
    stats = blocks.selectExpr(
        "count(header_row) n_headers",
        "min(header_row) header_row",
        "min(header) <=> max(header) headers_agree",
        "count_if(is_cut) n_cut",
        "any(opens_quotes) has_line_breaks",
        "coalesce(max(tail), 0) longest_tail",
    )
    return blocks, stats.first()


def _summarize_blocks(lines: DataFrame, separator: str, tail_lines: int) -> DataFrame:
    """Aggregate each block to at most ``tail_lines`` + 1 rows, each with the ``row`` and ``effect`` of its last line.

    Lines that can open a quoted field overwrite each other in a ring buffer; all others share the null ``slot``.
    Only fixed-width values are aggregated, so no sort is needed and memory use is independent of block size.
    """
    row = col("row")
    text = col("text")
    transition = col("effect")
    non_blank_row = when(
        (text != "") & (~text.startswith("\r") | (ltrim(text, lit("\r")) != "")), row
    )
    header_text = array_join(
        quoting.split_fields(get(quoting.split_line(text, separator), 0), separator),
        "\n",
    )
    may_open = transition.isin(FLIPS, OPENS)
    transition_row = when(may_open | (transition == CLOSES), row).otherwise(-1)
    return (
        lines.withColumn("effect", quoting.quote_state_transition(text, separator))
        .groupBy("file", "block", when(may_open, row % tail_lines).alias("slot"))
        .agg(
            F.max(transition_row).alias("row"),
            max_by(transition, transition_row).alias("effect"),
            F.min(when(may_open, row)).alias("first_open"),
            F.min(when(transition.isin(FLIPS, CLOSES), row)).alias("first_close"),
            F.min(non_blank_row).alias("lead_row"),
            min_by(xxhash64(replace(header_text, lit('"'))), non_blank_row).alias(
                "lead"
            ),
        )
    )


def _select_quote_state_lines(block_summaries: DataFrame) -> DataFrame:
    """Select each block's last line known to end outside quotes, and any later lines that can open quotes.

    Each line has its ``row``, ``effect`` and block-level metadata. There are rarely more than two per block.
    None has been overwritten as long as the row range they span, the block's ``tail``, fits in the ring buffer.
    """
    row = col("row")
    block_window = Window.partitionBy("file", "block")
    last_closed_row = F.max(when(col("slot").isNull(), row).otherwise(-1)).over(
        block_window
    )
    return block_summaries.withColumns(
        {
            "settled": last_closed_row,
            "tail": F.max(row).over(block_window)
            - greatest(last_closed_row, F.min("first_open").over(block_window) - 1),
            "opens_quotes": F.count("slot").over(block_window) > 0,
            "first_close": F.min("first_close").over(block_window),
            "lead": min_by("lead", "lead_row").over(block_window),
            "lead_row": F.min("lead_row").over(block_window),
        }
    ).filter(row >= col("settled"))


def _resolve_block_boundaries(quote_state_lines: DataFrame) -> DataFrame:
    """Return one row per block, with ``header_row`` and a ``header`` hash if the block contains its file's header.

    Rows up to ``head_end`` complete the file's cross-block record ``number``, and ``tail_start`` begins the next.
    """
    preceding = (
        Window.partitionBy("file")
        .orderBy("block", "row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transition = col("effect")
    in_quotes = col("inside")
    may_open = transition.isin(FLIPS, OPENS)
    resets_state = transition.isin(CLOSES, OPENS)
    flips_at_reset = coalesce(
        F.max(when(resets_state, col("flips"))).over(preceding), lit(0)
    )
    starts_quoted = min_by(in_quotes, "row")
    ends_quoted = max_by(may_open != (in_quotes & ~resets_state), "row")
    blocks = (
        quote_state_lines.withColumn("flips", count_if(may_open).over(preceding))
        .withColumn("leads", F.count("lead_row").over(preceding) == 0)
        .withColumn("inside", (col("flips") - flips_at_reset) % 2 == 1)
        .groupBy("file", "block", "opens_quotes", "tail")
        .agg(
            F.max("row").alias("row"),
            F.max(when(col("leads"), col("lead_row"))).alias("header_row"),
            F.max(when(col("leads"), col("lead"))).alias("header"),
            (starts_quoted | ends_quoted).alias("is_cut"),
            when(starts_quoted, coalesce(F.min("first_close"), lit(_NO_ROW_SENTINEL)))
            .otherwise(-1)
            .alias("head_end"),
            when(ends_quoted, F.max(when(may_open & ~in_quotes, col("row")))).alias(
                "tail_start"
            ),
        )
    )
    return blocks.withColumn("number", F.count("tail_start").over(preceding))


def _split_at_block_boundaries(
    lines: DataFrame, boundary_blocks: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of single-block records, still in order, and the reassembled cross-block records."""
    boundaries = boundary_blocks.select(
        "file", "block", "head_end", "tail_start", "number"
    )
    row = col("row")
    joined_df = lines.join(
        broadcast(boundaries) if count <= MAX_BROADCAST_BLOCKS else boundaries,
        ["file", "block"],
        "left",
    )
    is_cross_block = coalesce(
        (row <= col("head_end")) | (row >= col("tail_start")), lit(False)
    )
    in_block_df = joined_df.filter(~is_cross_block).select(*lines.columns)
    if count > MAX_BROADCAST_BLOCKS:
        in_block_df = in_block_df.repartition("file", "block").sortWithinPartitions(row)
    parts = sort_array(collect_list(struct("block", "row", "text")))
    grouped = joined_df.filter(is_cross_block).groupBy(
        "file", col("number") + (row > col("head_end")).cast("long")
    )
    cross_block_df = grouped.agg(
        parts[0].withField("text", array_join(parts["text"], "\n")).alias("record")
    )
    return in_block_df, cross_block_df.select("file", "record.*")


def _merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Merge continuation lines into each record's first line, leaving them blank. Requires complete records."""

    # Nested so that it is serialized to the executors by value.
    def merge_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pending = []
        for text, transitions in batches:
            flips = np.cumsum(
                np.append(any(map(len, pending)), np.isin(transitions, (FLIPS, OPENS)))
            )
            flips_at_reset = np.maximum.accumulate(
                np.where(np.isin(transitions, (CLOSES, OPENS)), flips[:-1], 0)
            )
            record_ends = np.flatnonzero((flips[1:] - flips_at_reset) % 2 == 0) + 1
            if len(record_ends):
                completed = pa.concat_arrays([*pending, text[: record_ends[-1]]])
                offsets = np.append(0, record_ends + len(completed) - record_ends[-1])
                records = pa.ListArray.from_arrays(
                    np.append(0, np.repeat(offsets[1:], np.diff(offsets))), completed
                )
                yield pc.binary_join(records, pa.scalar("\n", completed.type))
                pending, text = [], text[record_ends[-1] :]
            pending.append(text)

    # The result depends on preceding rows, so the optimizer must not duplicate the UDF or push filters below it.
    merge_lines_udf = arrow_udf(merge_lines, "string").asNondeterministic()
    return lines.withColumn(
        "text",
        merge_lines_udf("text", quoting.quote_state_transition(col("text"), separator)),
    )
