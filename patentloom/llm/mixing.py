"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two guaranteed copies of every document. The remaining
0.4 is a fixed-size sample, measured in words. Documents are ranked by their random odds
divided by their inclusion odds, and the cutoff is set where the cumulative size is closest to the sample size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from patentloom.llm.columns import (
    category_key,
    index_range,
    hash_uniform,
    text_or_empty,
    words,
)
from patentloom.llm.frames import join_lookup, pack_rows, unpack_rows
from patentloom.storage.scratch import ScratchFolder, materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. A budget of ``share`` times the total word count is
    allocated by weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed. Each source's output differs from its target by at most half its longest document.

    A document's inclusion probability scales with its size to the power ``length_bias``: 0 samples uniformly
    within a source, and 1 samples in proportion to size. The random draw depends only on the id, the
    text and ``seed``, so results are reproducible regardless of partitioning.

    Null is treated as a regular source. Documents with no words, or whose source has no positive weight,
    get zero copies. Rows with the same id and text tie in rank. If the cutoff falls within a tie,
    only as many rows as needed are sampled, in input order.
    """
    rows = pack_rows(
        docs,
        source=category_key("source"),
        size=F.size(words(text_or_empty())).cast("long"),
        draw=hash_uniform(lit(seed), "doc_id", text_or_empty()),
    ).withColumn("appeal", F.pow("size", lit(length_bias)))
    weight = F.sum("weight").cast("double").alias("weight")
    weights = weights.groupBy(category_key("source").alias("source")).agg(weight)

    with ScratchFolder(docs.sparkSession) as scratch:
        doc_stats = scratch.materialize(rows.drop("row"))
        totals = doc_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.sum(col("size") * col("appeal")).alias("source_appeal"),
            ceil(sqrt(count("*"))).alias("bins"),
        )
        sources = scratch.materialize(totals.join(weights, "source", "left"))
        quotas = scratch.materialize(_compute_quotas(sources, share, max_copies))
        plan = materialize(
            quotas.join(_compute_cutoffs(doc_stats, quotas, scratch), "source", "left")
        )

    return unpack_rows(
        _flag_sampled(rows, plan),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=when(
            col("size") > 0, col("certain") + col("sampled").cast("int")
        ).otherwise(0),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``copy`` index."""
    return unpack_rows(
        pack_rows(mixed, copy=explode(index_range(col("copies")))), copy=col("copy")
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by repeating ``cycle`` in code point order, with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(col("source").asc_nulls_last())
    )
    index = (col("number") % len(cycle)).cast("int")
    return _add_row_numbers(sorted_sources).select(
        "source", lit(list(map(float, cycle)))[index].alias("weight")
    )


def _add_row_numbers(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a zero-based row ``number`` per key, in input order. No row window spans more than one input partition."""
    indexed = materialize(
        rows.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("part")
    ) - col("count")
    offsets = (
        indexed.groupBy(*keys, "part")
        .count()
        .select(*keys, "part", partition_offset.alias("before"))
    )
    row_num = row_number().over(Window.partitionBy(*keys, "part").orderBy("place"))
    return indexed.join(offsets, [*keys, "part"]).select(
        *rows.columns, (col("before") + row_num - 1).alias("number")
    )


def _compute_quotas(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Compute each source's ``target``, split into full copies (``certain``) and remaining words (``sample``)."""
    size = col("source_size")
    weight = col("weight")
    scale = _words_per_weight(sources, share, max_copies)
    target = when(
        weight > 0, least(weight * scale, (size * max_copies).cast("double"))
    ).otherwise(0.0)
    full_copies = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns(
        {
            "target": target,
            "certain": full_copies,
            "sample": target - full_copies * size,
        }
    )


def _words_per_weight(sources: DataFrame, share: float, max_copies: int) -> float:
    """Return words per unit weight after redistributing excess from capped sources, or infinity if all are capped."""
    cap = col("source_size") * max_copies
    weight = col("weight")
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        is_uncapped = (weight > 0) & ~is_capped
        remaining_budget, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not n_uncapped:
            return float("inf")
        if n_uncapped == prev_n_uncapped:
            return scale
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _pareto_rank() -> Column:
    """Return random odds over inclusion odds, mapped to [0, 1) by ``q / (1 + q)``. Guaranteed inclusion ranks 0."""
    inclusion_prob = least(
        try_divide(col("sample") * col("appeal"), col("source_appeal")), lit(1.0)
    )
    draw = col("draw")
    odds_ratio = try_divide(draw / (1 - draw) * (1 - inclusion_prob), inclusion_prob)
    return odds_ratio / (1 + odds_ratio)


def _compute_cutoffs(
    doc_stats: DataFrame, quotas: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Compute each source's ``cutoff``, the highest fully sampled rank, without sorting the entire source.

    A histogram of about sqrt(n) bins locates the bin where the sample size is reached, and only that bin is sorted.
    If the boundary falls among tied rows, ``tie_rank`` is their rank and ``tie_rows`` is the number to sample.
    """
    ranked = (
        join_lookup(
            doc_stats.filter(col("size") > 0),
            quotas.filter(col("sample") > 0),
            "source",
        )
        .withColumn("rank", _pareto_rank())
        .withColumn("bin", floor(col("rank") * col("bins")))
    )
    histogram = ranked.groupBy("source", "sample", "bin").agg(
        F.sum("size").alias("size"), F.max("rank").alias("last")
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    boundary_bins = scratch.materialize(
        histogram.withColumn(
            "room", col("sample") - (F.sum("size").over(bin_window) - col("size"))
        )
        .withColumn("earlier", lag("last").over(bin_window))
        .filter(col("room") > 0)
        .groupBy("source")
        .agg(
            F.max("bin").alias("edge"),
            F.min("room").alias("room"),
            F.max("earlier").alias("earlier"),
        )
    )

    boundary_rows = join_lookup(ranked, boundary_bins, "source").filter(
        col("bin") == col("edge")
    )
    rank_groups = boundary_rows.groupBy("source", "room", "earlier", "rank")
    ties = rank_groups.agg(F.sum("size").alias("size"), count("*").alias("rows"))
    remaining = col("room") - (
        F.sum("size").over(Window.partitionBy("source").orderBy("rank")) - col("size")
    )
    ties = ties.withColumn("wanted", floor(remaining * col("rows") / col("size") + 0.5))
    fully_sampled = col("wanted") >= col("rows")
    partially_sampled = col("wanted").between(1, col("rows") - 1)
    return ties.groupBy("source").agg(
        F.max(when(fully_sampled, col("rank")).otherwise(col("earlier"))).alias(
            "cutoff"
        ),
        F.max(when(partially_sampled, col("rank"))).alias("tie_rank"),
        F.max(when(partially_sampled, col("wanted"))).alias("tie_rows"),
    )


def _flag_sampled(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's sampling plan and add a boolean ``sampled`` column."""
    rank = _pareto_rank()
    rows = join_lookup(rows, plan, "source", "left").withColumn(
        "sampled", (rank <= col("cutoff")).eqNullSafe(True)
    )
    if plan.filter(col("tie_rank").isNotNull()).isEmpty():
        return rows
    is_tied = (rank == col("tie_rank")).eqNullSafe(True)
    tied = _add_row_numbers(rows.filter(is_tied), "source").withColumn(
        "sampled", col("number") < col("tie_rows")
    )
    return rows.filter(~is_tied).unionByName(tied.drop("number"))
