"""Iterative graph algorithms on edge tables with string columns ``source`` and ``target``.

Each iteration is an ordinary join and aggregation. Its result is materialized to shared storage, which
truncates the lineage and lets an iteration survive the loss of the executors that ran the previous one.
Every algorithm runs until it converges; none has a maximum number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from patentloom.operators.joins import lookup_join
from patentloom.operators.records import union_all
from patentloom.storage.scratch import ScratchFolder, materialize

_HOPS_BETWEEN_PRUNING = 4
_BYTES_PER_ENTRY = 80


@contextmanager
def _message_passing(
    edges: DataFrame, list_size: int
) -> Iterator[tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Yield the nodes with outgoing edges, and a function that sends each node's row to its distinct targets.

    Adjacency lists are partitioned and cached once, so each iteration shuffles only the messages.
    To avoid skew, a high-degree node (hub) is salted into several lists of about ``list_size`` targets,
    and its message is replicated to each. Delivered messages include the sender's ``out_degree``.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        salt_counts = edges.groupBy("source").agg(
            ceil(count("*") / list_size).alias("parts")
        )
        edges_to_salt = lookup_join(
            edges,
            scratch.materialize(salt_counts.filter(col("parts") > 1)),
            "source",
            "left",
        )
        salt = coalesce(pmod(xxhash64("target"), "parts"), lit(0)).alias("part")
        adjacency = scratch.materialize(
            edges_to_salt.groupBy(col("source").alias("node"), "parts", salt).agg(
                collect_set("target").alias("targets")
            )
        )
        hub_degree = F.sum(size("targets")).alias("hub_degree")
        hubs = scratch.materialize(
            adjacency.filter(col("parts") > 1).groupBy("node", "parts").agg(hub_degree)
        )
        if hubs.isEmpty():
            hubs = hubs.limit(
                0
            )  # Lets the optimiser eliminate the hub join from every iteration.

        keys = ["node", "part"]
        partitioned = (
            adjacency.drop("parts")
            .repartition(len(adjacency.inputFiles()), *keys)
            .sortWithinPartitions(*keys)
        )
        all_salts = explode(sequence(lit(0), coalesce("parts", lit(1)) - 1))
        out_degree = coalesce("hub_degree", size("targets"))

        def propagate(messages: DataFrame) -> DataFrame:
            replicated = messages.join(hubs, "node", "left").withColumn(
                "part", all_salts
            )
            # Build the hash table on the messages: a partition has fewer nodes than adjacency list entries.
            joined = partitioned.join(replicated.hint("shuffle_hash"), keys)
            return joined.withColumn("out_degree", out_degree).withColumn(
                "node", explode("targets")
            )

        try:
            partitioned.persist().count()
            yield union_all([adjacency.filter(col("parts").isNull()), hubs]).select(
                "node"
            ), propagate
        finally:
            partitioned.unpersist()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    list_size: int = 4096,
) -> DataFrame:
    """Compute each ``node``'s ``in_degree`` and PageRank ``score`` (mean 1), ignoring duplicate edges and self-loops.

    Each node starts with one unit of rank and propagates a ``damping`` fraction of what it receives to its
    targets. Its accumulated total is proportional to its PageRank, since dangling nodes distribute their
    score uniformly, as the random jump does. Dropping a delta of at most x per node gives a relative error
    of at most x, so small deltas are pruned within an error budget set by ``tolerance``. The deltas shrink
    with each iteration, and *every* score ends within ``tolerance`` of its exact value.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    amount = col("amount")
    delta_aggs = [
        count("*").alias("senders"),
        F.sum(amount * damping / col("out_degree")).alias("amount"),
    ]
    links = edges.filter(col("source") != col("target"))
    with _message_passing(links, list_size) as (sources, propagate), ScratchFolder(
        edges.sparkSession
    ) as scratch:
        deltas = scratch.materialize(
            propagate(sources.withColumn("amount", lit(1.0)))
            .groupBy("node")
            .agg(*delta_aggs)
        )
        error_budget = tolerance / (1 + tolerance)
        while not deltas.filter(amount > error_budget).isEmpty():
            # The error budget decays more slowly than the deltas, which guarantees termination.
            threshold = error_budget * (1 - damping) / 4
            error_budget -= threshold
            deltas = scratch.materialize(
                propagate(deltas.filter(amount > threshold))
                .groupBy("node")
                .agg(*delta_aggs)
            )

        by_node = (
            union_all([sources, scratch.all_tables(deltas.schema)])
            .fillna(0)
            .groupBy("node")
        )
        totals = materialize(
            by_node.agg(
                F.max("senders").alias("in_degree"), (1 + F.sum(amount)).alias("total")
            )
        )
    mean = totals.agg(avg("total")).scalar()
    return totals.select("node", "in_degree", (col("total") / mean).alias("score"))


def shortest_hops(
    edges: DataFrame, origins: DataFrame, broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Find every ``node`` reachable from ``origins`` using breadth-first search.

    Returns the shortest path length, ``hops``, and the smallest ``origin`` at that distance. A frontier
    of at most ``broadcast_bytes`` is broadcast; a larger one uses a shuffle join.
    Edges into visited nodes are pruned every few hops, so each hop scans only the remaining edges
    and anti-joins its result against only the last few frontiers.
    """
    path_aggs = [(F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin")]
    with ScratchFolder(edges.sparkSession) as scratch, ScratchFolder(
        edges.sparkSession
    ) as frontier_scratch:
        initial_frontier = origins.select(
            "node", lit(0).alias("hops"), col("node").alias("origin")
        ).distinct()
        frontier, size_bytes = _materialize_frontier(initial_frontier, frontier_scratch)
        remaining, recent_frontiers = None, [frontier]
        while size_bytes:
            if (
                remaining is None
                or size_bytes > broadcast_bytes
                or len(recent_frontiers) >= _HOPS_BETWEEN_PRUNING
            ):
                visited = union_all(recent_frontiers).select(
                    col("node").alias("target")
                )
                unvisited_edges = lookup_join(
                    edges if remaining is None else remaining,
                    visited,
                    "target",
                    "left_anti",
                )
                remaining, recent_frontiers = (
                    scratch.materialize(unvisited_edges.select("source", "target")),
                    [],
                )
            sources = frontier.withColumnRenamed("node", "source")
            if size_bytes <= broadcast_bytes:
                out_edges = remaining.join(broadcast(sources), "source")
            else:
                out_edges = lookup_join(remaining, sources, "source")
            next_frontier = out_edges.groupBy(col("target").alias("node")).agg(
                *path_aggs
            )
            if recent_frontiers:
                next_frontier = next_frontier.join(
                    union_all(recent_frontiers), "node", "left_anti"
                )
            frontier, size_bytes = _materialize_frontier(
                next_frontier, frontier_scratch
            )
            recent_frontiers.append(frontier)
        return materialize(frontier_scratch.all_tables(initial_frontier.schema))


def _materialize_frontier(
    frontier: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, int]:
    """Return the materialized frontier and its estimated hash table size in bytes, observed during the write."""
    size_bytes = F.sum(
        octet_length("node") + octet_length("origin") + _BYTES_PER_ENTRY
    ).alias("size")
    observation = Observation()
    materialized = scratch.materialize(frontier.observe(observation, size_bytes))
    return materialized, observation.get.get("size") or 0


def edges_with_common_target(
    edges: DataFrame, scratch: ScratchFolder, list_size: int = 1_000
) -> DataFrame:
    """Filter distinct edges to those whose endpoints both link to a third node. Nodes are strings or integers.

    Each edge compares the adjacency list of its lower-degree endpoint with that of the other endpoint,
    which avoids replicating a hub's targets for each of its neighbours. A hub has more than ``list_size``
    targets; they are split into several lists of about that size and matched individually by a semi join.
    """
    degrees = scratch.materialize(
        edges.groupBy("source").count().toDF("source", "degree")
    )
    degree = col("degree")
    hubs = scratch.materialize(degrees.filter(col("degree") > list_size))
    salt = pmod(xxhash64("target"), ceil(degree / list_size))
    grouped = lookup_join(edges, hubs, "source", "left").groupBy(
        "source", "degree", salt
    )
    targets = collect_list("target")
    adjacency = grouped.agg(
        coalesce(degree, size(targets)).alias("total"), targets.alias("targets")
    )
    adjacency = scratch.materialize(
        adjacency.select("source", col("total").alias("degree"), "targets")
    )

    exploded = adjacency.select("source", "degree", explode("targets").alias("target"))
    with_degrees = lookup_join(
        exploded, degrees.toDF("target", "target_degree"), "target"
    )
    source_has_lower_degree = degree < col("target_degree")
    oriented = scratch.materialize(
        with_degrees.select(
            when(source_has_lower_degree, col("source"))
            .otherwise(col("target"))
            .alias("fewer"),
            when(source_has_lower_degree, col("target"))
            .otherwise(col("source"))
            .alias("other"),
            source_has_lower_degree.alias("forward"),
            (greatest(degree, "target_degree") > list_size).alias("at_hub"),
        )
    )

    def join_targets(df: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            df,
            adjacency.select(
                col("source").alias(key), col("targets").alias(f"of_{key}")
            ),
            key,
        )

    edge_cols = ["fewer", "other", "forward"]
    non_hub_edges = join_targets(
        join_targets(oriented.filter("NOT at_hub"), "fewer"), "other"
    )
    wedges = join_targets(oriented.filter("at_hub"), "fewer").select(
        *edge_cols, explode("of_fewer").alias("third")
    )
    hub_edges = exploded.filter(degree > list_size).select(
        col("source").alias("other"), col("target").alias("third")
    )
    matches = [
        non_hub_edges.filter(arrays_overlap("of_fewer", "of_other")).select(*edge_cols),
        wedges.join(hub_edges, ["other", "third"], "left_semi")
        .select(*edge_cols)
        .distinct(),
    ]
    return union_all(matches).selectExpr(
        "if(forward, fewer, other) AS source", "if(forward, other, fewer) AS target"
    )


def connected_components(edges: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return each ``node``'s ``component``, identified by its smallest node, and the component's ``size``.

    Edges are undirected, and a self-loop declares an isolated node. The graph is contracted until no
    edges remain: each node merges into the lowest-ranked node it is known to be connected to, using a new
    random ranking per iteration (Bögeholz, Brand and Todor, 2020). Each iteration removes a constant
    fraction of the nodes, so even a long chain takes only O(log n) iterations. As an optimisation,
    each task first runs union-find on its own edges, ``chunk_size`` at a time.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        remaining = scratch.materialize(edges.select("source", "target").distinct())
        label_history = []
        while not label_history or not remaining.isEmpty():
            label_history.append(
                scratch.materialize(
                    _find_representatives(remaining, len(label_history), chunk_size)
                )
            )
            remaining = scratch.materialize(
                _contract_edges(remaining, label_history[-1])
            )

        labels = label_history.pop()
        for previous_labels in reversed(label_history):
            joined = lookup_join(
                previous_labels, labels.toDF("label", "later_label"), "label", "left"
            )
            labels = scratch.materialize(
                joined.select("node", coalesce("later_label", "label").alias("label"))
            )

        components = labels.groupBy("label").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        return materialize(lookup_join(labels, components, "label").drop("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    source_labelled = lookup_join(edges, labels.toDF("source", "a"), "source")
    contracted = lookup_join(
        source_labelled, labels.toDF("target", "b"), "target"
    ).filter(col("a") != col("b"))
    return contracted.select(
        least("a", "b").alias("source"), greatest("a", "b").alias("target")
    ).distinct()


def _find_representatives(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return each ``node``'s ``label``: the lowest-ranked node that any single task can connect it to."""

    # These functions are nested so that they are serialized to the executors by value.
    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            chunk["source"].chunks + chunk["target"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[codes] = np.concatenate(
            [chunk["source_rank"].to_numpy(), chunk["target_rank"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        parent = np.arange(len(rank))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
            src, dst = parent[src], parent[dst]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch([nodes, nodes.take(parent)], names=["node", "label"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield label_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield label_chunk(pa.Table.from_batches(buffer))

    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(seed))
        for endpoint in ("source", "target")
    }
    candidates = edges.withColumns(ranks).mapInArrow(
        label_partition, "node string, label string"
    )
    return candidates.groupBy("node").agg(
        min_by("label", xxhash64("label", lit(seed))).alias("label")
    )
