"""Set similarity search for edges between separate components, using prefix filtering (Bayardo et al., 2007).

Only shingles shared by nodes with different ``root`` values can add an edge. Shingles that occur in the same
nodes are merged into one weighted *token*, which reduces a templated page to a few tokens. With tokens sorted by
ascending document frequency, two similar sets share a token in their prefixes. Nodes that share a prefix token
form a group, which is compared in tiles (pairs of blocks) of bounded size. Tiles contain tokens, never texts.

Hash collisions can only overestimate similarity, so there are no false negatives, but each edge must be verified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from patentloom.llm.columns import index_range
from patentloom.llm.shingles import iter_overlap_chunks
from patentloom.operators.joins import lookup_join
from patentloom.storage.scratch import ScratchFolder

# Block capacity is measured in slots. A set uses one slot per this many tokens, rounded up.
_TOKENS_PER_SLOT = 48
_LINKS_PER_TASK = 1_000_000
_LINKS_SCHEMA = "node long, partner long, root long, partner_root long"


@dataclass(frozen=True)
class PrefixSearch:
    """Generates candidate pairs with ``100 * intersection >= min_percent * union``.

    Sets are compared in tiles of two blocks, each with a capacity of ``block_seats`` slots.
    """

    min_percent: int
    block_seats: int

    def index(self, shingle_sets: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Build tile assignments with token lists from each node's ``root``, ``n_shingles`` and hashed ``shingles``."""
        size = col("n_shingles")
        suffix_weight = col("reach")
        min_percent = self.min_percent
        tokens = scratch.materialize(_tokens(shingle_sets))
        size_sum = size + col("smallest")
        in_prefix = (100 * suffix_weight >= min_percent * size) & (
            (100 + min_percent) * suffix_weight >= min_percent * size_sum
        )
        prefixes = tokens.where(in_prefix).select("token", "node", "root", "n_shingles")

        # Group tokens by their minimum node ID, so near duplicates are not compared once per shared token.
        groups = (
            prefixes.groupBy("token")
            .agg(F.min("node").alias("group"), _has_multiple_roots())
            .where("mixed")
        )
        memberships = scratch.materialize(
            lookup_join(prefixes, groups, "token").drop("token", "mixed").distinct()
        )
        token_list_agg = collect_list(struct("token", "weight")).alias("tokens")
        token_lists = scratch.materialize(
            tokens.join(memberships, "node", "left_semi")
            .groupBy("node")
            .agg(token_list_agg)
        )
        slot_counts = token_lists.select(
            "node", ceil(F.size("tokens") / _TOKENS_PER_SLOT).alias("room")
        )
        return lookup_join(
            self._tiles(memberships.join(slot_counts, "node")), token_lists, "node"
        )

    def propose(
        self, index: DataFrame, rejected_pairs: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return candidate pairs of a ``node`` and a lower-ID ``partner``, excluding ``rejected_pairs``.

        The pairs are pruned to a small subset with the same connectivity.
        """
        excluded = rejected_pairs.groupBy("node").agg(
            collect_list("partner").alias("refuted")
        )
        by_tile = lookup_join(index, excluded, "node", "left").groupBy(
            "group", "low", "high"
        )
        min_percent = self.min_percent
        candidate_edges = scratch.materialize(
            by_tile.applyInArrow(
                lambda tile: _compare_tile(tile, min_percent), _LINKS_SCHEMA
            )
        )
        n_buckets = max(math.ceil(candidate_edges.count() / _LINKS_PER_TASK), 1)
        by_bucket = candidate_edges.withColumn(
            "lane", pmod(F.hash("partner_root"), lit(n_buckets))
        ).groupBy("lane")
        return scratch.materialize(
            by_bucket.applyInArrow(
                lambda edges: _prune_redundant_links(edges), "node long, partner long"
            )
        )

    def _tiles(self, memberships: DataFrame) -> DataFrame:
        """Hash-partition each group into blocks and build a tile for each block pair that includes a minority block.

        Nodes in a group's dominant (largest) component need no comparison with each other. The rest are the minority.
        """
        root = col("root")
        slots = col("room")
        n_minority_blocks = col("n_open")
        n_dominant_blocks = col("n_other")
        per_root = memberships.groupBy("group", "root").agg(
            F.sum(slots).alias("room"), count("*").alias("nodes")
        )
        dominant = F.max(struct("room", "nodes", "root"))

        def count_blocks(n_slots: Column, n_nodes: Column) -> Column:
            return least(ceil(n_slots / self.block_seats), n_nodes).cast("int")

        block_counts = per_root.groupBy("group").agg(
            dominant["root"].alias("commonest"),
            count_blocks(
                F.sum(slots) - dominant["room"], F.sum("nodes") - dominant["nodes"]
            ).alias("n_open"),
            count_blocks(dominant["room"], dominant["nodes"]).alias("n_other"),
        )
        is_minority = root != col("commonest")
        node_hash = F.hash("node")
        block = when(is_minority, pmod(node_hash, n_minority_blocks)).otherwise(
            n_minority_blocks + pmod(node_hash, n_dominant_blocks)
        )
        other_block = explode(
            index_range(
                when(is_minority, n_minority_blocks + n_dominant_blocks).otherwise(
                    n_minority_blocks
                )
            )
        )
        block_pairs = (
            lookup_join(memberships, block_counts, "group")
            .withColumn("block", block)
            .withColumn("beside", other_block)
        )
        low = least("block", "beside").alias("low")
        high = greatest("block", "beside").alias("high")
        return block_pairs.where("block != beside").select(
            "group", low, high, "node", "root", "n_shingles"
        )


def _compare_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of the candidate edges between a tile's components."""
    tile = tile.sort_by("node")
    nodes, roots, sizes = (
        tile[name].to_numpy() for name in ("node", "root", "n_shingles")
    )
    (token_rows, token_entries), (rejected_rows, rejected_partners) = _flatten_lists(
        tile["tokens"]
    ), _flatten_lists(tile["refuted"])
    tokens, weights = (field.to_numpy() for field in token_entries.flatten())
    rejected_partners = pd.Index(nodes).get_indexer(rejected_partners.to_numpy())
    labels, forest = pd.factorize(roots)[0], []
    for chunk, overlaps in iter_overlap_chunks(
        token_rows, pd.factorize(tokens)[0], weights, len(tile)
    ):
        size_sums = sizes[chunk, None] + sizes[: chunk.stop]
        is_candidate = (100 + min_percent) * overlaps >= min_percent * size_sums
        in_chunk = (
            (rejected_rows >= chunk.start)
            & (rejected_rows < chunk.stop)
            & (rejected_partners >= 0)
        )
        is_candidate[
            rejected_rows[in_chunk] - chunk.start, rejected_partners[in_chunk]
        ] = False
        pairs = np.argwhere(
            is_candidate & (labels[chunk, None] != labels[: chunk.stop])
        ) + [chunk.start, 0]
        pairs = pairs[pairs[:, 0] > pairs[:, 1]]
        forest.append(pairs[_spanning_forest_indices(pairs, labels)])
    node_indices, partner_indices = np.concatenate(forest).T
    return pa.table(
        [
            nodes[node_indices],
            nodes[partner_indices],
            roots[node_indices],
            roots[partner_indices],
        ],
        _LINKS_SCHEMA.split()[::2],
    )


def _has_multiple_roots() -> Column:
    return (F.min("root") < F.max("root")).alias("mixed")


def _tokens(shingle_sets: DataFrame) -> DataFrame:
    """Merge shingles into weighted tokens, returning one row per node and token.

    ``weight`` is the token's shingle count, ``smallest`` is the size of the smallest set containing it,
    and ``reach`` is the suffix weight: the total weight of this token and the node's later tokens.
    """
    node_columns = ("node", "root", "n_shingles")
    postings = shingle_sets.select(*node_columns, explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        bit_xor(xxhash64("node")).alias("fingerprint"),
        F.min("n_shingles").alias("smallest"),
        _has_multiple_roots(),
    )
    # A token's upper bits increase with its document frequency, so rare tokens sort first.
    token = shiftleft(ceil(16 * log2("holders")), 52) + shiftrightunsigned(
        "fingerprint", 12
    )
    shingle_tokens = shingle_stats.where("mixed").select(
        "shingle", token.alias("token"), "smallest"
    )
    by_node_token = lookup_join(postings, shingle_tokens, "shingle").groupBy(
        *node_columns, "token"
    )
    weighted_tokens = by_node_token.agg(
        count("*").cast("int").alias("weight"), F.min("smallest").alias("smallest")
    )
    return weighted_tokens.withColumn(
        "reach", F.sum("weight").over(Window.partitionBy("node").orderBy(desc("token")))
    )


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Flatten a list column, returning each element's parent row index and the elements."""
    return np.repeat(
        np.arange(len(column)), pc.list_value_length(column).fill_null(0)
    ), pc.list_flatten(column)


def _prune_redundant_links(edges: pa.Table) -> pa.Table:
    codes, roots = pd.factorize(
        np.stack([edges["root"], edges["partner_root"]], axis=1).ravel()
    )
    return edges.select(["node", "partner"]).take(
        _spanning_forest_indices(codes.reshape(-1, 2), np.arange(len(roots)))
    )


def _spanning_forest_indices(pairs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the indices of pairs that form a spanning forest over the components, merging ``labels`` in place."""
    remaining, selected = np.arange(len(pairs)), []
    while len(remaining := remaining[np.not_equal(*labels[pairs[remaining]].T)]):
        low, high = np.sort(labels[pairs[remaining]], axis=1).T
        parents = np.arange(len(labels))
        np.minimum.at(parents, high, low)
        parent_edges = np.flatnonzero(parents[high] == low)
        selected.append(
            remaining[parent_edges[np.unique(high[parent_edges], return_index=True)[1]]]
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        labels[:] = parents[labels]
    return np.concatenate([remaining, *selected])
