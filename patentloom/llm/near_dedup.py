"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

1. Identical texts are collapsed into one *node*, with a sketch of its shingles.
2. Nodes with a matching band share an LSH bucket. Buckets with the same minimum node ID form a *group*.
3. Each node's *partner* is the minimum node of the group it shares the most bands with. The node is verified in a
   *tile*: the partner plus one block of that partner's nodes. This resolves nearly all groups, regardless of size.
4. Nodes in unresolved groups, such as pages from one template, are prefix-filtered on their rarest shingles to
   find the missing edges. Only enough edges to connect them are verified, in the same way.

A text is therefore shuffled about as often in a large cluster as in a single pair, with no cap on cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from patentloom.llm.arrays import to_list_array, lengths_to_offsets, sliced_udf
from patentloom.llm.columns import index_range, text_digest
from patentloom.llm.frames import (
    deduplicate_by_key,
    pack_rows,
    split_by_bloom_filter,
    unpack_rows,
    workspace,
)
from patentloom.llm.prefix_search import PrefixSearch
from patentloom.llm.shingles import (
    band_hashes,
    count_exact_overlaps,
    compute_similarity_sketches,
    hash_shingle_sets,
)
from patentloom.operators.graph import connected_components
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import union_all
from patentloom.storage.scratch import ScratchFolder, materialize

# Block capacity is measured in slots. A text uses one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 512

# Prefix search compares short token lists instead of full texts, so its blocks are larger by this factor.
_SEARCHED_PER_SLOT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if ``100 * intersection >= min_percent * union`` for their sets of shingles of
    ``shingle_words`` words. With the default bands, the false negative rate is below one in a million at
    80% similarity and below one in a billion at 85%. A lower threshold needs more or smaller bands.
    ``block_seats`` is the block capacity in slots; it bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 36
    band_size: int = 5
    block_seats: int = 768

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles`` and LSH ``buckets``: one per band, or none if it has no shingles."""
        text_indices, shingle_hashes = hash_shingle_sets(texts, self.shingle_words)
        sizes = np.bincount(text_indices, minlength=len(texts))
        hashes = band_hashes(
            compute_similarity_sketches(
                text_indices, shingle_hashes, len(texts), self.bands * self.band_size
            ),
            self.bands,
        )
        buckets = to_list_array(
            hashes[sizes > 0].ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * self.bands),
        )
        return pa.StructArray.from_arrays([sizes, buckets], ["n_shingles", "buckets"])

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle hashes of each text."""
        text_indices, shingle_hashes = hash_shingle_sets(texts, self.shingle_words)
        return to_list_array(
            shingle_hashes.view(np.int64),
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's texts exactly and set each row's ``root`` to the minimum node of its local component."""
        tile = tile.sort_by("node")
        overlaps = count_exact_overlaps(
            tile["text"].combine_chunks(), self.shingle_words
        )
        sizes = overlaps.diagonal()
        adjacency = overlaps * (
            100 + self.min_percent
        ) >= self.min_percent * np.add.outer(sizes, sizes)
        roots = np.full(len(tile), -1)
        for start in range(len(tile)):
            frontier = [start] if roots[start] < 0 else []
            while len(frontier):
                roots[frontier] = start
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return tile.select(["partner", "block", "node"]).append_column(
            "root", tile["node"].take(roots)
        )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum document ID) and ``kept`` (true for that ID).

    A text without words has no shingles and matches nothing, not even an identical text. ``component_id``
    is null only if all IDs in the component are null. Rows that tie for the minimum ID are all marked as kept.
    """
    rows = _with_components(docs, similarity)
    return unpack_rows(
        rows, **{name: col(name) for name in ("n_shingles", "component_id", "kept")}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row per component, even if several tie for the minimum ID. Keep all texts without words."""
    kept_rows = _with_components(docs, similarity).filter("kept")
    return deduplicate_by_key(
        kept_rows,
        "component",
        may_repeat=(col("component_size") > 1) & (col("n_shingles") > 0),
    )


def _with_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(text_digest().alias("key"), "doc_id", "text")
    with workspace(docs.sparkSession) as scratch:
        nodes = scratch.materialize(_build_nodes(texts, similarity))
        memberships = scratch.materialize(_build_group_memberships(nodes))
        roots = _find_component_roots(
            memberships,
            _fetch_candidate_texts(texts, nodes, memberships, scratch),
            similarity,
            scratch,
        )
        components = materialize(_summarise_components(nodes, roots, scratch))
    rows = lookup_join(
        pack_rows(docs, key=text_digest(), doc_id=col("doc_id")),
        components,
        "key",
        "left",
    )
    component_id = when(col("n_shingles") > 0, col("smallest_id")).otherwise(
        col("doc_id")
    )
    return rows.withColumns(
        {"component_id": component_id, "kept": col("doc_id").eqNullSafe(component_id)}
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = sliced_udf(similarity.sketch, "n_shingles long, buckets array<long>")
    by_digest = texts.select(
        "key", "doc_id", sketch_udf("text").alias("sketch")
    ).groupBy("key")
    nodes = by_digest.agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    )
    return nodes.select(
        monotonically_increasing_id().alias("node"),
        "key",
        "first_id",
        "copies",
        "sketch.*",
    )


def _build_group_memberships(nodes: DataFrame) -> DataFrame:
    """Count the matching ``bands`` per ``group`` and ``node``. Nodes that share a bucket share a group."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("group"), count("*").alias("members")
    )
    collisions = lookup_join(node_buckets, buckets.filter(col("members") > 1), "bucket")
    return collisions.groupBy("group", "node").agg(count("*").alias("bands"))


def _fetch_candidate_texts(
    texts: DataFrame, nodes: DataFrame, memberships: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return each candidate's ``text`` and ``n_shingles``. A Bloom filter drops most other texts before the shuffle."""
    candidate_nodes = nodes.join(memberships.select("node").distinct(), "node")
    candidate_keys = scratch.materialize(
        candidate_nodes.select("key", "node", "n_shingles")
    )
    prefiltered_texts, _ = split_by_bloom_filter(texts, candidate_keys, "key")
    distinct_texts = prefiltered_texts.groupBy("key").agg(first("text").alias("text"))
    return scratch.materialize(distinct_texts.join(candidate_keys, "key").drop("key"))


def _find_component_roots(
    memberships: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Map each matched ``node`` to the ``root`` of its connected component."""
    best_partner = max_by("group", struct("bands", -col("group"))).alias("partner")
    initial_pairs = scratch.materialize(
        memberships.filter("group != node").groupBy("node").agg(best_partner)
    )
    pass_results = [_verify_pairs(initial_pairs, candidates, similarity, scratch)]
    roots = _merge_verified_components(pass_results[0])
    unresolved = scratch.materialize(
        _find_unresolved_members(memberships, pass_results[0], roots)
    )
    if unresolved.isEmpty():
        return roots

    search = PrefixSearch(
        similarity.min_percent, similarity.block_seats * _SEARCHED_PER_SLOT
    )
    shingles = sliced_udf(similarity.shingles, "array<long>")("text")
    index = search.index(
        candidates.join(unresolved, "node").withColumn("shingles", shingles), scratch
    )
    rejected_pairs = initial_pairs.limit(0)
    # A candidate pair can only fail verification through a hash collision. If so, exclude it and search again.
    while not (
        candidate_pairs := search.propose(index, rejected_pairs, scratch)
    ).isEmpty():
        pass_results.append(
            _verify_pairs(candidate_pairs, candidates, similarity, scratch)
        )
        failed_pairs = (
            pass_results[-1].filter("root != partner").select("node", "partner")
        )
        if failed_pairs.isEmpty():
            break
        rejected_pairs = scratch.materialize(rejected_pairs.unionByName(failed_pairs))
    return (
        _merge_verified_components(union_all(pass_results))
        if len(pass_results) > 1
        else roots
    )


def _find_unresolved_members(
    memberships: DataFrame, verified: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``node`` and ``root`` for members of groups that are neither connected nor fully compared in one tile."""
    members = memberships.join(roots, "node", "left").select(
        "group", "node", coalesce("root", "node").alias("root")
    )
    groups = members.groupBy("group").agg(
        count("*").alias("count"), (F.min("root") < F.max("root")).alias("mixed")
    )
    tile_counts = (
        lookup_join(verified.drop("root"), memberships, "node")
        .groupBy("group", "partner", "block")
        .count()
    )
    disconnected_groups = groups.filter("mixed").join(
        tile_counts.groupBy("group").agg(F.max("count").alias("most")), "group"
    )
    return (
        lookup_join(
            members, disconnected_groups.filter("most < count"), "group", "left_semi"
        )
        .drop("group")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchFolder,
) -> DataFrame:
    """Compare each ``node`` with its ``partner`` exactly. Return each tile assignment with its tile-local ``root``."""
    assignments = _tiles(
        pairs.join(candidates.select("node", "n_shingles"), "node"),
        similarity.block_seats,
    )
    by_tile = lookup_join(
        assignments, candidates.select("node", "text"), "node"
    ).groupBy("partner", "block")
    schema = "partner long, block int, node long, root long"
    return scratch.materialize(
        by_tile.applyInArrow(lambda tile: similarity.verify(tile), schema)
    )


def _tiles(pairs: DataFrame, block_seats: int) -> DataFrame:
    """Hash-partition each partner's nodes into blocks of bounded size and replicate the partner to every block."""
    total_slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    block_counts = pairs.groupBy("partner").agg(
        least(ceil(total_slots / block_seats), count("*")).cast("int").alias("blocks")
    )
    node_blocks = lookup_join(pairs, block_counts, "partner").select(
        "partner", pmod(F.hash("node"), "blocks"), "node"
    )
    partner_blocks = block_counts.select(
        "partner", explode(index_range(col("blocks"))), col("partner").alias("node")
    )
    return node_blocks.union(partner_blocks).toDF("partner", "block", "node")


def _merge_verified_components(verified: DataFrame) -> DataFrame:
    edges = verified.filter("node != root").selectExpr(
        "string(node) AS source", "string(root) AS target"
    )
    return connected_components(edges).selectExpr(
        "bigint(node) AS node", "bigint(component) AS root"
    )


def _summarise_components(
    nodes: DataFrame, roots: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return ``n_shingles`` and ``component`` per ``key``, with the component's ``smallest_id`` and row count."""
    labelled = nodes.join(roots, "node", "left").withColumn(
        "component", coalesce("root", "node")
    )
    members = scratch.materialize(
        labelled.select("key", "n_shingles", "first_id", "copies", "component")
    )
    component_stats = members.groupBy("component").agg(
        F.min("first_id").alias("smallest_id"), F.sum("copies").alias("component_size")
    )
    return lookup_join(
        members.select("key", "n_shingles", "component"), component_stats, "component"
    )
