"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards (after Weil et al., 2006).

A key is routed from the root to a leaf. At each level, every child gets an exponentially distributed score
from a hash of the key and the child's name, divided by its weight, and the lowest score is selected. Sibling
scores are independent, so changing a weight only moves keys into or out of the subtrees whose weights change.

A *vacant* shard (planned or out of service) keeps its weight but receives no keys. When it would have been
selected, its subtree is penalised by the score difference to the next-best child. Activating a vacant shard
therefore only moves keys into that shard.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from patentloom.llm.columns import let, hash_uniform
from patentloom.llm.frames import join_lookup, pack_rows, unpack_rows
from patentloom.storage.scratch import materialize

ROWS_PER_BUCKET = 200_000

_MIN_BUCKETS = 64


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Build a layout of equally weighted shards numbered from 0.

    The last region is padded with vacant shards, so adding a shard only moves keys into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            vacant=number >= n_shards,
        )
        for number in range(math.ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def place(key: Column, layout: Sequence[Shard]) -> Column:
    """Map a key, cast to string, to its ``region``, ``rack`` and ``shard``. All null keys map to the same shard."""
    tree = _ShardTree(layout)

    def traverse(key_hash: Column) -> Column:
        def base_score(child: Column) -> Column:
            return -log(hash_uniform(key_hash, child["seed"])) / child["weight"]

        def select_child(parent: Column, penalties: Column) -> Column:
            def score_child(child: Column) -> Column:
                penalty = when(child["vacant"], math.inf).otherwise(
                    coalesce(get(penalties, child["gap"]), lit(0.0))
                )
                return struct(
                    (base_score(child) + penalty).alias("time"),
                    child["node"].alias("node"),
                )

            return array_min(transform(tree.children[parent], score_child))

        def get_penalties(depth: int, child_penalties: Column) -> Column:
            def get_penalty(node: Column) -> Column:
                return select_child(node, child_penalties)["time"] - array_min(
                    transform(tree.children[node], base_score)
                )

            return transform(tree.partly_vacant(depth), get_penalty)

        def select_leaf(rack_penalties: Column) -> Column:
            region = let(
                get_penalties(1, rack_penalties),
                lambda region_penalties: select_child(lit(0), region_penalties),
            )
            return select_child(
                select_child(region["node"], rack_penalties)["node"], no_penalties
            )["node"]

        no_penalties = array().cast("array<double>")
        return let(get_penalties(2, no_penalties), select_leaf)

    return tree.places[let(xxhash64(key.cast("string")), traverse)]


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns based on the key column, without a shuffle.

    Rows with the same key, including null, are co-located, so ``key="text"`` puts identical texts in one shard.
    """
    rows = pack_rows(docs, place=place(col(key), layout))
    return unpack_rows(
        rows, **{name: col("place")[name] for name in ("region", "rack", "shard")}
    )


def plan_rebalance(
    docs: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: str = "doc_id",
) -> DataFrame:
    """Return only the rows that change shard between two layouts, with their ``old_shard`` and ``new_shard``."""
    rows = pack_rows(
        docs,
        old=place(col(key), old_layout)["shard"],
        new=place(col(key), new_layout)["shard"],
    )
    return unpack_rows(
        rows.filter("old != new"), old_shard=col("old"), new_shard=col("new")
    )


def assign_slots(sharded: DataFrame, lane_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each ``shard``, ordered by a hash of ``doc_id``.

    Duplicate rows and rows with duplicate or null ids all get distinct slots. To avoid sorting a whole shard in
    one task, each shard is split into buckets (``lane``) of about ``lane_rows`` rows, offset by cumulative counts.
    """
    rows = pack_rows(
        sharded, shard=col("shard"), draw=hash_uniform("doc_id", lit("slot"))
    )
    max_shard_rows = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    n_buckets = max(math.ceil(max_shard_rows / lane_rows), _MIN_BUCKETS)
    rows = rows.withColumn(
        "lane", col("shard").cast("long") * n_buckets + floor(col("draw") * n_buckets)
    )
    sizes = materialize(rows.groupBy("shard", "lane").count())

    # Salt buckets skewed by a hot id. The salt depends on row position, so materialize it to keep it stable.
    n_salts = ceil(col("count") / (2 * lane_rows))
    if (max_salts := sizes.agg(F.max(n_salts)).first()[0] or 1) > 1:
        salted_bucket = col("lane") * max_salts + pmod(
            xxhash64(monotonically_increasing_id()), n_salts
        )
        rows = materialize(
            join_lookup(rows, sizes.drop("shard"), "lane")
            .withColumn("lane", salted_bucket)
            .drop("count")
        )
        sizes = materialize(rows.groupBy("shard", "lane").count())

    first_slot = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy("draw", xxhash64(to_json("row")))
    )
    numbered = join_lookup(
        rows.withColumn("place", row_number),
        sizes.select("lane", first_slot.alias("first")),
        "lane",
    )
    return unpack_rows(numbered, slot=col("first") + col("place") - 1)


def write_shards(docs: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_docs = docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


class _ShardTree:
    """A layout encoded as array literals indexed by node (root 0). More shards grow the literals, not the query plan."""

    def __init__(self, layout: Sequence[Shard]):
        if len({shard.number for shard in layout}) < len(layout) or any(
            shard.weight <= 0 for shard in layout
        ):
            raise ValueError("shards need different numbers and positive weights")
        if all(shard.vacant for shard in layout):
            raise ValueError("a layout needs a shard that is not vacant")
        shards_by_path = defaultdict(list)
        for shard in layout:
            for depth in range(4):
                shards_by_path[(shard.region, shard.rack, shard.number)[:depth]].append(
                    shard
                )

        self._partly_vacant = defaultdict(list)
        children = defaultdict(list)
        for node, (path, shards) in enumerate(shards_by_path.items()):
            seed = int.from_bytes(
                hashlib.sha256(json.dumps(path).encode()).digest()[:7], "big"
            )
            vacant_flags = {shard.vacant for shard in shards}
            weight = math.fsum(shard.weight for shard in shards)
            child = {
                "node": node,
                "seed": seed,
                "weight": weight,
                "vacant": all(vacant_flags),
            }
            if len(vacant_flags) > 1:
                child["gap"] = len(self._partly_vacant[len(path)])
                self._partly_vacant[len(path)].append(node)
            if path:
                children[path[:-1]].append(child)
        child_type = (
            "struct<node: int, seed: long, weight: double, vacant: boolean, gap: int>"
        )
        self.children = _array_literal(
            [children[path] for path in shards_by_path], f"array<{child_type}>"
        )
        placements = [
            dict(zip(("region", "rack", "shard"), path)) for path in shards_by_path
        ]
        self.places = _array_literal(
            placements, "struct<region: string, rack: string, shard: int>"
        )

    def partly_vacant(self, depth: int) -> Column:
        """Return the nodes at ``depth`` with both vacant and active shards. A node's ``gap`` is its index in this array."""
        return _array_literal(self._partly_vacant[depth], "int")


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
