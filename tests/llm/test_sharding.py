"""Tests for weighted hierarchical hash sharding and slot assignment within shards."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from patentloom.llm import queries
from patentloom.llm.sharding import (
    Shard,
    assign_shards,
    assign_slots,
    place,
    plan_rebalance,
    build_uniform_layout,
    write_shards,
)
from tests.llm.support import collect_by_id, documents, table

NUM_KEYS = 20_000
UNEVEN_LAYOUT = [
    Shard(
        n,
        f"region {n % 3}",
        f"rack {n % 6}",
        weight=1 + n % 5,
        vacant=n in (1, 3, 9, 15),
    )
    for n in range(18)
]


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(NUM_KEYS)
        .select(*(place(col("id"), layout)["shard"] for layout in layouts))
        .collect()
    )


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "layout", [UNEVEN_LAYOUT, build_uniform_layout(41)], ids=["uneven", "regular"]
)
def test_keys_are_distributed_across_active_shards_by_weight(spark, layout):
    counts = Counter(row[0] for row in collect_shard_assignments(spark, layout))
    weights = {shard.number: shard.weight for shard in layout if not shard.vacant}
    assert counts.keys() == weights.keys()
    for shard_id, weight in weights.items():
        expected = NUM_KEYS * weight / sum(weights.values())
        assert abs(counts[shard_id] - expected) < 4 * expected**0.5


@pytest.mark.parametrize("count", [1, 4, 16, 22, 31, 40])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark, count):
    destinations = [
        new
        for old, new in collect_shard_assignments(
            spark, build_uniform_layout(count), build_uniform_layout(count + 1)
        )
        if old != new
    ]
    assert set(destinations) == {count} and len(destinations) == pytest.approx(
        NUM_KEYS / (count + 1), rel=0.15
    )


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    changed_shard = UNEVEN_LAYOUT[4]
    new_layout = [
        replace(shard, weight=20) if shard == changed_shard else shard
        for shard in reversed(UNEVEN_LAYOUT)
    ]
    moves_df = (
        plan_rebalance(spark.range(NUM_KEYS).toDF("doc_id"), UNEVEN_LAYOUT, new_layout)
        .select("old_shard", "new_shard")
        .distinct()
    )
    assert not moves_df.isEmpty()
    for old, new in moves_df.collect():
        level = next(
            attr
            for attr in ("region", "rack", "number")
            if getattr(UNEVEN_LAYOUT[old], attr) != getattr(UNEVEN_LAYOUT[new], attr)
        )
        assert getattr(UNEVEN_LAYOUT[new], level) == getattr(changed_shard, level)


def test_equal_keys_map_to_same_shard_with_matching_rack_and_region(spark):
    assignments = collect_by_id(
        assign_shards(documents(spark, ["a", None, ""] * 5), UNEVEN_LAYOUT, key="text"),
        "region",
        "rack",
        "shard",
    )
    assert assignments == assignments[:3] * 5
    assert all(
        (region, rack) == (UNEVEN_LAYOUT[shard].region, UNEVEN_LAYOUT[shard].rack)
        for region, rack, shard in assignments
    )


@pytest.mark.parametrize(
    "layout",
    [
        [],
        UNEVEN_LAYOUT[1:2],
        UNEVEN_LAYOUT[:1] * 2,
        [replace(UNEVEN_LAYOUT[0], weight=0)],
    ],
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="shard"):
        place(lit(1), layout)


def test_slots_are_independent_of_partitioning_and_bucket_size_and_set_output_order(
    spark, tmp_path
):
    sharded_df = assign_shards(
        spark.range(3000).toDF("doc_id"), build_uniform_layout(3)
    )
    slots_df = assign_slots(sharded_df)
    assert collect_by_id(slots_df, "slot") == collect_by_id(
        assign_slots(sharded_df.repartition(3), lane_rows=15), "slot"
    )
    write_shards(slots_df, str(tmp_path / "shards"))
    for shard, count in Counter(collect_by_id(sharded_df, "shard")).items():
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(count))


def test_slot_assignment_spreads_skewed_key_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(6000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id"))
    slots_df = assign_slots(assign_shards(docs, build_uniform_layout(5)), lane_rows=20)
    rows = slots_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(rows)
    assert len(rows) == 6000 and max(Counter(row.task for row in rows).values()) < 1200


def test_query_returns_metadata_and_shard_for_every_document(spark, sample):
    result_df = queries.shards(spark, sample)
    texts = [doc["text"].encode() for doc in table(sample, "documents")]
    assert collect_by_id(result_df, "size", "text_crc32", "law") == [
        (len(text) + 16, zlib.crc32(text), "key") for text in texts
    ]
    rows = result_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
