"""Tests for graph algorithms against brute force, covering hubs, chains, cycles, self-loops and duplicate edges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Collection

import numpy as np
import pyarrow.parquet as pq
import pytest

from patentloom.functions.text import MISSING_MARKERS
from patentloom.operators import graph
from patentloom.plans import networks
from patentloom.storage.scratch import ScratchFolder
from tests.corpus import write_corpus
from tests.support import assert_rows, count_shuffled_rows

EDGES = "source string, target string"


def _generate_random_edges(seed: int, num_nodes: int = 120) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    edges = [
        (n, rng.randrange(n))
        for n in range(1, num_nodes)
        for _ in range(rng.randrange(4))
    ]
    edges += (
        [(num_nodes, n) for n in range(60)]
        + [(n, 0) for n in range(40, num_nodes)]
        + [(3, 50), (7, 7), (999, 999)]
    )
    return [(str(source), str(target)) for source, target in edges + edges[:30]]


def _compute_reference_pagerank(
    edges: list[tuple[str, str]], damping: float
) -> dict[str, tuple[int, float]]:
    unique_edges = {(source, target) for source, target in edges if source != target}
    nodes = sorted({node for edge in unique_edges for node in edge})
    adjacency = np.array(
        [[(source, target) in unique_edges for source in nodes] for target in nodes],
        float,
    )
    weights = np.where(adjacency.any(axis=0), adjacency, 1.0)
    damped_transition = damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damped_transition, np.full(len(nodes), 1 - damping)
    )
    return dict(zip(nodes, zip(adjacency.sum(axis=1), scores)))


def _compute_reference_shortest_paths(
    edges: Collection[tuple], origins: list[str]
) -> list[tuple]:
    paths = {node: (0, node) for node in origins}
    previous_paths = None
    while paths != previous_paths:
        previous_paths = dict(paths)
        for source, target in edges:
            if source in paths:
                candidate = (paths[source][0] + 1, paths[source][1])
                paths[target] = min(paths.get(target, candidate), candidate)
    return [(node, *path) for node, path in paths.items()]


def _compute_reference_components(edges: Collection[tuple]) -> list[tuple]:
    component_ids = {node: node for edge in edges for node in edge}
    previous_ids = None
    while component_ids != previous_ids:
        previous_ids = dict(component_ids)
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    sizes = Counter(component_ids.values())
    return [
        (node, component, sizes[component]) for node, component in component_ids.items()
    ]


def _assert_pagerank_matches(df, expected: dict[str, tuple[int, float]]) -> None:
    rows = df.collect()
    assert sorted(row[0] for row in rows) == sorted(expected)
    for node, in_degree, score in rows:
        assert (in_degree, score) == (
            expected[node][0],
            pytest.approx(expected[node][1], rel=1e-3),
        )


def test_pagerank_is_within_tolerance_when_adjacency_lists_are_split(spark):
    edges = _generate_random_edges(seed=1)
    _assert_pagerank_matches(
        graph.pagerank(spark.createDataFrame(edges, EDGES), list_size=8),
        _compute_reference_pagerank(edges, 0.85),
    )


def test_pagerank_converges_on_cycle_without_outgoing_edges(spark):
    edges = [("a", "b"), ("b", "a"), ("z", "end")] + [
        (f"fan{n}", "a") for n in range(30)
    ]
    _assert_pagerank_matches(
        graph.pagerank(spark.createDataFrame(edges, EDGES), damping=0.5),
        _compute_reference_pagerank(edges, 0.5),
    )


def test_citation_pagerank_ignores_incomplete_records(spark, tmp_path):
    edges = [("2", "1"), ("3", "1"), ("3", "2"), ("3", "2"), ("3", "007")]
    corpus_dir = write_corpus(
        tmp_path, citations=[*edges, (None, "1"), ("4", "NA"), ("5", "5")]
    )
    _assert_pagerank_matches(
        networks.citation_pagerank(spark, corpus_dir),
        _compute_reference_pagerank(edges, 0.85),
    )


@pytest.mark.parametrize("broadcast_bytes", [1_000, 10**6])
def test_shortest_hops_match_brute_force(spark, broadcast_bytes):
    edges = [(target, source) for source, target in _generate_random_edges(seed=2)]
    origins = ["9", "10", "25", "alone"]
    origins_df = spark.createDataFrame([(node,) for node in origins * 2], ["node"])
    hops_df = graph.shortest_hops(
        spark.createDataFrame(edges, EDGES), origins_df, broadcast_bytes
    )
    assert_rows(hops_df, _compute_reference_shortest_paths(edges, origins))


def test_iterations_tolerate_loss_of_cached_blocks_and_shuffle_files(
    spark, monkeypatch
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_materialize = ScratchFolder.materialize

    def materialize_after_executor_loss(scratch, df):
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_materialize(scratch, df)

    monkeypatch.setattr(ScratchFolder, "materialize", materialize_after_executor_loss)
    edges = _generate_random_edges(seed=3)
    hops_df = graph.shortest_hops(
        spark.createDataFrame(edges, EDGES), spark.createDataFrame([("120",)], ["node"])
    )
    assert_rows(hops_df, _compute_reference_shortest_paths(edges, ["120"]))


def test_citation_reach_traverses_from_cited_to_citing_patents(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        classes=[
            ("ai", "G", "G06N", "inventional"),
            ("tagged", "G", "G06N", "additional"),
        ],
        citations=[
            ("child", "ai"),
            ("grandchild", "child"),
            ("ai", "parent"),
            ("other", "tagged"),
            (None, "ai"),
        ],
    )
    assert_rows(
        networks.citation_reach(spark, corpus_dir),
        [("ai", 0, "ai"), ("child", 1, "ai"), ("grandchild", 2, "ai")],
    )


@pytest.mark.parametrize("edges_in_memory", [40, 1_000_000])
def test_connected_components_match_brute_force(spark, settings, edges_in_memory):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1300), 300)
    pairs = [
        *zip(chain, chain[1:]),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
        (555, 555),
    ]
    edges = [
        (str(a), str(b)) for a, b in pairs + [(2000, n) for n in range(2001, 2200)]
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, EDGES), edges_in_memory
    )
    assert_rows(components_df, _compute_reference_components(edges))


def test_coinventor_networks_connect_inventors_through_shared_patents(spark, tmp_path):
    pairs = [
        ("1", "b"),
        ("1", "c"),
        ("1", "c"),
        ("2", "c"),
        ("2", "a"),
        ("3", "solo"),
        (None, "x"),
        (None, "a"),
    ]
    corpus_dir = write_corpus(
        tmp_path, inventors=[(*pair, None, None, None) for pair in pairs]
    )
    expected = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("solo", "solo", 1)]
    assert_rows(networks.coinventor_networks(spark, corpus_dir), expected)


def _read_complete_records(corpus_dir: str, extract: str, *columns: str) -> set[tuple]:
    records = zip(
        *pq.read_table(f"{corpus_dir}/{extract}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return {record for record in records if not set(record) & {None, *MISSING_MARKERS}}


def test_citation_pagerank_matches_power_iteration_on_sample(spark, sample):
    edges = _read_complete_records(
        sample, "g_us_patent_citation", "patent_id", "citation_patent_id"
    )
    nodes, node_indices = np.unique(
        [edge for edge in edges if edge[0] != edge[1]], return_inverse=True
    )
    citing, cited = node_indices.reshape(-1, 2).T
    out_degree = np.bincount(citing, minlength=len(nodes))
    scores = np.ones(len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            cited, scores[citing] / out_degree[citing], len(nodes)
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degree == 0].sum() / len(nodes)
        )
    expected = dict(zip(nodes, zip(np.bincount(cited, minlength=len(nodes)), scores)))
    _assert_pagerank_matches(networks.citation_pagerank(spark, sample), expected)


def test_citation_reach_matches_brute_force_on_sample(spark, sample):
    edges = _read_complete_records(
        sample, "g_us_patent_citation", "citation_patent_id", "patent_id"
    )
    cpc_records = _read_complete_records(
        sample, "g_cpc_current", "patent_id", "cpc_section", "cpc_subclass", "cpc_type"
    )
    origins = [
        record[0] for record in cpc_records if record[2:] == ("G06N", "inventional")
    ]
    assert_rows(
        networks.citation_reach(spark, sample),
        _compute_reference_shortest_paths(edges, origins),
    )


def test_coinventor_networks_match_brute_force_on_sample(spark, sample):
    inventors_by_patent = defaultdict(list)
    for patent_id, inventor_id in _read_complete_records(
        sample, "g_inventor_disambiguated", "patent_id", "inventor_id"
    ):
        inventors_by_patent[patent_id].append(inventor_id)
    edges = [
        (a, b)
        for inventor_ids in inventors_by_patent.values()
        for a in inventor_ids
        for b in inventor_ids
    ]
    assert_rows(
        networks.coinventor_networks(spark, sample),
        _compute_reference_components(edges),
    )


@pytest.mark.parametrize(
    "analysis", ["citation_pagerank", "citation_reach", "coinventor_networks"]
)
def test_empty_graph_returns_no_rows(spark, empty, analysis):
    assert getattr(networks, analysis)(spark, empty).count() == 0


def _filter_edges_with_common_target(
    edges: Collection[tuple[str, str]],
) -> list[tuple[str, str]]:
    out_neighbors = defaultdict(set)
    for source, target in edges:
        out_neighbors[source].add(target)
    return [
        (source, target)
        for source, target in edges
        if out_neighbors[source] & out_neighbors[target]
    ]


@pytest.mark.parametrize("list_length", [1, 3, 1_000])
def test_edges_with_common_target_match_brute_force_at_any_hub_threshold(
    spark, list_length
):
    rng = random.Random(3)
    edges = {
        (str(n), str(rng.randrange(60)))
        for n in range(50)
        for _ in range(rng.choice([1, 2, 3, 4, 25]))
    }
    with ScratchFolder(spark) as scratch:
        result_df = graph.edges_with_common_target(
            spark.createDataFrame(list(edges), EDGES), scratch, list_length
        )
        assert_rows(result_df, _filter_edges_with_common_target(edges))


def test_edges_with_common_target_avoids_shuffling_one_row_per_path(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [
        (str(source), str(target)) for source in range(80) for target in range(source)
    ]
    with ScratchFolder(spark) as scratch:
        result_df = graph.edges_with_common_target(
            spark.createDataFrame(edges, EDGES), scratch
        )
        assert count_shuffled_rows(result_df) < 3 * len(edges)
        assert_rows(result_df, _filter_edges_with_common_target(edges))
