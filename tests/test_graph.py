"""Test graph algorithms against brute force on random graphs, long chains, cycles and stars."""

import random
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from firmlake.graph import components, rank, reachability
from firmlake.session import session_settings
from firmlake.storage.scratch import scratch_path
from tests import brute_force as plain
from tests.helpers import assert_same_rows, make_df, collect_tuples


def _generate_random_edges(num_nodes: int, edges: int) -> set:
    rng = random.Random(num_nodes)
    return {tuple(rng.sample(range(num_nodes), 2)) for _ in range(edges)}


_SHUFFLED_NODES = random.Random(1).sample(range(600), 600)

GRAPHS = {
    "nothing": set(),
    "sparse tangle": _generate_random_edges(200, 260),
    "dense tangle": _generate_random_edges(40, 240),
    "chain, ring and star": {
        *pairwise(_SHUFFLED_NODES),
        (_SHUFFLED_NODES[449], _SHUFFLED_NODES[150]),
        *((leaf, _SHUFFLED_NODES[0]) for leaf in range(600, 900)),
    },
    "circles in a row": {(n, n + 1) for n in range(23)}
    | {(n + 2, n) for n in range(0, 24, 4)},
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def table(spark, edges):
    return make_df(spark, "src int, dst int", edges)


def partition(components_df) -> set:
    members = defaultdict(list)
    for node, component in collect_tuples(components_df):
        members[component].append(node)
    return {tuple(sorted(group)) for group in members.values()}


@pytest.mark.parametrize("edges_per_task", [20, components.EDGES_PER_TASK])
def test_connected_components(spark, monkeypatch, edges, table, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        components_df = components.connected_components(table)
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    ).values()
    assert partition(components_df) == {tuple(sorted(group)) for group in expected}


def test_strongly_connected_components(edges, table):
    reachable = {
        node: plain.shortest_distances(edges, node)
        for node in {n for edge in edges for n in edge}
    }
    expected = {
        tuple(sorted(b for b in reachable[a] if a in reachable[b])) for a in reachable
    }
    assert partition(components.strongly_connected_components(table)) == {
        g for g in expected if len(g) > 1
    }


def test_finds_all_and_nearest_origins(spark, edges, table):
    origins = [0, 5, 17, 601, 5000]
    seeds_df = make_df(spark, "node int, origin int", zip(origins, origins))
    expected = [
        (node, s, steps)
        for s in origins
        for node, steps in plain.shortest_distances(edges, s).items()
    ]
    assert_same_rows(reachability.find_all_origins(table, seeds_df), expected)
    nearest = {
        row[0]: row for row in sorted(expected, key=lambda row: (-row[2], -row[1]))
    }
    assert_same_rows(
        reachability.find_nearest_origins(table, seeds_df), nearest.values()
    )


def test_page_rank(edges, table):
    assert dict(collect_tuples(rank.page_rank(table))) == pytest.approx(
        plain.page_rank(edges), rel=0.001
    )


def test_chain_with_joint_owners_converges_in_logarithmic_iterations(
    spark, monkeypatch
):
    calls = []
    original_shortcut = reachability._shortcut

    def shortcut_spy(links):
        calls.append(1)
        return original_shortcut(links)

    monkeypatch.setattr(reachability, "_shortcut", shortcut_spy)
    edges = [(n, n + 1) for n in range(1000)] + [(-n, n) for n in range(1, 1000)]
    seeds_df = make_df(spark, "node int, origin int", [(0, 0)])
    reached_df = reachability.find_nearest_origins(
        make_df(spark, "src int, dst int", edges), seeds_df
    )
    assert_same_rows(reached_df, [(n, 0, n) for n in range(1001)])
    assert len(calls) <= 12


def test_ladder_graph_expands_each_frontier_row_once_and_cleans_up_scratch(
    spark, monkeypatch
):
    frontier_rows = []
    original_offers = reachability._offers

    def offers_spy(frontier, *args, **kwargs):
        frontier_rows.extend(collect_tuples(frontier))
        return original_offers(frontier, *args, **kwargs)

    monkeypatch.setattr(reachability, "_offers", offers_spy)
    scratch_dir = Path(scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    edges = [(n, n // 2 * 2 + step) for n in range(12) for step in (2, 3)]
    seeds_df = make_df(spark, "node int, origin int", [(0, 0), (1, 1)])
    reached_df = reachability.find_all_origins(
        make_df(spark, "src int, dst int", edges), seeds_df
    )
    expected = [
        (n, s, steps)
        for s in (0, 1)
        for n, steps in plain.shortest_distances(edges, s).items()
    ]
    assert_same_rows(reached_df, expected)
    assert len(frontier_rows) == len(set(frontier_rows))
    assert len(set(scratch_dir.iterdir()) - paths_before) <= 2


def test_high_degree_node_is_expanded_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("firmlake.operators.skew.TILE_SIDE", 10)
    frontier_df = make_df(
        spark, "node int, origin int, steps long", [(0, -n, 1) for n in range(50)]
    )
    edges_df = make_df(
        spark, "src int, dst int, length long", [(n // 50, n, 1) for n in range(60)]
    )
    candidates_df = reachability._offers(frontier_df, edges_df, several_origins=True)
    actual = collect_tuples(candidates_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        [row[:3] for row in actual], [(a, -b, 2) for a in range(50) for b in range(50)]
    )
    assert len({row[-1] for row in actual}) > 4
