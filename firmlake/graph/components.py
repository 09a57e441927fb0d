"""Weakly and strongly connected components."""

import math
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from firmlake.graph.edges import endpoints, to_bidirectional_edges, with_endpoint_values
from firmlake.graph.reachability import find_min_origins
from firmlake.graph.union_find import local_winners
from firmlake.operators.skew import skew_join
from firmlake.storage.scratch import materialize, materialize_measured, release

# Number of edges a task processes at a time, which needs a few dozen megabytes of memory.
EDGES_PER_TASK = 200_000

# Keep trimming while each iteration removes more than this fraction of the edges.
_USEFUL_TRIM = 0.05


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node gets a random
    priority (``lot``) and merges into the minimum-priority node connected to it within a task's
    edges, which covers at least its neighbours. Each iteration removes a constant fraction of the
    nodes, so the iteration count is logarithmic regardless of graph diameter, and the edges of
    high-degree nodes are reduced map-side. Node ids must be of an atomic type, such as a string
    or a number.
    """
    merges, to_release = [], []
    for salt in count():
        edges, metrics = materialize_measured(edges)
        release(*to_release)
        to_release = [edges]
        num_partitions = max(1, math.ceil(metrics["rows"] / EDGES_PER_TASK))
        merges.append(
            materialize(_find_merge_targets(edges.coalesce(num_partitions), salt))
        )
        if num_partitions == 1:
            break
        component_cols = ("src_component", "dst_component")
        edges = (
            with_endpoint_values(edges, merges[-1], "component")
            .select(
                least(*component_cols).alias("src"),
                greatest(*component_cols).alias("dst"),
            )
            .filter("src != dst")
            .distinct()
        )
    release(*to_release)
    components = reduce(_compose_merges, reversed(merges))
    return materialize(components) if len(merges) > 1 else components


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in one contraction step."""
    priorities = [
        xxhash64(lit(salt), endpoint).alias(f"{endpoint}_lot")
        for endpoint in ("src", "dst")
    ]
    node_type = dict(edges.dtypes)["src"]
    contract_partition = partial(local_winners, max_edges=EDGES_PER_TASK)
    return (
        edges.select("src", "dst", *priorities)
        .mapInArrow(
            contract_partition, f"node {node_type}, lot bigint, holder {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("lot", "holder"))["holder"].alias("component"))
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_join(earlier, later.toDF("component", "final"), ["component"], "left")
    return joined.select("node", coalesce("final", "component").alias("component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with its strongly connected ``component``.

    ``edges`` must not contain self-loops. Each node gets a random priority, and the minimum is
    propagated forward and backward. A node with equal forward and backward labels is in the same
    component as that label's source node. No cycle joins nodes that differ in either label, so
    edges between them are removed and the remaining graph is searched again with new priorities.
    """
    assignments = [
        edges.select(col("src").alias("node"), col("src").alias("component")).limit(0)
    ]
    for salt in count():
        edges, edge_count = _trim_sources_and_sinks(edges)
        if not edge_count:
            break
        colours = materialize(_assign_colours(edges, salt))
        resolved = colours.filter("colour.ahead = colour.behind")
        assignments.append(
            resolved.select("node", col("colour.ahead.holder").alias("component"))
        )
        edges = (
            with_endpoint_values(
                edges, colours.filter("colour.ahead != colour.behind"), "colour"
            )
            .filter("src_colour = dst_colour")
            .select("src", "dst")
        )
    # A root is always assigned to its own component; it is on a cycle only if others share it.
    non_roots = reduce(DataFrame.union, assignments).filter("node != component")
    return non_roots.union(non_roots.select("component", "component").distinct())


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop the edges of source and sink nodes, which cannot be on a cycle."""
    edges, metrics = materialize_measured(edges)
    previous_count = float("inf")
    while 0 < metrics["rows"] < previous_count * (1 - _USEFUL_TRIM):
        previous_count = metrics["rows"]
        internal_nodes = (
            to_bidirectional_edges(edges)
            .groupBy("node")
            .agg((F.min("outgoing") != F.max("outgoing")).alias("passable"))
            .filter("passable")
        )
        trimmed_edges = with_endpoint_values(edges, internal_nodes, "passable").select(
            "src", "dst"
        )
        trimmed_edges, metrics = materialize_measured(trimmed_edges)
        release(edges)
        edges = trimmed_edges
    return edges, metrics["rows"]


def _assign_colours(edges: DataFrame, salt: int) -> DataFrame:
    """Colour each node by its minimum upstream (``behind``) and downstream (``ahead``) priority."""

    def directed_node(col_name: str) -> Column:
        return struct(col(col_name).alias("id"), "outgoing")

    # Use the disjoint union of the graph and its transpose so one traversal covers both directions.
    combined_edges = (
        to_bidirectional_edges(edges)
        .select(directed_node("node"), directed_node("neighbour"))
        .toDF("src", "dst")
    )
    node_id = col("node.id")
    priority = struct(
        xxhash64(lit(salt), node_id).alias("lot"), node_id.alias("holder")
    )
    min_origins = find_min_origins(
        combined_edges, endpoints(combined_edges).withColumn("origin", priority)
    )
    is_forward = col("node.outgoing")
    origin = col("origin")
    colour = struct(
        F.max(when(is_forward, origin)).alias("behind"),
        F.max(when(~is_forward, origin)).alias("ahead"),
    )
    return min_origins.groupBy(col("node.id").alias("node")).agg(colour.alias("colour"))
