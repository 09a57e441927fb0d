"""Helpers for building and transforming edge tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, stack

from firmlake.operators.skew import skew_join


def star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges from each group's smallest node to the others, avoiding an all-pairs join."""
    hubs = members.groupBy(*group_cols).agg(
        F.min(node_col).alias("src"), count("*").alias("members")
    )
    # Neither side's size is known in advance, so neither may be broadcast.
    spokes = skew_join(members, hubs.filter("members > 1").hint("merge"), group_cols)
    return (
        spokes.select("src", col(node_col).alias("dst")).filter("src != dst").distinct()
    )


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node``, ``neighbour`` and an ``outgoing`` flag."""
    both_directions = stack(lit(2), "src", "dst", lit(True), "dst", "src", lit(False))
    return edges.select(both_directions.alias("node", "neighbour", "outgoing"))


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    """Join a ``nodes`` column to both endpoints as ``src_<value_col>`` and ``dst_<value_col>``."""
    for endpoint in ("src", "dst"):
        endpoint_values = nodes.select(
            col("node").alias(endpoint), col(value_col).alias(f"{endpoint}_{value_col}")
        )
        edges = skew_join(edges, endpoint_values, [endpoint], how)
    return edges
