"""PageRank with a guaranteed relative error bound for every node."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from firmlake.graph.edges import endpoints, to_bidirectional_edges
from firmlake.operators.skew import skew_join
from firmlake.session import run_concurrently
from firmlake.storage.scratch import materialize, materialize_measured, release

# The weight matrix is squared only while that takes at most this many products per original edge.
_MAX_FILL = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Compute each ``node``'s ``score``: ``1 - damping`` plus its damped incoming contributions.

    A node's score is split evenly across its outgoing edges, which must be distinct. Scores aren't
    normalised, and underestimate the exact solution by a relative error of at most ``tolerance``.

    The solution is the series ``base + W base + W^2 base + ...`` for the weight matrix ``W``. While
    ``W`` stays sparse, each iteration adds the next term to ``base`` and squares ``W``, doubling
    the number of terms covered. After that, each iteration adds one term. Once a term is at most
    ``tolerance * base`` for every node, the remaining terms sum to at most ``tolerance`` times the
    solution.
    """
    source_weights = edges.groupBy("src").agg((damping / count("*")).alias("weight"))
    weights, metrics = materialize_measured(skew_join(edges, source_weights, ["src"]))
    max_products = _MAX_FILL * metrics["rows"]
    initial_score = lit(1 - damping)
    nodes = endpoints(edges).withColumns(
        {"score": initial_score, "base": initial_score, "term": initial_score}
    )
    not_converged = bool_or(col("term") > tolerance * col("base"))
    is_sparse, previous_nodes = True, nodes

    def can_square_weights() -> bool:
        return is_sparse and _count_two_hop_paths(weights) <= max_products

    while True:
        compute_next_term = partial(
            materialize_measured, _add_term(nodes, weights), unsettled=not_converged
        )
        (nodes, metrics), is_sparse = run_concurrently(
            edges.sparkSession, compute_next_term, can_square_weights
        )
        release(previous_nodes)
        previous_nodes = nodes
        if not metrics["unsettled"]:
            return nodes.select("node", "score")
        if is_sparse:
            weights, previous_weights = (
                materialize(_square_weight_matrix(weights)),
                weights,
            )
            release(previous_weights)
            nodes = nodes.withColumns({"base": col("score"), "term": col("score")})


def _add_term(nodes: DataFrame, weights: DataFrame) -> DataFrame:
    edge_terms = skew_join(
        weights, nodes.select(col("node").alias("src"), "term"), ["src"]
    )
    contributions = edge_terms.select("dst", col("weight") * col("term")).toDF(
        "node", "term"
    )
    return (
        nodes.withColumn("term", lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (F.max("score") + F.sum("term")).alias("score"),
            F.max("base").alias("base"),
            F.sum("term").alias("term"),
        )
    )


def _count_two_hop_paths(weights: DataFrame) -> float:
    is_outgoing = col("outgoing")
    path_count = count_if(is_outgoing).cast("double") * count_if(~is_outgoing)
    paths_per_node = (
        to_bidirectional_edges(weights).groupBy("node").agg(path_count.alias("paths"))
    )
    return paths_per_node.agg(F.sum("paths")).first()[0] or 0


def _square_weight_matrix(weights: DataFrame) -> DataFrame:
    first_hop = weights.select("src", col("dst").alias("via"), "weight")
    second_hop = weights.select(
        col("src").alias("via"), "dst", col("weight").alias("onward")
    )
    return (
        skew_join(first_hop, second_hop, ["via"])
        .groupBy("src", "dst")
        .agg(F.sum(col("weight") * col("onward")).alias("weight"))
    )
