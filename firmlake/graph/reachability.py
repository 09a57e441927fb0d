"""Multi-source reachability and shortest path lengths over directed edges.

``seeds`` has the columns ``node`` and ``origin``. Results add ``steps`` and include the seeds
themselves at zero steps. There is no limit on path length.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, zeroifnull

from firmlake.operators.duplicates import deduplicate_by_min
from firmlake.operators.skew import skew_join, tiled_join
from firmlake.session import run_concurrently
from firmlake.storage.scratch import (
    SCRATCH_FORMAT,
    materialize,
    materialize_measured,
    observe_metrics,
    release,
    scratch_path,
)

_FACT = ["node", "origin", "steps"]

# Shortcuts along a cycle double in length every iteration, so cap them above any real path length.
_FARTHER_THAN_ANY_PATH = 2**60


def find_all_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every origin that reaches each node, with the shortest path length."""
    return _propagate_origins(edges, seeds, ["node", "origin"], ["steps"])


def find_nearest_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest origin for each reachable node, breaking ties by smallest origin."""
    return _propagate_origins(edges, seeds, ["node"], ["steps", "origin"])


def find_min_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the smallest origin for each reachable node."""
    return _propagate_origins(edges, seeds, ["node"], ["origin", "steps"])


def _propagate_origins(
    edges: DataFrame, seeds: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Propagate origins until convergence, shortcutting links in each iteration.

    The frontier is expanded along both the links and their shortcuts, which then replace the links.
    Earlier results are only read to identify improved candidates and are never rewritten.
    """
    spark = edges.sparkSession
    results_dir = scratch_path(edges.sparkSession, "reached")
    links = edges.select("src", "dst", lit(1).cast("bigint").alias("length"))
    initial_frontier = seeds.select(
        "node", "origin", lit(0).cast("bigint").alias("steps")
    )

    def read_results(path: str) -> DataFrame:
        return spark.read.schema(initial_frontier.schema).parquet(
            path, recursiveFileLookup=True
        )

    def write_frontier(df: DataFrame, iteration: int) -> tuple[DataFrame, int]:
        observed, observation = observe_metrics(df.select(_FACT))
        observed.write.options(**SCRATCH_FORMAT).parquet(f"{results_dir}/{iteration}")
        return read_results(f"{results_dir}/{iteration}"), observation.get["rows"]

    updates = candidates = initial_frontier
    for iteration in count():
        (frontier, frontier_size), (shortcuts, shortcut_metrics) = run_concurrently(
            spark,
            partial(write_frontier, updates, iteration),
            partial(materialize_measured, _shortcut(links)),
        )
        release(candidates)
        if not frontier_size:
            break
        raw_candidates = _offers(
            frontier, links.union(shortcuts), several_origins="origin" in keys
        )
        if not shortcut_metrics["rows"]:
            write_frontier(raw_candidates, iteration + 1)
            break
        candidates = materialize(deduplicate_by_min(raw_candidates, keys, order_by))
        release(links)
        links = shortcuts
        updates = _filter_improved_candidates(
            candidates, read_results(results_dir), keys, order_by
        )
    release(links, shortcuts)
    return deduplicate_by_min(read_results(results_dir), keys, order_by).select(_FACT)


def _offers(frontier: DataFrame, links: DataFrame, several_origins: bool) -> DataFrame:
    """Expand the frontier along its outgoing links to produce candidate origins and distances."""
    sources = frontier.withColumnRenamed("node", "src")
    if several_origins:
        joined = tiled_join(links, sources, "src")
    else:
        joined = skew_join(links, sources, ["src"])
    return joined.select("dst", "origin", col("steps") + col("length")).toDF(*_FACT)


def _filter_improved_candidates(
    candidates: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the candidates that improve on all ``existing`` results for their keys."""
    matched = existing.join(candidates, list(keys), "semi").withColumn(
        "is_new", lit(False)
    )
    combined = matched.unionByName(candidates.withColumn("is_new", lit(True)))
    return deduplicate_by_min(combined, keys, [*order_by, "is_new"]).filter("is_new")


def _shortcut(links: DataFrame) -> DataFrame:
    """Bypass nodes with an in-degree of at most one (pointer jumping).

    A link out of such a node is rewired to start at its only predecessor, or dropped if it has
    none. This halves every chain and never adds a link, as in Miller and Reif's parallel tree
    contraction.
    """
    predecessors = links.groupBy(col("dst").alias("src")).agg(
        when(F.count("*") == 1, F.min(struct("src", "length"))).alias("only")
    )
    length = col("length") + zeroifnull("only.length")
    return (
        skew_join(links, predecessors, ["src"])
        .select(coalesce("only.src", "src").alias("src"), "dst", length.alias("length"))
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(least(F.min("length"), lit(_FARTHER_THAN_ANY_PATH)).alias("length"))
    )
