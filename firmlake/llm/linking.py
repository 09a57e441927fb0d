"""Find connected components of similar nodes within groups, without enumerating all pairs.

Each task runs a breadth-first search on one tile of a group at a time and emits at most one edge
per member. A small group is a single tile. A large group is split into stripes, with its leader
(the smallest node id) replicated to each, so a cluster of near-duplicates is connected through the
leader in linear time. Only unresolved members, those not yet connected to the leader, are then
compared with all other stripes. No connection is missed, and no task holds more than two stripes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from firmlake.llm.arrays import Ragged
from firmlake.llm.bloom import BloomFilterLookup
from firmlake.operators.skew import skew_join, repartition_for_fanout
from firmlake.storage.scratch import materialize, materialize_measured

# Takes a tile's payloads and returns a matcher: (row, candidate rows) -> mask of similar rows.
MatcherFactory = Callable[[Ragged], Callable[[int, np.ndarray], np.ndarray]]

# First-pass stripes are paired only with the leader, so splitting them by this factor adds no cost.
_REFINEMENT_FACTOR = 8

_TILE_KEYS = ["group", "x", "y"]
_PASSTHROUGH_COLUMNS = ["group", "node", "load", "leader", "stripes"]
_SEARCH_RESULT_SCHEMA = (
    "group long, node long, load double, leader long, stripes long, root long"
)


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, likeness: MatcherFactory
) -> DataFrame:
    """Return edges (``src``, ``dst``) that span the components of each group's similarity graph.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a stripe the node occupies.
    ``payloads`` has one binary ``payload`` per ``node``.
    """
    fingerprint = bit_xor(xxhash64("node")).alias("roll")
    groups = (
        members.groupBy("group")
        .agg(
            F.min("node").alias("leader"),
            _stripes(col("load") * _REFINEMENT_FACTOR).alias("stripes"),
            fingerprint,
        )
        # Deduplicate groups with identical members.
        .groupBy("leader", "stripes", "roll")
        .agg(F.min("group").alias("group"))
    )
    is_leader = col("node") == col("leader")
    own_stripe = array(_assign_stripe("stripes"))
    striped = skew_join(members, groups, ["group"]).select(
        "*",
        explode(
            when(is_leader, _index_range(col("stripes"))).otherwise(own_stripe)
        ).alias("x"),
        lit(0).alias("y"),
        is_leader.alias("settled"),
    )
    is_unresolved = (col("stripes") > 1) & (col("root") != col("leader"))
    roots, metrics = materialize_measured(
        _find_tile_roots(striped, payloads, likeness), loose=count_if(is_unresolved)
    )
    if metrics["loose"]:
        unresolved = materialize(_find_unresolved_groups(roots))
        node_filter = BloomFilterLookup(
            unresolved.select(col("node").alias("key")).distinct()
        )
        payloads = node_filter.probe(payloads.withColumn("key", col("node"))).filter(
            "possible"
        )
        roots = roots.union(
            _find_tile_roots(
                _build_cross_tiles(unresolved), payloads["node", "payload"], likeness
            )
        )
    return (
        roots.filter("node != root")
        .select("root", "node")
        .toDF("src", "dst")
        .distinct()
    )


def _stripes(load: Column) -> Column:
    return ceil(F.sum(least(load, lit(1.0))))


def _assign_stripe(stripe_count_col: str) -> Column:
    return pmod(xxhash64("group", "node"), col(stripe_count_col))


def _index_range(limit: Column) -> Column:
    return sequence(lit(0).cast("long"), limit - 1)


def _find_unresolved_groups(roots: DataFrame) -> DataFrame:
    """Return all members of unresolved groups, with unresolved and settled stripe counts."""
    members = roots.filter("stripes > 1").withColumn(
        "settled", col("root") == col("leader")
    )
    settled_load = col("load") * col("settled").cast("int")
    groups = members.groupBy("group").agg(
        _stripes(col("load") - settled_load).alias("loose_stripes"),
        _stripes(settled_load).alias("settled_stripes"),
    )
    return skew_join(members, groups.filter("loose_stripes > 0"), ["group"])


def _build_cross_tiles(unresolved: DataFrame) -> DataFrame:
    """Build tiles that pair each stripe of unresolved members with every stripe in its group.

    Unresolved stripes have the lowest indices. The leader is excluded because the first pass
    already compared it with every member.
    """
    is_settled = col("settled")
    first_settled = col("loose_stripes")
    own_stripe = when(is_settled, first_settled + _assign_stripe("settled_stripes"))
    num_tiles = when(is_settled, first_settled).otherwise(
        first_settled + col("settled_stripes")
    )
    return (
        repartition_for_fanout(unresolved, "node")
        .withColumn("own", own_stripe.otherwise(_assign_stripe("loose_stripes")))
        .withColumn("other", explode(_index_range(num_tiles)))
        .select(
            *_PASSTHROUGH_COLUMNS,
            least("own", "other").alias("x"),
            greatest("own", "other").alias("y"),
            is_settled.alias("settled"),
        )
    )


def _find_tile_roots(
    tiles: DataFrame, payloads: DataFrame, likeness: MatcherFactory
) -> DataFrame:
    """Find the tile-local component ``root`` of each member that isn't ``settled``."""
    # The leader is replicated to every stripe of its group, which makes it a hot key.
    joined = skew_join(tiles, payloads, ["node"])
    ordered = repartition_for_fanout(joined, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return ordered.mapInArrow(
        partial(_search_tiles, likeness=likeness), _SEARCH_RESULT_SCHEMA
    )


def _search_tiles(
    batches: Iterable[pa.RecordBatch], likeness: MatcherFactory
) -> Iterator:
    for batch in _align_batches_to_tiles(batches):
        payloads = Ragged.of_bytes(batch["payload"])
        is_settled = batch["settled"].to_numpy(zero_copy_only=False)
        roots = np.where(is_settled, batch["leader"], batch["node"])
        for start, end in pairwise([*_tile_starts(batch), len(batch)]):
            _union_similar_rows(
                roots[start:end],
                is_settled[start:end],
                likeness(payloads.between(start, end)),
            )
        yield batch.select(_PASSTHROUGH_COLUMNS).append_column(
            "root", pa.array(roots)
        ).filter(~is_settled)


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    keys = np.stack([batch[name] for name in _TILE_KEYS])
    return [
        0,
        *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
    ]


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no tile crosses a batch boundary."""
    buffered = []
    for batch in batches:
        if last_tile_start := _tile_starts(batch)[-1]:
            yield pa.concat_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _union_similar_rows(
    roots: np.ndarray, is_settled: np.ndarray, matcher: Callable
) -> None:
    """Assign connected rows the same root in place. Visited rows are dropped as candidates."""
    frontier = is_settled.nonzero()[0].tolist()
    unvisited = (~is_settled).nonzero()[0]
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            continue
        row = frontier.pop()
        is_similar = matcher(row, unvisited)
        neighbors = unvisited[is_similar]
        unvisited = unvisited[~is_similar]
        roots[neighbors] = roots[row]
        frontier += neighbors.tolist()
