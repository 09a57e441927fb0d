"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from firmlake.storage.scratch import materialize

TILE_SIDE = 1024
ROWS_PER_TASK = 500_000

_ROUTE = "_route"


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed
    partitions of ``rows`` across tasks. Splitting requires the join to have its own shuffles,
    which is not the case next to an aggregation on the same key. Adding a hash of the key to the
    join keys forces those shuffles.
    """
    key_hash = xxhash64(*keys)
    hashed = rows.withColumn(_ROUTE, key_hash)
    return hashed.join(lookup.withColumn(_ROUTE, key_hash), [_ROUTE, *keys], how).drop(
        _ROUTE
    )


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with more than ``max_rows`` rows and their ``count``; None if there are none."""
    skewed_keys = rows.groupBy(*keys).count().filter(col("count") > max_rows)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def prune_singleton_groups(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop single-row groups and add ``group_size``, an upper bound on each group's row count.

    Groups are counted by their 64-bit hash, which is much cheaper to shuffle than names. A rare
    collision merges two counts, so a singleton may be kept, but a larger group is never dropped.
    """
    hashed = members.withColumn("_group", xxhash64(*group_cols))
    group_sizes = hashed.groupBy("_group").agg(count("*").alias("group_size"))
    multi_row_groups = materialize(group_sizes.filter(col("group_size") > 1))
    return hashed.join(multi_row_groups, "_group").drop("_group")


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows before a fan-out, which AQE would otherwise run in a single task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def spread_by_size(rows: DataFrame, expected: int, *keys: str) -> DataFrame:
    """Repartition according to the ``expected`` output row count, to keep task size bounded."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, expected // ROWS_PER_TASK + 1), *keys)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    AQE only considers a join's input size, so it leaves such a key's Cartesian product to one task.
    This salts both sides to split the product into tiles, which are distributed across tasks.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    salt_counts = struct(
        ceil(left_count / TILE_SIDE).alias("_x"),
        ceil(right_count / TILE_SIDE).alias("_y"),
    )
    needs_tiling = (left_count * right_count > TILE_SIDE**2) & (
        least(left_count, right_count) > 1
    )
    skewed_keys = (
        tagged_keys.groupBy(key)
        .agg(when(needs_tiling, salt_counts).alias("_stripes"))
        .dropna()
    )
    if skewed_keys.isEmpty():
        return skew_join(left, right, [key])
    skewed_keys, tile_keys = materialize(skewed_keys), [key, "_x", "_y"]

    def add_salts(rows: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"_stripes.{axis}", lit(1)) for axis in (salt_axis, replica_axis)
        )
        return skew_join(rows, skewed_keys, [key], "left").select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), num_salts).alias(salt_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )

    salted_left = repartition_for_fanout(add_salts(left, "_x", "_y"), *tile_keys)
    return salted_left.join(add_salts(right, "_y", "_x").hint("merge"), tile_keys).drop(
        "_x", "_y"
    )


def generate_tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Generate the pairs ``a < b`` of ``member_col`` values in each group, for pairwise reports.

    ``members`` must have a ``group_size`` column. A large group's self-join is split into tiles of
    about ``tile_side`` squared pairs, so that no single task holds or pairs the whole group.
    """
    num_salts = ceil(col("group_size") / tile_side)
    salt = pmod(xxhash64(member_col), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left = members.select(
        *group_cols, salt.alias("x"), all_salts.alias("y"), col(member_col).alias("a")
    )
    right = members.select(
        *group_cols, all_salts.alias("x"), salt.alias("y"), col(member_col).alias("b")
    )
    tile_keys = [*group_cols, "x", "y"]
    # Force a sort-merge join: the optimiser ignores the tiles' fan-out and might broadcast them.
    pairs = repartition_for_fanout(left, *tile_keys).join(
        right.hint("merge"), tile_keys
    )
    return pairs.filter(col("a") < col("b")).drop("x", "y")
