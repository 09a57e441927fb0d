"""Deterministic shuffling of a corpus into shards balanced by row count.

Documents are numbered in order of their identity columns, and a keyed permutation maps each row
number to a position. The permutation needs no lookup table, so a data loader can compute the row in
any slot of any shard from just the seed and the row count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
)

from firmlake.llm.arrays import mix64, generate_seeds
from firmlake.llm.bloom import BloomFilterLookup
from firmlake.llm.documents import pack_documents
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.operators.skew import skew_join
from firmlake.storage.scratch import materialize, materialize_measured

ROWS_PER_PART = 100_000
# Keys with more rows than this are hot keys, whose rows are numbered across multiple tasks.
COPIES_PER_TASK = 1_000

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``.

    A balanced Feistel network permutes a domain rounded up to a power of four. Out-of-range values
    are permuted again until they are in range (cycle walking), averaging fewer than four passes.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, generate_seeds(_FEISTEL_ROUNDS, self.seed))

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, generate_seeds(_FEISTEL_ROUNDS, self.seed)[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie between 0 and {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        pending = np.arange(len(values))
        while len(pending):
            left, right = np.divmod(values[pending], 2**half_bits)
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) >> (64 - half_bits))
            # Undo the final swap so that reversing the round keys inverts the permutation.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within each shard.

    Shard row counts differ by at most one. The result depends on the documents and the seed, not
    on storage layout or partitioning. Every row gets a unique position, even with a null id or
    text; rows with the same id and text are ordered arbitrarily. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = pack_documents(docs)
    key_counts, metrics = materialize_measured(
        rows.groupBy("key").count(),
        total=F.sum("count"),
        crowds=count_if(_is_hot_key()),
    )
    permutation = FeistelPermutation(metrics["total"] or 0, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    starts = with_exclusive_prefix_sum(key_counts, "before", ["key"], weight="count")
    numbered = (
        _assign_row_numbers_skewed if metrics["crowds"] else _assign_row_numbers
    )(rows, starts)
    permuted = numbered.select("row", permute("number").alias("position"))
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return permuted.select(
        *passthrough_cols,
        (col("position") % num_shards).cast("int").alias("shard"),
        call_function("div", col("position"), lit(num_shards)).alias("slot"),
    )


def _is_hot_key() -> Column:
    return col("count") > COPIES_PER_TASK


def _assign_row_numbers(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Assign each ``row`` a global ``number``, starting from its key's ``before`` offset."""
    index_in_key = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    return rows.join(starts, "key").select(
        "row", (col("before") + index_in_key).alias("number")
    )


def _assign_row_numbers_skewed(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Number rows like :func:`_assign_row_numbers`, splitting hot keys across window partitions."""
    starts = materialize(starts)
    hot_keys = BloomFilterLookup(starts.filter(_is_hot_key()).select("key", "before"))
    # The generated ids depend on row order, so materialize them before they are used.
    row_id = monotonically_increasing_id()
    hot_rows = materialize(hot_keys.join(rows, "semi").withColumn("ticket", row_id))
    indexed_hot_rows = with_exclusive_prefix_sum(
        hot_rows, "copy", ["ticket"], within=["key"]
    )
    numbered_hot_rows = skew_join(
        indexed_hot_rows, hot_keys.entries, ["key"]
    ).selectExpr("row", "before + copy")
    return _assign_row_numbers(hot_keys.join(rows, "anti"), starts).union(
        numbered_hot_rows
    )


def write_shards(
    sharded_docs: DataFrame, folder: str, rows_per_part: int = ROWS_PER_PART
) -> None:
    """Write the output of :func:`assign_shards` to ``shard=<s>/shard_part=<p>``, sorted by slot.

    Part ``p`` starts at slot ``p * rows_per_part``, so multiple tasks can write each shard.
    """
    shard_part = call_function("div", col("slot"), lit(rows_per_part))
    (
        sharded_docs.withColumn("shard_part", shard_part)
        .repartition("shard", "shard_part")
        .sortWithinPartitions("shard", "shard_part", "slot")
        .write.partitionBy("shard", "shard_part")
        .parquet(folder)
    )
