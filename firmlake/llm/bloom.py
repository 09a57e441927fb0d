"""Exact lookups in a large table, using a blocked Bloom filter so that most rows skip the join.

Implemented entirely with DataFrame functions. The filter is a table with one row per 512-bit block.
A key sets one bit in each of its block's eight words, so a probe reads a single row.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from firmlake.storage.scratch import materialize_measured

WORDS = [f"word_{n}" for n in range(8)]
BLOCK_BITS = 64 * len(WORDS)

# The filter is broadcast, so its bit array is capped at 32 MB. Beyond that capacity, more false
# positives reach the exact join, but the result is unchanged.
MAX_BLOCKS = 2**19

# Up to this row count, Spark may broadcast the entries if their stored size allows.
_FEW_ENTRIES = 10_000


class BloomFilterLookup:
    """Materializes ``entries`` and builds a Bloom filter on their ``key`` column, of any type.

    Twelve bits per key give a false positive rate of about 1 in 250.
    """

    def __init__(self, entries: DataFrame, bits_per_key: float = 12):
        stored, metrics = materialize_measured(entries)
        self.entries = (
            stored.hint("shuffle_hash") if metrics["rows"] > _FEW_ENTRIES else stored
        )
        self.blocks = min(
            MAX_BLOCKS, math.ceil(metrics["rows"] * bits_per_key / BLOCK_BITS) or 1
        )
        one = lit(1).cast("long")
        word_aggs = (
            bit_or(call_function("shiftleft", one, _bit_position(n))).alias(word)
            for n, word in enumerate(WORDS)
        )
        self._filter = self._hashed(stored).groupBy("block").agg(*word_aggs)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        block = pmod(xxhash64("bits"), lit(self.blocks))
        return rows.withColumn("bits", xxhash64("key")).withColumn("block", block)

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add a ``possible`` column that is false only if the ``key`` is definitely absent."""
        all_set = reduce(
            and_, (getbit(word, _bit_position(n)) == 1 for n, word in enumerate(WORDS))
        )
        return (
            self._hashed(rows)
            .join(broadcast(self._filter), "block", "left")
            .select(*rows.columns, coalesce(all_set, lit(False)).alias("possible"))
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the entries on ``key``. Supports inner, semi and anti joins."""
        probed = self.probe(rows)
        joined = probed.filter("possible").join(self.entries, "key", how)
        if how == "anti":
            joined = joined.unionByName(probed.filter("NOT possible"))
        return joined.drop("possible")


def _bit_position(word_index: int) -> Column:
    return shiftrightunsigned("bits", 6 * word_index).bitwiseAND(63).cast("int")
