"""Skew-tolerant running aggregates over each key's ordered rows.

By default this uses a window partitioned by key, as for any previous-version lookup. A skewed key
would overload a single task, so it is split into slices of consecutive rows. Each slice is a
separate window partition, seeded with the aggregate of the preceding slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, get, lit, percentile_approx, when

from firmlake.operators.skew import find_skewed_keys, skew_join
from firmlake.storage.scratch import materialize

ROWS_PER_SLICE = 100_000
MAX_SLICES = 1024

_SLICE = "_slice"
_SEED = "_seed"

# F.min, F.max or F.sum, and the column to aggregate.
RunningAggregate = tuple[Callable[[str], Column], Column]


def _find_slices(rows: DataFrame, order: str, num_slices: int) -> DataFrame:
    """Assign each row a slice index by binary search over the sorted ``_cuts``, then drop them."""
    slice_index = col(_SLICE)
    rows = rows.withColumn(_SLICE, lit(0))
    for step in (2**power for power in reversed(range(num_slices.bit_length()))):
        is_past_boundary = get("_cuts", slice_index + step - 1) < col(order)
        rows = rows.withColumn(
            _SLICE, slice_index + when(is_past_boundary, step).otherwise(0)
        )
    return rows.drop("_cuts")


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and ordered by the numeric or timestamp column ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: str) -> "Sequences":
        """Detect skewed keys and split them into slices at quantiles of ``order``."""
        skewed_keys = find_skewed_keys(rows, keys, ROWS_PER_SLICE)
        if skewed_keys is None:
            return cls(rows, keys, order)
        num_slices = min(
            MAX_SLICES,
            math.ceil(skewed_keys.agg(F.max("count")).first()[0] / ROWS_PER_SLICE),
        )
        quantiles = percentile_approx(
            order, [i / num_slices for i in range(1, num_slices)]
        )
        boundaries = (
            skew_join(rows, skewed_keys, keys, "semi")
            .groupBy(*keys)
            .agg(quantiles.alias("_cuts"))
        )
        sliced = _find_slices(
            skew_join(rows, materialize(boundaries), keys, "left"), order, num_slices
        )
        return cls(sliced, keys, order)

    def with_earlier(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add a column per aggregate over the key's preceding rows; null for the first row."""
        return self._running(aggregates, asc)

    def with_later(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add a column per aggregate over the key's following rows; null for the last row."""
        return self._running(aggregates, desc)

    def result(self) -> DataFrame:
        """Return the rows with the aggregate columns added so far."""
        return self.rows.drop(_SLICE)

    def _running(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> "Sequences":
        def aggregate_preceding(
            rows: DataFrame, partition_cols: Sequence[str], *order_cols: Column
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return rows.withColumns(
                {name: expr.over(preceding) for name, expr in agg_exprs.items()}
            )

        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        values = self.rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        if _SLICE not in values.columns:
            return replace(
                self, rows=aggregate_preceding(values, self.keys, direction(self.order))
            )

        slice_keys = [*self.keys, _SLICE]
        slice_aggs = values.groupBy(*slice_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        seeds = aggregate_preceding(
            slice_aggs, self.keys, direction(_SLICE)
        ).withColumn(_SEED, lit(True))
        seeded = values.withColumn(_SEED, lit(False)).unionByName(
            seeds, allowMissingColumns=True
        )
        aggregated = aggregate_preceding(
            seeded, slice_keys, desc(_SEED), direction(self.order)
        )
        return replace(self, rows=aggregated.filter(~col(_SEED)).drop(_SEED))
