"""Distributed row numbers and running totals over a global sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from firmlake.storage.scratch import materialize


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by``, allowing a skewed sort key to span multiple partitions.

    Ties are broken by source partition ID. Unlike a random salt, it is stable across task retries,
    so no row is lost or duplicated.
    """
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.repartitionByRange(*order_by, "_origin").drop("_origin")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    weight: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over preceding rows, or a zero-based row number if it is omitted.

    Rows are grouped by ``within``, including null keys. No task has to process a whole group: rows
    are range-partitioned, each range is summed independently, and only the range totals are
    accumulated across ranges. Ties in ``order_by`` are ordered arbitrarily.
    """
    partitioned = range_partition(df, *within, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same ranges.
    partitioned = materialize(partitioned).withColumns(
        {
            "_cell": struct(*within, "_range"),
            "_weight": col(weight) if weight else lit(1),
        }
    )
    offset_window = Window.partitionBy(*(col("_cell")[key] for key in within)).orderBy(
        "_cell._range"
    )
    offsets = (
        partitioned.groupBy("_cell")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            "_cell",
            (F.sum("_total").over(offset_window) - col("_total")).alias("_offset"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        col("_offset") + F.sum("_weight").over(cumulative_window) - col("_weight")
    )
    return partitioned.join(offsets, "_cell").select(
        *df.columns, prefix_sum.alias(output_column)
    )
