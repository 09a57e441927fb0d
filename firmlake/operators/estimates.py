"""Approximate aggregations using sketches, which take one pass and shuffle only summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from firmlake.operators.cleaning import normalise_partners
from firmlake.schemas import KEY, MONTH

PERCENTILES = (10, 25, 50, 75, 90, 99)

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_REGISTER_BITS = 14

# Partial sketches are pre-merged in this many groups, so no single task receives all of them.
_MERGE_GROUPS = 64


def estimate_distinct_partners(bronze_partners: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct companies and partners per month.

    ``partners_so_far`` is the cumulative estimate of distinct partners.
    """
    # The length prefix prevents a name with a null document from colliding with another pair.
    name_length = length("nome_socio").cast("string")
    partner_key = concat_ws(" ", name_length, "nome_socio", "documento_socio")
    # An unpartitioned window is safe here: its input has only one row per month.
    cumulative_window = Window.orderBy(MONTH)
    return (
        normalise_partners(bronze_partners)
        .groupBy(MONTH)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(KEY, _REGISTER_BITS).alias("keys"),
            hll_sketch_agg(partner_key, _REGISTER_BITS).alias("names"),
        )
        .select(
            MONTH,
            "row_count",
            hll_sketch_estimate("keys").alias("companies"),
            hll_sketch_estimate("names").alias("partners"),
            hll_sketch_estimate(hll_union_agg("names").over(cumulative_window)).alias(
                "partners_so_far"
            ),
        )
    )


def estimate_capital_quantiles(
    companies: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate capital percentiles per size class, within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "capital_social", probabilities, math.ceil(1 / rank_error)
    )
    capital_by_percentile = map_from_arrays(lit(list(percentiles)), "amounts")
    return (
        companies.filter(col("capital_social").isNotNull())
        .groupBy("cod_porte")
        .agg(count("*").alias("companies"), quantiles.alias("amounts"))
        .select("*", explode(capital_by_percentile).alias("percentile", "capital"))
        .select("cod_porte", "percentile", "companies", "capital")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find the values of the given string columns that occur in at least ``min_share`` of rows.

    The frequent-items sketch is sized to keep its error below a quarter of ``min_share`` for any
    input. Filtering at three quarters of ``min_share`` therefore gives no false negatives and
    excludes every value whose true frequency is below half of ``min_share``.
    """
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", col("value"), lit(max_tracked))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .unpivot("merge_group", list(columns), "column_name", "value")
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(
            "column_name", "total", inline(top_items).alias("value", "estimated_rows")
        )
        .filter(col("value").isNotNull())
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total"))
        .drop("total")
    )
