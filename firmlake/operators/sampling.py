"""Deterministic sampling for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, row_number, sha2, substring

from firmlake.schemas import KEY

# Hash prefix length in hex digits, which splits each stratum into 16 ** 3 ranges.
_RANGE_DIGITS = 3


def stratified_sample(
    companies: DataFrame, stratum: str, one_in_n: int = 100
) -> DataFrame:
    """Sample one in every ``one_in_n`` companies per stratum, rounding up, in SHA-256 key order.

    Adds ``draw_no``, ``stratum_size`` and a ``weight`` that scales the sample to the population.
    To avoid sorting a whole stratum, row counts per hash range give each range's offset. Only the
    ranges that start within the quota are ranked, each independently.
    """
    hashed = companies.withColumn("ticket", sha2(KEY, 256))
    hashed = hashed.withColumn("range", substring("ticket", 1, _RANGE_DIGITS))
    stratum_window = Window.partitionBy(stratum)
    sampled_ranges = (
        hashed.groupBy(stratum, "range")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", ceil(col("stratum_size") / one_in_n))
        .withColumn(
            "offset",
            F.sum("count").over(stratum_window.orderBy("range")) - col("count"),
        )
        .filter(col("offset") < col("quota"))
    )
    range_window = Window.partitionBy(stratum, "range").orderBy("ticket")
    return (
        hashed.join(sampled_ranges, [stratum, "range"])
        .withColumn("draw_no", col("offset") + row_number().over(range_window))
        .filter(col("draw_no") <= col("quota"))
        .withColumn("weight", col("stratum_size") / col("quota"))
        .select(*companies.columns, "draw_no", "stratum_size", "weight")
    )
