"""Check that distributed prefix sums match a sequential pass over the sorted rows."""

from collections import Counter

from pyspark.sql.functions import desc, lit, spark_partition_id

from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.session import session_settings
from tests.helpers import assert_same_rows, make_df, collect_tuples


def test_skewed_group_is_summed_across_partitions(spark):
    rows = [(None if n % 3 else n % 4, n, n % 5) for n in range(900)]
    totals, expected = Counter(), []
    for group, n, weight in reversed(rows):
        expected.append((group, n, weight, totals[group]))
        totals[group] += weight
    df = make_df(spark, "team int, n int, weight int", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        summed_df = with_exclusive_prefix_sum(
            df, "before", [desc("n")], "weight", within=["team"]
        )
        actual = collect_tuples(summed_df.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual if row[0] is None}) > 2


def test_rows_are_numbered_from_zero(spark):
    numbered_df = with_exclusive_prefix_sum(
        make_df(spark, "k string", zip("cabb")), "number", ["k"]
    )
    assert_same_rows(numbered_df, zip("abbc", range(4)))


def test_tied_rows_are_numbered_across_partitions(spark):
    tied_df = spark.range(900, numPartitions=6).select(lit("same").alias("k"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_exclusive_prefix_sum(tied_df, "number", ["k"])
        row_numbers, partition_ids = zip(
            *collect_tuples(numbered_df.select("number", spark_partition_id()))
        )
    assert sorted(row_numbers) == list(range(900)) and len(set(partition_ids)) > 2
