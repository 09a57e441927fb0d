"""Force hot-key code paths with low thresholds and check that results are unchanged."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from firmlake.operators import sequences
from firmlake.operators.lookup import PointInTimeLookup
from firmlake.operators.skew import (
    prune_singleton_groups,
    skew_join,
    generate_tiled_pairs,
)
from firmlake.queries import (
    analytics,
    analytics_sql,
    common_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
)
from firmlake.session import session_settings
from firmlake.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    make_df,
    run_sql,
    collect_tuples,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (history.history_change_log, history_sql.HISTORY_CHANGE_LOG),
        (history.history_integrity_audit, history_sql.HISTORY_INTEGRITY_AUDIT),
        (history.history_repair, history_sql.HISTORY_REPAIR),
        (analytics.top_capital_increases, analytics_sql.TOP_CAPITAL_INCREASES),
        (feeds.stream_partner_company_match, feeds_sql.STREAM_PARTNER_COMPANY_MATCH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_slicing_hot_keys_preserves_results(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 2)
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, statement))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (history.history_merge_restart, history_sql.HISTORY_MERGE_RESTART),
        (history.history_merge_with_removals, history_sql.HISTORY_MERGE_WITH_REMOVALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_skewed_history_is_merged_without_window_functions(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr("firmlake.plans.history.MOST_ACTIVE_VERSIONS", 1)
    monkeypatch.delattr("firmlake.operators.history_merge._compare_by_window")
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, statement))


def test_hot_key_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 100)
    key = when(col("id") < 6000, -1).otherwise(col("id"))
    skewed_df = spark.range(9000).withColumn("key", key)
    with session_settings(spark, NO_COALESCING):
        running_counts = sequences.Sequences.of(skewed_df, ["key"], "id").with_earlier(
            n=(F.sum, lit(1))
        )
        result_df = running_counts.result().select(
            "id", "key", "n", spark_partition_id()
        )
        hot_key_rows = collect_tuples(result_df.filter("key = -1"))
    assert sorted((row[0], row[2] or 0) for row in hot_key_rows) == [
        (n, n) for n in range(6000)
    ]
    assert len({row[-1] for row in hot_key_rows}) > 4


@pytest.mark.parametrize("short_history", [0, 2])
def test_interval_tree_lookup_matches_reference_sql(spark, any_dir, short_history):
    lookup = PointInTimeLookup(
        read_table(spark, any_dir, "empresas_historico"), short_history
    )
    result_df = lookup.answer(read_table(spark, any_dir, "consultas"))
    assert_same_rows(result_df, run_sql(any_dir, common_sql.ANSWERED_REQUESTS))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys, how):
    key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    joined_df = skew_join(
        skewed_df, skewed_df.filter("key < 30000").groupBy("key").count(), ["key"], how
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, low_threshold_conf):
        assert "skew=true" in get_final_plan(joined_df.groupBy("key").max(), capsys)


def test_tiling_emits_each_pair_once_and_splits_large_group_across_partitions(spark):
    members = [(0, n) for n in range(60)]
    members += [(random.Random(n).randrange(1, 30), n) for n in range(60)]
    groups_df = prune_singleton_groups(
        make_df(spark, "team int, member int", members), ["team"]
    )
    pairs_df = generate_tiled_pairs(groups_df, ["team"], "member", tile_side=7)
    actual = collect_tuples(pairs_df.withColumn("task", spark_partition_id()))
    expected = [
        (t, a, b) for (t, a), (u, b) in combinations(sorted(members), 2) if t == u
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({partition_id for team, *_, partition_id in actual if team == 0}) > 4
