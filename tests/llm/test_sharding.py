"""Tests that the shuffle is a reproducible permutation and shards are balanced with contiguous slots."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from firmlake.llm.sharding import FeistelPermutation, assign_shards, write_shards
from firmlake.session import session_settings
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents

ROWS = [(3 * n, "a copy" if n % 3 else f"text {n}", "web") for n in range(203)]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025, 70_000])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=size)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert (np.sort(positions) == indices).all()
    assert (permutation.numbers(positions) == indices).all()


def test_permutation_is_uniform_and_uncorrelated_without_lookup_table():
    first, second = (
        FeistelPermutation(10**13, seed).positions(np.arange(9999)) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([first, second, np.roll(first, 1)]) - np.eye(3)).max() < 0.04
    )
    assert np.bincount(first // 10**12).min() > 880
    with pytest.raises(ValueError):
        FeistelPermutation(5).positions([5])


def test_shard_assignment_follows_id_rank_regardless_of_partitioning(spark):
    positions = (
        FeistelPermutation(len(ROWS), seed=5).positions(np.arange(len(ROWS))).tolist()
    )
    expected = [
        (*row, position % 8, position // 8) for row, position in zip(ROWS, positions)
    ]
    for docs in (
        documents(spark, ROWS),
        documents(spark, ROWS[::-1]).repartition(7, "text"),
    ):
        assert_same_rows(assign_shards(docs, 8, seed=5), expected)


def test_edge_case_rows_get_unique_shard_slots(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    assigned = assign_shards(docs, 3)
    expected_slots = [(n % 3, n // 3) for n in range(len(EDGE_CASE_ROWS))]
    assert_same_rows(assigned.select("shard", "slot"), expected_slots)
    assert_same_rows(assigned.drop("shard", "slot"), docs.drop("shard", "slot"))


def test_heavily_duplicated_rows_are_numbered_across_multiple_partitions(spark):
    rows = [(None, "no id", "web")] * 6000 + ROWS + [(9999, "the last", "web")] * 1500
    positions = FeistelPermutation(len(rows)).positions(np.arange(len(rows))).tolist()
    expected = [
        (*row, position % 8, position // 8) for row, position in zip(rows, positions)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assigned = assign_shards(documents(spark, rows), 8)
        actual = collect_tuples(assigned.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert np.bincount([row[-1] for row in actual]).max() < 4000


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 2),
        str(tmp_path / "out"),
        rows_per_part=40,
    )
    part_files = sorted((tmp_path / "out/shard=1").glob("*/*.parquet"))
    slots = [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert len(part_files) == 3 and slots == list(range(101))


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 8)) == []
