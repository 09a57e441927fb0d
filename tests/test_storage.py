"""Tests for versioned tables, upserts, clustering, compaction and scratch storage."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2

from firmlake.session import session_settings
from firmlake.storage import scratch
from firmlake.storage.files import Folder
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.layout import CompactionReport, cluster, cluster_by_key, compact
from firmlake.storage.table import MissingTableError, SchemaMismatchError
from tests.helpers import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k string, n int", values)


def list_data_files(table) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles()]


def test_reading_missing_table_raises(lake):
    assert not lake.table("t").exists()
    with pytest.raises(MissingTableError):
        lake.table("t").read()


def test_table_supports_self_overwrite_and_time_travel(lake, rows):
    table = lake.table("t")
    table.replace(rows(("a", 1)), label="2025-01")
    table.replace(table.read().select(col("n") + 1), label="2025-02")
    assert collect_tuples(table.read()) == [(2,)]
    assert collect_tuples(table.read("2025-01")) == [("a", 1)]
    with pytest.raises(MissingTableError):
        table.read("2025-03")


def test_uncommitted_rows_are_never_read(lake, rows):
    table = lake.table("t", "k")
    table.replace(rows(("a", 1)))
    uncommitted_batch = table.stage(rows(("a", 2)))
    table.append(rows(("a", 3)))
    with pytest.raises(FileExistsError):
        table.commit(uncommitted_batch)
    assert_same_rows(table.read(), [("a", 1), ("a", 3)])


def test_partition_overwrite_preserves_files_in_other_partitions(lake, rows):
    table = lake.table("t", "k")
    table.replace(rows(("01", 1), ("a/b=c: d", 2), (None, 3), ("gone", 4)))
    files_before = set(table.read().inputFiles())
    version = table.replace_partitions(rows(("a/b=c: d", 5)), ["a/b=c: d", "gone"])
    assert_same_rows(table.read(), [("01", 1), ("a/b=c: d", 5), (None, 3)])
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert version.changed_since(1) == ["a/b=c: d", "gone"]


def test_staged_series_commits_as_consecutive_versions(lake, rows):
    table = lake.table("t")
    batches = table.stage_series(
        rows(("a", 1), ("c", 2), ("c", 3), ("z", 4)), "k", ["a", "b", "c"]
    )
    assert [batch.rows for batch in batches] == [1, 0, 2] and not table.exists()
    with pytest.raises(ValueError, match="needs version 1"):
        table.replace_with(batches[2])
    for label, batch in zip("abc", batches):
        table.replace_with(batch, label=label)
    assert [sorted(collect_tuples(table.read(label))) for label in "abc"] == [
        [(1,)],
        [],
        [(2,), (3,)],
    ]


def test_unused_folders_excludes_retained_versions(lake, rows):
    table = lake.table("t", "k")
    first_version = table.replace(rows(("a", 1), ("b", 2)))
    uncommitted_batch = table.stage(rows(("a", 3)))
    table.replace_partitions(rows(("a", 4)), ["a"])
    table.stage(rows(("a", 5)))
    orphan_path = f"{table.path}/{uncommitted_batch.folders[0].removesuffix('/k=a')}"
    assert table.unused_folders(keep_versions=2) == [orphan_path]
    assert table.unused_folders(keep_versions=1) == [
        f"{table.path}/{first_version.folders[0]}",
        orphan_path,
    ]


def test_clustering_writes_sorted_files_with_disjoint_key_ranges_per_partition(
    spark, lake
):
    table = lake.table("t", "part")
    df = spark.range(6000).selectExpr("string(id % 2) AS part", "xxhash64(id) AS k")
    table.replace(df)
    cluster(table, "k", target_bytes=10_000)
    assert_same_rows(table.read(), df)
    for partition in ("part=0", "part=1"):
        paths = [
            path for path in list_data_files(table) if path.parent.name == partition
        ]
        keys_per_file = sorted(
            pq.ParquetFile(path).read()["k"].to_pylist() for path in paths
        )
        assert len(keys_per_file) > 1
        assert all(
            prev < curr
            for prev, curr in pairwise(key for keys in keys_per_file for key in keys)
        )


@pytest.mark.parametrize("copies", [300, 1000])
def test_skewed_key_does_not_create_oversized_multi_key_files(lake, rows, copies):
    df = rows(
        *((f"{n:04d}", n) for n in range(1000)), *[("0480", 0)] * copies, (None, 0)
    )
    table = lake.table("t")
    table.replace(cluster_by_key(df, 8, ["k"]))
    assert_same_rows(table.read(), df)
    key_arrays = (
        pq.ParquetFile(path).read()["k"].fill_null("")
        for path in list_data_files(table)
    )
    keys_per_file = sorted(keys.to_pylist() for keys in key_arrays)
    assert all(prev[-1] < curr[0] for prev, curr in pairwise(keys_per_file))
    assert all(
        len(keys) <= 2 * (1001 + copies) / 8 or len(set(keys)) == 1
        for keys in keys_per_file
    )


def test_empty_table_preserves_schema(lake, rows):
    table = lake.table("t", "k")
    assert table.replace(rows()).rows_written == 0
    assert table.read().dtypes == rows().dtypes and table.read().isEmpty()


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(lake, rows):
    table = lake.table("t")
    table.replace(rows(("a", 1)))
    files_before = set(table.read().inputFiles())
    evolved_df = rows(("b", 2)).withColumn("extra", lit("x"))
    with pytest.raises(SchemaMismatchError):
        table.append(evolved_df)
    with pytest.raises(SchemaMismatchError):
        table.append(evolved_df.withColumn("n", lit("text")), allow_new_columns=True)
    table.append(evolved_df, allow_new_columns=True)
    assert_same_rows(table.read(), [("a", 1, None), ("b", 2, "x")])
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize("max_layers", [2, 16])
def test_upsert_replaces_all_rows_for_key_and_ignores_replays(
    spark, tmp_path, rows, max_layers
):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_layers)
    table.upsert(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)), "1")
    table.upsert(
        rows(("a", 3), ("b", 0)).withColumn("gone", col("n") == 0), "2", deleted="gone"
    )
    table.upsert(rows((None, 4), ("c", 1), ("c", 2)), "3")
    for replayed_label in ("1", "3"):
        table.upsert(rows(("b", 9)), replayed_label)
    assert_same_rows(table.read(), [("a", 3), (None, 4), ("c", 1), ("c", 2)])
    assert len(table.layers.latest().folders) <= max_layers


def test_compaction_packs_files_to_target_size_within_partitions(spark, lake):
    table = lake.table("t", "part")
    target_bytes = 200_000
    payload_col = sha2(col("id").cast("string"), 256).alias("payload")
    partition_col = (col("id") % 2).alias("part")
    df = spark.range(0, 20_000, 1, 20).select(partition_col, lit("hot"), payload_col)
    table.replace(df, label="2025-01")
    report = compact(table, target_bytes)
    version = table.latest()
    file_sizes = [path.stat().st_size for path in list_data_files(table)]
    assert report == CompactionReport(40, len(file_sizes)) and len(file_sizes) <= 20
    assert max(file_sizes) <= 1.1 * target_bytes
    assert version.label == "2025-01" and not version.changed_since(1)
    assert_same_rows(table.read(), df)
    assert compact(table, target_bytes) == CompactionReport(
        len(file_sizes), len(file_sizes)
    )
    assert table.latest() == version


def test_compaction_uses_individual_file_sizes(spark, lake):
    table = lake.table("t")
    small_df = spark.range(0, 9000, 1, 9)
    large_df = spark.range(9000, 60_000, 1, 1)
    df = small_df.union(large_df).select(
        sha2(col("id").cast("string"), 256).alias("payload")
    )
    table.replace(df)
    *small_files, largest_file = sorted(
        list_data_files(table), key=lambda path: path.stat().st_size
    )
    assert compact(table, int(3.5 * small_files[0].stat().st_size)) == CompactionReport(
        10, 4
    )
    assert pq.ParquetFile(largest_file).read() in [
        pq.ParquetFile(f).read() for f in list_data_files(table)
    ]
    assert table.unused_folders(keep_versions=1) == [
        f"{table.path}/{largest_file.parent.name}"
    ]
    assert_same_rows(table.read(), df)
    assert compact(table) == CompactionReport(4, 1)
    assert_same_rows(table.read(), df)


def test_compaction_preserves_partition_of_skipped_files(spark, lake):
    table = lake.table("t", "part")
    df = (
        spark.range(0, 20, 1, 2)
        .union(spark.range(0, 9000, 1, 1))
        .withColumn("part", lit(""))
    )
    table.replace(df)
    assert compact(table, 5000) == CompactionReport(3, 2)
    assert len(table.latest().partitions) == 1
    assert_same_rows(table.read(), df)


def test_compaction_commits_whole_folders_and_skips_folders_with_only_large_files(
    spark, lake
):
    table = lake.table("t")
    large_df = spark.range(0, 18_000, 1, 2)
    (skipped_folder,) = table.replace(large_df).folders
    version_before = table.append(large_df.union(spark.range(0, 20, 1, 2)))
    assert compact(table, 5000) == CompactionReport(6, 5)
    assert set(table.latest().folders) == {
        path.parent.name for path in list_data_files(table)
    }
    assert skipped_folder in table.latest().folders
    assert_same_rows(table.read(), table.read_version(version_before))


def test_exceeding_max_layers_compacts_to_current_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_layers=2)
    table.upsert(spark.range(9000), "0")
    first_version = table.layers.latest()
    for n in range(1, 5):
        table.upsert(
            spark.range(n, n + 1).withColumn("gone", lit(True)), str(n), deleted="gone"
        )
    assert (len(table.layers.latest().folders), table.layers.latest().label) == (1, "4")
    assert table.layers.read().count() == table.read().count() == 8996
    assert_same_rows(table.read(), spark.range(9000).filter("id NOT BETWEEN 1 AND 4"))
    assert table.layers.read_version(first_version).count() == 9000


def test_only_scratch_results_can_be_released(spark, tmp_path, rows):
    materialized_df = scratch.materialize(rows(("a", 1)))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    scratch.release(materialized_df.select("k"), rows())
    assert scratch_dir.exists()
    scratch.release(materialized_df)
    assert not scratch_dir.exists()
    with pytest.raises(ValueError, match="no temporary folder"):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_scratch_uses_session_checkpoint_dir(spark, tmp_path, rows):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_settings = {"spark.checkpoint.dir": tmp_path}
    with session_settings(spark, allow_core_settings), session_settings(
        spark, checkpoint_settings
    ):
        materialized_df, metrics = scratch.materialize_measured(
            rows(("a", 1), ("b", 5)), most=F.max("n")
        )
    assert metrics == {"rows": 2, "most": 5}
    assert all(
        tmp_path in Path(uri.removeprefix("file:")).parents
        for uri in materialized_df.inputFiles()
    )
