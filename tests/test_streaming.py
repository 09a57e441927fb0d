"""Tests for streaming jobs with varied batch boundaries, out-of-order data and replayed batches."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, format_string, lit, rand, timestamp_seconds

from firmlake.cli import main
from firmlake.plans.lake import Lake
from firmlake.queries import feeds_sql, silver_sql
from firmlake.schemas import COMPANIES, PARTNERS
from firmlake.session import run_concurrently, session_settings
from firmlake.sources.tables import read_table
from firmlake.storage.layout import compact, build_key_filter, sorted_copy
from firmlake.streaming import job as jobs
from firmlake.streaming.companies import ContinuousHistory, LatestCompanies
from firmlake.streaming.ingestion import QualityMonitor
from firmlake.streaming.partners import GoldRefresh, NewMemberships, PartnerCompanyMatch
from firmlake.streaming.replay import Feed
from firmlake.streaming.requests import AuditRequestProcessor
from tests.helpers import assert_same_rows, make_df, run_sql

JOBS = {
    QualityMonitor: feeds_sql.STREAM_QUALITY_WINDOWS,
    LatestCompanies: feeds_sql.STREAM_COMPANY_LATEST,
    ContinuousHistory: feeds_sql.STREAM_HISTORY_MERGE,
    NewMemberships: feeds_sql.STREAM_PARTNER_DEDUP,
    GoldRefresh: feeds_sql.STREAM_GOLD_REFRESH,
    PartnerCompanyMatch: feeds_sql.STREAM_PARTNER_COMPANY_MATCH,
    AuditRequestProcessor: feeds_sql.STREAM_LOOKUP_ANSWERS,
}


def simulate_crash_before_commit(lake_root: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commits to simulate a crash right after its output is written."""
    commit_files = list(lake_root.glob(f"checkpoints/*/commits/{batch_id}"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", JOBS)
def test_on_disk_state_handles_out_of_order_data_and_replays(
    spark, lake, odd_dir, monkeypatch, kind
):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    random_ts = timestamp_seconds((rand(5) * 1e6).cast("int"))
    arrival_ts = col("data_processamento") if kind is NewMemberships else random_ts
    feeds = [
        Feed(
            read_table(spark, odd_dir, name).withColumn("arrival", arrival_ts),
            "arrival",
            parts=4,
        )
        for name in kind.feeds
    ]
    history_df = read_table(spark, odd_dir, "empresas_historico")
    job = (
        kind(lake, history_df)
        if kind in (GoldRefresh, AuditRequestProcessor)
        else kind(lake)
    )
    lake_root = Path(lake.root.removeprefix("file:"))

    for part in range(4):
        for feed in feeds:
            feed.release(part)
        with session_settings(
            spark, {**jobs.STATE_ON_DISK, "spark.sql.shuffle.partitions": 3}
        ):
            job.run(*(feed.stream().drop("arrival") for feed in feeds))
        if part in (0, 2):
            simulate_crash_before_commit(lake_root, part)

    assert_same_rows(job.result(), run_sql(odd_dir, JOBS[kind]))
    if kind is QualityMonitor:
        quarantine_queries = {
            COMPANIES: silver_sql.COMPANIES_QUARANTINE,
            PARTNERS: silver_sql.PARTNERS_QUARANTINE,
        }
        for entity, reference_sql in quarantine_queries.items():
            assert_same_rows(
                lake.quarantine(entity).read(), run_sql(odd_dir, reference_sql)
            )
    if "socios" in kind.feeds:
        file_contents = [
            pq.ParquetFile(path).read().to_pydict()
            for path in lake_root.rglob("*.parquet")
        ]
        assert not re.search(r"\d{5}123456", str(file_contents))


def test_stream_command_processes_inbox_and_resumes_from_checkpoint(
    spark, lake, odd_dir, tmp_path
):
    history_df = read_table(spark, odd_dir, "empresas_historico")
    lake.history.start_from(history_df)
    partners = pq.read_table(f"{odd_dir}/socios.parquet")
    inbox = tmp_path / "inbox"
    (inbox / "socios").mkdir(parents=True)
    for index, chunk in enumerate([partners[:400], partners[300:]]):
        pq.write_table(chunk, inbox / f"socios/{index}.parquet")
        assert (
            main(["stream", "gold", "--lake", lake.root, "--inbox", str(inbox)], spark)
            == 0
        )
    result_df = GoldRefresh(
        Lake(spark, f"{lake.root}/streams/gold"), history_df
    ).result()
    assert_same_rows(result_df, run_sql(odd_dir, feeds_sql.STREAM_GOLD_REFRESH))


def test_job_stops_when_any_query_fails(spark, lake, odd_dir):
    lake.quarantine(PARTNERS).replace(
        spark.range(1).withColumn("data_referencia", lit("wrong"))
    )
    feeds = [
        Feed(read_table(spark, odd_dir, name), "data_processamento", parts=1)
        for name in QualityMonitor.feeds
    ]
    for feed in feeds:
        feed.release(0)
    with pytest.raises(StreamingQueryException, match="SchemaMismatchError"):
        QualityMonitor(lake).run(*(feed.stream() for feed in feeds), every="1 second")
    assert not spark.streams.active


def count_scanned_rows(df) -> int:
    """Run a filtered scan and return the number of rows decoded by the Parquet reader."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_small_batch_lookup_avoids_full_table_scan(spark, lake):
    companies_df = spark.range(0, 1_000_000, 1, 2).select(
        format_string("%08d", "id").alias("cnpj")
    )
    table = lake.table("store", sorted_by="cnpj")
    assert (
        jobs.append_and_lookup(table, companies_df, "1", ["cnpj"]).rows.count()
        == 1_000_000
    )
    batch_df = companies_df.filter(col("cnpj").cast("int") % 40_000 == 7)
    lookup_result = jobs.append_and_lookup(table, batch_df, "2", ["cnpj"])
    assert_same_rows(lookup_result.rows, batch_df.union(batch_df))
    assert count_scanned_rows(table.read().filter(lookup_result.touched)) < 50_000
    assert (
        count_scanned_rows(
            sorted_copy(companies_df, "cnpj").filter(build_key_filter(batch_df, "cnpj"))
        )
        < 50_000
    )


def test_large_batch_lookup_skips_gaps_between_key_ranges(spark):
    companies_df = spark.range(0, 1_000_000, 1, 2).select(
        format_string("%08d", "id").alias("cnpj")
    )
    batch_df = companies_df.filter(col("cnpj").cast("int") % 333_000 < 1000)
    matched_df = sorted_copy(companies_df, "cnpj").filter(
        build_key_filter(batch_df, "cnpj")
    )
    assert_same_rows(matched_df, batch_df)
    assert count_scanned_rows(matched_df.select("cnpj")) < 50_000


def test_key_filter_matches_all_non_null_keys_in_large_batch(spark):
    edge_case_keys = ["", " ", "1", "5 5", "55555555x", "ABCDEFGH", "ç", "\uffff", "🙂"]
    keys = [*edge_case_keys, *(f"{n**2 * 11:08}" for n in range(3000))]
    batch_df = make_df(spark, "cnpj string", zip([None, *keys]))
    assert_same_rows(batch_df.filter(build_key_filter(batch_df, "cnpj")), zip(keys))


def test_backlog_is_processed_in_size_limited_batches(spark, lake, odd_dir, tmp_path):
    companies = pq.read_table(f"{odd_dir}/empresas.parquet")
    (tmp_path / "empresas").mkdir()
    for index, chunk in enumerate([companies[:80], companies[80:160], companies[160:]]):
        pq.write_table(chunk, tmp_path / f"empresas/{index}.parquet")
    options = ["--lake", lake.root, "--inbox", str(tmp_path), "--batch-bytes", "1"]
    assert main(["stream", "history", *options], spark) == 0
    job = ContinuousHistory(Lake(spark, f"{lake.root}/streams/history"))
    assert job.lake.table("monthly_companies").latest().number == 3
    assert_same_rows(job.result(), run_sql(odd_dir, feeds_sql.STREAM_HISTORY_MERGE))


def test_concurrent_compactions_preserve_session_settings(spark, lake):
    tables = [lake.table(name) for name in "abc"]
    for index, table in enumerate(tables):
        table.replace(spark.range(0, 10 ** (2 * index + 1), 1, 3))
    settings_before = spark.conf.getAll
    run_concurrently(spark, *(partial(compact, table) for table in tables))
    assert spark.conf.getAll == settings_before
