"""Streaming jobs, each run against a replay of stored tables with mid-stream restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans.lake import Lake
from firmlake.session import run_concurrently
from firmlake.sources.tables import ARRIVAL_COLUMNS, read_table
from firmlake.streaming.companies import ContinuousHistory, LatestCompanies
from firmlake.streaming.ingestion import BronzeIngest, QualityMonitor
from firmlake.streaming.job import StreamJob
from firmlake.streaming.partners import GoldRefresh, NewMemberships, PartnerCompanyMatch
from firmlake.streaming.replay import Feed, replay
from firmlake.streaming.requests import AuditRequestProcessor


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files into bronze as they arrive and return the rows stored per file.

    Each file is ingested exactly once, even across restarts, and each row records its source file.
    """
    return _replay_job(BronzeIngest(Lake.in_scratch(spark)), data_dir)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds and return total, rejected and late row counts per six-hour window.

    Detects a bad load within hours instead of at month end. Rejected rows are quarantined.
    """
    return _replay_job(QualityMonitor(Lake.in_scratch(spark)), data_dir)


def stream_company_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return the latest record for each company in the feed.

    Records are ordered by reference month, not load time, so late rows can't overwrite newer data.
    """
    return _replay_job(LatestCompanies(Lake.in_scratch(spark)), data_dir)


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the company history, merging late feed rows into their reference month.

    The result matches the monthly batch merges regardless of arrival order.
    """
    return _replay_job(ContinuousHistory(Lake.in_scratch(spark)), data_dir)


def stream_partner_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the partner feed and return the first occurrence of each membership.

    Each snapshot repeats nearly all partners. Only new ones are emitted, with documents masked.
    """
    return _replay_job(NewMemberships(Lake.in_scratch(spark)), data_dir)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly partner counts and flags from the feed and return them.

    One row per month and company. Results match a batch run once a month has fully arrived.
    """
    history = read_table(spark, data_dir, "empresas_historico")
    return _replay_job(GoldRefresh(Lake.in_scratch(spark), history), data_dir)


def stream_partner_company_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two feeds and return whether each partner load's company arrived within a day.

    The feeds are loaded independently, and partners without a company are excluded from gold. This
    detects unmatched partners while the load can still be rerun.
    """
    return _replay_job(PartnerCompanyMatch(Lake.in_scratch(spark)), data_dir)


def stream_lookup_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process audit requests as they arrive and return daily counts by outcome.

    Each request is answered exactly once, even if it is duplicated or arrives arbitrarily late.
    """
    history = read_table(spark, data_dir, "empresas_historico")
    return _replay_job(AuditRequestProcessor(Lake.in_scratch(spark), history), data_dir)


def _replay_job(job: StreamJob, data_dir: str) -> DataFrame:
    spark = job.lake.spark
    feed_factories = (
        partial(Feed, read_table(spark, data_dir, name), ARRIVAL_COLUMNS[name])
        for name in job.feeds
    )
    return replay(job, *run_concurrently(spark, *feed_factories))
