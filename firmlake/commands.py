"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.cleaning import CleaningRules
from firmlake.operators.history_merge import MergeRules
from firmlake.operators.history_reads import get_company_versions
from firmlake.operators.snapshots import list_months
from firmlake.operators.summary import TargetRule
from firmlake.plans.bronze import load_landing_folder, run_bronze
from firmlake.plans.gold import IncrementalGold, register_silver_views, run_gold
from firmlake.plans.lake import Lake
from firmlake.plans.quarantine import recover_into_bronze
from firmlake.plans.raw import run_raw
from firmlake.plans.registry import (
    RunSettings,
    layer,
    require_complete_months,
    run_registry,
    run_silver,
    get_blocked_months,
)
from firmlake.queries.catalog import all_queries, all_reports
from firmlake.schemas import GOLD_TABLE, KEY
from firmlake.session import session_settings
from firmlake.sources.archives import read_download_folder
from firmlake.sources.delimited import Dialect
from firmlake.sources.landing import read_manifests
from firmlake.sources.manifests import parse_manifests
from firmlake.sources.tables import TABLES
from firmlake.storage import layout
from firmlake.storage.relational import Database
from firmlake.streaming.companies import ContinuousHistory, LatestCompanies
from firmlake.streaming.ingestion import BronzeIngest, QualityMonitor
from firmlake.streaming.job import STATE_ON_DISK, read_inbox_stream
from firmlake.streaming.partners import GoldRefresh, NewMemberships, PartnerCompanyMatch
from firmlake.streaming.requests import AuditRequestProcessor

STREAM_JOBS = {
    "bronze": BronzeIngest,
    "quality": QualityMonitor,
    "companies": LatestCompanies,
    "history": ContinuousHistory,
    "memberships": NewMemberships,
    "gold": GoldRefresh,
    "matches": PartnerCompanyMatch,
    "requests": AuditRequestProcessor,
}


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Run the raw, bronze, silver and gold layers, or resume an incomplete run."""
    run_registry(
        Lake(spark, arguments.lake),
        _read_archives(spark, arguments),
        _build_run_settings(arguments),
    )


def raw(spark: SparkSession, arguments: Namespace) -> None:
    """Extract new archives and write their delivery manifests."""
    lake = Lake(spark, arguments.lake)
    archives = _read_archives(spark, arguments)
    with layer("raw"):
        run_raw(
            lake,
            archives,
            _build_run_settings(arguments).run_time,
            arguments.source_url,
        )
    if arguments.strict:
        require_complete_months(lake, list_months(archives))


def bronze(spark: SparkSession, arguments: Namespace) -> None:
    """Load extracted files from the raw layer, or another landing folder, into bronze."""
    lake = Lake(spark, arguments.lake)
    settings = _build_run_settings(arguments)
    landing_dir = arguments.landing
    with layer("bronze"):
        if landing_dir:
            manifests = parse_manifests(read_manifests(spark, landing_dir))
            load_landing_folder(
                lake,
                landing_dir,
                manifests,
                settings.run_time,
                dialect=settings.dialect,
            )
        else:
            blocked_months = get_blocked_months(lake) if settings.strict else ()
            run_bronze(
                lake, settings.run_time, settings.dialect, hold_back=blocked_months
            )


def silver(spark: SparkSession, arguments: Namespace) -> None:
    """Clean new bronze months, merge the company history and overwrite the partners table."""
    with layer("silver"):
        run_silver(Lake(spark, arguments.lake), _build_run_settings(arguments))


def gold(spark: SparkSession, arguments: Namespace) -> None:
    """Rebuild the gold table and its relational copy from the silver tables."""
    settings = _build_run_settings(arguments)
    with layer("gold"):
        run_gold(Lake(spark, arguments.lake), settings.database, settings.target)


def publish_changes(spark: SparkSession, arguments: Namespace) -> None:
    """Write unpublished gold table changes to the change log for downstream systems."""
    IncrementalGold(Lake(spark, arguments.lake)).advance()


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in an inbox."""
    lake = Lake(spark, arguments.lake)
    job_class = STREAM_JOBS[arguments.job]
    job_lake = Lake(spark, f"{lake.root}/streams/{arguments.job}")
    job = (
        job_class(job_lake, lake.history.read())
        if job_class in (GoldRefresh, AuditRequestProcessor)
        else job_class(job_lake)
    )
    inbox = arguments.inbox
    max_bytes = arguments.batch_bytes
    feeds = [
        read_inbox_stream(spark, f"{inbox}/{name}", TABLES[name], max_bytes)
        for name in job.feeds
    ]
    with session_settings(spark, STATE_ON_DISK):
        job.run(*feeds, every=arguments.every)


def sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run Spark SQL over the views empresas, socios and df_resultado_final."""
    lake = Lake(spark, arguments.lake)
    register_silver_views(lake)
    if lake.gold.exists():
        lake.gold.read(arguments.gold_month).createOrReplaceTempView(GOLD_TABLE)
    _write_or_show(spark.sql(arguments.statement), arguments)


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined report over the lake's bronze tables and history."""
    _write_or_show(
        all_reports()[arguments.name](spark, Lake(spark, arguments.lake)), arguments
    )


def company(spark: SparkSession, arguments: Namespace) -> None:
    """List the versions of one company."""
    _write_or_show(
        get_company_versions(
            Lake(spark, arguments.lake).history.read(), arguments.cnpj
        ),
        arguments,
    )


def import_history(spark: SparkSession, arguments: Namespace) -> None:
    """Bootstrap the company history from an external Parquet export."""
    Lake(spark, arguments.lake).history.start_from(spark.read.parquet(arguments.source))


def recover_keys(spark: SparkSession, arguments: Namespace) -> None:
    """Recover companies rejected only for a malformed key, for the next silver run."""
    recover_into_bronze(Lake(spark, arguments.lake))


def repair_history(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite the company history into contiguous versions."""
    Lake(spark, arguments.lake).history.repair()


def roll_back(spark: SparkSession, arguments: Namespace) -> None:
    """Restore the company history to a point in time."""
    Lake(spark, arguments.lake).history.roll_back(arguments.moment)


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact small files in every table."""
    for table in Lake(spark, arguments.lake).stored_tables():
        layout.compact(table)


def cluster(spark: SparkSession, arguments: Namespace) -> None:
    """Cluster the company history by key so that single-company lookups skip most files."""
    layout.cluster(Lake(spark, arguments.lake).history.table, KEY)


def status(spark: SparkSession, arguments: Namespace) -> None:
    """Print each table's current version and its month or partitions."""
    lake = Lake(spark, arguments.lake)
    for table in lake.stored_tables():
        version = table.current()
        name = table.path.removeprefix(f"{lake.root}/")
        print(
            f"{name:26}version {version.number:<6}{version.label or ' '.join(version.partitions)}"
        )


def unused(spark: SparkSession, arguments: Namespace) -> None:
    """List folders used only by old versions or failed writes. Nothing is deleted."""
    for table in Lake(spark, arguments.lake).stored_tables():
        for path in table.unused_folders(arguments.keep_versions):
            print(path)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query over a data folder."""
    _write_or_show(all_queries()[arguments.name](spark, arguments.data), arguments)


def _write_or_show(df: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=40)


def _read_archives(spark: SparkSession, arguments: Namespace) -> DataFrame:
    if arguments.downloads:
        return read_download_folder(spark, arguments.downloads)
    return spark.read.schema(TABLES["arquivos_zip"]).parquet(arguments.archives)


def _build_run_settings(arguments: Namespace) -> RunSettings:
    return RunSettings(
        run_time=arguments.run_time or datetime.now(UTC),
        database=Database.from_environment(),
        source_url=getattr(arguments, "source_url", None),
        dialect=Dialect(standard_quoting=arguments.standard_quoting),
        cleaning=CleaningRules(
            digits_only=arguments.digits_only,
            decimal_comma=arguments.decimal_comma,
            exact_capital=arguments.exact_capital,
            mask_documents=not arguments.unmasked,
        ),
        merging=MergeRules(
            close_missing=arguments.close_missing, exact=arguments.exact_changes
        ),
        target=TargetRule(arguments.target_size, arguments.target_partners_above),
        strict=arguments.strict,
    )
