"""Maintenance jobs that rewrite stored tables."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.functions.dates import is_late_arrival
from firmlake.operators.privacy import redact_company_names
from firmlake.operators.snapshots import list_months
from firmlake.plans.bronze import reload_month
from firmlake.plans.lake import Lake
from firmlake.schemas import COMPANIES, KEY, LOADED_AT, PARTNERS
from firmlake.sources.tables import read_table, table_path
from firmlake.storage.files import Folder
from firmlake.storage.layout import (
    TARGET_FILE_BYTES,
    cluster_by_key,
    compact,
    estimate_file_count,
    with_file_name,
)


def table_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write partners partitioned by load time, compact them, and return the rows with file names.

    Each load adds its own files, and reads slow down as small files accumulate. Compaction leaves
    the rows unchanged and replaces the old files atomically.
    """
    lake = Lake.in_scratch(spark)
    table_name = f"bronze/{PARTNERS.name}"
    partners = read_table(spark, data_dir, "socios").hint("rebalance", LOADED_AT)
    lake.table(table_name, partition_by=LOADED_AT).replace(partners)
    table = lake.table(table_name)
    compact(table, target_bytes)
    return with_file_name(table.read())


def table_cluster_by_key(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the history clustered into disjoint key ranges and return the rows with file names.

    A single-company lookup then reads one file, since min/max statistics let it skip the others.
    """
    size_bytes = Folder(spark, table_path(data_dir, "empresas_historico")).size()
    num_files = estimate_file_count(size_bytes, target_bytes, at_least=8)
    history = read_table(spark, data_dir, "empresas_historico")
    table = Lake.in_scratch(spark).table("silver/empresas_by_key")
    table.replace(cluster_by_key(history, num_files, [KEY], "data_inicio"))
    return with_file_name(table.read())


def bronze_month_reload(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Write the on-time company rows, then fully reload one month (the earliest by default).

    This backfills late-arriving rows into bronze. Only that month's files are overwritten, so the
    reload is idempotent. Returns the whole table.
    """
    companies = read_table(spark, data_dir, "empresas")
    table = Lake.in_scratch(spark).bronze(COMPANIES)
    table.replace(companies.filter(~is_late_arrival()))
    reload_month(table, companies, month or min(list_months(companies), default=""))
    return table.read()


def company_name_document_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history, redacting personal document numbers in company names, and return the names.

    Sole traders are registered under their name and document number, so masking the partner table
    alone leaves this PII exposed. One row per version, including closed versions.
    """
    table = Lake.in_scratch(spark).table("silver/empresas_redacted")
    table.replace(
        redact_company_names(read_table(spark, data_dir, "empresas_historico"))
    )
    return table.read().select(KEY, "data_inicio", "razao_social", "documents_masked")
