"""Data quality reports on the bronze tables and the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators import audits, privacy, profiling
from firmlake.operators.cleaning import clean_companies, distinct_partners
from firmlake.operators.history_reads import get_active_companies
from firmlake.operators.sampling import stratified_sample
from firmlake.queries.common import Source, read_input
from firmlake.schemas import COMPANIES, PARTNERS


def column_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Profile every source column by month to detect data quality drift between deliveries.

    Returns one row per table, month and column. Counts are exact and include invalid rows.
    """
    return profiling.profile_columns(*_read_bronze_tables(spark, data))


def cast_loss_report(spark: SparkSession, data: Source) -> DataFrame:
    """Report raw values that become null when cast to silver types, grouped by format pattern.

    A ``shape`` such as ``9,9`` represents every number in that format, so a few report rows show
    which parsing rule would recover the most values.
    """
    return profiling.find_cast_failures(*_read_bronze_tables(spark, data))


def code_list_check(spark: SparkSession, data: Source) -> DataFrame:
    """Find codes that appear in the data but are missing from the registry's code lists.

    Returns one row per column and code. An unlisted code is new, misspelt or in the wrong field,
    and gets no label in the wide table.
    """
    codes_df = read_input(spark, data, "codigos")
    return profiling.find_unlisted_codes(*_read_bronze_tables(spark, data), codes_df)


def duplicate_key_conflicts(spark: SparkSession, data: Source) -> DataFrame:
    """Find companies whose duplicate rows have conflicting values.

    Returns one row per month and company with the conflicting attributes. Exact duplicates are
    not reported.
    """
    return audits.find_conflicting_duplicates(read_input(spark, data, "empresas"))


def referential_gaps(spark: SparkSession, data: Source) -> DataFrame:
    """Find companies without partners and orphaned partners, both of which gold excludes.

    Returns one row per month and key. ``last_matched_month`` distinguishes previously matched keys
    from those that have never matched.
    """
    return audits.find_unmatched_keys(*_read_bronze_tables(spark, data))


def mask_collision_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Find distinct partners that collide after masking and are therefore undercounted.

    Returns one row per silver partner with multiple source documents. Output documents are masked.
    """
    return audits.find_mask_collisions(read_input(spark, data, "socios"))


def change_hash_blind_spots(spark: SparkSession, data: Source) -> DataFrame:
    """Find company changes that the change hash fails to detect.

    The hash skips nulls, so it stays the same when a code shifts into an adjacent null field.
    Only an exact merge records these changes.
    """
    return audits.find_change_hash_collisions(
        clean_companies(read_input(spark, data, "empresas"))
    )


def snapshot_completeness(spark: SparkSession, data: Source) -> DataFrame:
    """Count each snapshot's added and missing companies, and the missing ones that reappear later.

    Returns one row per table and month. Check it before letting a merge close missing companies.
    """
    companies_df, partners_df = _read_bronze_tables(spark, data)
    return audits.compute_key_coverage(companies_df, COMPANIES).union(
        audits.compute_key_coverage(partners_df, PARTNERS)
    )


def foreign_flag_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Find companies whose foreign flag conflicts with their partners' types or masked documents.

    Returns one row per month and company, with a count per indicator to assess the flag's
    reliability.
    """
    return audits.find_inconsistent_foreign_flags(
        distinct_partners(read_input(spark, data, "socios"))
    )


def document_exposure_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Count rows that would expose a personal document number in silver despite masking.

    Returns one row per table, month and exposure type, for privacy review.
    """
    return privacy.count_exposed_documents(*_read_bronze_tables(spark, data))


def audit_sample_by_size(spark: SparkSession, data: Source) -> DataFrame:
    """Return a deterministic 1% sample of active companies, stratified by size class.

    Rows are selected by key hash, so the sample is reproducible and cannot be hand-picked. Every
    stratum yields at least one company, and ``weight`` scales findings to the whole registry.
    """
    history_df = read_input(spark, data, "empresas_historico")
    return stratified_sample(
        get_active_companies(history_df, "razao_social", "cod_porte"), "cod_porte"
    )


def _read_bronze_tables(
    spark: SparkSession, data: Source
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data, "empresas"), read_input(spark, data, "socios")
