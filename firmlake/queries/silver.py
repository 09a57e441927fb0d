"""Bronze-to-silver jobs: cleaning, quarantine and full silver layer runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from firmlake.functions.documents import mask_document
from firmlake.operators.cleaning import (
    STRICT_RULES,
    CleaningRules,
    clean_companies,
    clean_partners,
)
from firmlake.plans.lake import Lake
from firmlake.plans.quarantine import replay_repaired_keys, quarantine_invalid_rows
from firmlake.plans.silver import SilverLayer
from firmlake.queries.common import create_lake_with_history
from firmlake.schemas import (
    COMPANIES,
    ENTITIES,
    KEY,
    MEMBERSHIP_KEY,
    MONTH,
    PARTNERS,
    SILVER_PARTNER_SCHEMA,
)
from firmlake.sources.tables import read_table
from firmlake.storage.files import Folder

_UNMASKED = CleaningRules(mask_documents=False)


def silver_companies_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, cast and deduplicate companies to one row per month and company.

    These snapshots feed the history merge. Deduplication keeps the row that sorts first by its
    attributes, so a rerun never introduces a spurious change.
    """
    return clean_companies(read_table(spark, data_dir, "empresas"))


def silver_partners_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, mask and deduplicate each month's partners, and flag foreign ones.

    Returns one row per month, company and partner. Partners are identified by type, name and masked
    document, so the same person counts once whether or not the source masked the number.
    """
    return clean_partners(read_table(spark, data_dir, "socios"))


def companies_clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean companies with digit-only keys, decimal comma parsing and capital exact to the cent.

    Intended for financial reports, where the default rules are too lossy: they cast ``1000,50`` to
    null and round large amounts to a 32-bit float.
    """
    return clean_companies(read_table(spark, data_dir, "empresas"), STRICT_RULES)


def partners_clean_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean partners without masking their documents, for authorized users.

    Partners with the same name and document suffix remain distinct, whereas masking merges them.
    """
    return clean_partners(read_table(spark, data_dir, "socios"), _UNMASKED)


def silver_companies_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge monthly company snapshots into the SCD Type 2 history table and return it.

    When a company changes, its current version is closed and a new one opens at the start of the
    month. The history is committed after each month and compacted at the end.
    """
    lake = create_lake_with_history(spark, data_dir)
    SilverLayer(lake).run({COMPANIES: read_table(spark, data_dir, "empresas")})
    return lake.history.read()


def silver_partners_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partner table with each monthly snapshot in order and return the final table.

    Partners have no history: the table holds the latest month, even if older data arrives late.
    """
    lake = Lake.in_scratch(spark)
    SilverLayer(lake).run({PARTNERS: read_table(spark, data_dir, "socios")})
    return lake.partners.read_or_empty(SILVER_PARTNER_SCHEMA)


def silver_rules_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partners unmasked, rerun silver with masking and return the rebuilt table.

    The second run has no new month to process but detects the rule change. Each output row includes
    the number of pre-masking rows it replaces and how many of those had an unmasked document.
    """
    lake = Lake.in_scratch(spark)
    lake.bronze(PARTNERS).replace(read_table(spark, data_dir, "socios"))
    SilverLayer(lake, _UNMASKED, entities=[PARTNERS]).run()
    document = col("documento_socio")
    partner_key = struct(*MEMBERSHIP_KEY).alias("partner")
    baseline_table = lake.table("reports/before_masking")
    baseline_table.replace(
        lake.partners.read_or_empty(SILVER_PARTNER_SCHEMA)
        .withColumn("open", ~document.startswith("***"))
        .withColumn("documento_socio", mask_document(document))
        .groupBy(partner_key)
        .agg(
            count("*").alias("rows_before"), count_if("open").alias("documents_masked")
        )
    )

    SilverLayer(lake, entities=[PARTNERS]).run()
    # This function created the scratch lake, so it is safe to delete the superseded files.
    for folder in lake.partners.unused_folders(keep_versions=1):
        Folder(spark, folder).remove_temporary()
    masked_df = lake.partners.read_or_empty(SILVER_PARTNER_SCHEMA)
    return (
        masked_df.select("*", partner_key)
        .join(baseline_table.read(), "partner")
        .drop("partner")
    )


def silver_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver layer and return its row count reconciliation by entity and month.

    Each bronze row is counted as rejected, duplicate or kept, so a drop in silver can be traced to
    its cause. Company metrics also include the number of versions closed and opened each month.
    """
    lake = create_lake_with_history(spark, data_dir)
    SilverLayer(lake).run(
        {entity: read_table(spark, data_dir, entity.name) for entity in ENTITIES}
    )
    return lake.silver_runs.read()


def companies_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected company rows separately and return the rejected rows with reasons.

    Rejected rows are stored unchanged so they can be reported to the source or repaired.
    """
    companies_df = read_table(spark, data_dir, "empresas")
    _, quarantine_table = quarantine_invalid_rows(
        Lake.in_scratch(spark), COMPANIES, companies_df
    )
    return quarantine_table.read()


def partners_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected partner rows separately and return the rejected rows, masked.

    Documents are masked because the quarantine table has a wider audience than bronze.
    """
    partners_df = read_table(spark, data_dir, "socios")
    _, quarantine_table = quarantine_invalid_rows(
        Lake.in_scratch(spark), PARTNERS, partners_df
    )
    return quarantine_table.read()


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to repair company keys of invalid length and return the outcome of each attempt.

    Most such keys are missing leading zeros or contain punctuation. Rows whose repaired key exists
    in the history are stored as silver input; the rest remain quarantined.
    """
    recovered_table, unrecovered_table = replay_repaired_keys(
        Lake.in_scratch(spark),
        read_table(spark, data_dir, "empresas"),
        read_table(spark, data_dir, "empresas_historico"),
    )
    attempts_df = recovered_table.read().union(unrecovered_table.read())
    return attempts_df.select(MONTH, "raw_cnpj", KEY, "razao_social", "outcome")
