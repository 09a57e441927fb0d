"""Validation rules for promoting bronze rows to silver, and handling of rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, when

from firmlake.functions.attributes import matching_condition_names
from firmlake.functions.documents import mask_document, repair_key
from firmlake.operators.skew import skew_join
from firmlake.schemas import COMPANIES, KEY, KEY_LENGTH, MONTH, PARTNERS, Entity

RECOVERED = "recovered"


def build_rejection_conditions(
    entity: Entity, digits_only: bool = False
) -> dict[str, Column]:
    """Map each rejection reason to a boolean condition that is never null."""
    key = col(KEY)
    conditions = {
        "cnpj_null": key.isNull(),
        "cnpj_length": key.isNotNull() & (length(key) != KEY_LENGTH),
    }
    if digits_only:
        conditions["cnpj_digits"] = key.isNotNull() & key.rlike("[^0-9]")
    if entity == COMPANIES:
        conditions["name_null"] = col("razao_social").isNull()
    return conditions


def is_rejected(entity: Entity, digits_only: bool = False) -> Column:
    """Return a condition that is true if a row fails any validation rule."""
    is_invalid = lit(False)
    for condition in build_rejection_conditions(entity, digits_only).values():
        is_invalid |= condition
    return is_invalid


def filter_valid_rows(
    df: DataFrame, entity: Entity, digits_only: bool = False
) -> DataFrame:
    """Return the rows that pass all validation rules, unchanged."""
    return df.filter(~is_rejected(entity, digits_only))


def rejected(df: DataFrame, entity: Entity, digits_only: bool = False) -> DataFrame:
    """Return the invalid rows with their rejection ``reasons`` and partner documents masked."""
    invalid_rows = df.filter(is_rejected(entity, digits_only))
    reasons = matching_condition_names(build_rejection_conditions(entity, digits_only))
    return mask_bronze_documents(invalid_rows, entity).withColumn("reasons", reasons)


def mask_bronze_documents(df: DataFrame, entity: Entity) -> DataFrame:
    """Mask partner documents, which must never be stored unmasked outside bronze."""
    if entity != PARTNERS:
        return df
    return df.withColumn("documento_socio", mask_document(col("documento_socio")))


def repair_company_keys(companies: DataFrame, history: DataFrame) -> DataFrame:
    """Return bronze company rows of invalid key length, with a repaired key and an ``outcome``.

    ``raw_cnpj`` preserves the original key. Repairs are heuristic, so a row is ``recovered`` only
    if the repaired key exists in the history and is not yet loaded for that month. Otherwise it is
    ``unrepairable``, ``already_loaded`` or ``unknown_key``.
    """
    repaired = companies.filter(
        build_rejection_conditions(COMPANIES)["cnpj_length"]
    ).withColumns({"raw_cnpj": col(KEY), KEY: repair_key(col(KEY))})
    # Malformed keys are rare, so filter the large tables down to the candidate keys first.
    candidate_keys = repaired.select(KEY).distinct()

    def find_matching_keys(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
        matches = skew_join(df.select(*keys), candidate_keys, [KEY], "semi")
        return matches.distinct().withColumn(flag_col, lit(True))

    loaded_keys = find_matching_keys(
        filter_valid_rows(companies, COMPANIES), [KEY, MONTH], "loaded"
    )
    flagged = skew_join(repaired, loaded_keys, [KEY, MONTH], "left")
    flagged = skew_join(
        flagged, find_matching_keys(history, [KEY], "known"), [KEY], "left"
    )
    outcome = (
        when(is_rejected(COMPANIES), "unrepairable")
        .when(col("loaded"), "already_loaded")
        .when(col("known"), RECOVERED)
        .otherwise("unknown_key")
    )
    return flagged.select(*repaired.columns, outcome.alias("outcome"))
