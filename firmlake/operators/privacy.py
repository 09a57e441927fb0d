"""Detect and redact personal document numbers (PII) that masking the document column misses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode_outer,
    length,
    lit,
    regexp_count,
    when,
)

from firmlake.functions.documents import (
    VISIBLE_CHARACTERS,
    count_documents,
    is_foreign,
    is_masked,
    redact_documents,
)
from firmlake.operators.validation import filter_valid_rows
from firmlake.schemas import COMPANIES, KEY, MONTH, PARTNERS, Entity


def redact_company_names(companies: DataFrame) -> DataFrame:
    """Mask and count the personal document numbers embedded in sole traders' company names."""
    name = col("razao_social")
    return companies.withColumns(
        {
            "razao_social": redact_documents(name),
            "documents_masked": count_documents(name),
        }
    )


def count_exposed_documents(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Count valid rows that would leak a document number into silver, per bronze table and month.

    ``exposure`` is ``in_name`` for a personal document embedded in a name, ``short_document`` for
    one too short for the mask to hide any of it, and ``weak_mask`` for one masked at the source
    with too many visible digits. Only counts are returned.
    """
    document = col("documento_socio")
    is_short = length(document).between(1, VISIBLE_CHARACTERS)
    digit_count = regexp_count(document, lit("[0-9]"))
    company_checks = {"in_name": count_documents(col("razao_social")) > 0}
    partner_checks = {
        "in_name": count_documents(col("nome_socio")) > 0,
        "short_document": is_short & ~is_masked(document) & ~is_foreign(document),
        "weak_mask": is_masked(document) & (digit_count > VISIBLE_CHARACTERS),
    }
    return (
        _find_exposures(companies, COMPANIES, company_checks)
        .union(_find_exposures(partners, PARTNERS, partner_checks))
        .groupBy("entity", MONTH, "exposure")
        .agg(count("*").alias("row_count"), count_distinct(KEY).alias("companies"))
    )


def _find_exposures(
    df: DataFrame, entity: Entity, checks: Mapping[str, Column]
) -> DataFrame:
    exposure = explode_outer(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        filter_valid_rows(df, entity)
        .select(
            lit(entity.name).alias("entity"), MONTH, KEY, exposure.alias("exposure")
        )
        .filter(col("exposure").isNotNull())
    )
