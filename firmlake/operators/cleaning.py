"""Bronze-to-silver cleaning: validate, normalise, cast, mask and deduplicate.

If ``data_referencia`` is present, rows are deduplicated within each month, so one call can clean
any number of snapshots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from firmlake.functions.documents import (
    foreign_rank,
    is_foreign,
    is_foreign_rank,
    mask_document,
)
from firmlake.functions.numbers import (
    to_float,
    to_integer,
    to_money,
    with_decimal_point,
)
from firmlake.operators.duplicates import deduplicate_by_min
from firmlake.operators.validation import filter_valid_rows
from firmlake.schemas import (
    COMPANIES,
    COMPANY_ATTRIBUTES,
    KEY,
    MEMBERSHIP_KEY,
    MONTH,
    PARTNERS,
    ROLE,
    UNKNOWN_NAME,
    UNKNOWN_SIZE,
)

RAW_DOCUMENT = "raw_document"

# Partner deduplication keeps the row that sorts first by these columns.
PARTNER_PREFERENCE = (RAW_DOCUMENT, ROLE)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options. Use the same options for every month of a history."""

    # Reject keys that have the right length but aren't all digits.
    digits_only: bool = False
    # Parse decimal commas, as in "1.000,50"; otherwise such capital values become null.
    decimal_comma: bool = False
    # Keep capital exact to the cent; a 32-bit float loses integer precision above 16.7 million.
    exact_capital: bool = False
    # Disable only for users authorised to see personal document numbers.
    mask_documents: bool = True


DEFAULT_RULES = CleaningRules()
STRICT_RULES = CleaningRules(digits_only=True, decimal_comma=True, exact_capital=True)


def normalise_companies(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return valid company rows with typed attributes, keeping duplicates and other columns."""
    capital = coalesce("capital_social", lit("0"))
    if rules.decimal_comma:
        capital = with_decimal_point(capital)
    return filter_valid_rows(bronze, COMPANIES, rules.digits_only).withColumns(
        {
            "razao_social": _normalise_name("razao_social"),
            "natureza_juridica": to_integer(col("natureza_juridica")),
            "qualificacao_responsavel": to_integer(col("qualificacao_responsavel")),
            "capital_social": (
                to_money(capital) if rules.exact_capital else to_float(capital)
            ),
            "cod_porte": coalesce("cod_porte", lit(UNKNOWN_SIZE)),
        }
    )


def normalise_partners(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Cast, mask and flag valid partner rows, keeping duplicates and other columns.

    :data:`RAW_DOCUMENT` still holds the unmasked document and must not be stored.
    """
    document = col("documento_socio")
    return filter_valid_rows(bronze, PARTNERS, rules.digits_only).withColumns(
        {
            "tipo_socio": to_integer(col("tipo_socio")),
            "nome_socio": coalesce(_normalise_name("nome_socio"), lit(UNKNOWN_NAME)),
            "documento_socio": (
                mask_document(document) if rules.mask_documents else document
            ),
            "is_estrangeiro": is_foreign(document),
            RAW_DOCUMENT: document,
        }
    )


def clean_companies(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise and deduplicate companies, keeping the row that sorts first by its attributes."""
    month_cols = _month_columns(bronze)
    deduplicated = deduplicate_by_min(
        normalise_companies(bronze, rules), [KEY, *month_cols], COMPANY_ATTRIBUTES
    )
    return deduplicated.select(*month_cols, KEY, *COMPANY_ATTRIBUTES)


def clean_partners(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Normalise partners and deduplicate by company, type, name and document after masking.

    The role and foreign flag come from the row that sorts first by raw document, then role.
    """
    month_cols = _month_columns(bronze)
    deduplicated = deduplicate_by_min(
        normalise_partners(bronze, rules),
        [*MEMBERSHIP_KEY, *month_cols],
        [*PARTNER_PREFERENCE, "is_estrangeiro"],
    )
    return deduplicated.select(*month_cols, *MEMBERSHIP_KEY, ROLE, "is_estrangeiro")


def distinct_partners(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return :func:`clean_partners` rows without the role, for reports that only count partners.

    With no strings to aggregate, Spark uses hash aggregation, which is a third faster than sort
    aggregation.
    """
    foreign_flag = is_foreign_rank(F.min(foreign_rank(col(RAW_DOCUMENT))))
    partners = normalise_partners(bronze, rules).groupBy(
        *_month_columns(bronze), *MEMBERSHIP_KEY
    )
    return partners.agg(foreign_flag.alias("is_estrangeiro"))


def _normalise_name(column: str) -> Column:
    return upper(trim(column))


def _month_columns(df: DataFrame) -> list[str]:
    return [MONTH] if MONTH in df.columns else []
