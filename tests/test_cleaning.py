"""Row-level tests for cleaning and quarantine. All names and document numbers are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, rand

from firmlake.operators.cleaning import (
    STRICT_RULES,
    CleaningRules,
    clean_companies,
    clean_partners,
    distinct_partners,
)
from firmlake.operators.privacy import count_exposed_documents
from firmlake.operators.validation import filter_valid_rows, rejected
from firmlake.schemas import COMPANIES, ENTITIES, MONTH, PARTNERS, ROLE
from firmlake.session import session_settings
from firmlake.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def bronze(spark):
    def make_bronze_df(entity, *rows):
        return make_df(
            spark, ", ".join(f"{name} string" for name in entity.fields), rows
        )

    return make_bronze_df


def test_clean_companies_casts_types_and_fills_defaults(bronze):
    companies = bronze(
        COMPANIES,
        ("00000001", "  Açaí Ltda ", " 2062 ", "12.7", "1000.50", "03"),
        ("00000002", "   ", "abc", None, None, None),
        ("ABCDEFGH", "\tBeta", None, None, "1000,50", "3"),
    )
    expected = [
        ("00000001", "AÇAÍ LTDA", 2062, 12, 1000.5, "03"),
        ("00000002", "", None, None, 0.0, "99"),
        ("ABCDEFGH", "\tBETA", None, None, None, "3"),
    ]
    assert_same_rows(clean_companies(companies), expected)


def test_strict_rules_preserve_cents_and_reject_non_numeric_keys(bronze):
    companies = bronze(
        COMPANIES,
        ("00000001", "Alfa", None, None, "16.777.217,01", "03"),
        ("ABCDEFGH", "Beta", None, None, "1", "03"),
    )
    cleaned_df = clean_companies(companies, STRICT_RULES).select(
        "cnpj", "capital_social"
    )
    assert collect_tuples(cleaned_df) == [("00000001", Decimal("16777217.01"))]
    rejected_df = rejected(companies, COMPANIES, digits_only=True).select(
        "cnpj", "reasons"
    )
    assert collect_tuples(rejected_df) == [("ABCDEFGH", "cnpj_digits")]


def test_company_deduplication_keeps_first_row_in_sort_order(bronze):
    companies = bronze(
        COMPANIES,
        ("00000001", "Beta", "1", "1", "1", "01"),
        ("00000001", "alfa", "1", "1", "1", "03"),
        ("00000001", "ALFA", None, "9", "9", "05"),
    )
    assert collect_tuples(clean_companies(companies)) == [
        ("00000001", "ALFA", None, 9, 9.0, "05")
    ]


def test_rejected_company_lists_all_rejection_reasons(bronze):
    nulls = (None,) * 4
    companies = bronze(COMPANIES, (None, None, *nulls), (" 00000001", "Alfa", *nulls))
    reasons = rejected(companies, COMPANIES).select("reasons")
    assert_same_rows(reasons, [("cnpj_null,name_null",), ("cnpj_length",)])


def test_partners_are_flagged_before_masking_and_deduplicated_after(bronze):
    partners = bronze(
        PARTNERS,
        ("00000001", "2", "Ana", "22222123456", "01"),
        ("00000001", "2.0", " ANA", "11111123456", "49"),
        ("00000001", "3", None, "99999999999", "49"),
        ("00000001", "3", "Bo", "***999999**", "49"),
        ("00000001", "?", "Cy", None, "49"),
        ("00000001", None, "Cy", None, None),
    )
    expected = [
        ("00000001", 2, "ANA", "***123456**", "49", False),
        ("00000001", 3, "NAO INFORMADO", "***999999**", "49", True),
        ("00000001", 3, "BO", "***999999**", "49", False),
        ("00000001", None, "CY", None, None, False),
    ]
    assert_same_rows(clean_partners(partners), expected)
    assert clean_partners(partners, CleaningRules(mask_documents=False)).count() == 5


def test_distinct_partners_match_cleaned_partners_without_role(spark, any_dir):
    partners = read_table(spark, any_dir, "socios")
    assert_same_rows(distinct_partners(partners), clean_partners(partners).drop(ROLE))


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_every_row_is_either_accepted_or_rejected(spark, odd_dir, entity):
    df = read_table(spark, odd_dir, entity.name)
    combined_df = filter_valid_rows(df, entity).union(
        rejected(df, entity).drop("reasons")
    )
    assert_same_rows(combined_df.drop("documento_socio"), df.drop("documento_socio"))


@pytest.mark.parametrize(
    ("table", "clean"), [("empresas", clean_companies), ("socios", clean_partners)]
)
def test_cleaning_is_invariant_to_order_duplicates_and_partitioning(
    spark, odd_dir, table, clean
):
    df = read_table(spark, odd_dir, table)
    expected = collect_tuples(clean(df))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(clean(df.union(df).repartition(5, rand(1))), expected)


def test_counts_documents_still_exposed_after_masking(bronze):
    companies = bronze(
        COMPANIES, ("00000001", "ZÉ 000.000.001-91", None, None, None, None)
    )
    partners = bronze(
        PARTNERS,
        ("00000001", "2", "ANA 00000000191", "1234", "49"),
        ("00000002", "2", "BO", "123456", "49"),
        ("00000002", "2", "CY", "***00000000191", "49"),
        ("00000003", "3", "DI", "999", "49"),
        ("00000003", "2", "ED", "00000000191", "49"),
    )
    month = lit("2025-01")
    counts = count_exposed_documents(
        companies.withColumn(MONTH, month), partners.withColumn(MONTH, month)
    )
    expected = [
        ("empresas", "in_name", 1, 1),
        ("socios", "in_name", 1, 1),
        ("socios", "short_document", 2, 2),
        ("socios", "weak_mask", 1, 1),
    ]
    assert_same_rows(counts.drop(MONTH), expected)
