"""Fixtures for the gold summary rules and a reconciliation test for the silver partner rebuild."""

from collections import Counter

import pytest
from firmlake.queries import silver, silver_sql
from tests.helpers import assert_same_rows, at, make_df, run_sql, collect_tuples

EARLY, LATE = at("2023-01-01"), at("2024-01-01")


@pytest.fixture
def history(spark):
    versions = [
        ("target", "03", EARLY, True),
        ("lone", "03", EARLY, True),
        ("unpadded", "3", EARLY, True),
        ("doubled", "03", EARLY, True),
        ("doubled", "05", LATE, True),
        ("closed", "03", EARLY, False),
        ("empty", "03", EARLY, True),
    ]
    schema = "cnpj string, cod_porte string, data_inicio timestamp, ativo boolean"
    return make_df(spark, schema, versions)


@pytest.fixture
def partners(spark):
    domestic_rows = [
        (key, False) for key in ("target", "unpadded", "doubled", "closed", "unknown")
    ] * 2
    return make_df(
        spark, "cnpj string, is_estrangeiro boolean", [*domestic_rows, ("lone", True)]
    )


def test_rebuilt_partners_reconcile_with_unmasked_rows(spark, any_dir):
    unmasked_rows = collect_tuples(run_sql(any_dir, silver_sql.PARTNERS_CLEAN_UNMASKED))
    latest_month = max(row[0] for row in unmasked_rows)
    row_counts = Counter()
    unmasked_counts = Counter()
    for _, *partner_fields, document, _, _ in (
        row for row in unmasked_rows if row[0] == latest_month
    ):
        is_unmasked = document is not None and not document.startswith("***")
        masked_key = (
            *partner_fields,
            f"***{document[-6:]}**" if is_unmasked else document,
        )
        row_counts[masked_key] += 1
        unmasked_counts[masked_key] += is_unmasked
    silver_rows = collect_tuples(run_sql(any_dir, silver_sql.SILVER_PARTNERS_RUN))
    expected = [
        (*row, row_counts[row[:4]], unmasked_counts[row[:4]]) for row in silver_rows
    ]
    assert_same_rows(silver.silver_rules_rebuild(spark, any_dir), expected)
