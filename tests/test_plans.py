"""Check that the main jobs' physical plans retain the properties they need to scale."""

import re

import pytest

from firmlake.operators.history_reads import get_active_companies, get_company_versions
from firmlake.operators.snapshots import get_snapshot
from firmlake.queries import analytics, history, silver
from firmlake.session import session_settings
from firmlake.sources.tables import read_table
from firmlake.storage.table import Table
from tests.helpers import get_final_plan


@pytest.fixture(autouse=True)
def as_for_large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    with session_settings(spark, settings):
        yield


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (struct<.*>)", plan)))
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (silver.silver_companies_clean, 1),
        (silver.silver_partners_clean, 1),
        (history.history_current_state, 1),
        (history.history_as_of, 1),
        (history.history_change_log, 1),
        (history.history_integrity_audit, 1),
        (analytics.partner_tenure_spells, 1),
        (analytics.partner_turnover, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_costly_operators(
    spark, odd_dir, capsys, query, shuffles
):
    plan = get_final_plan(query(spark, odd_dir), capsys)
    assert plan.count("Exchange ") == shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|Arrow", plan
    )


def test_history_reads_use_partition_pruning_and_predicate_pushdown(
    spark, lake, odd_dir, capsys
):
    lake.history.start_from(read_table(spark, odd_dir, "empresas_historico"))
    active_plan = get_final_plan(get_active_companies(lake.history.read()), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*ativo", active_plan)
    lookup_plan = get_final_plan(
        get_company_versions(lake.history.read(), "00000001"), capsys
    )
    assert "EqualTo(cnpj,00000001)" in lookup_plan


def test_merge_scans_snapshot_and_active_versions_once_each(
    spark, lake, odd_dir, capsys
):
    lake.history.start_from(read_table(spark, odd_dir, "empresas_historico"))
    companies_df = get_snapshot(
        silver.silver_companies_clean(spark, odd_dir), "2025-01"
    )
    plan = get_final_plan(lake.history.preview(companies_df, "2025-01"), capsys)
    assert "EqualTo(data_referencia,2025-01)" in plan
    assert (plan.count("FileScan "), plan.count("Exchange ")) == (2, 2)


def test_ranking_applies_partial_group_limit_before_shuffle(spark, odd_dir, capsys):
    plan = get_final_plan(analytics.top_capital_increases(spark, odd_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)
