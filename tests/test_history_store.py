"""Test history store merges, rewinds, rollbacks, backfills and repairs."""

import shutil

import pytest

from firmlake.functions.dates import is_late_arrival
from firmlake.operators.cleaning import clean_companies
from firmlake.operators.history_merge import MergeRules
from firmlake.operators.history_repair import find_integrity_violations
from firmlake.plans.history import MergeReport, RollbackReport
from firmlake.queries import silver_sql
from firmlake.sources.tables import read_table
from firmlake.storage.table import MissingTableError
from tests.helpers import assert_same_rows, at, make_df, run_sql, collect_tuples

SNAPSHOT_SCHEMA = """cnpj string, razao_social string, natureza_juridica int, qualificacao_responsavel int,
    capital_social float, cod_porte string"""
JANUARY = at("2025-01-01")
FEBRUARY = at("2025-02-01")


@pytest.fixture
def named(spark):
    def make_snapshot(**names):
        return make_df(
            spark, SNAPSHOT_SCHEMA, [(*item, 1, 2, 3.0, "03") for item in names.items()]
        )

    return make_snapshot


@pytest.fixture
def store(lake, named):
    assert lake.history.merge(named(a="A", b="B", c="C"), "2025-01") == MergeReport(
        3, 0, 3
    )
    return lake.history


def read_validity_periods(store):
    return store.read().select("razao_social", "data_inicio", "data_fim", "ativo")


def test_merge_closes_changed_versions_and_keeps_missing_companies(store, named):
    february_df = named(a="A", b="B2", d="D")
    assert store.merge(february_df, "2025-02") == MergeReport(
        companies=3, closed=1, added=2
    )
    assert store.merge(february_df, "2025-02") == MergeReport(
        companies=3, closed=0, added=0
    )
    expected = [
        ("A", JANUARY, None, True),
        ("B", JANUARY, FEBRUARY, False),
        ("B2", FEBRUARY, None, True),
        ("C", JANUARY, None, True),
        ("D", FEBRUARY, None, True),
    ]
    assert_same_rows(read_validity_periods(store), expected)


def test_remerging_month_with_new_values_leaves_no_zero_length_version(store, named):
    store.merge(named(a="A2"), "2025-01", MergeRules(close_missing=True))
    assert collect_tuples(read_validity_periods(store)) == [("A2", JANUARY, None, True)]


def test_closed_versions_are_not_rewritten(store, named):
    store.merge(named(a="A2"), "2025-02")
    closed_files = {path for path in store.read().inputFiles() if "ativo=false" in path}
    store.merge(named(a="A3"), "2025-03")
    assert closed_files and closed_files < set(store.read().inputFiles())


def test_out_of_order_merge_requires_rewind_and_is_hidden_until_finished(store, named):
    store.merge(named(a="A3"), "2025-03")
    with pytest.raises(ValueError, match="rewind"):
        store.merge(named(a="A2"), "2025-02")
    rows_before = collect_tuples(read_validity_periods(store))
    store.rewind("2025-02")
    assert_same_rows(read_validity_periods(store), rows_before)
    store.merge(named(a="A2"), "2025-02")
    assert_same_rows(read_validity_periods(store), rows_before)
    with pytest.raises(ValueError, match="being merged anew"):
        store.repair()
    store.finish_rewind()
    assert {row[0] for row in collect_tuples(read_validity_periods(store))} == {
        "A",
        "A2",
        "B",
        "C",
    }


def test_rewind_to_deleted_files_fails_and_leaves_history_unchanged(store, named):
    store.merge(named(a="A2"), "2025-02")
    (january_dir,) = store.table.unused_folders(keep_versions=1)
    shutil.rmtree(january_dir.removeprefix("file:"))
    with pytest.raises(MissingTableError):
        store.rewind("2025-02")
    assert {row[0] for row in collect_tuples(read_validity_periods(store))} == {
        "A",
        "A2",
        "B",
        "C",
    }


def test_rollback_reverts_merges_and_allows_reprocessing(store, named):
    rows_before = collect_tuples(read_validity_periods(store))
    store.merge(named(a="A3", d="D"), "2025-03")
    assert store.roll_back(JANUARY) == RollbackReport(removed=2, reopened=1)
    assert store.roll_back(JANUARY) == RollbackReport(removed=0, reopened=0)
    assert_same_rows(read_validity_periods(store), rows_before)
    assert store.merge(named(a="A2"), "2025-02") == MergeReport(1, 1, 1)


def test_backfill_of_late_arrivals_matches_on_time_load(spark, lake, odd_dir):
    bronze_df = read_table(spark, odd_dir, "empresas")
    store = lake.history
    store.start_from(read_table(spark, odd_dir, "empresas_historico"))
    store.catch_up(clean_companies(bronze_df.filter(~is_late_arrival())))
    corrections_df = store.backfill(bronze_df, bronze_df.filter(is_late_arrival()))
    assert {row[-1] for row in collect_tuples(corrections_df)} == {
        "added",
        "updated",
        "removed",
    }
    assert store.backfill(bronze_df, bronze_df.filter(is_late_arrival())).isEmpty()
    assert_same_rows(store.read(), run_sql(odd_dir, silver_sql.SILVER_COMPANIES_RUN))


def test_repair_fixes_violations_and_is_idempotent(spark, lake, odd_dir):
    store = lake.history
    store.start_from(read_table(spark, odd_dir, "empresas_historico"))
    original_df = store.read()
    store.repair()
    repaired_df = store.read()
    store.repair()
    assert_same_rows(store.read(), repaired_df)
    assert {
        row[2:] for row in collect_tuples(find_integrity_violations(repaired_df))
    } == {(0, 0, 0, 0)}
    assert original_df.count() > repaired_df.count()
