"""Jobs that quarantine invalid rows and recover those with repairable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmlake.operators.validation import (
    RECOVERED,
    filter_valid_rows,
    rejected,
    repair_company_keys,
)
from firmlake.plans.lake import Lake
from firmlake.schemas import COMPANIES, MONTH, Entity
from firmlake.session import run_concurrently
from firmlake.storage.scratch import materialize
from firmlake.storage.table import Table

# Metadata key of the bronze company table: the months whose keys are recovered on every reload.
RECOVERED_MONTHS = "recovered_months"


def quarantine_invalid_rows(
    lake: Lake, entity: Entity, bronze: DataFrame
) -> tuple[Table, Table]:
    """Write accepted and rejected rows to separate tables and return both.

    Accepted rows are unmodified, so their table belongs to bronze and has the same access controls.
    """
    accepted = lake.table(f"bronze/{entity.name}_accepted", MONTH)
    quarantine = lake.quarantine(entity)
    run_concurrently(
        lake.spark,
        lambda: accepted.replace(filter_valid_rows(bronze, entity)),
        lambda: quarantine.replace(rejected(bronze, entity)),
    )
    return accepted, quarantine


def replay_repaired_keys(
    lake: Lake, companies: DataFrame, history: DataFrame
) -> tuple[Table, Table]:
    """Try to repair malformed company keys and return the recovered and unrecovered tables.

    Recovered rows have all bronze columns and the repaired key, ready for the next silver run.
    """
    results = materialize(repair_company_keys(companies, history))
    recovered = lake.table(f"bronze/{COMPANIES.name}_recovered")
    unrecovered = lake.table(f"quarantine/{COMPANIES.name}_unrecovered")
    run_concurrently(
        lake.spark,
        lambda: recovered.replace(results.filter(col("outcome") == RECOVERED)),
        lambda: unrecovered.replace(results.filter(col("outcome") != RECOVERED)),
    )
    return recovered, unrecovered


def recover_into_bronze(lake: Lake) -> int:
    """Append recoverable company rows to bronze with repaired keys and return the row count.

    The next silver run detects the changed months and re-merges them. Previously recovered rows
    are treated as already loaded, and reloading their month repeats the recovery.
    """
    bronze = lake.bronze(COMPANIES)
    months = bronze.latest().partitions
    recovered = _recovered(lake, bronze.read(), months)
    return bronze.append(recovered, notes={RECOVERED_MONTHS: months}).rows_written


def with_recovered_keys(
    lake: Lake, companies: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Union the bronze company rows with repaired copies of the recoverable rows in ``months``."""
    return companies.union(_recovered(lake, companies, months))


def _recovered(lake: Lake, companies: DataFrame, months: Sequence[str]) -> DataFrame:
    candidates = companies.filter(col(MONTH).isin(months))
    recovered, _ = replay_repaired_keys(lake, candidates, lake.history.read())
    return recovered.read().select(*companies.columns)
