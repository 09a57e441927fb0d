"""Jobs that build, query, validate and repair the company history (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.functions.dates import is_late_arrival
from firmlake.operators.cleaning import clean_companies
from firmlake.operators.history_merge import CLOSED, MergeRules, plan_merge_actions
from firmlake.operators.history_reads import (
    get_state_as_of,
    build_change_log,
    get_current_state,
)
from firmlake.operators.history_repair import find_integrity_violations
from firmlake.operators.lookup import PointInTimeLookup
from firmlake.operators.snapshots import list_months, get_snapshot
from firmlake.operators.validation import filter_valid_rows
from firmlake.plans.lake import Lake
from firmlake.queries.common import (
    AUDIT_TIMESTAMP,
    RUN_TIME,
    Source,
    create_lake_with_history,
    read_input,
)
from firmlake.schemas import COMPANIES
from firmlake.sources.tables import read_table


def history_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history from the first snapshot and return it with its change hash.

    The job detects from storage that no history exists yet. Each company starts with one open
    version, and merging the same month again is a no-op.
    """
    store = Lake.in_scratch(spark).history
    bronze = read_table(spark, data_dir, "empresas")
    first_month = min(
        list_months(filter_valid_rows(bronze, COMPANIES)), default=f"{RUN_TIME:%Y-%m}"
    )
    store.merge(clean_companies(get_snapshot(bronze, first_month)), first_month)
    return store.table.read()


def history_merge_with_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all months, closing companies missing from a snapshot and comparing values exactly.

    Intended for sources that deliver full snapshots: after each merge, the active companies match
    that month's snapshot exactly. A company that reappears gets a new version.
    """
    store = create_lake_with_history(spark, data_dir).history
    for month, companies in _load_monthly_snapshots(spark, data_dir).items():
        store.merge(companies, month, MergeRules(close_missing=True, exact=True))
    return store.read()


def history_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash while writing the last month, recover, and return the history.

    The crash leaves the month's closed versions staged on disk without their successors. The job
    then resumes from persisted state only and merges the last month again to exercise idempotency.
    """
    lake = create_lake_with_history(spark, data_dir)
    snapshots = _load_monthly_snapshots(spark, data_dir)
    if not snapshots:
        return lake.history.read()
    *earlier_months, last_month = snapshots
    for month in earlier_months:
        lake.history.merge(snapshots[month], month)
    merge_preview = lake.history.preview(snapshots[last_month], last_month)
    lake.history.table.stage(
        merge_preview.filter(col("effect") == CLOSED).drop("effect")
    )

    resumed_store = Lake(spark, lake.root).history
    pending_months = [
        month for month in snapshots if month > resumed_store.table.latest().label
    ]
    for month in [*pending_months, last_month]:
        resumed_store.merge(snapshots[month], month)
    return resumed_store.read()


def history_late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from on-time rows, backfill late-arriving rows, and return the corrections.

    A late row can add, move or remove versions in previously merged months. Only the affected
    companies are reprocessed, and the corrections tell downstream consumers what to update.
    """
    bronze = read_table(spark, data_dir, "empresas")
    store = create_lake_with_history(spark, data_dir).history
    store.catch_up(clean_companies(bronze.filter(~is_late_arrival())))
    return store.backfill(bronze, bronze.filter(is_late_arrival()))


def history_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the monthly merges and return each company's action (new, changed, missing, etc.).

    Nothing is written. A month in which most companies are changed or missing usually indicates a
    bad delivery, and this exposes it before it is merged into the history.
    """
    snapshots = clean_companies(read_table(spark, data_dir, "empresas"))
    return plan_merge_actions(_history(spark, data_dir), snapshots)


def history_current_state(spark: SparkSession, data: Source) -> DataFrame:
    """Return each company's current version, first-seen timestamp and version count.

    One row per company that has an active version.
    """
    return get_current_state(_history(spark, data))


def history_as_of(
    spark: SparkSession, data: Source, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return the full registry as of ``moment``.

    One row per company with a version valid at that time. Validity intervals are half-open, so the
    new version applies at the exact timestamp of a change.
    """
    return get_state_as_of(_history(spark, data), moment)


def history_point_in_time_lookup(spark: SparkSession, data: Source) -> DataFrame:
    """Look up the company version valid at each audit request's as-of timestamp.

    One row per request. For unmatched requests, ``outcome`` distinguishes a company missing from
    the history from one that had no valid version at that time.
    """
    lookup = PointInTimeLookup(_history(spark, data))
    return lookup.answer(read_input(spark, data, "consultas")).drop("recebido_em")


def history_change_log(spark: SparkSession, data: Source) -> DataFrame:
    """Return the changes between consecutive versions, with old and new values.

    One row per version that differs from the previous one, for tracking a company over time.
    """
    return build_change_log(_history(spark, data))


def history_integrity_audit(spark: SparkSession, data: Source) -> DataFrame:
    """Return the companies whose versions violate the history's invariants.

    Gaps leave audit requests unanswered, overlaps make them ambiguous, and a company without an
    active version is missing from gold. The result is empty if the history is valid.
    """
    return find_integrity_violations(_history(spark, data))


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history into contiguous versions and return it.

    Fixes the violations reported by ``history_integrity_audit`` without reopening closed companies.
    The rewrite is atomic: readers see the old history until the new one is committed.
    """
    store = create_lake_with_history(spark, data_dir).history
    store.repair()
    return store.read()


def history_rollback(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Roll the history back to its state at ``moment`` and return it.

    Use this to undo bad loads: later versions are removed, and those they closed are reactivated.
    """
    store = create_lake_with_history(spark, data_dir).history
    store.roll_back(moment)
    return store.read()


def _history(spark: SparkSession, data: Source) -> DataFrame:
    return read_input(spark, data, "empresas_historico")


def _load_monthly_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the non-empty cleaned company snapshots, keyed by month in chronological order."""
    bronze = read_table(spark, data_dir, "empresas")
    cleaned = clean_companies(bronze)
    return {
        month: get_snapshot(cleaned, month)
        for month in list_months(filter_valid_rows(bronze, COMPANIES))
    }
