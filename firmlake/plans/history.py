"""The SCD Type 2 company history table and the jobs that update it."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from firmlake.functions.dates import month_start
from firmlake.operators import history_merge as merging
from firmlake.operators import history_repair as repairing
from firmlake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_companies
from firmlake.operators.skew import find_skewed_keys, skew_join
from firmlake.operators.snapshots import list_months
from firmlake.schemas import HISTORY_COLUMNS, KEY, MONTH
from firmlake.storage.scratch import materialize
from firmlake.storage.table import Batch, Table, Version

log = logging.getLogger(__name__)

# A history is skewed if a company has more active versions than this. Only corrupt imported data
# can cause this, never a merge, so the result of the check is cached in the table metadata.
MOST_ACTIVE_VERSIONS = 10_000
_SKEWED = "crowded"

# Table metadata keys: the months after which the history was repaired, and the months after which
# a repair must still be replayed following a rewind.
_REPAIRED = "repaired_after"
_TO_REPAIR = "to_repair_after"


@dataclass(frozen=True)
class MergeReport:
    """A snapshot's row count and the number of versions its merge closed and added."""

    companies: int
    closed: int
    added: int


@dataclass(frozen=True)
class RollbackReport:
    """The number of versions removed and reopened by a rollback."""

    removed: int
    reopened: int


class HistoryStore:
    """An SCD Type 2 company history table, labelled with the last merged month.

    Active and closed versions are stored in separate partitions. A merge rewrites the active
    versions and appends the newly closed ones in one atomic commit, so readers never see a closed
    version without its successor. Previously closed versions are neither read nor written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="ativo")

    def read(self) -> DataFrame:
        """Return all versions, without the change hash column."""
        return self.table.read().select(*HISTORY_COLUMNS)

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from an existing history."""
        self.table.replace(
            merging.with_change_hash(history), label="", notes=_detect_key_skew(history)
        )

    def merge(
        self,
        companies: DataFrame,
        month: str,
        rules: merging.MergeRules = merging.DEFAULT_MERGE,
    ) -> MergeReport:
        """Merge one month's cleaned snapshot, creating the history if it doesn't exist."""
        batch, report = self.stage_merge(companies, month, rules)
        self.commit_merge(batch, month)
        log.info(
            "merged %s: %d versions closed, %d added",
            month,
            report.closed,
            report.added,
        )
        return report

    def stage_merge(
        self, companies: DataFrame, month: str, rules: merging.MergeRules
    ) -> tuple[Batch, MergeReport]:
        """Stage the result of a merge. It is invisible to readers until :meth:`commit_merge`."""
        self._repeat_repairs(before=month)
        latest = self.table.latest()
        if month < latest.label:
            raise ValueError(
                f"{latest.label} is merged already; rewind before merging {month}"
            )
        effective_at = month_start(lit(month))
        if not latest.columns:
            batch = self.table.stage(merging.open_versions(companies, effective_at))
            return batch, MergeReport(companies=batch.rows, closed=0, added=batch.rows)

        effect = col("effect")
        observation = Observation()
        effects = self.preview(companies, month, rules).observe(
            observation,
            count_if(effect.isin(merging.ADDED, merging.ALREADY_ACTIVE)).alias(
                "companies"
            ),
            count_if(effect == merging.CLOSED).alias("closed"),
            count_if(effect == merging.ADDED).alias("added"),
        )
        # If a month is re-merged with different values, the versions it had opened were never valid.
        superseded = (effect == merging.CLOSED) & (col("data_inicio") == effective_at)
        versions = effects.filter(
            (effect != merging.ALREADY_ACTIVE) & ~superseded
        ).drop("effect")
        self.table.check_columns(versions)
        batch = self.table.stage(versions)
        return batch, MergeReport(**observation.get)

    def commit_merge(
        self, batch: Batch, month: str, notes: dict[str, Any] | None = None
    ) -> None:
        """Commit a staged merge, replacing the active partition."""
        active_folders = self.table.latest().folders_of(["true"])
        self.table.commit(batch, dropping=active_folders, label=month, notes=notes)

    def preview(
        self,
        companies: DataFrame,
        month: str,
        rules: merging.MergeRules = merging.DEFAULT_MERGE,
    ) -> DataFrame:
        """Return the active versions and snapshot rows, each tagged with its merge ``effect``."""
        latest = self.table.latest()
        active = self.table.read_version(latest).filter("ativo")
        is_skewed = latest.notes.get(_SKEWED, False)
        return merging.compute_merge_effects(
            active, companies, month_start(lit(month)), rules, is_skewed
        )

    def catch_up(self, snapshots: DataFrame) -> None:
        """Merge all new months at once with the default rules, writing only the final history."""
        latest = self.table.latest()
        pending = snapshots.filter(col(MONTH) > latest.label)
        if months := list_months(pending):
            self.table.replace(self._merged_into(latest, pending), label=months[-1])

    def rewind(self, month: str) -> None:
        """Restore the state before ``month`` for reprocessing; a no-op if it isn't merged yet.

        Readers continue to see the current history until :meth:`finish_rewind`. Repairs applied
        since that month are replayed, each after the same month as before.
        """
        latest = self.table.latest()
        if latest.label < month:
            return
        target = self._before(month)
        repairs = {*latest.notes.get(_REPAIRED, []), *latest.notes.get(_TO_REPAIR, [])}
        to_replay = sorted(repairs.difference(target.notes.get(_REPAIRED, [])))
        log.warning(
            "merging the history anew from %s, with %d repairs to repeat",
            month,
            len(to_replay),
        )
        notes = {**target.notes, _TO_REPAIR: to_replay}
        self.table.restore(replace(target, notes=notes), rebuilding=True)

    def finish_rewind(self) -> None:
        """Publish everything merged since :meth:`rewind`, if a rewind is in progress."""
        self._repeat_repairs(before="9999-99")
        self.table.finish_rebuild()

    def backfill(
        self,
        bronze: DataFrame,
        late_rows: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> DataFrame:
        """Backfill late-arriving rows of already merged months and return the corrections.

        ``bronze`` must contain all rows of the merged months, including ``late_rows``. Only
        companies with late rows are re-merged, using the default merge rules. Use :meth:`rewind`
        instead for a history built with different rules.
        """
        self._refuse_while_rewound()
        affected_keys = materialize(late_rows.select(KEY).distinct())

        def filter_affected(df: DataFrame) -> DataFrame:
            return skew_join(df, affected_keys, [KEY], "semi")

        snapshots = materialize(clean_companies(filter_affected(bronze), rules))
        initial_version = self._before("0000-00")
        corrected = filter_affected(self._merged_into(initial_version, snapshots))
        corrections = materialize(
            merging.diff_histories(filter_affected(self.read()), corrected)
        )
        self.table.replace(merging.apply_corrections(self.table.read(), corrections))
        return corrections

    def repair(self) -> None:
        """Rewrite the history without gaps, overlaps, redundant versions or duplicate active rows."""
        self._refuse_while_rewound()
        self._repair([self.table.latest().label], still_due=[])

    def roll_back(self, as_of: datetime) -> RollbackReport:
        """Roll the history back to its state at ``as_of``, so later months can be re-merged."""
        self._refuse_while_rewound()
        observation = Observation()
        observed = self.table.read().observe(
            observation,
            count_if(repairing.opened_after(as_of)).alias("removed"),
            count_if(repairing.closed_after(as_of)).alias("reopened"),
        )
        label = min(self.table.latest().label, f"{as_of.astimezone(UTC):%Y-%m}")
        notes = _detect_key_skew(repairing.roll_back(self.read(), as_of))
        self.table.replace(
            repairing.roll_back(observed, as_of), label=label, notes=notes
        )
        report = RollbackReport(**observation.get)
        log.info(
            "rolled back: %d versions removed, %d reopened",
            report.removed,
            report.reopened,
        )
        return report

    def _refuse_while_rewound(self) -> None:
        if self.table.latest().stand_in:
            raise ValueError(
                f"{self.table.path} is being merged anew; let silver finish first"
            )

    def _repeat_repairs(self, before: str) -> None:
        latest = self.table.latest()
        pending = latest.notes.get(_TO_REPAIR, [])
        if latest.columns and (
            to_replay := [month for month in pending if month < before]
        ):
            self._repair(to_replay, still_due=pending[len(to_replay) :])

    def _repair(self, after_months: list[str], still_due: list[str]) -> None:
        latest = self.table.latest()
        history = self.table.read_version(latest).select(*HISTORY_COLUMNS)
        repaired_months = sorted({*latest.notes.get(_REPAIRED, []), *after_months})
        notes = {_SKEWED: False, _REPAIRED: repaired_months, _TO_REPAIR: still_due}
        self.table.replace(
            merging.with_change_hash(repairing.repair_history(history)), notes=notes
        )

    def _before(self, month: str) -> Version:
        return next((v for v in self.table.versions() if v.label < month), Version())

    def _merged_into(self, version: Version, snapshots: DataFrame) -> DataFrame:
        if not version.columns:
            return merging.build_history_from_snapshots(snapshots)
        return merging.merge_snapshots(self.table.read_version(version), snapshots)


def _detect_key_skew(history: DataFrame) -> dict[str, bool]:
    return {
        _SKEWED: find_skewed_keys(history.filter("ativo"), [KEY], MOST_ACTIVE_VERSIONS)
        is not None
    }
