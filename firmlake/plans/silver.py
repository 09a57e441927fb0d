"""The silver layer: quarantine, clean, merge the company history and overwrite the partners."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from firmlake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_companies,
    clean_partners,
)
from firmlake.operators.history_merge import DEFAULT_MERGE, MergeRules
from firmlake.operators.snapshots import get_snapshot
from firmlake.operators.validation import rejected
from firmlake.plans.bronze import SOURCE_VERSION
from firmlake.plans.lake import Lake
from firmlake.schemas import COMPANIES, ENTITIES, MONTH, PARTNERS, Entity, is_month
from firmlake.session import run_concurrently
from firmlake.storage.layout import compact
from firmlake.storage.scratch import observe_metrics
from firmlake.storage.table import Table, Version

log = logging.getLogger(__name__)

# Table metadata key: the rules that a silver table was built with.
_RULES = "rules"


@dataclass(frozen=True)
class MonthReport:
    """Row counts by outcome for one entity and month. Version counts apply only to companies."""

    entity: str
    data_referencia: str
    rows_read: int
    rows_rejected: int
    rows_duplicate: int
    rows_kept: int
    versions_closed: int | None = None
    versions_added: int | None = None


@dataclass(frozen=True)
class _ValidatedInput:
    """An entity's bronze rows for one run, after rejected rows have been written to quarantine."""

    entity: Entity
    rows: DataFrame
    # Total and rejected row counts per month, in ascending month order.
    counts: dict[str, tuple[int, int]]
    # Lineage metadata to commit to the silver table.
    notes: dict[str, Any]

    def report(self, month: str, rows_kept: int, *version_counts: int) -> MonthReport:
        rows_read, rows_rejected = self.counts[month]
        rows_duplicate = rows_read - rows_rejected - rows_kept
        return MonthReport(
            self.entity.name,
            month,
            rows_read,
            rows_rejected,
            rows_duplicate,
            rows_kept,
            *version_counts,
        )

    def notes_with(self, report: MonthReport) -> dict[str, Any]:
        """Return metadata including ``report``, so it commits with its rows and survives a crash."""
        return {**self.notes, report.data_referencia: asdict(report)}


@dataclass(frozen=True)
class SilverLayer:
    """The silver jobs of one lake. A table is rebuilt from bronze when its rules change."""

    lake: Lake
    cleaning: CleaningRules = DEFAULT_RULES
    merging: MergeRules = DEFAULT_MERGE
    entities: Sequence[Entity] = ENTITIES

    def run(
        self, bronze: Mapping[Entity, DataFrame] | None = None
    ) -> list[MonthReport]:
        """Run all :meth:`steps` and update the lake's silver run log."""
        reports = []
        for report in self.steps(bronze):
            log.info("%s", report)
            reports.append(report)
        self._store_account()
        return reports

    def steps(
        self, bronze: Mapping[Entity, DataFrame] | None = None
    ) -> Iterator[MonthReport]:
        """Commit months in order, companies before partners, and yield a report after each commit.

        ``bronze`` provides the rows to process. It defaults to the unprocessed months of the lake's
        bronze tables, so a run interrupted between steps can be resumed by rerunning it. An error
        in any step aborts the run.
        """
        pending = (
            self._pending()
            if bronze is None
            else [(*item, {}) for item in bronze.items()]
        )
        inputs = run_concurrently(
            self.lake.spark, *(partial(self._take_in, *item) for item in pending)
        )
        inputs.sort(key=lambda validated: ENTITIES.index(validated.entity))
        writers = {COMPANIES: self._merge_companies, PARTNERS: self._replace_partners}
        commits = {
            validated.entity: writers[validated.entity](validated)
            for validated in inputs
        }
        for month in sorted(
            {month for validated in inputs for month in validated.counts}
        ):
            for validated in inputs:
                if month in validated.counts:
                    yield next(commits[validated.entity])
        if bronze is None and COMPANIES in self.entities:
            self.lake.history.finish_rewind()
        if PARTNERS in (self.entities if bronze is None else bronze):
            self.lake.partners.finish_rebuild()
            self._withdraw_open_documents()
        for table in self._tables().values():
            compact(table)

    def _tables(self) -> dict[Entity, Table]:
        tables = {COMPANIES: self.lake.history.table, PARTNERS: self.lake.partners}
        return {entity: tables[entity] for entity in self.entities}

    def _rules(self, entity: Entity) -> dict[str, bool]:
        """Return the rule settings that affect an entity's table."""
        rules = asdict(self.cleaning)
        masking = {"mask_documents": rules.pop("mask_documents")}
        if entity == PARTNERS:
            return {"digits_only": self.cleaning.digits_only, **masking}
        return rules | asdict(self.merging)

    def _pending(self) -> list[tuple[Entity, DataFrame, dict[str, Any]]]:
        """Return each entity's pending bronze rows and the metadata that marks them as processed."""
        pending = []
        for entity, table in self._tables().items():
            source = self.lake.bronze(entity)
            rules = self._rules(entity)
            bronze_version = source.latest()
            bronze_df = source.read()
            silver_version = table.latest()
            reloaded = bronze_version.changed_since(
                silver_version.notes.get(SOURCE_VERSION, 0)
            )
            # A month may be missing from bronze because all of its deliveries are blocked.
            stale_months = set(reloaded).intersection(
                self.lake.deliveries.latest().partitions
            )
            if silver_version.notes.get(_RULES, rules) != rules:
                log.warning("%s was made by other rules, so it is rebuilt", table.path)
                reloaded = bronze_version.partitions
                stale_months = filter(is_month, silver_version.notes)
            if months := _months_to_process(
                bronze_version, reloaded, silver_version.label
            ):
                pending_df = bronze_df.filter(col(MONTH).isin(months))
                pending.append(
                    (entity, pending_df, {SOURCE_VERSION: bronze_version.number})
                )
                if entity == COMPANIES:
                    self._rewind(min([months[0], *stale_months]), months)
                elif months[0] < silver_version.label:
                    table.restore(silver_version, rebuilding=True)
        return pending

    def _rewind(self, start_month: str, months: Sequence[str]) -> None:
        """Rewind the history to before ``start_month``; ``months`` must cover every reverted month.

        A missing month is allowed if the raw layer recorded it, since all of its deliveries must
        then be blocked.
        """
        merged = filter(is_month, self.lake.history.table.latest().notes)
        covered = {*months, *self.lake.deliveries.latest().partitions}
        if missing := [
            month for month in merged if month >= start_month and month not in covered
        ]:
            raise ValueError(
                f"merging anew from {start_month} needs {', '.join(missing)} in bronze as well"
            )
        self.lake.history.rewind(start_month)

    def _withdraw_open_documents(self) -> None:
        """Once partners are masked, expire earlier table versions if any has unmasked documents."""
        table = self.lake.partners
        masked = [
            v.notes.get(_RULES, {}).get("mask_documents", True)
            for v in table.versions()
        ]
        if not all(masked) and masked[0]:
            table.withdraw_earlier()
            log.warning(
                "remove these unmasked files: %s", ", ".join(table.unused_folders(1))
            )

    def _take_in(
        self, entity: Entity, df: DataFrame, notes: dict[str, Any]
    ) -> _ValidatedInput:
        # The count scans only the month column, and rejected rows are counted during the write.
        row_counts = dict(sorted(df.groupBy(MONTH).count().collect()))
        count_exprs = {month: count_if(col(MONTH) == month) for month in row_counts}
        rejected_df = rejected(df, entity, self.cleaning.digits_only)
        rejected_df, observation = observe_metrics(rejected_df, **count_exprs)
        self.lake.quarantine(entity).replace_partitions(rejected_df, row_counts)
        rejected_counts = observation.get
        counts = {
            month: (row_counts[month], rejected_counts[month]) for month in row_counts
        }
        return _ValidatedInput(
            entity, df, counts, {**notes, _RULES: self._rules(entity)}
        )

    def _merge_companies(self, validated: _ValidatedInput) -> Iterator[MonthReport]:
        history = self.lake.history
        cleaned = clean_companies(validated.rows, self.cleaning)
        for month in validated.counts:
            companies = get_snapshot(cleaned, month)
            batch, metrics = history.stage_merge(companies, month, self.merging)
            report = validated.report(
                month, metrics.companies, metrics.closed, metrics.added
            )
            history.commit_merge(batch, month, validated.notes_with(report))
            yield report

    def _replace_partners(self, validated: _ValidatedInput) -> Iterator[MonthReport]:
        # Months are independent, so a backlog is cleaned and written in one pass.
        table = self.lake.partners
        months = list(validated.counts)
        batches = table.stage_series(
            clean_partners(validated.rows, self.cleaning), MONTH, months
        )
        for month, batch in zip(months, batches):
            report = validated.report(month, batch.rows)
            table.replace_with(batch, label=month, notes=validated.notes_with(report))
            yield report

    def _store_account(self) -> None:
        table_notes = (table.latest().notes for table in self._tables().values())
        reports = [
            value
            for notes in table_notes
            for key, value in notes.items()
            if is_month(key)
        ]
        schema = pa.schema(
            (field.name, "string" if field.type is str else "int64")
            for field in fields(MonthReport)
        )
        runs_df = self.lake.spark.createDataFrame(pa.Table.from_pylist(reports, schema))
        self.lake.silver_runs.replace(runs_df)


def _months_to_process(
    bronze: Version, reloaded: Sequence[str], last_processed: str
) -> list[str]:
    """Return all months from the earliest one that was ``reloaded`` or is after ``last_processed``.

    Rows whose manifest has no valid month can't be ordered chronologically and stay in bronze.
    """
    months = list(filter(is_month, bronze.partitions))
    pending = [
        *filter(is_month, reloaded),
        *(month for month in months if month > last_processed),
    ]
    # If a reload emptied the latest month, the previous month must be reprocessed.
    return [month for month in months if pending and month >= min(*pending, months[-1])]
