"""Streaming jobs over the bronze company feed, which may contain late rows for earlier months."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from firmlake.functions.dates import month_start
from firmlake.operators.cleaning import clean_companies, normalise_companies
from firmlake.operators.duplicates import deduplicate_by_min
from firmlake.operators.history_merge import build_history_from_snapshots
from firmlake.schemas import COMPANY_ATTRIBUTES, HISTORY_COLUMNS, KEY, MONTH
from firmlake.storage.keyed import KeyedTable
from firmlake.streaming.job import StreamJob, append_and_lookup, upsert_batch


class LatestCompanies(StreamJob):
    """Maintains each company's latest monthly record. Late rows never overwrite newer ones."""

    feeds = ("empresas",)

    def writers(self, companies: DataFrame) -> list[DataStreamWriter]:
        """Build a query with one state row per company that upserts only each batch's companies."""
        age = (-unix_seconds(month_start(col(MONTH)))).alias("age")
        latest = (
            normalise_companies(companies)
            .groupBy(KEY)
            .agg(
                F.min(struct(age, *COMPANY_ATTRIBUTES, MONTH)).alias("newest"),
                F.min(MONTH).alias("first_month"),
            )
            .select(KEY, "newest.*", "first_month")
            .drop("age")
        )
        return [
            self._each_batch(
                "latest", latest, partial(upsert_batch, self._latest()), "update"
            )
        ]

    def result(self) -> DataFrame:
        """Return each company's latest record, with its snapshot month and first-seen month."""
        return self._latest().read()

    def _latest(self) -> KeyedTable:
        return self._keyed("latest_companies", [KEY])


class ContinuousHistory(StreamJob):
    """Maintains an SCD Type 2 history in which late rows take effect in their snapshot month.

    A late row may split, shift or remove versions, so the monthly snapshots are also stored and
    used to rebuild the history of every company in a batch.
    """

    feeds = ("empresas",)

    def writers(self, companies: DataFrame) -> list[DataStreamWriter]:
        """Build the query that maintains the history, starting from an empty table."""
        return [self._each_batch("history", companies, self._store)]

    def result(self) -> DataFrame:
        """Return all versions of every company."""
        return self._history().read().select(*HISTORY_COLUMNS)

    def _store(self, companies: DataFrame, label: str) -> None:
        monthly_table = self.lake.table("monthly_companies", sorted_by=KEY)
        records = append_and_lookup(
            monthly_table, clean_companies(companies), label, [KEY]
        ).rows
        snapshots = deduplicate_by_min(records, [KEY, MONTH], COMPANY_ATTRIBUTES)
        self._history().upsert(build_history_from_snapshots(snapshots), label)

    def _history(self) -> KeyedTable:
        return self._keyed("history", [KEY])
