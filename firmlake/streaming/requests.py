"""Streaming job that answers audit requests with point-in-time lookups."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from firmlake.functions.dates import utc_date
from firmlake.operators.lookup import OUTCOMES, PointInTimeLookup
from firmlake.plans.lake import Lake
from firmlake.schemas import KEY
from firmlake.storage.layout import build_key_filter, sorted_copy
from firmlake.streaming.job import StreamJob, append_batch, deduplicate_stream


class AuditRequestProcessor(StreamJob):
    """Logs each request once and stores its answer. Duplicates are dropped however late they arrive."""

    feeds = ("consultas",)

    def __init__(self, lake: Lake, history: DataFrame):
        super().__init__(lake)
        self._lookup = PointInTimeLookup(history, store=partial(sorted_copy, key=KEY))
        self.requests = lake.table("requests")
        self.answers = lake.table("answers")

    def writers(self, requests: DataFrame) -> list[DataStreamWriter]:
        """Deduplicate with one state row per request; a watermark would drop late requests."""
        deduplicated = deduplicate_stream(requests, requests.columns)
        return [self._each_batch("answers", deduplicated, self._store, "update")]

    def result(self) -> DataFrame:
        """Return total and per-outcome request counts by UTC date received."""
        outcome_counts = [
            count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
        ]
        return (
            self.answers.read()
            .groupBy(utc_date(col("recebido_em")).alias("day"))
            .agg(count("*").alias("requests"), *outcome_counts)
        )

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Read the requests back from the log so the join uses adaptive query execution (AQE).
        # Stateful queries disable AQE, but it is needed for skew from frequently requested companies.
        version = append_batch(self.requests, batch_df, batch_label)
        requests = self.requests.read_version(version, version.new_folders)
        append_batch(
            self.answers,
            self._lookup.answer(requests, build_key_filter(requests, KEY)),
            batch_label,
        )
