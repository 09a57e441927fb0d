"""Base class for streaming jobs and helpers for idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from firmlake.operators.skew import skew_join
from firmlake.plans.lake import Lake
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.layout import compact, build_key_filter
from firmlake.storage.table import Table, Version

# Maximum bytes read from an inbox per micro-batch, unless a single file is larger.
BATCH_BYTES = 4 * 1024**3

# Compaction interval, in versions, for tables that micro-batches append to.
COMPACT_EVERY = 32

# Jobs must not drop late rows, so they have no watermark and state grows with the number of keys.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files moved into ``inbox`` or its subfolders, oldest first."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(inbox, recursiveFileLookup=True)


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, aggregated over the first batch that contains it. Requires update mode.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all of its duplicates to one task.
    New keys are detected using the batch timestamp, which is stable across replays.
    """
    is_new_key = F.min("_batch") == F.max("_batch")
    return (
        rows.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(is_new_key.alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in ``lake`` and must be its only writer.

    Each table is labelled with its last committed micro-batch. When Spark replays a batch after
    a failure, tables that have already committed it skip the write.
    """

    # Names of the source tables that the job reads as streams, in argument order.
    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, lake: Lake):
        self.lake = lake

    @abstractmethod
    def writers(self, *feeds: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers. The caller sets the trigger and starts them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def run(self, *feeds: DataFrame, every: str | None = None) -> None:
        """Resume from the checkpoints, process all available data, and stop.

        With ``every``, a trigger interval such as "5 minutes", keep running until one of the
        job's queries fails or all have been stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = []
        try:
            for writer in self.writers(*feeds):
                queries.append(writer.trigger(**trigger).start())
            active = queries
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _keyed(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.lake.spark, f"{self.lake.root}/{name}", keys)

    def _each_batch(
        self,
        name: str,
        rows: DataFrame,
        store: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer that passes each batch and its label to ``store``."""
        return (
            rows.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.lake.root}/checkpoints/{name}")
            .foreachBatch(
                lambda batch_df, batch_id: store(batch_df, f"{batch_id:012d}")
            )
        )


def append_batch(table: Table, rows: DataFrame, label: str) -> Version:
    """Append a micro-batch exactly once, periodically compacting earlier batches' small files."""
    latest = table.latest()
    if latest.label >= label:
        _recompute_batch_state(rows)
        return latest
    if latest.number % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact(table)
    return table.append(rows, label=label)


def upsert_batch(table: KeyedTable, rows: DataFrame, label: str) -> None:
    """Upsert a micro-batch exactly once."""
    if table.layers.latest().label >= label:
        _recompute_batch_state(rows)
    else:
        table.upsert(rows, label)


def _recompute_batch_state(rows: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since query state only advances if it executes."""
    rows.write.format("noop").mode("append").save()


class KeyLookupResult(NamedTuple):
    """All stored ``rows`` for a batch's keys, and a predicate to filter other tables by them."""

    rows: DataFrame
    touched: Column


def append_and_lookup(
    table: Table, rows: DataFrame, label: str, keys: Sequence[str]
) -> KeyLookupResult:
    """Append a micro-batch to a sorted table and look up all stored rows for the batch's keys.

    Recomputing these keys from all their rows makes results independent of arrival order and
    batch boundaries. The scan prunes partitions and pages that cannot contain any of the keys.
    """
    version = append_batch(table, rows, label)
    batch_df = table.read_version(version, version.new_folders)
    key_filter = build_key_filter(batch_df, table.sorted_by)
    stored_df = table.read_version(version).filter(key_filter)
    if table.partition_by:
        changed_partitions = version.changed_since(version.number - 1)
        stored_df = stored_df.filter(col(table.partition_by).isin(changed_partitions))
    return KeyLookupResult(
        skew_join(stored_df, batch_df.select(*keys).distinct(), keys, "semi"),
        key_filter,
    )
