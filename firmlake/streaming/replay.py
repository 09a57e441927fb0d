"""Replay stored tables through a streaming job in their original arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, size, unix_micros

from firmlake.session import session_settings
from firmlake.storage.files import Folder
from firmlake.storage.scratch import SCRATCH_FORMAT, scratch_path
from firmlake.streaming.job import STATE_ON_DISK, StreamJob, read_inbox_stream

# Minimum number of batches per replay. More are used if they would exceed ROWS_PER_BATCH.
BATCHES = 3
ROWS_PER_BATCH = 100_000_000

_ROWS_PER_STATE_PARTITION = 1_000_000
# Up to this many input rows, use the on-heap state store, which is faster to initialise and access.
_ROWS_FOR_HEAP_STATE = 2_000_000


class Feed:
    """A table split by arrival time into similarly sized partitions, moved to an inbox one at a time."""

    def __init__(self, rows: DataFrame, arrival_col: str, parts: int = BATCHES):
        self.size = rows.count()
        self.parts = max(parts, self.size // ROWS_PER_BATCH + 1)
        self._rows = rows
        self._folder = Folder(
            rows.sparkSession, scratch_path(rows.sparkSession, "feed")
        )
        arrival_micros = unix_micros(arrival_col)
        quantiles = [n / self.parts for n in range(self.parts)]
        bounds = (
            rows.agg(
                percentile_approx(arrival_micros, quantiles, 30 * self.parts)
            ).first()[0]
            or []
        )
        part_id = size(
            F.filter(
                lit(bounds[1:]).cast("array<long>"),
                lambda bound: arrival_micros > bound,
            )
        )
        writer = rows.withColumn("part", part_id).write.options(**SCRATCH_FORMAT)
        writer.parquet(f"{self._folder.path}/held", partitionBy="part")
        self._folder.create("inbox")
        if not self.size:
            # An empty file still triggers a batch, so the job creates its tables.
            rows.write.parquet(f"{self._folder.path}/held/part=0")

    def stream(self) -> DataFrame:
        """Read the inbox as a stream. A partition never spans batches, as its files are unordered."""
        spark = self._rows.sparkSession
        inbox = f"{self._folder.path}/inbox"
        return read_inbox_stream(
            spark, inbox, self._rows.schema, batch_bytes=self._folder.size()
        )

    def release(self, part_id: int) -> None:
        """Move a staged partition into the inbox, if it exists."""
        if self._folder.exists(f"held/part={part_id}"):
            self._folder.move(f"held/part={part_id}", f"inbox/{part_id}")


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Run a job over the full feeds, restarting it between partitions, and return its result."""
    spark = job.lake.spark
    total_rows = sum(feed.size for feed in feeds)
    # The state partition count is fixed on a query's first run, and each one writes files per batch.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _ROWS_PER_STATE_PARTITION
    )
    state_store_conf = STATE_ON_DISK if total_rows > _ROWS_FOR_HEAP_STATE else {}
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": num_partitions, **state_store_conf}
    ):
        for part_id in range(max(feed.parts for feed in feeds)):
            for feed in feeds:
                feed.release(part_id)
            job.run(*(feed.stream() for feed in feeds))
    return job.result()
