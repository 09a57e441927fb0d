"""Write web pages to WARC archives and read them back through an index.

A folder holds ``part-<n>.warc.gz`` files and a Parquet ``index``, committed last, with each
record's file, offset, length, URL and digest. All reads go through the index: readers filter it
like any table, and only the byte ranges of the selected records are fetched.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    length,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from firmlake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    pack_record,
    payload_digest,
    unpack_record,
)
from firmlake.operators.skew import skew_join, repartition_for_fanout
from firmlake.storage.files import Folder
from firmlake.storage.scratch import materialize
from firmlake.storage.task_files import new_file, open_file

# Reading over a gap of this size is cheaper than a second request.
MAX_GAP_BYTES = 64 * 1024
# Maximum bytes per request, unless a single record is larger.
MAX_READ_BYTES = 4 * 1024 * 1024

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as the response record and the others as revisit records. Null ids sort last, ties go to
    the smaller URL, and exact duplicate rows produce identical records. Null html becomes an empty
    payload, and a null URL is ``about:blank`` in the record. Empty input produces an empty index.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(sort_key).alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_file, folder=target.address(), date=date)
    (
        skew_join(hashed_pages, materialize(originals), ["content"], "left")
        # Sort so that a retried task writes identical bytes and the offsets stay valid.
        .sortWithinPartitions("page_id", "url", "content")
        .select(
            "page_id", "url", "payload", nullif("original", sort_key).alias("original")
        )
        .mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        .write.parquet(f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its page, URL, type, digest, file and byte range."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the record for each given index row. Revisit records have a null ``payload``.

    Rows are partitioned by file and offset range, so a large archive is read by many tasks.
    """
    address = Folder(index_rows.sparkSession, folder).address()
    offset_bucket = floor(col("offset") / MAX_READ_BYTES).alias("stretch")
    locations = repartition_for_fanout(
        index_rows.select("file", "offset", "length", offset_bucket), "file", "stretch"
    )
    read_partition = partial(_read_ranges, folder=address)
    sorted_locations = locations.sortWithinPartitions("file", "offset")
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits."""
    responses = (
        read_index(index_rows.sparkSession, folder)
        .where(col("record_type") == RESPONSE)
        .dropDuplicates(["payload_digest"])
        .join(index_rows.select("payload_digest").distinct(), "payload_digest", "semi")
    )
    html = col("payload").cast("string").alias("html")
    payloads = (
        read_records(responses, folder).select("payload_digest", html).hint("merge")
    )
    return skew_join(index_rows, payloads, ["payload_digest"]).select(
        "page_id", "url", "html"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> Iterator[list[tuple[int, int]]]:
    """Group ascending ``(start, end)`` byte ranges so each group can be fetched in one request."""
    range_group = []
    for start, end in ranges:
        if range_group and (
            start - range_group[-1][1] > max_gap or end - range_group[0][0] > max_read
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08}.warc.gz"
    with new_file(folder, file_name) as file:
        for batch in chain([first_batch], batches):
            entries = batch.to_pylist()
            for page in entries:
                digest, original = payload_digest(page["payload"]), page["original"]
                page["record_type"] = REVISIT if original else RESPONSE
                page.update(payload_digest=digest, file=file_name, offset=file.tell())
                page["length"] = file.write(pack_record(page, digest, original, date))
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        ranges = (
            (loc["offset"], loc["offset"] + loc["length"]) for loc in file_locations
        )
        with open_file(f"{folder}/{file_name}") as file:
            for range_group in coalesce_ranges(ranges):
                base_offset = range_group[0][0]
                data = file.read_at(range_group[-1][1] - base_offset, base_offset)
                members = (
                    data[start - base_offset : end - base_offset]
                    for start, end in range_group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(unpack_record, members)), _RECORD_SCHEMA
                )
