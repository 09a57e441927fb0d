"""File layout utilities: small-file compaction and clustering by key."""

import logging
import math
import os
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    floor,
    input_file_name,
    lit,
    substring,
)

from firmlake.functions.filenames import file_name
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.session import session_settings
from firmlake.storage.scratch import scratch_path
from firmlake.storage.table import Batch, Table, Version, partition_of

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Maximum number of keys for point lookups. Larger key sets use range predicates.
MAX_LOOKUP_KEYS = 1000
# Spark pushes IN lists up to this size to Parquet as equality predicates, enabling page skipping.
_KEYS_PER_LIST = 10
# Minimum gap to exclude, as a fraction of the key span. Each extra range adds a per-row check.
_MIN_GAP = 1 / 64

# Compaction changes session-wide scan settings, so only one may run at a time.
_COMPACTING = threading.Lock()


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file counts before and after compaction."""

    files_before: int
    files_after: int


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionReport:
    """Merge a table's small files into files of about ``target_bytes``, preserving all rows.

    Spark's scan bin-packs the files into tasks of the target size, and each task writes one file.
    This avoids a shuffle, so key skew does not affect file sizes. Files too large to combine with
    another within the target size stay separate. Because the commit replaces whole folders, they
    are still copied if they share a folder with merged files.

    To compact an over-partitioned table, pass it without ``partition_by``. All of its partitions
    are then merged.
    """
    version = table.latest()
    files_by_folder = {name: table.folder.file_sizes(name) for name in version.folders}
    sizes = {
        file: size for files in files_by_folder.values() for file, size in files.items()
    }
    files_before = files_after = len(sizes)
    merge_partitions = not table.partition_by and any(version.partitions)
    groups = [list(sizes)] if merge_partitions else _files_to_merge(sizes, target_bytes)
    if groups:
        to_merge = {file for files in groups for file in files}
        affected = [
            name for name, files in files_by_folder.items() if to_merge & files.keys()
        ]
        batch = _rewrite_file_groups(table, version, groups, target_bytes, open_cost=0)
        if to_copy := [
            f for name in affected for f in files_by_folder[name] if f not in to_merge
        ]:
            # Set the open cost to the maximum partition size to get one task per file.
            max_size = max(map(sizes.get, to_copy))
            copied = _rewrite_file_groups(
                table, version, [to_copy], max_size, open_cost=max_size
            )
            folders = batch.folders + copied.folders
            row_count = batch.rows + copied.rows
            batch = replace(batch, folders=folders, rows=row_count)
        table.commit(batch, affected, same_rows=True)
        files_written = sum(
            len(table.folder.file_sizes(name)) for name in batch.folders
        )
        files_after += files_written - len(to_merge) - len(to_copy)
    log.info("%s: compacted from %d to %d files", table.path, files_before, files_after)
    return CompactionReport(files_before, files_after)


def _rewrite_file_groups(
    table: Table,
    version: Version,
    groups: list[list[str]],
    task_bytes: int,
    open_cost: int,
) -> Batch:
    """Rewrite groups of a version's files into a staged batch, with one file per scan task."""
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": open_cost,
        "spark.sql.files.minPartitionNum": 1,
    }
    with _COMPACTING, session_settings(table.spark, scan_settings):
        # Scan each group separately so that no task writes to multiple partitions.
        scans = [table.read_version(version, files) for files in groups]
        return table.stage(reduce(DataFrame.union, scans))


def _files_to_merge(sizes: Mapping[str, int], target_bytes: int) -> list[list[str]]:
    """Return, per partition, the files that can be merged with another within ``target_bytes``."""
    files_by_partition = defaultdict(list)
    for file in sorted(sizes, key=sizes.get):
        files_by_partition[partition_of(file)].append(file)
    candidate_groups = (
        [
            smallest,
            *(file for file in others if sizes[smallest] + sizes[file] <= target_bytes),
        ]
        for smallest, *others in files_by_partition.values()
    )
    return [files for files in candidate_groups if len(files) > 1]


def estimate_file_count(
    table_bytes: int, target_bytes: int = TARGET_FILE_BYTES, at_least: int = 1
) -> int:
    """Return the number of target-sized files needed to store ``table_bytes``."""
    return max(at_least, math.ceil(table_bytes / target_bytes))


def cluster_by_key(
    rows: DataFrame, num_files: int, keys: Sequence[str], *then_by: str
) -> DataFrame:
    """Range-partition and sort rows so that each output file holds a contiguous key range.

    A key never spans files, so a filter on it reads one file and skips the rest using Parquet
    statistics. No file gets more than twice the average row count, unless it holds only a
    single key.
    """
    key_counts = rows.groupBy(*keys).count()
    total, max_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    # Spark's sampled ranges are balanced enough unless a hot key fills much of a file by itself.
    if total and max_count > total / num_files / 2:
        assigned = rows.join(
            _assign_files(key_counts, num_files, keys, total), list(keys), "left"
        )
        partitioned = assigned.repartitionById(num_files, "_file").select(*rows.columns)
    else:
        partitioned = rows.repartitionByRange(num_files, *keys)
    return partitioned.sortWithinPartitions(*keys, *then_by)


def _assign_files(
    counts: DataFrame, num_files: int, keys: Sequence[str], total: int
) -> DataFrame:
    """Assign each key to the ``_file`` that would hold its middle row under an even split."""
    midpoint = col("_before") + col("count") / 2
    file_id = floor(midpoint * num_files / total).cast("int").alias("_file")
    return with_exclusive_prefix_sum(counts, "_before", keys, weight="count").select(
        *keys, file_id
    )


def cluster(table: Table, key: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite a table with :func:`cluster_by_key`, clustering each partition by ``key``."""
    version = table.latest()
    size = sum(map(table.folder.size, version.folders))
    keys = [table.partition_by, key] if table.partition_by else [key]
    clustered = cluster_by_key(
        table.read_version(version), estimate_file_count(size, target_bytes), keys
    )
    Table(table.spark, table.path, table.partition_by, key).replace(
        clustered, same_rows=True
    )


def sorted_copy(rows: DataFrame, key: str) -> DataFrame:
    """Write a scratch copy sorted by ``key``, for lookups with :func:`build_key_filter`."""
    table = Table(
        rows.sparkSession, scratch_path(rows.sparkSession, "sorted"), sorted_by=key
    )
    return table.read_version(table.replace(rows.repartitionByRange(key)))


def build_key_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate covering all keys in ``rows``, for page skipping in sorted files."""
    least, greatest, approx_count = rows.agg(
        F.min(key), F.max(key), approx_count_distinct(key)
    ).first()
    keys_df = rows.select(key).dropna().distinct().limit(MAX_LOOKUP_KEYS + 1)
    keys = (
        [value for (value,) in keys_df.collect()]
        if approx_count < 2 * MAX_LOOKUP_KEYS
        else None
    )
    if keys is None or len(keys) > MAX_LOOKUP_KEYS:
        ranges = _key_ranges(rows, key, least, greatest)
        return reduce(or_, (col(key).between(low, high) for low, high in ranges))
    key_chunks = (
        keys[i : i + _KEYS_PER_LIST] for i in range(0, len(keys), _KEYS_PER_LIST)
    )
    return reduce(or_, map(col(key).isin, key_chunks), lit(False))


def _key_ranges(
    rows: DataFrame, key: str, least: object, greatest: object
) -> list[tuple]:
    """Return ranges covering all keys in ``rows``, excluding large gaps between string keys."""
    if not isinstance(least, str):
        return [(least, greatest)]
    # Grouping on three digits after the common prefix gives up to 1,000 buckets.
    length = len(os.path.commonprefix([least, greatest])) + 3
    buckets = (
        rows.groupBy(substring(key, 1, length)).agg(F.min(key), F.max(key)).dropna()
    )
    ranges = sorted(
        bucket[1:] for bucket in buckets.limit(2 * MAX_LOOKUP_KEYS).collect()
    )
    if len(ranges) == 2 * MAX_LOOKUP_KEYS:
        return [(least, greatest)]

    def to_bucket(text: str) -> int:
        """Map a key to its bucket number, clamping non-digit characters to the nearest digit."""
        return int(
            "".join(
                min(max(c, "0"), "9") for c in text.ljust(length)[length - 3 : length]
            )
        )

    min_gap = max(1, _MIN_GAP * (to_bucket(greatest) - to_bucket(least)))
    gaps = [
        (a[1], b[0])
        for a, b in pairwise(ranges)
        if to_bucket(b[0]) - to_bucket(a[1]) > min_gap
    ]
    widest = sorted(gaps, key=lambda gap: to_bucket(gap[0]) - to_bucket(gap[1]))[
        : int(1 / _MIN_GAP)
    ]
    bounds = [least, *(bound for gap in sorted(widest) for bound in gap), greatest]
    return list(zip(bounds[::2], bounds[1::2]))


def with_file_name(df: DataFrame) -> DataFrame:
    """Add each row's source file as ``file_name``. ``df`` must be read directly from a table."""
    return df.withColumn("file_name", file_name(input_file_name()))
