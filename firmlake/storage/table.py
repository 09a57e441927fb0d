"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder. A small commit marker, written last, lists the folders
that make up the new table version::

    <table>/batch=00000001-<random>/[<column>=<value>/]part-*.parquet
    <table>/_versions/00000001.json

A failed job leaves an unreferenced folder that readers never see. Nothing is overwritten or
deleted, so a table can be rewritten from itself and earlier versions stay readable.
Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, map_from_arrays
from pyspark.sql.types import StructType

from firmlake.storage.files import Folder
from firmlake.storage.scratch import observe_metrics

log = logging.getLogger(__name__)

# Row groups are the unit for splitting scans into tasks and for min/max skipping on a sorted key.
ROW_GROUP_BYTES = 16 * 1024 * 1024

# Maximum rows per Parquet page in sorted tables, where filters on the sort key can skip pages.
SORTED_PAGE_ROWS = 1024

_COMMIT_MARKER_DIR = "_versions"
_BATCH = "batch"
# Sentinel for an empty-string partition value, which Spark would store as null.
_EMPTY_TEXT = "__EMPTY__"


class MissingTableError(LookupError):
    """The table or the requested version does not exist."""


class SchemaMismatchError(ValueError):
    """The incoming schema does not match the table's schema."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def partition_of(folder: str) -> str:
    """Parse the partition value from a folder path, returning '' if it is unpartitioned."""
    return unquote(f"{folder}/".split("/")[1].partition("=")[2])


def _new_batch_id(version_number: int) -> str:
    return f"{version_number:08d}-{uuid.uuid4().hex[:8]}"


def _parse_batch_version(folder: str) -> int:
    """Parse the version number from a batch folder name."""
    return int(folder.removeprefix(f"{_BATCH}=").partition("-")[0])


@dataclass(frozen=True)
class Version:
    """Snapshot of a table's metadata after a commit. Version 0 precedes the first commit."""

    number: int = 0
    # The month or micro-batch this version represents. Inherited unless a commit overrides it.
    label: str = ""
    columns: dict[str, str] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    # Maps each partition value to the version that last changed its rows.
    changed_in: dict[str, int] = field(default_factory=dict)
    # The writing job's metadata about its input. Entries are inherited until overwritten.
    notes: dict[str, Any] = field(default_factory=dict)
    rows_written: int = 0
    # The version served to readers instead of this one during a rebuild.
    stand_in: int = 0
    # The oldest readable version. Earlier versions have expired.
    oldest: int = 1

    @property
    def partitions(self) -> list[str]:
        """The values of non-empty partitions, in ascending order."""
        return sorted({partition_of(folder) for folder in self.folders})

    @property
    def new_folders(self) -> list[str]:
        """The folders written by this commit."""
        return [
            name for name in self.folders if _parse_batch_version(name) == self.number
        ]

    def folders_of(self, partition_values: Collection[str]) -> list[str]:
        """Return the folders that belong to the given partitions."""
        return [name for name in self.folders if partition_of(name) in partition_values]

    def changed_since(self, number: int) -> list[str]:
        """Return the sorted values of partitions whose rows changed after version ``number``."""
        return sorted(
            value for value, version in self.changed_in.items() if version > number
        )


@dataclass(frozen=True)
class Batch:
    """Data staged for version ``number`` but not yet committed."""

    number: int
    columns: dict[str, str]
    folders: list[str]
    rows: int


class Table:
    """A versioned table at ``path``, optionally partitioned by one column and sorted by another.

    Write methods accept a ``label`` and ``notes`` for the new :class:`Version`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.partition_by = partition_by
        self.sorted_by = sorted_by

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        number = self.folder.count(f"{_COMMIT_MARKER_DIR}/*.json")
        oldest = 1
        while number >= oldest:
            version = self._version(number)
            yield version
            number, oldest = number - 1, version.oldest

    def latest(self) -> Version:
        """Return the latest version, which is the base for the next commit."""
        return next(self.versions(), Version())

    def current(self) -> Version:
        """Return the version visible to readers: the latest, unless a rebuild is in progress."""
        latest = self.latest()
        return self._version(latest.stand_in) if latest.stand_in else latest

    def labelled(self, label: str) -> Version:
        """Return the latest version with the given label."""
        return next(
            (version for version in self.versions() if version.label == label),
            Version(),
        )

    def exists(self) -> bool:
        """Return whether the table has a committed schema, even if it has no rows."""
        return bool(self.current().columns)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the current version, or the latest version with the given label."""
        version = self.current() if label is None else self.labelled(label)
        if not version.columns:
            raise MissingTableError(f"{self.path} has no version {label or 'yet'}")
        return self.read_version(version)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it does not exist."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def read_version(
        self, version: Version, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version or a subset of its folders. Later commits don't affect the result."""
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in version.columns.items()
        )
        selected_folders = version.folders if folders is None else folders
        paths = [f"{self.path}/{name}" for name in selected_folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if sentinel_folders := version.folders_of([_EMPTY_TEXT]):
            df = df.replace(
                _EMPTY_TEXT, "", sentinel_folders[0].split("/")[1].partition("=")[0]
            )
        return df.select(*version.columns)

    def replace(self, rows: DataFrame, **description: Any) -> Version:
        """Overwrite the table's data and schema with ``rows``."""
        return self.replace_with(self.stage(rows), **description)

    def replace_with(self, batch: Batch, **description: Any) -> Version:
        """Overwrite the table with a staged batch."""
        return self.commit(batch, dropping=self.latest().folders, **description)

    def append(
        self, rows: DataFrame, allow_new_columns: bool = False, **description: Any
    ) -> Version:
        """Append rows. New columns, if allowed, read as null in existing rows without a rewrite."""
        self.check_columns(rows, allow_new_columns)
        return self.commit(self.stage(rows), **description)

    def append_once(self, rows: DataFrame, label: str) -> Version:
        """Append rows idempotently, skipping the write if the table is at or past ``label``."""
        latest = self.latest()
        return latest if latest.label >= label else self.append(rows, label=label)

    def replace_partitions(
        self, rows: DataFrame, partition_values: Collection[str], **description: Any
    ) -> Version:
        """Atomically drop the given partitions and append ``rows``."""
        self.check_columns(rows)
        batch = self.stage(rows)
        return self.commit(
            batch, self.latest().folders_of(partition_values), **description
        )

    def restore(self, version: Version, rebuilding: bool = False) -> Version:
        """Roll back to an earlier version without copying data.

        With ``rebuilding``, readers stay pinned to the current version through this and all later
        commits, until :meth:`finish_rebuild` is called.
        """
        if not all(map(self.folder.exists, version.folders)):
            raise MissingTableError(
                f"{self.path} has lost the files of version {version.number}"
            )
        return self._repeat(
            version, stand_in=self.current().number if rebuilding else 0
        )

    def finish_rebuild(self) -> None:
        """Publish the latest version to readers if a rebuild is in progress."""
        if (latest := self.latest()).stand_in:
            self._repeat(latest, stand_in=0)

    def withdraw_earlier(self) -> None:
        """Expire all versions before the latest so that their folders count as unused."""
        latest = self.latest()
        self._repeat(latest, oldest=latest.number + 1)

    def check_columns(self, rows: DataFrame, allow_new_columns: bool = False) -> None:
        """Raise :class:`SchemaMismatchError` if ``rows`` is incompatible with the table schema."""
        expected = self.latest().columns
        actual = dict(rows.dtypes)
        compatible = (
            expected.items() <= actual.items()
            if allow_new_columns
            else expected == actual
        )
        if expected and not compatible:
            raise SchemaMismatchError(
                f"{self.path} has the columns {expected}, not {actual}"
            )

    def stage(self, rows: DataFrame) -> Batch:
        """Write rows to a batch that is invisible to readers until :meth:`commit` is called."""
        next_version = self.latest().number + 1
        name = f"{_BATCH}={_new_batch_id(next_version)}"
        metrics = self._write(rows, f"{self.path}/{name}", self.partition_by)
        folders = [name]
        if self.partition_by:
            folders = [
                f"{name}/{child}" for child in self.folder.names(name) if "=" in child
            ]
        return Batch(next_version, dict(rows.dtypes), folders, metrics["rows"])

    def stage_series(
        self, rows: DataFrame, column: str, values: Sequence[str]
    ) -> list[Batch]:
        """Stage one batch for each of a column's ``values``, to be committed in that order.

        A single Spark job writes all batches. The column is dropped from the output, and the
        table must be unpartitioned.
        """
        if len(values) <= 1:
            return [
                self.stage(rows.filter(col(column) == value).drop(column))
                for value in values
            ]
        first_version = self.latest().number + 1
        batch_ids = [
            _new_batch_id(first_version + offset) for offset in range(len(values))
        ]
        batch_id = map_from_arrays(lit(list(values)), lit(batch_ids))[col(column)]
        batched = (
            rows.filter(col(column).isin(*values))
            .withColumn(_BATCH, batch_id)
            .drop(column)
        )
        count_exprs = {name: count_if(col(_BATCH) == name) for name in batch_ids}
        counts = self._write(batched, self.path, _BATCH, **count_exprs)
        columns = dict(rows.drop(column).dtypes)
        return [
            Batch(
                number,
                columns,
                [f"{_BATCH}={name}"] if counts[name] else [],
                counts[name],
            )
            for number, name in enumerate(batch_ids, start=first_version)
        ]

    def commit(
        self,
        batch: Batch,
        dropping: Collection[str] = (),
        label: str | None = None,
        notes: Mapping[str, Any] | None = None,
        same_rows: bool = False,
    ) -> Version:
        """Commit a batch, replacing the ``dropping`` folders. Set ``same_rows`` if only layout changes.

        Raises ``FileExistsError`` if the table was modified after the batch was staged.
        """
        base = self.latest()
        if batch.number > base.number + 1:
            raise ValueError(
                f"{self.path} needs version {base.number + 1} before {batch.number}"
            )
        changed_partitions = map(
            partition_of, [] if same_rows else [*dropping, *batch.folders]
        )
        return self._mark(
            replace(
                base,
                number=batch.number,
                label=base.label if label is None else label,
                columns=batch.columns,
                folders=sorted({*base.folders, *batch.folders} - set(dropping)),
                changed_in=base.changed_in
                | dict.fromkeys(changed_partitions, batch.number),
                notes={**base.notes, **(notes or {})},
                rows_written=batch.rows,
            )
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List the paths not referenced by the latest ``keep_versions`` versions.

        The storage owner may delete them, which makes older versions unreadable. Staged batches
        that a running job could still commit are excluded.
        """
        retained = list(islice(self.versions(), max(keep_versions, 1)))
        used = {
            name for version in (*retained, self.current()) for name in version.folders
        }
        # Legacy commit markers may reference individual files, whose folders must be retained.
        used |= {name.rpartition("/")[0] for name in used if name.endswith(".parquet")}
        latest = retained[0].number if retained else 0
        unused = []
        for batch in self.folder.names():
            if (
                not batch.startswith(f"{_BATCH}=")
                or batch in used
                or _parse_batch_version(batch) > latest
            ):
                continue
            partitions = {
                f"{batch}/{child}" for child in self.folder.names(batch) if "=" in child
            }
            unused += sorted(partitions - used) if partitions & used else [batch]
        return [f"{self.path}/{name}" for name in unused]

    def _version(self, number: int) -> Version:
        return Version(**json.loads(self.folder.read_text(_commit_marker_path(number))))

    def _repeat(self, version: Version, **overrides: int) -> Version:
        latest = self.latest()
        defaults = {
            "number": latest.number + 1,
            "rows_written": 0,
            "oldest": latest.oldest,
        }
        return self._mark(replace(version, **defaults | overrides))

    def _mark(self, version: Version) -> Version:
        self.folder.write_new_text(
            _commit_marker_path(version.number), json.dumps(asdict(version), indent=1)
        )
        log.info(
            "%s: version %d, %d rows written",
            self.path,
            version.number,
            version.rows_written,
        )
        return version

    def _write(
        self, rows: DataFrame, path: str, partition_by: str | None, **metrics: Column
    ) -> dict:
        options = {"parquet.block.size": ROW_GROUP_BYTES}
        if (partition_by, "string") in rows.dtypes:
            rows = rows.replace("", _EMPTY_TEXT, partition_by)
        if self.sorted_by:
            rows = rows.sortWithinPartitions(
                *filter(None, [partition_by, self.sorted_by])
            )
            options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
        observed, observation = observe_metrics(rows, **metrics)
        observed.write.options(**options).parquet(
            path, mode="append", partitionBy=partition_by
        )
        return observation.get


def _commit_marker_path(version_number: int) -> str:
    return f"{_COMMIT_MARKER_DIR}/{version_number:08d}.json"
