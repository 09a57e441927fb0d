"""Point-in-time lookups of company versions for audit requests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from firmlake.operators.history_reads import is_valid_at
from firmlake.operators.sequences import Sequences
from firmlake.operators.skew import find_skewed_keys, skew_join
from firmlake.schemas import KEY
from firmlake.storage.scratch import materialize

OUTCOMES = FOUND, NO_VERSION, UNKNOWN_KEY = "found", "no_version", "unknown_key"

# Companies with at most this many versions are joined directly; the rest use an interval tree.
SHORT_HISTORY_THRESHOLD = 128

_REQUEST_COLUMNS = ("consulta_id", KEY, "recebido_em", "asked_at")
_RESPONSE_COLUMNS = ("razao_social", "capital_social", "cod_porte")

# Offset added to epoch microseconds to make them positive.
_TIME_ORIGIN = 2**60
# Sentinel end tick for open-ended versions.
_MAX_TICK = 2**61


class PointInTimeLookup:
    """A point-in-time index over a history, reusable across request batches.

    ``store`` persists the prepared tables so they are not recomputed for each batch.
    """

    def __init__(
        self,
        history: DataFrame,
        short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
        store: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        version_struct = struct("data_inicio", *_RESPONSE_COLUMNS).alias("version")
        versions = history.select(KEY, "data_inicio", "data_fim", version_struct)
        self._long_keys = find_skewed_keys(history, [KEY], short_history_threshold)
        if self._long_keys is not None:
            skewed_versions = skew_join(versions, self._long_keys, [KEY], "semi")
            self._tree = list(map(store, _build_interval_tree(skewed_versions)))
            versions = skew_join(versions, self._long_keys, [KEY], "anti")
        self._versions = store(versions)

    def answer(
        self, requests: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        """Return one row per ``consulta_id`` with its ``outcome`` and the matching version, if any.

        The lookup timestamp is ``instante``, falling back to ``recebido_em`` when null. If versions
        overlap, the one with the latest start is used. ``key_filter`` is a predicate that prunes
        the history scan; every requested key must satisfy it.
        """
        predicate = lit(True) if key_filter is None else key_filter
        lookups = requests.withColumn("asked_at", coalesce("instante", "recebido_em"))
        lookups = lookups.select(*_REQUEST_COLUMNS)
        versions = self._versions.filter(predicate)
        if self._long_keys is None:
            candidates = _search_by_join(lookups, versions)
        else:
            regular_lookups = skew_join(lookups, self._long_keys, [KEY], "anti")
            skewed_lookups = skew_join(lookups, self._long_keys, [KEY], "semi")
            tree_candidates = _search_interval_tree(
                skewed_lookups, *(df.filter(predicate) for df in self._tree)
            )
            candidates = _search_by_join(regular_lookups, versions).union(
                tree_candidates
            )
        outcome = (
            when(col("version").isNotNull(), FOUND)
            .when(col("known"), NO_VERSION)
            .otherwise(UNKNOWN_KEY)
        )
        version_columns = [
            col("version")[name].alias(name)
            for name in (*_RESPONSE_COLUMNS, "data_inicio")
        ]
        return (
            candidates.groupBy(*_REQUEST_COLUMNS)
            .agg(F.max("version").alias("version"), bool_or("known").alias("known"))
            .select(*_REQUEST_COLUMNS, outcome.alias("outcome"), *version_columns)
        )


def _search_by_join(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    return skew_join(lookups, versions, [KEY], "left").select(
        *_REQUEST_COLUMNS,
        when(is_valid_at(col("asked_at")), col("version")).alias("version"),
        col("data_inicio").isNotNull().alias("known"),
    )


def _build_interval_tree(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the interval bounds and tree levels in use, for keys where a join would explode.

    Implements the relational interval tree of Kriegel, Pötke and Seidl (VLDB 2000). The time axis
    is bisected recursively, and each version is assigned to the first split point inside its
    interval. The version covers a timestamp in the left subtree if it has already started, and one
    in the right subtree if it has not yet ended. When a subtree is scanned towards its split point,
    every version seen so far therefore covers the current request, and a running maximum finds the
    latest. Each request probes one subtree per level.
    """
    start = _to_ticks("data_inicio")
    end = coalesce(_to_ticks("data_fim"), lit(_MAX_TICK))
    level = length(F.bin(start.bitwiseXOR(end))) - 1
    intervals = versions.withColumn("level", level)
    bounds = intervals.filter(start < end).select(
        KEY, "level", "version", explode(array(start, end)).alias("tick")
    )
    return (
        bounds.withColumn("half", _subtree_id()),
        intervals.select(KEY, "level").distinct(),
    )


def _search_interval_tree(
    lookups: DataFrame, bounds: DataFrame, levels: DataFrame
) -> DataFrame:
    """Find candidates in a :func:`_build_interval_tree` result, scanning only probed subtrees."""
    subtree_key = [KEY, "level", "half"]
    timestamps = lookups.select(
        KEY, "asked_at", _to_ticks("asked_at").alias("tick")
    ).distinct()
    probes = skew_join(timestamps, levels, [KEY]).withColumn("half", _subtree_id())
    probed_bounds = skew_join(
        bounds, probes.select(subtree_key).distinct(), subtree_key, "semi"
    )

    is_request = col("asked_at").isNotNull()
    # Offset requests by half a tick so that version starts are inclusive and ends are exclusive.
    position = (col("tick") * 2 + is_request.cast("int")) * (1 - col("half") % 2 * 2)
    events = probed_bounds.unionByName(probes, allowMissingColumns=True)
    events = materialize(events.withColumn("position", position))
    matches = (
        Sequences.of(events, subtree_key, "position")
        .with_earlier(covering=(F.max, col("version")))
        .result()
        .filter(is_request)
        .groupBy(KEY, "asked_at")
        .agg(F.max("covering").alias("version"))
    )
    candidates = skew_join(lookups, matches, [KEY, "asked_at"])
    return candidates.select(*_REQUEST_COLUMNS, "version", lit(True).alias("known"))


def _subtree_id() -> Column:
    return call_function("shiftright", col("tick"), col("level"))


def _to_ticks(timestamp_column: str) -> Column:
    return unix_micros(timestamp_column) + _TIME_ORIGIN
