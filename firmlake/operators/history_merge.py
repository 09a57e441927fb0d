"""Merge cleaned company snapshots into an SCD Type 2 history.

A version is valid from ``data_inicio`` (inclusive) to ``data_fim`` (exclusive). A snapshot takes
effect at the start of its month: active versions that differ from it are closed at that timestamp,
and snapshot rows with no matching active version are opened at the same timestamp. The same two
rules apply to a corrupt history with multiple active versions of a company.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from firmlake.functions.attributes import (
    attributes_struct,
    change_hash,
    concat_attributes,
)
from firmlake.functions.dates import month_start
from firmlake.operators.skew import skew_join
from firmlake.operators.snapshots import list_months
from firmlake.schemas import (
    COMPANY_ATTRIBUTES,
    HISTORY_COLUMNS,
    KEY,
    MONTH,
    VALIDITY_COLUMNS,
)
from firmlake.storage.scratch import materialize

HASH = "hash_chave"
STORED_COLUMNS = (KEY, *COMPANY_ATTRIBUTES, HASH, *VALIDITY_COLUMNS)

# Merge effects for active versions and for snapshot rows, respectively.
KEPT, CLOSED = "kept", "closed"
ADDED, ALREADY_ACTIVE = "added", "already_active"


@dataclass(frozen=True)
class MergeRules:
    """Options for merging a snapshot into the history."""

    # Close companies missing from the snapshot. Only correct for full snapshots.
    close_missing: bool = False
    # Compare attribute by attribute instead of by change hash, which misses a few changes.
    exact: bool = False


DEFAULT_MERGE = MergeRules()


def with_change_hash(versions: DataFrame) -> DataFrame:
    """Compute ``hash_chave`` from the attributes and select the stored history columns."""
    return versions.withColumn(HASH, change_hash()).select(*STORED_COLUMNS)


def open_versions(companies: DataFrame, effective_at: Column) -> DataFrame:
    """Convert cleaned company rows to active versions starting at ``effective_at``."""
    valid_to = lit(None).cast("timestamp")
    validity = {"data_inicio": effective_at, "data_fim": valid_to, "ativo": lit(True)}
    return with_change_hash(companies.withColumns(validity))


def compute_merge_effects(
    active: DataFrame,
    companies: DataFrame,
    effective_at: Column,
    rules: MergeRules = DEFAULT_MERGE,
    skewed: bool = False,
) -> DataFrame:
    """Label every active version and every row of one snapshot with its merge ``effect``.

    The result, excluding rows marked :data:`ALREADY_ACTIVE`, replaces ``active``. Previously closed
    versions are not needed, so the cost of a merge doesn't grow with the age of the history.

    Set ``skewed`` when a company has too many active versions for a single task. It changes the
    query plan but not the result.
    """
    content = attributes_struct() if rules.exact else col(HASH)
    old, new = (
        df.select(
            *STORED_COLUMNS, content.alias("content"), lit(is_new).alias("is_new")
        )
        for df, is_new in (
            (active, False),
            (open_versions(companies, effective_at), True),
        )
    )
    compared = _compare_by_joins(old, new) if skewed else _compare_by_window(old, new)

    is_old = ~col("is_new")
    is_match = col("agrees")
    should_close = is_old & coalesce(~is_match, lit(rules.close_missing))
    effect = (
        when(should_close, CLOSED)
        .when(is_old, KEPT)
        .when(is_match, ALREADY_ACTIVE)
        .otherwise(ADDED)
    )
    return _close_versions(compared, when(should_close, effective_at)).select(
        *STORED_COLUMNS, effect.alias("effect")
    )


def _compare_by_window(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union both sides and flag content matches in ``agrees``, which is null for unmatched keys."""
    company_window = Window.partitionBy(KEY)
    is_new = col("is_new")
    content = col("content")
    new_content = F.max(when(is_new, content)).over(company_window)
    has_active_match = when(is_new, bool_or("agrees").over(company_window))
    return (
        old.union(new)
        .withColumn("agrees", when(~is_new, content == new_content))
        .withColumn("agrees", coalesce("agrees", has_active_match))
    )


def _compare_by_joins(old: DataFrame, new: DataFrame) -> DataFrame:
    """Flag content matches using skew-safe joins.

    Takes two more shuffles than :func:`_compare_by_window`, but never sends all of a company's
    versions to one partition.
    """
    new_content = new.select(KEY, col("content").alias("offered"))
    active_content = (
        old.select(KEY, "content").distinct().withColumn("agrees", lit(True))
    )
    return (
        skew_join(old, new_content, [KEY], "left")
        .withColumn("agrees", col("content") == col("offered"))
        .drop("offered")
        .unionByName(new.join(active_content, [KEY, "content"], "left"))
    )


def build_history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build a history from scratch, equivalent to merging each monthly snapshot in order."""
    return _collapse_unchanged_snapshots(snapshots).drop("is_first")


def merge_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge any number of monthly snapshots into the history chronologically, in a single pass.

    Once a company's first snapshot is merged, its active versions match that snapshot. Later
    changes depend only on the snapshots, so the history is compared with the first one only.
    """
    incoming = materialize(_collapse_unchanged_snapshots(snapshots))
    active = history.filter("ativo")

    first_versions = incoming.filter("is_first").select(
        KEY, struct(HASH, *VALIDITY_COLUMNS).alias("first")
    )
    is_match = col("first")[HASH] == col(HASH)
    valid_to = when(is_match, col("first.data_fim")).otherwise(col("first.data_inicio"))
    updated = _close_versions(
        skew_join(active, first_versions, [KEY], "left"), valid_to
    )

    active_hashes = active.select(KEY, HASH, lit(True).alias("is_first")).distinct()
    inserted = incoming.join(active_hashes, active_hashes.columns, "anti")
    parts = [
        part.select(*STORED_COLUMNS)
        for part in (history.filter("NOT ativo"), updated, inserted)
    ]
    return parts[0].union(parts[1]).union(parts[2])


def plan_merge_actions(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Dry-run the merge and return the action for each month and company.

    ``action`` is ``new``, ``reopened``, ``changed`` or ``unchanged`` for companies in that month's
    snapshot, and ``missing`` for those that are active at that point but absent from it.
    """
    months = lit(list_months(snapshots)).cast("array<string>")
    attribute_text = concat_attributes().alias("text")
    active_content = (
        history.filter("ativo")
        .select(KEY, attribute_text, lit(True).alias("held"))
        .distinct()
    )
    snapshot_rows = snapshots.select(
        KEY, MONTH, attribute_text, lit(True).alias("active")
    ).join(active_content, [KEY, "text"], "left")
    # Represent the stored history as one baseline row per company that sorts before every month.
    baseline = history.groupBy(KEY).agg(
        bool_or("ativo").alias("active"), lit("").alias(MONTH)
    )

    company_window = Window.partitionBy(KEY).orderBy(MONTH)
    was_active, previous_text = (
        lag(name).over(company_window) for name in ("active", "text")
    )
    action = (
        when(was_active.isNull(), "new")
        .when(~was_active, "reopened")
        .when(coalesce(previous_text == col("text"), col("held")), "unchanged")
        .otherwise("changed")
    )
    intervals = snapshot_rows.unionByName(baseline, allowMissingColumns=True).select(
        KEY,
        "active",
        action.alias("action"),
        col(MONTH).alias("seen"),
        lead(MONTH).over(company_window).alias("seen_next"),
    )
    month = col(MONTH)
    start_month = col("seen")
    end_month = col("seen_next")
    return (
        intervals.filter("active")
        .withColumn(MONTH, explode(months))
        .filter((month >= start_month) & (end_month.isNull() | (month < end_month)))
        .withColumn(
            "action", when(month == start_month, col("action")).otherwise("missing")
        )
        .select(MONTH, KEY, "action")
    )


def diff_histories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the versions that were ``added``, ``updated`` or ``removed`` between two histories."""
    join_keys = [KEY, "data_inicio"]
    version = struct(*HISTORY_COLUMNS)
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    return (
        before.select(*join_keys, version.alias("old"))
        .join(after.select(*join_keys, version.alias("new")), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(coalesce(new, old).alias("version"), change_type.alias("correction"))
        .select("version.*", "correction")
    )


def apply_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of :func:`diff_histories` to a history. This operation is idempotent."""
    unchanged = history.join(corrections, [KEY, "data_inicio"], "anti").select(
        *STORED_COLUMNS
    )
    return unchanged.union(
        with_change_hash(corrections.filter(col("correction") != "removed"))
    )


def _close_versions(versions: DataFrame, valid_to: Column) -> DataFrame:
    """Close the active versions for which ``valid_to`` is not null."""
    return versions.withColumns(
        {"data_fim": coalesce(valid_to, "data_fim"), "ativo": valid_to.isNull()}
    )


def _collapse_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Collapse each company's consecutive unchanged snapshots into a single version.

    Assumes at most one row per company and month.
    """
    company_window = Window.partitionBy(KEY).orderBy(MONTH)
    valid_to = month_start(lead(MONTH).over(company_window))
    return (
        snapshots.withColumn("earlier", lag(concat_attributes()).over(company_window))
        .filter(~concat_attributes().eqNullSafe(col("earlier")))
        .withColumns({HASH: change_hash(), "data_inicio": month_start(col(MONTH))})
        .withColumn("data_fim", valid_to)
        .withColumn("ativo", col("data_fim").isNull())
        .select(*STORED_COLUMNS, col("earlier").isNull().alias("is_first"))
    )
