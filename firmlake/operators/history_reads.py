"""Query the company history: current state, point-in-time state and change log.

If a corrupt history has overlapping versions of a company, the one with the latest start is used.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from firmlake.functions.attributes import attributes_struct, changed_fields
from firmlake.operators.sequences import Sequences
from firmlake.schemas import COMPANY_ATTRIBUTES, HISTORY_COLUMNS, KEY


def is_valid_at(as_of: Column) -> Column:
    """Return whether a version was valid at ``as_of`` (start inclusive, end exclusive)."""
    valid_to = col("data_fim")
    return (col("data_inicio") <= as_of) & (valid_to.isNull() | (valid_to > as_of))


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return each company's latest ``data_inicio`` and the given columns of that version."""
    latest = F.max(struct("data_inicio", *columns)).alias("latest")
    return versions.groupBy(KEY).agg(latest).select(KEY, "latest.*")


def get_active_companies(history: DataFrame, *columns: str) -> DataFrame:
    """Return one row per active company with the given attributes (all five by default)."""
    attributes = columns or COMPANY_ATTRIBUTES
    return get_latest_versions(history.filter("ativo"), *attributes).select(
        KEY, *attributes
    )


def get_current_state(history: DataFrame) -> DataFrame:
    """Return each company's active version, ``first_seen`` timestamp and ``versions`` count."""
    current_version = F.max(
        when(col("ativo"), struct("data_inicio", *COMPANY_ATTRIBUTES))
    )
    return (
        history.groupBy(KEY)
        .agg(
            current_version.alias("current"),
            F.min("data_inicio").alias("first_seen"),
            count("*").alias("versions"),
        )
        .filter(col("current").isNotNull())
        .select(KEY, "current.*", "first_seen", "versions")
        .select(KEY, *COMPANY_ATTRIBUTES, "data_inicio", "first_seen", "versions")
    )


def get_state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version valid at ``as_of`` for each company that had one."""
    valid_versions = history.filter(is_valid_at(lit(as_of)))
    return get_latest_versions(
        valid_versions, *COMPANY_ATTRIBUTES, "data_fim", "ativo"
    ).select(*HISTORY_COLUMNS)


def get_company_versions(history: DataFrame, key: str) -> DataFrame:
    """Return one company's versions, oldest first."""
    return history.filter(col(KEY) == key).orderBy("data_inicio")


def build_version_sequences(history: DataFrame, *columns: str) -> Sequences:
    """Order each company's versions and add the preceding version's ``columns`` as ``previous``."""
    return Sequences.of(history, [KEY], "data_inicio").with_earlier(
        previous=(F.max, struct("data_inicio", *columns)),
        earlier_versions=(F.sum, lit(1)),
    )


def with_previous(history: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous`` and the ``earlier_versions`` count, both null for a first version."""
    return build_version_sequences(history, *columns).result()


def matches_previous_version() -> Column:
    """Return whether all five attributes match ``previous``; false for a first version."""
    return (
        col("previous")
        .dropFields("data_inicio", "data_fim")
        .eqNullSafe(attributes_struct())
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row per version that differs from the previous one, with old and new values."""
    previous = col("previous")
    value_columns = [
        column
        for name in COMPANY_ATTRIBUTES
        for column in (
            previous[name].alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        )
    ]
    return (
        with_previous(history, *COMPANY_ATTRIBUTES)
        .filter(previous.isNotNull() & ~matches_previous_version())
        .select(
            KEY,
            col("data_inicio").alias("changed_at"),
            (col("earlier_versions") + 1).cast("int").alias("version_no"),
            changed_fields(previous, attributes_struct()).alias("changed_fields"),
            *value_columns,
        )
    )
