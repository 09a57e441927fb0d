"""Integrity checks, repair and rollback for the company history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from firmlake.operators.history_reads import (
    matches_previous_version,
    build_version_sequences,
    with_previous,
)
from firmlake.schemas import COMPANY_ATTRIBUTES, HISTORY_COLUMNS, KEY


def find_integrity_violations(history: DataFrame) -> DataFrame:
    """Find companies without exactly one active version, or with gaps, overlaps or duplicates.

    Each version is compared with the previous one by start time. The result is empty for a
    consistent history.
    """
    start = col("data_inicio")
    previous_end = col("previous.data_fim")
    overlaps = col("previous").isNotNull() & (
        previous_end.isNull() | (previous_end > start)
    )
    return (
        with_previous(history, *COMPANY_ATTRIBUTES, "data_fim")
        .groupBy(KEY)
        .agg(
            count("*").alias("versions"),
            count_if("ativo").alias("active_rows"),
            count_if(previous_end < start).alias("gap_count"),
            count_if(overlaps).alias("overlap_count"),
            count_if(matches_previous_version()).alias("repeat_count"),
        )
        .filter("active_rows != 1 OR gap_count + overlap_count + repeat_count > 0")
    )


def repair_history(history: DataFrame) -> DataFrame:
    """Drop consecutive duplicate versions and end each version where the next one starts.

    A company's last version takes ``data_fim`` and ``ativo`` from its last original row, so a
    closed company stays closed.
    """
    next_start = col("next_start")
    validity = struct("data_inicio", "data_fim", "ativo")
    last_validity = coalesce(col("last_row"), validity)
    return (
        build_version_sequences(history, *COMPANY_ATTRIBUTES)
        .with_later(
            next_start=(F.min, when(~matches_previous_version(), col("data_inicio"))),
            last_row=(F.max, validity),
        )
        .result()
        .filter(~matches_previous_version())
        .withColumns(
            {
                "data_fim": coalesce(next_start, last_validity["data_fim"]),
                "ativo": next_start.isNull() & last_validity["ativo"],
            }
        )
        .select(*HISTORY_COLUMNS)
    )


def opened_after(cutoff: datetime) -> Column:
    """Return whether a version started after ``cutoff``."""
    return col("data_inicio") > lit(cutoff)


def closed_after(cutoff: datetime) -> Column:
    """Return whether a version existed at ``cutoff`` and was closed after it."""
    return ~opened_after(cutoff) & coalesce(col("data_fim") > lit(cutoff), lit(False))


def roll_back(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Roll back to ``cutoff``, dropping versions opened later and reopening those closed later."""
    should_reopen = closed_after(cutoff)
    return history.filter(~opened_after(cutoff)).withColumns(
        {
            "data_fim": when(~should_reopen, col("data_fim")),
            "ativo": should_reopen | col("ativo"),
        }
    )
