"""Helpers for tables of monthly snapshots, where the number of distinct months is small."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit, when

from firmlake.schemas import MONTH


def list_months(df: DataFrame) -> list[str]:
    """Return the distinct snapshot months in ascending order."""
    return sorted(row[MONTH] for row in df.select(MONTH).dropna().distinct().collect())


def get_snapshot(df: DataFrame, month: str | None) -> DataFrame:
    """Return one month's rows, without the month column."""
    return df.filter(col(MONTH) == lit(month)).drop(MONTH)


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the latest month's rows. The month is resolved first to allow partition pruning."""
    return get_snapshot(df, max(list_months(df), default=None))


def aggregate_by_month(
    agg_func: Callable[[Column], Column], value: Column, months: Sequence[str]
) -> Column:
    """Return an array of a group's monthly aggregates, followed by one aggregate over no rows.

    Pivoting the months into an array avoids the second shuffle that a window would need.
    """
    month_conditions = [*(col(MONTH) == month for month in months), lit(False)]
    return array(*(agg_func(when(condition, value)) for condition in month_conditions))


def month_at(index: Column, months: Sequence[str]) -> Column:
    """Return the month for a zero-based index into an :func:`aggregate_by_month` array."""
    return get(lit(list(months)).cast("array<string>"), index)
