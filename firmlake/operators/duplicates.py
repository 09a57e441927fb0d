"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_by_min(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``value_cols`` ascending with nulls first.

    Unlike ``dropDuplicates``, the result doesn't depend on row order, so reruns and task retries
    keep the same row. Partial aggregation reduces each partition before the shuffle, even for
    heavily skewed keys.
    """
    min_values = F.min(struct(*value_cols)).alias("smallest")
    return df.groupBy(*key_cols).agg(min_values).select(*key_cols, "smallest.*")
