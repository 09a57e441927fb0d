"""Document identity keys and helpers for filtering a corpus by operator results.

A document is identified by the composite key (``doc_id``, ``text_hash``). Filters therefore match
the correct rows even when ids are null or duplicated. Rows with the same key are treated alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from firmlake.llm.bloom import BloomFilterLookup

IDENTITY = ["doc_id", "text_hash"]
IDENTITY_SCHEMA = "doc_id long, text_hash long"


def identity_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` column expressions."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def key() -> Column:
    """Return the identity as a ``key`` struct, using the stored schema to avoid casts in joins."""
    return struct(*identity_columns()).cast(f"struct<{IDENTITY_SCHEMA}>").alias("key")


def size() -> Column:
    """Return the text length in UTF-8 bytes plus one, so that no document has zero size."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the identity and ``text``. Null text becomes empty; invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        *identity_columns(), coalesce(make_valid_utf8("text"), lit("")).alias("text")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return docs.select(key(), struct("*").alias("row"))


def only(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return documents whose identity is in ``selected``. Few unmatched rows are shuffled."""
    return _lookup(selected).join(pack_documents(docs), "semi").select("row.*")


def select_distinct_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Filter like :func:`only`, then deduplicate by identity, which shuffles the selected texts."""
    return (
        _lookup(selected)
        .join(pack_documents(docs), "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return documents whose identity is not in ``rejected``. Few retained rows are shuffled."""
    return _lookup(rejected).join(pack_documents(docs), "anti").select("row.*")


def _lookup(doc_keys: DataFrame) -> BloomFilterLookup:
    return BloomFilterLookup(
        doc_keys.select(IDENTITY).distinct().select(struct("*").alias("key"))
    )
