"""Cached token counting, so each distinct text is encoded only once per tokenizer.

The cache is stored as Parquet under ``tokenizer=<version digest>``, with a content digest and token
count per row. It is append-only and every row is valid on its own, so multiple runs can share it
and a run can safely be interrupted.
"""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    trim,
    unhex,
)

from firmlake.llm.documents import (
    IDENTITY,
    select_distinct_documents,
    only,
    select_texts,
)
from firmlake.llm.tasks import share, slice_text_batches
from firmlake.llm.tokenizing import ENCODING_BYTES, TextEncoder
from firmlake.operators.skew import skew_join
from firmlake.storage.files import Folder
from firmlake.storage.scratch import materialize, materialize_measured

_COUNTS_SCHEMA = "digest binary, n_tokens long"


def count_tokens(docs: DataFrame, encoder: TextEncoder, cache_dir: str) -> DataFrame:
    """Return each document's identity columns, UTF-8 ``n_bytes`` and ``n_tokens``.

    New counts are added to the cache. Null text is treated as empty, and long text is not
    truncated. Every row gets a result, including duplicates and rows with a null id; other columns
    are ignored. Only texts that miss the cache are shuffled, one per content digest.
    """
    spark = docs.sparkSession
    digest = _content_digest(encoder).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(select_texts(docs).select(*IDENTITY, n_bytes, digest))
    uncached_docs = _find_distinct_cache_misses(
        docs, digests, read_cached_counts(spark, encoder, cache_dir)
    )
    new_counts = _compute_token_counts(
        select_texts(uncached_docs).select(digest, "text"), encoder
    )
    new_counts.write.parquet(f"{_cache_folder(encoder, cache_dir)}/{uuid.uuid4().hex}")
    return skew_join(
        digests, read_cached_counts(spark, encoder, cache_dir), ["digest"]
    ).drop("digest")


def read_cached_counts(
    spark: SparkSession, encoder: TextEncoder, cache_dir: str
) -> DataFrame:
    """Read the cached ``digest`` and ``n_tokens`` rows for this tokenizer version."""
    folder = Folder(spark, _cache_folder(encoder, cache_dir))
    folder.create()
    return (
        spark.read.schema(_COUNTS_SCHEMA)
        .parquet(folder.path, recursiveFileLookup=True)
        .distinct()
    )


def _find_distinct_cache_misses(
    docs: DataFrame, digests: DataFrame, cached_counts: DataFrame
) -> DataFrame:
    """Return one document per uncached digest, preferring documents without duplicate rows."""
    is_duplicate = col("count") > 1
    misses, metrics = materialize_measured(
        digests.groupBy("digest", *IDENTITY)
        .count()
        .groupBy("digest")
        .agg(F.min(struct("count", *IDENTITY)).alias("chosen"))
        .join(cached_counts, "digest", "anti")
        .select("chosen.*"),
        repeated=count_if(is_duplicate),
    )
    unique_docs = only(docs, misses.filter(~is_duplicate))
    return (
        unique_docs.union(select_distinct_documents(docs, misses.filter(is_duplicate)))
        if metrics["repeated"]
        else unique_docs
    )


def _cache_folder(encoder: TextEncoder, cache_dir: str) -> str:
    return f"{cache_dir}/tokenizer={encoder.version}"


def _content_digest(encoder: TextEncoder) -> Column:
    """Return the SHA-256 of the text, normalized only in ways that preserve its token count."""
    content = col("text")
    if encoder.ignores_spacing:
        content = trim(regexp_replace(content, r"[\t-\r ]{2,}", " "))
        content = replace(content, lit("\n"), lit(" "))
    return unhex(sha2(content, 256))


def _compute_token_counts(texts: DataFrame, encoder: TextEncoder) -> DataFrame:
    broadcast_encoder = share(texts.sparkSession, encoder)

    def count_partition_tokens(batches):
        for batch in slice_text_batches(batches, ENCODING_BYTES):
            counts = broadcast_encoder.value.encode(batch["text"]).lengths
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts.mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)
