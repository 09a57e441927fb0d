"""Queries that run the corpus operators with their production settings.

Each query takes a Spark session and a data directory containing these ``<name>.parquet`` tables:

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, quality, toxic (for a subset of documents)
    benchmark    item_id, text
    embeddings   vec_id, embedding
    pages        page_id, url, html

Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``. Queries that write files use
a new scratch directory and return the data read back from it.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from firmlake.llm import warc
from firmlake.llm.decontamination import find_leaks, flag_contamination
from firmlake.llm.documents import size
from firmlake.llm.mixing import compute_balanced_weights, mix_sources
from firmlake.llm.near_duplicates import find_near_duplicate_groups
from firmlake.llm.sharding import assign_shards
from firmlake.llm.token_counts import count_tokens
from firmlake.llm.token_files import (
    read_block_index,
    read_token_files,
    write_token_files,
)
from firmlake.llm.tokenizing import TextEncoder
from firmlake.llm.toxicity import fit_toxicity, score_toxicity
from firmlake.llm.vector_search import quantize_vector, top_inner_products
from firmlake.sources.tables import table_path
from firmlake.storage.scratch import scratch_path

CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by quantized inner product."""
    vector = quantize_vector(col("embedding"), scale=1024).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return byte and token counts per document, flagging those over the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, _load_encoder("word_bpe_49k.json"), scratch_path(spark, "token-counts")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's token offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "token-ids")
    write_token_files(
        docs, output_dir, _load_encoder("byte_bpe_50k.json"), EOS_TOKEN_ID
    )
    return read_token_files(read_block_index(spark, output_dir), output_dir).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and return the record metadata."""
    output_dir = scratch_path(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    records = warc.read_records(warc.read_index(spark, output_dir), output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "evidence"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle, with its size and checksum.

    ``law`` names the balancing strategy. Shards are balanced by row count, so adding a shard would
    reassign most documents, and ``grown_shard`` is left null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and flag one per group to keep."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=2
    )
    return groups.drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the most balanced source mix using 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_balanced_weights(docs)).drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flag_contamination(docs, leaks).drop("text_hash")


def _load_encoder(filename: str) -> TextEncoder:
    return TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], filename))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
