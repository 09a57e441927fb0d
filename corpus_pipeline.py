"""Pipeline that turns raw documents into shuffled training shards.

Each stage consumes the previous stage's output. The filtering and mixing stages preserve all input
columns and values. Null text is treated as empty, rows with a null id are processed normally,
duplicate rows are removed from the second stage on, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmlake.llm.decontamination import find_leaks
from firmlake.llm.documents import exclude_documents
from firmlake.llm.mixing import compute_balanced_weights, mix_sources
from firmlake.llm.near_duplicates import drop_near_duplicates
from firmlake.llm.queries import NUM_SHARDS, TOXICITY_THRESHOLD, read_corpus_table
from firmlake.llm.sharding import assign_shards
from firmlake.llm.toxicity import fit_toxicity, score_toxicity
from firmlake.storage.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fitted on the labelled examples in ``sf_dir``."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(docs, fit_toxicity(training_docs, labels), evidence=0)
    return exclude_documents(docs, scores.filter(col("score") >= TOXICITY_THRESHOLD))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return exclude_documents(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the most balanced source mix that retains about 80% of all bytes."""
    return exclude_documents(
        docs, mix_sources(docs, compute_balanced_weights(docs)).filter("NOT selected")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and ``slot``."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to shared storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
