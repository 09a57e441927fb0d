"""Detect documents that contain benchmark items, to keep test data out of training corpora."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from firmlake.llm.containment import ContainmentIndex
from firmlake.llm.documents import (
    IDENTITY,
    IDENTITY_SCHEMA,
    identity_columns,
    select_texts,
)
from firmlake.llm.tasks import share, slice_text_batches
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.operators.skew import skew_join
from firmlake.storage.files import Folder
from firmlake.storage.scratch import materialize_measured, scratch_path

# Bytes of benchmark items indexed per corpus scan. A pass may exceed this by at most one item.
PASS_BYTES = 16 * 1024 * 1024
# Per-item overhead added to the text size, since even the shortest item has a full signature.
_ITEM_BYTES = 256

_LEAKS = f"{IDENTITY_SCHEMA}, item_id long, containment double"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the document identity, ``item_id`` and ``containment`` for each benchmark match.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Containment is the exact fraction of
    an item's distinct ``width``-word shingles found anywhere in the document, ignoring case and
    punctuation. Shorter items must appear in full. Texts that are null or have no words never
    match, and duplicate items are reported under their smallest id. Duplicate documents are
    reported once per copy. Other columns are ignored.

    Corpus text is never shuffled. A benchmark too large for one index takes multiple passes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    items = (
        benchmark.filter(col("text").isNotNull())
        .groupBy(make_valid_utf8("text").alias("text"))
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumn("size", octet_length("text") + _ITEM_BYTES)
    )
    chunked = with_exclusive_prefix_sum(
        items, "before", ["size", "text"], weight="size"
    )
    chunked, metrics = materialize_measured(
        chunked.withColumn("lot", floor(col("before") / PASS_BYTES)),
        lots=F.max("lot") + 1,
    )
    spark = docs.sparkSession
    output_dir = Folder(spark, scratch_path(spark, "leaks"))
    output_dir.create()
    for chunk_id in range(metrics["lots"] or 0):
        chunk = (
            chunked.filter(col("lot") == chunk_id).select("item_id", "text").toArrow()
        )
        index = ContainmentIndex(chunk["text"].combine_chunks(), width, threshold)
        _write_leaks(
            docs,
            index,
            chunk["item_id"].combine_chunks(),
            f"{output_dir.path}/{chunk_id}",
        )
    return spark.read.schema(_LEAKS).parquet(output_dir.path, recursiveFileLookup=True)


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's identity, ``contaminated`` flag, item count and max containment."""
    leak_stats = leaks.groupBy(struct(*IDENTITY).alias("key")).agg(
        count_distinct(struct("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )
    doc_keys = docs.select(struct(*identity_columns()).alias("key"))
    return skew_join(doc_keys, leak_stats, ["key"], "left").select(
        "key.*",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("items"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def _write_leaks(
    docs: DataFrame, index: ContainmentIndex, item_ids: pa.Array, path: str
) -> None:
    broadcast_index = share(docs.sparkSession, (index, item_ids))

    def search_batches(batches):
        index, item_ids = broadcast_index.value
        for batch in slice_text_batches(batches):
            if matches := list(index.search(batch["text"])):
                row_indices, item_indices, scores = map(pa.array, zip(*matches))
                leaks = {name: batch[name].take(row_indices) for name in IDENTITY}
                leaks |= {"item_id": item_ids.take(item_indices), "containment": scores}
                yield pa.record_batch(leaks)

    select_texts(docs).mapInArrow(search_batches, _LEAKS).write.parquet(path)
    broadcast_index.destroy()
