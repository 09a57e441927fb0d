"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Compute a digest and a similarity sketch of each document's shingle set. Identical sets collapse
   into one node, so exact duplicates add no comparison cost.
2. Group nodes into candidate components when their sketches share an LSH band and match in enough
   bins overall.
3. Verify edges within each candidate component using exact Jaccard similarity. Only the
   candidates' texts are read again.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from firmlake.graph.components import connected_components
from firmlake.llm.arrays import Ragged
from firmlake.llm.bloom import BloomFilterLookup
from firmlake.llm.documents import (
    IDENTITY,
    IDENTITY_SCHEMA,
    select_distinct_documents,
    pack_documents,
    select_texts,
    exclude_documents,
)
from firmlake.llm.linking import find_spanning_edges
from firmlake.llm.shingles import distinct, shingles, tokenize_whitespace
from firmlake.llm.sketches import Banding, sketch
from firmlake.llm.tasks import slice_text_batches
from firmlake.operators.skew import skew_join
from firmlake.storage.scratch import materialize

# Upper bounds on the average stripe size when a large LSH bucket or candidate component is split.
STRIPE_NODES = 512
STRIPE_SHINGLES = 2**18


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each document's identity columns, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``width`` words; a shorter document forms a single shingle. Documents are linked when
    their Jaccard similarity is at least ``similarity``. Every edge is verified. The false negative
    rate is about 1e-5 at the threshold and much lower for more similar pairs.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    ids sort last, and ties are broken by text hash. A text that is null or has no words is never
    linked. Duplicate rows get the same result, and other columns are ignored.
    """
    banding = Banding.finding(similarity)
    sketch_fn = partial(_sketch_texts, width=width, bins=banding.bins)
    schema = f"{IDENTITY_SCHEMA}, n_shingles long, digest binary, sketch binary"
    sketched = materialize(select_texts(docs).mapInArrow(sketch_fn, schema))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *IDENTITY)
    nodes = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min(sort_key).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    candidates = _find_candidate_components(nodes, banding, similarity)
    components = _verify_components(docs, nodes, candidates, width, similarity)

    node_keys = nodes.select("node", "digest", "first")
    linked_nodes = node_keys.join(components, "node")
    canonical_docs = linked_nodes.groupBy("component").agg(
        F.min("first").alias("winner")
    )
    canonical_by_digest = node_keys.join(
        skew_join(components, canonical_docs, ["component"]), "node", "left"
    )
    canonical_key = coalesce("winner", "first", sort_key)
    return skew_join(sketched, canonical_by_digest, ["digest"], "left").select(
        *IDENTITY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate group, with all its columns and no duplicate rows."""
    row_counts = (
        find_near_duplicate_groups(docs, width, similarity)
        .groupBy(*IDENTITY, "kept")
        .count()
    )
    affected_keys = materialize(row_counts.filter("NOT kept OR count > 1"))
    kept_duplicate_keys = affected_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return exclude_documents(docs, affected_keys)
    return exclude_documents(docs, affected_keys).union(
        select_distinct_documents(docs, kept_duplicate_keys)
    )


def _find_candidate_components(
    nodes: DataFrame, banding: Banding, similarity: float
) -> DataFrame:
    """Return the candidate ``component`` of each ``node`` whose sketch matches another node's."""
    band_hashes = (
        xxhash64(lit(band), substring("sketch", band * banding.rows + 1, banding.rows))
        for band in range(banding.bands)
    )
    banded = nodes.select(explode(array(*band_hashes)).alias("key"), "node")
    shared_buckets = BloomFilterLookup(
        banded.groupBy("key").count().filter("count > 1").select("key")
    )
    members = materialize(shared_buckets.join(banded, "semi").toDF("group", "node"))
    edges = find_spanning_edges(
        members.withColumn("load", lit(1 / STRIPE_NODES)),
        nodes.select("node", col("sketch").alias("payload")),
        partial(_make_sketch_matcher, least=banding.least_agreement(similarity)),
    )
    return connected_components(edges)


def _verify_components(
    docs: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    width: int,
    similarity: float,
) -> DataFrame:
    """Return the ``component`` of each ``node`` with a match verified by exact Jaccard similarity."""
    load = greatest(col("n_shingles") / STRIPE_SHINGLES, lit(1 / STRIPE_NODES))
    members = materialize(
        nodes.join(candidates, "node").select(
            col("component").alias("group"), "node", load.alias("load"), "first.*"
        )
    )
    member_lookup = BloomFilterLookup(
        members.select(struct(*IDENTITY).alias("key"), "node")
    )
    candidate_docs = member_lookup.join(
        pack_documents(docs.select("doc_id", "text"))
    ).dropDuplicates(["key"])
    # Texts are half the size of their shingle sets, so recompute the sets at comparison time.
    payload = make_valid_utf8("row.text").cast("binary").alias("payload")
    edges = find_spanning_edges(
        members.select("group", "node", "load"),
        materialize(candidate_docs.select("node", payload)),
        partial(
            _make_jaccard_matcher,
            width=width,
            least=Fraction(similarity).limit_denominator(10**6),
        ),
    )
    return connected_components(edges)


def _sets(texts: pa.Array, width: int) -> Ragged:
    return distinct(shingles(tokenize_whitespace(texts), width))


def _sketch_texts(batches: Iterable[pa.RecordBatch], width: int, bins: int) -> Iterator:
    for batch in slice_text_batches(batches):
        shingle_sets = _sets(batch["text"], width)
        # One byte per bin is enough: collisions can only add candidates.
        byte_sketches = sketch(shingle_sets, bins).astype(np.uint8)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in IDENTITY},
                "n_shingles": shingle_sets.lengths,
                "digest": [
                    hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets
                ],
                "sketch": [row.tobytes() for row in byte_sketches],
            }
        )


def _make_sketch_matcher(payloads: Ragged, least: int) -> Callable:
    sketches = payloads.values.reshape(len(payloads), -1)
    return (
        lambda row, other_rows: (sketches[other_rows] == sketches[row]).sum(axis=1)
        >= least
    )


def _make_jaccard_matcher(payloads: Ragged, width: int, least: Fraction) -> Callable:
    """Build an exact Jaccard predicate on bitsets, with one bit per shingle in two or more sets."""
    shingle_sets = _sets(payloads.to_bytes(), width)
    shingle_ids = pa.array(shingle_sets.values).dictionary_encode().indices.to_numpy()
    is_shared_id = np.bincount(shingle_ids) > 1
    shared_mask = is_shared_id[shingle_ids]
    word_idx, bit_idx = np.divmod(
        (np.cumsum(is_shared_id) - 1)[shingle_ids[shared_mask]], 64
    )
    bitsets = np.zeros((len(shingle_sets), is_shared_id.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        shingle_sets.owners[shared_mask] * bitsets.shape[1] + word_idx,
        1 << bit_idx.astype(np.uint64),
    )
    sizes = shingle_sets.lengths

    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(bitsets[other_rows] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        return (
            intersection * least.denominator
            >= (sizes[row] + sizes[other_rows] - intersection) * least.numerator
        )

    return is_similar
