"""Exact top-k maximum inner product search.

Vectors are sorted by descending norm and partitioned into bands. Each query first searches the
highest-norm band to get a score threshold, then only the bands whose norms can reach it. The same
test terminates the search early within a band. Before an inner product is computed, it is bounded
by a partial sum over the leading singular vectors plus the product of the two residual norms
(Cauchy-Schwarz). The bounds only prune vectors below the threshold, so the result is exact.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from firmlake.llm.arrays import Ragged
from firmlake.operators.ranking import with_exclusive_prefix_sum
from firmlake.operators.skew import repartition_for_fanout
from firmlake.storage.scratch import materialize, materialize_measured

# A task holds one band of vectors and one group of queries at a time.
VECTORS_PER_BAND = 16_384
QUERIES_PER_GROUP = 2_048

# Partial sums use the leading components that cover this fraction of the squared singular values.
_HEAD_ENERGY = 0.85
# Bounds are padded by this fraction of the norm product, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
_MAX_STEP = 512
_PAIR_BATCH_SIZE = 4096


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null unless all are finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(_is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``; other columns are ignored. Scores are saturating
    64-bit integers if both inputs are integral, and doubles otherwise. Self-matches are excluded
    and ties go to the smaller id. Rows with a null or non-finite value are dropped, ids are
    deduplicated by keeping the smallest vector, and shorter vectors are zero-padded.
    """
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    )
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    width = F.max(size("vector"))
    queries, query_metrics = materialize_measured(
        _clean_vectors(queries, dtype), width=width
    )
    vectors, vector_metrics = materialize_measured(
        _clean_vectors(vectors, dtype), width=width
    )
    rotation, head = _compute_singular_vectors(
        vectors, max(query_metrics["width"] or 1, vector_metrics["width"] or 1)
    )
    search_fn = partial(_search_tile, rotation=rotation, head=head, k=k)

    ranked = with_exclusive_prefix_sum(vectors, "rank", [desc("norm"), "vec_id"])
    bands = materialize(
        ranked.withColumn("band", floor(col("rank") / VECTORS_PER_BAND))
    )
    num_groups = math.ceil(query_metrics["rows"] / QUERIES_PER_GROUP) or 1
    queries = queries.withColumn("group", pmod(xxhash64("vec_id"), lit(num_groups)))

    first_band_queries = queries.withColumns(
        {"band": lit(0).cast("long"), "floor": lit(-math.inf)}
    )
    matches = materialize(_search_bands(first_band_queries, bands, search_fn, dtype))
    last_band = (vector_metrics["rows"] - 1) // VECTORS_PER_BAND
    if last_band > 0:
        candidates = _find_candidate_bands(queries, matches, bands, last_band, k)
        matches = matches.union(_search_bands(candidates, bands, search_fn, dtype))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


def _is_finite(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _clean_vectors(df: DataFrame, dtype: str) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.filter(col("vec_id").isNotNull() & _is_finite(col("vector")))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("vector").cast(f"array<{dtype}>")).alias("vector"))
        .withColumn("norm", sqrt(squared_norm))
    )


def _compute_singular_vectors(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, leading first, and the number to use in partial sums."""

    def compute_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            rows = _to_matrix(batch["vector"], width).astype(np.float64)
            partial_gram += rows.T @ rows
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    cells = vectors.select("vector").mapInArrow(
        compute_gram_matrix, "cell long, value double"
    )
    totals = cells.groupBy("cell").sum("value").toArrow()
    gram = np.zeros(width * width)
    gram[totals[0].to_numpy()] = totals[1].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    head = (
        np.searchsorted(np.cumsum(eigenvalues[::-1]), _HEAD_ENERGY * eigenvalues.sum())
        + 1
    )
    return eigenvectors[:, ::-1], int(head)


def _find_candidate_bands(
    queries: DataFrame, matches: DataFrame, bands: DataFrame, last_band: int, k: int
) -> DataFrame:
    """Pair each query with every later ``band`` that could reach its score threshold, ``floor``."""
    threshold = when(count("*") == k, F.min("score")).cast("double").alias("floor")
    thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(threshold)
    max_norms = bands.groupBy("band").agg(F.max("norm").alias("longest"))
    return (
        repartition_for_fanout(queries.join(thresholds, "vec_id", "left"), "vec_id")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .withColumn("band", explode(sequence(lit(1).cast("long"), lit(last_band))))
        .join(materialize(max_norms), "band")
        .filter(col("norm") * col("longest") * (1 + _BOUND_TOLERANCE) >= col("floor"))
    )


def _search_bands(
    queries: DataFrame, bands: DataFrame, search_fn: partial, dtype: str
) -> DataFrame:
    """Return each query's top matches within every ``band`` it is paired with."""
    tile = struct("group", "band").alias("tile")
    query_tiles = queries.select(tile, "vec_id", "vector", "norm", "floor")
    vector_tiles = bands.join(
        materialize(queries.select(tile, "band").distinct()), "band"
    )
    vector_tiles = vector_tiles.select("tile", "vec_id", "vector", "norm")
    tiles = (
        repartition_for_fanout(query_tiles, "tile")
        .groupBy("tile")
        .cogroup(repartition_for_fanout(vector_tiles, "tile").groupBy("tile"))
    )
    return tiles.applyInArrow(
        lambda a, b: search_fn(a, b), f"query_id long, vec_id long, score {dtype}"
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix


class _VectorBatch:
    """A task's vectors. The inner product of two ``outlines`` is an upper bound on their score."""

    def __init__(self, rows: pa.Table, rotation: np.ndarray, head: int):
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.vectors = _to_matrix(rows["vector"].combine_chunks(), len(rotation))
        rotated = self.vectors.astype(np.float64) @ rotation
        residual_norms = np.linalg.norm(rotated[:, head:], axis=1)
        tolerance = math.sqrt(_BOUND_TOLERANCE) * self.norms
        self.outlines = np.column_stack([rotated[:, :head], residual_norms, tolerance])


def _search_tile(
    asking: pa.Table, band: pa.Table, rotation: np.ndarray, head: int, k: int
) -> pa.Table:
    queries = _VectorBatch(asking, rotation, head)
    candidates = _VectorBatch(band.sort_by([("norm", "descending")]), rotation, head)
    thresholds = asking["floor"].to_numpy().copy()
    query_idx, vec_id = np.empty((2, 0), np.int64)
    score = np.empty(0, candidates.vectors.dtype)
    start = 0
    while start < len(band):
        active_queries = np.flatnonzero(
            queries.norms * candidates.norms[start] * (1 + _BOUND_TOLERANCE)
            >= thresholds
        )
        if not len(active_queries):
            break
        # Start with small steps, since nothing can be pruned until there is a score threshold.
        end = start + min(_MAX_STEP, start + k + 1)
        upper_bounds = (
            queries.outlines[active_queries] @ candidates.outlines[start:end].T
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active_queries, None])
        rows = active_queries[rows]
        columns = start + columns
        not_self = queries.ids[rows] != candidates.ids[columns]
        rows, columns = rows[not_self], columns[not_self]
        products = _compute_inner_products(
            queries.vectors, rows, candidates.vectors, columns
        )

        meets_threshold = products >= thresholds[rows]
        query_idx, vec_id = np.append(query_idx, rows[meets_threshold]), np.append(
            vec_id, candidates.ids[columns[meets_threshold]]
        )
        score = np.append(score, products[meets_threshold])
        # Sort by ascending score per query; bitwise NOT reverses the id order without overflow.
        order = np.lexsort((~vec_id, score, query_idx))
        rank = np.searchsorted(query_idx[order], query_idx[order], "right") - np.arange(
            len(order)
        )
        thresholds[query_idx[order[rank == k]]] = score[order[rank == k]]
        query_idx, vec_id, score = (
            column[order[rank <= k]] for column in (query_idx, vec_id, score)
        )
        start = end
    return pa.table(
        {"query_id": queries.ids[query_idx], "vec_id": vec_id, "score": score}
    )


def _compute_inner_products(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows_a), a.dtype)
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        left, right = a[rows_a[batch]], b[rows_b[batch]]
        products[batch] = (left * right).sum(axis=1)
        if a.dtype == np.int64:
            # Integer overflow wraps around, so results that fit in int64 are exact. Clamp the rest.
            error = (
                np.einsum("ij,ij->i", left, right, dtype=np.float64) - products[batch]
            )
            products[batch][error > 2.0**63] = np.iinfo(np.int64).max
            products[batch][error < -(2.0**63)] = np.iinfo(np.int64).min
    return products
