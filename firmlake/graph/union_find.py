"""Union-find for computing connected components within a single partition of edges."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_winners(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with its local component's minimum priority and representative.

    These are returned as ``lot`` and ``holder``. Edges must include the priorities ``src_lot`` and
    ``dst_lot``. They are processed in chunks of about ``max_edges``, so a node may be emitted more
    than once.
    """
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= max_edges:
            yield _select_representatives(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _select_representatives(pa.concat_batches(buffer))


def _select_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices] = np.concatenate([edges["src_lot"], edges["dst_lot"]])
    # Index nodes in priority order so that the smallest index in a set is its representative.
    priority_order = np.argsort(priorities)
    roots = _find_component_roots(
        len(priorities), *np.argsort(priority_order)[endpoints.indices].reshape(2, -1)
    )
    nodes = endpoints.dictionary.take(priority_order)
    columns = {
        "node": nodes,
        "lot": priorities[priority_order][roots],
        "holder": nodes.take(roots),
    }
    return pa.record_batch(columns)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each set with its smallest neighbour and compress paths until no edge spans sets."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        src, dst = src[src != dst], dst[src != dst]
    return parent
