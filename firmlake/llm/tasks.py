"""Batching and broadcast helpers shared by the operators' Python tasks."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1024 * 1024


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``size`` text bytes plus one row."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts = np.unique(
            (np.cumsum(text_sizes) - text_sizes) // size, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its code using cloudpickle. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
