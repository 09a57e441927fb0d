"""A MinHash containment index for finding short items inside texts of any length.

Standard MinHash is unsuitable because the Jaccard similarity between a short item and a long text
containing it is near zero. Instead, items are partitioned by size, and for each partition the text
is split into windows of roughly the item size. If a text contains a fraction c of an item's q
shingles, at any positions, and each window has w shingles, then for a single hash function some
window has the same MinHash as the item with probability at least c * q / (q + w). Each partition
derives its number of hash functions from this bound.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from firmlake.llm.arrays import HashSet, Ragged, find, mix64, generate_seeds, spans
from firmlake.llm.shingles import distinct, tokenize_alphanumeric, shingles

# False negative probability for an item whose containment is exactly at the threshold.
MISS_PROBABILITY = 1e-9

_MAX_WINDOW = 256


def _rehash_shingles(shingle_hashes: np.ndarray) -> np.ndarray:
    return mix64(shingle_hashes).astype(np.uint32)


class _SizePartition:
    """MinHash signatures for items whose sizes differ by less than a factor of two."""

    def __init__(self, item_ids: np.ndarray, shingle_sets: Ragged, threshold: float):
        min_size = shingle_sets.lengths.min()
        self._window = min(_MAX_WINDOW, shingle_sets.lengths.max())
        collision_prob = threshold * min_size / (min_size + self._window)
        num_hashes = math.ceil(
            math.log(MISS_PROBABILITY) / math.log(1 - collision_prob)
        )
        self._multipliers = generate_seeds(num_hashes).astype(np.uint32) | 1

        hashes = _rehash_shingles(shingle_sets.values)
        starts = shingle_sets.offsets[:-1]
        keys = self._keys(
            [np.minimum.reduceat(hashes * m, starts) for m in self._multipliers]
        )
        self._known = HashSet(keys)
        _, items_per_key = np.unique(keys, return_counts=True)
        self._holders = Ragged.of(
            item_ids[np.argsort(keys) % len(item_ids)], items_per_key
        )

    @staticmethod
    def _keys(minima: list[np.ndarray]) -> np.ndarray:
        """Pack each MinHash with its hash function's index into a key, ordered by function."""
        return (
            np.arange(len(minima), dtype=np.uint64)[:, None] << 32 | np.stack(minima)
        ).ravel()

    def candidates(self, texts: Ragged) -> np.ndarray:
        """Return distinct (text, item) pairs where a text window shares a MinHash with the item."""
        counts = -(-texts.lengths // self._window)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        starts = texts.offsets[text_ids] + self._window * spans(
            np.zeros_like(counts), counts
        )
        # Pad each text's last window by repeating its last shingle.
        indices = np.minimum(
            starts + np.arange(self._window)[:, None], texts.offsets[text_ids + 1] - 1
        )
        windows = _rehash_shingles(texts.values).take(indices)
        keys = self._keys([(windows * m).min(axis=0) for m in self._multipliers])
        hits, key_ids = self._known.find(keys)
        text_ids, key_ids = np.unique(
            [text_ids.take(hits, mode="wrap"), key_ids], axis=1
        )
        postings = self._holders.take(key_ids)
        return np.unique([text_ids[postings.owners], postings.values], axis=1).T


class ContainmentIndex:
    """An index matching items to texts that have at least a ``threshold`` fraction of their shingles.

    Items shorter than ``width`` words must appear in full. Items with no words never match.
    """

    def __init__(self, items: pa.Array, width: int, threshold: float):
        tokens = tokenize_alphanumeric(items)
        self._sets = distinct(shingles(tokens, width))
        self._threshold = threshold
        widths = np.minimum(tokens.lengths, width)
        buckets = np.frexp(self._sets.lengths)[1]
        self._partitions: dict[int, list[_SizePartition]] = {}
        for item_width, bucket in sorted(
            set(zip(widths.tolist(), buckets.tolist())) - {(0, 0)}
        ):
            item_ids = np.flatnonzero((widths == item_width) & (buckets == bucket))
            partition = _SizePartition(item_ids, self._sets.take(item_ids), threshold)
            self._partitions.setdefault(item_width, []).append(partition)

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for each item found in a text."""
        tokens = tokenize_alphanumeric(texts)
        for width, partitions in self._partitions.items():
            text_shingles = shingles(tokens, width)
            pairs = np.concatenate(
                [part.candidates(text_shingles) for part in partitions]
            )
            text_ids, item_ids = pairs[np.argsort(pairs[:, 0])].T
            for start, end in pairwise(
                [*np.unique(text_ids, return_index=True)[1], len(text_ids)]
            ):
                scores = self._containment(
                    item_ids[start:end], text_shingles[text_ids[start]]
                )
                for hit in np.flatnonzero(scores >= self._threshold):
                    yield int(text_ids[start]), int(item_ids[start + hit]), float(
                        scores[hit]
                    )

    def _containment(
        self, item_ids: np.ndarray, text_shingles: np.ndarray
    ) -> np.ndarray:
        shingle_sets = self._sets.take(item_ids)
        matches, _ = find(np.sort(text_shingles), shingle_sets.values)
        return shingle_sets.keep(matches).lengths / shingle_sets.lengths
