"""Prune name-matching candidates within a task, where splitting buckets requires no shuffle.

An entry is one name in one bucket. Buckets are split and compared in batches, depth first, so a
task's memory use stays close to the size of its input.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITMAP_WORDS = ("bits_0", "bits_1")
# Name attributes that are passed through unchanged.
NAME_COLUMNS = ("id", "size", *BITMAP_WORDS, "wide")

# Prevents floating-point error from raising a bound that is exactly an integer.
EPSILON = 1e-9

_SLICE_SIZE = 2**17
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
# If this fraction of adjacent entries may match, splitting a bucket would only duplicate its pairs.
_SIMILAR_FRACTION = 0.25

_Entries = dict[str, np.ndarray]


@dataclass(frozen=True)
class CandidateFilter:
    """Drops entries that can't match any other entry in their bucket."""

    threshold: float
    pairs_per_entry: int
    max_depth: int
    # Buckets still above this limit are returned unfiltered, to be compared across multiple tasks.
    max_pairs: int

    def sift(self, table: pa.Table) -> pa.Table:
        """Filter a table of complete buckets, returning candidates with their final ``bucket``."""
        rarest_tokens = table["rarest"].combine_chunks()
        offsets = rarest_tokens.offsets.to_numpy()
        columns = ("bucket", "depth", "size", "overlap", "spare", *BITMAP_WORDS)
        entries = {name: table[name].to_numpy() for name in columns}
        entries |= {
            "row": np.arange(len(table)),
            "next": offsets[:-1],
            "end": offsets[1:],
        }
        names = table.select(NAME_COLUMNS)
        return pa.concat_tables(
            names.take(candidates["row"])
            .append_column(
                "usable", pa.array(_count_usable_trigrams(candidates), pa.int32())
            )
            .append_column("bucket", pa.array(candidates["bucket"]))
            .append_column(
                "group_size",
                pa.array(np.repeat(sizes := _bucket_ranges(candidates)[1], sizes)),
            )
            for candidates in self._settle(entries, rarest_tokens.values.to_numpy())
        ).combine_chunks()

    def _settle(self, entries: _Entries, tokens: np.ndarray) -> Iterator[_Entries]:
        # Only a name with few skipped trigrams can be the smaller of a pair. Sort these probes first.
        is_probe = _count_usable_trigrams(entries) >= self._needed(2 * entries["size"])
        bucket = entries["bucket"] | 1
        entries = _take_entries(
            entries | {"bucket": bucket, "leads": is_probe},
            np.argsort(bucket - is_probe),
        )
        starts, sizes = _bucket_ranges(entries)
        pair_counts = np.add.reduceat(entries["leads"], starts) * (sizes - 1)
        is_oversized = pair_counts > self.pairs_per_entry * np.add.reduceat(
            entries["spare"] + 1, starts
        )
        check_indices = np.flatnonzero(np.repeat(is_oversized, sizes))
        may_match_previous = np.zeros(len(is_probe), bool)
        may_match_previous[check_indices] = self._may_match(
            entries, check_indices, check_indices - 1
        )
        may_match_previous[starts] = False
        should_split = is_oversized & (
            np.add.reduceat(may_match_previous, starts) < _SIMILAR_FRACTION * sizes
        )
        split_mask = np.repeat(should_split, sizes) & (
            entries["depth"] < self.max_depth
        )

        # Two very short names may share no further trigram, so compare them at this depth too.
        compare_mask = ~split_mask | (entries["overlap"] <= entries["depth"])
        yield self._with_partners(
            _take_entries(entries, compare_mask & np.repeat(pair_counts > 0, sizes))
        )
        entries = _take_entries(entries, split_mask)
        starts, sizes = _bucket_ranges(entries)
        for batch in _slice_by_cost(np.add.reduceat(entries["spare"] + 1, starts)):
            entry_slice = slice(starts[batch[0]], starts[batch[-1]] + sizes[batch[-1]])
            yield from self._settle(
                _split_buckets(_take_entries(entries, entry_slice), tokens), tokens
            )

    def _with_partners(self, entries: _Entries) -> _Entries:
        starts, sizes = _bucket_ranges(entries)
        pair_counts = np.repeat(sizes, sizes) - _concat_ranges(sizes) - 1
        pair_counts *= entries["leads"]
        keep_mask = np.repeat(
            np.add.reduceat(pair_counts, starts) > self.max_pairs, sizes
        )
        pair_counts[keep_mask] = 0
        # Maximum number of trigrams by which a name can differ from a match.
        max_distance = (
            (entries["size"] * (1 / self.threshold - 1) + EPSILON)
            .clip(max=255)
            .astype("uint8")
        )
        for batch in _slice_by_cost(pair_counts):
            left = np.repeat(batch, pair_counts[batch])
            right = left + _concat_ranges(pair_counts[batch]) + 1
            candidates = np.flatnonzero(
                _hamming_distance(entries, left, right) <= max_distance[left]
            )
            candidates = candidates[
                self._may_match(entries, left[candidates], right[candidates])
            ]
            keep_mask[left[candidates]] = keep_mask[right[candidates]] = True
        return _take_entries(entries, keep_mask)

    def _may_match(
        self, entries: _Entries, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        total_size = entries["size"][left] + entries["size"][right]
        return _hamming_distance(entries, left, right) <= total_size - 2 * self._needed(
            total_size
        )

    def _needed(self, total_size: np.ndarray) -> np.ndarray:
        return total_size * (self.threshold / (1 + self.threshold)) - EPSILON


def _split_buckets(entries: _Entries, tokens: np.ndarray) -> _Entries:
    """Expand entries into one sub-bucket per possible next shared trigram.

    Each skipped trigram decrements ``spare``.
    """
    fan_out = np.minimum(entries["spare"] + 1, entries["end"] - entries["next"])
    expanded = {name: np.repeat(values, fan_out) for name, values in entries.items()}
    skipped = _concat_ranges(fan_out).astype("int32")
    bucket_hash = (
        expanded["bucket"] * _HASH_MULTIPLIER + tokens[expanded["next"] + skipped]
    ) * _HASH_MULTIPLIER
    updates = {
        "spare": expanded["spare"] - skipped,
        "next": expanded["next"] + skipped + 1,
    }
    return expanded | updates | {"bucket": bucket_hash, "depth": expanded["depth"] + 1}


def _count_usable_trigrams(entries: _Entries) -> np.ndarray:
    return entries["overlap"] + entries["spare"]


def _hamming_distance(
    entries: _Entries, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    words = (
        (entries[word][left] ^ entries[word][right]).view(np.uint64)
        for word in BITMAP_WORDS
    )
    return sum(map(np.bitwise_count, words))


def _take_entries(entries: _Entries, indexer: np.ndarray | slice) -> _Entries:
    indices = np.arange(len(entries["row"]))[indexer]
    return {name: values[indices] for name, values in entries.items()}


def _bucket_ranges(entries: _Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each bucket. Entries must be sorted by bucket."""
    bucket = entries["bucket"]
    starts = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]))
    return starts, np.diff(starts, append=len(bucket))


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _slice_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split the indices with non-zero cost into batches that each cost about ``_SLICE_SIZE``."""
    indices = np.flatnonzero(costs)
    split_points = np.flatnonzero(np.diff(np.cumsum(costs[indices]) // _SLICE_SIZE)) + 1
    return np.split(indices, split_points) if len(indices) else []
