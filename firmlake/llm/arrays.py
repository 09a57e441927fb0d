"""NumPy utilities for vectorized operations on variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_seeds(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random 64-bit values that are reproducible across machines and releases."""
    initial_state = mix64(np.array([seed % 2**64], np.uint64))
    return mix64(
        initial_state + np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)``."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in ``values`` and in ``sorted_values``, using binary search."""
    positions = np.searchsorted(sorted_values, values)
    matches = np.flatnonzero(positions < len(sorted_values))
    matches = matches[sorted_values[positions[matches]] == values[matches]]
    return matches, positions[matches]


class HashSet:
    """A set of hashes, indexed in ascending order and optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._mask = 2 ** min(24, (32 * len(self.hashes)).bit_length()) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[self.hashes & self._mask] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and in the set."""
        candidates = np.flatnonzero(
            self._taken.take((hashes & self._mask).astype(np.intp))
        )
        matches, set_indices = find(self.hashes, hashes[candidates])
        return candidates[matches], set_indices


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array with no nulls."""
        return cls.of(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build one row of bytes per value from an Arrow string or binary array with no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def joined(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of all parts in order."""
        values = np.concatenate([part.values for part in parts])
        return cls.of(values, np.concatenate([part.lengths for part in parts]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, end: int) -> "Ragged":
        """Return a zero-copy slice of the rows in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets.take(row_indices)
        lengths = self.offsets[1:].take(row_indices) - starts
        return Ragged.of(self.values.take(spans(starts, lengths)), lengths)

    def keep(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending flat indices, preserving all rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert the raw bytes of each row to one Arrow binary value."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
