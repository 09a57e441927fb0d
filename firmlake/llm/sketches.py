"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017).

Each round hashes every set element to one of t bins and a value. A bin keeps the minimum value from
the earliest round that fills it. A sketch is complete once all its bins are filled, which takes one
round for a large set. After t rounds, t more rounds assign all elements to each bin in turn, so no
bin stays empty. The probability that two sketches match in a bin equals the Jaccard similarity, and
the number of matching bins satisfies Chernoff bounds.
"""

import math
from dataclasses import dataclass

import numpy as np

from firmlake.llm.arrays import Ragged, mix64, generate_seeds

_EMPTY_BIN = np.uint64(2**64 - 1)


def sketch(sets: Ragged, bins: int) -> np.ndarray:
    """Return ``bins`` values per set of hashes, each packed as ``round << 32 | hash``."""
    sketches = np.full((len(sets), bins), _EMPTY_BIN)
    active_rows = np.flatnonzero(sets.lengths)
    elements = sets.values
    row_offsets = sets.owners * bins
    for round_idx, seed in enumerate(generate_seeds(2 * bins)):
        hashes = mix64(elements ^ seed)
        bin_idx = (
            ((hashes >> 32) * bins >> 32).astype(np.intp)
            if round_idx < bins
            else round_idx - bins
        )
        np.minimum.at(
            sketches.ravel(),
            row_offsets + bin_idx,
            hashes & (2**32 - 1) | round_idx << 32,
        )
        has_empty_bin = sketches[active_rows].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.any():
            break
        if not has_empty_bin.all():
            active_rows = active_rows[has_empty_bin]
            remaining = sets.take(active_rows)
            elements = remaining.values
            row_offsets = np.repeat(active_rows * bins, remaining.lengths)
    return sketches


@dataclass(frozen=True)
class Banding:
    """LSH banding with ``bands`` bands of ``rows`` bins; sets that share a band are candidates."""

    bands: int
    rows: int

    @classmethod
    def finding(
        cls, similarity: float, bins: int = 240, max_miss_rate: float = 1e-5
    ) -> "Banding":
        """Choose the longest bands with false negative rate <= ``max_miss_rate`` at ``similarity``."""
        for rows in range(bins, 0, -1):
            if (1 - similarity**rows) ** (bins // rows) <= max_miss_rate:
                return cls(bins // rows, rows)
        raise ValueError(f"{bins} bins are too few for a similarity of {similarity}")

    @property
    def bins(self) -> int:
        """The length of the sketch."""
        return self.bands * self.rows

    def least_agreement(self, similarity: float, max_miss_rate: float = 1e-7) -> int:
        """Return the minimum number of matching bins required of a candidate pair.

        By Hoeffding's inequality, a pair at ``similarity`` matches in fewer bins with probability
        below ``max_miss_rate``.
        """
        return math.floor(
            similarity * self.bins
            - math.sqrt(self.bins * math.log(1 / max_miss_rate) / 2)
        )
