"""An adaptive range coder for one block of token ids.

Token probabilities mix three context models: overall token frequency (order 0), the likely
successor of the previous token (order 1), and the likely successor of the previous two (order 2).
Mixture weights are learned for each combination of confidence levels in the two predictions. The
model is reset for every block, so blocks can be decoded independently.

A block is split into lanes of consecutive ids. Lanes share the model and advance in lockstep, each
with its own coder state, so a step is a few vectorized operations on thousands of ids.
"""

import numpy as np

IDS_PER_LANE = 512
MAX_VOCABULARY = 2**19

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 17
_WORD = 2**32

# Predictions are packed as 4 * id + confidence. This table gives the next confidence after a miss
# (first four entries) or a hit (last four).
_NEXT_CONFIDENCE = np.array([0, 0, 1, 2, 1, 2, 3, 3], np.int32)


class _MixtureModel:
    """Next-token distribution per lane, using integer arithmetic for cross-platform determinism."""

    def __init__(self, vocab_size: int, num_lanes: int):
        self._counts = np.zeros(vocab_size, np.int64)
        self._order1 = np.zeros(vocab_size, np.int32)
        self._order2 = np.zeros(2**_CONTEXT_BITS, np.int32)
        # Hit counts per mixing context: neither prediction, order 1 only, order 2 only, or both.
        self._outcomes = np.ones((32, 4), np.int64)
        self._context1 = self._context2 = np.zeros(num_lanes, np.intp)
        self._unlearnt: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps_learnt = 0
        self._tabulate()
        self._predict()

    def _tabulate(self) -> None:
        counts = 16 * self._counts + 1
        frequency = 1 + counts * (2**_FREQUENCY_BITS - len(counts)) // counts.sum()
        frequency[counts.argmax()] += 2**_FREQUENCY_BITS - frequency.sum()
        self._frequency = frequency.astype(np.int32)
        self._below = (np.cumsum(frequency) - frequency).astype(np.int32)
        self._id_at = None
        _, order1_hits, order2_hits, both_hits = self._outcomes.T
        weights = (
            np.stack([order1_hits, order2_hits + both_hits])
            * (2**_WEIGHT_BITS - 1)
            // self._outcomes.sum(1)
        )
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)

    def _predict(self) -> None:
        packed1 = self._order1.take(self._context1)
        packed2 = self._order2.take(self._context2)
        self._guess1, self._sure1 = packed1 >> 2, packed1 & 3
        self._guess2, self._sure2 = packed2 >> 2, packed2 & 3
        mixing_context = (
            (self._sure1 << 3) + (self._sure2 << 1) + (self._guess1 == self._guess2)
        )
        self._situation = mixing_context.astype(np.intp)
        self._mass1, self._mass2 = (
            masses.take(self._situation) for masses in self._masses
        )
        self._weight0 = (2**_TOTAL_BITS - self._mass1 - self._mass2) >> _FREQUENCY_BITS

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Return the token ids whose cumulative frequency intervals contain ``points``."""
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._frequency)
        order2_sorts_first = self._guess2 < self._guess1
        start1 = (
            self._weight0 * self._below.take(self._guess1)
            + self._mass2 * order2_sorts_first
        )
        start2 = (
            self._weight0 * self._below.take(self._guess2)
            + self._mass1 * ~order2_sorts_first
        )
        # Subtracting the probability mass of both predictions leaves the order-0 distribution.
        mass1_below = np.minimum(np.maximum(points, start1) - start1, self._mass1)
        mass2_below = np.minimum(np.maximum(points, start2) - start2, self._mass2)
        slots = (points - mass1_below - mass2_below) // self._weight0
        return self._id_at.take(slots, mode="clip").astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each token's interval start and width, then update the model with ``ids``."""
        index = ids.astype(np.intp)
        hit1 = ids == self._guess1
        hit2 = ids == self._guess2
        start = self._weight0 * self._below.take(index)
        start += self._mass1 * (self._guess1 < ids) + self._mass2 * (self._guess2 < ids)
        width = self._weight0 * self._frequency.take(index)
        width += self._mass1 * hit1 + self._mass2 * hit2

        self._order1[self._context1] = _update_prediction(
            self._guess1, self._sure1, hit1, ids
        )
        self._order2[self._context2] = _update_prediction(
            self._guess2, self._sure2, hit2, ids
        )
        self._context2 = (self._context1 * 40_503 + index) & (2**_CONTEXT_BITS - 1)
        self._context1 = index
        self._unlearnt.append(
            (index, (self._situation << 2) + (hit1 + 2 * hit2.view(np.uint8)))
        )
        # Rebuild the tables frequently at first, then less often as the model converges.
        if len(self._unlearnt) >= min(3 * self._steps_learnt, 128):
            self._learn()
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self) -> None:
        ids, outcomes = map(np.concatenate, zip(*self._unlearnt))
        self._counts += np.bincount(ids, minlength=len(self._counts))
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._steps_learnt += len(self._unlearnt)
        self._unlearnt = []
        self._tabulate()


def _update_prediction(
    prediction: np.ndarray, confidence: np.ndarray, hit: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Raise confidence on a hit, lower it on a miss, and replace zero-confidence predictions."""
    next_prediction = prediction + (ids - prediction) * (confidence == 0)
    return (next_prediction << 2) + _NEXT_CONFIDENCE.take(
        confidence + 4 * hit.view(np.uint8)
    )


def _lane_shape(num_tokens: int) -> tuple[int, int]:
    num_lanes = max(1, -(-num_tokens // IDS_PER_LANE))
    return num_lanes, -(-num_tokens // num_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids below ``vocab_size`` as per-lane word counts followed by the 32-bit words."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie in a vocabulary of at most {MAX_VOCABULARY} entries"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    model = _MixtureModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    # A lane emits at most one word per step and two on flush. Carries accumulate in the high 32 bits.
    words = np.zeros(num_lanes * (num_steps + 2), np.uint64)
    lane_offsets = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_offsets.copy()
    for step_ids in padded.T.astype(np.int32, order="C"):
        start, width = model.advance(step_ids)
        scale = range_size >> _TOTAL_BITS
        start *= scale
        low += start
        words[cursor.take(np.flatnonzero(low < start)) - 1] += 1
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        write_pos = cursor.take(renorm_lanes)
        renorm_low = low.take(renorm_lanes)
        words[write_pos], low[renorm_lanes], cursor[renorm_lanes] = (
            renorm_low >> 32,
            renorm_low << 32,
            write_pos + 1,
        )
        range_size[renorm_lanes] <<= 32
    words[cursor], words[cursor + 1] = low >> 32, low % _WORD
    lengths = cursor + 2 - lane_offsets
    words = words[(np.arange(num_steps + 2) < lengths[:, None]).ravel()]
    while (carries := words >> 32).any():
        words &= _WORD - 1
        words[:-1] += carries[1:]
    return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(encoded: bytes, num_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_tokens`` ids from :func:`encode` output; corrupt words silently give wrong ids."""
    num_lanes, num_steps = _lane_shape(num_tokens)
    lengths = np.frombuffer(encoded, "<u2", num_lanes).astype(np.intp)
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes).astype(np.uint64)
    cursor = np.cumsum(lengths) - lengths + 2
    model = _MixtureModel(vocab_size, num_lanes)
    range_offset = words[cursor - 2] << 32 | words[cursor - 1]
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    ids = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in ids:
        scale = range_size >> _TOTAL_BITS
        step_ids[:] = model.ids_at((range_offset // scale).astype(np.int32))
        start, width = model.advance(step_ids)
        range_offset -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        read_pos = cursor.take(renorm_lanes)
        range_offset[renorm_lanes] = range_offset.take(renorm_lanes) << 32 | words.take(
            read_pos, mode="clip"
        )
        cursor[renorm_lanes] = read_pos + 1
        range_size[renorm_lanes] <<= 32
    return ids.T.ravel()[:num_tokens]
