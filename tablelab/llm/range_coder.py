"""Range coder for token ids, using an adaptive mixture of three context models.

Order 0 tracks the frequency of every id seen so far. Orders 1 and 2 each predict the id that
recently followed the last one or two ids, and keep a confidence counter. The three are mixed
linearly. The weights depend on both counters and on whether the orders agree, and are learned online.

To vectorize with NumPy, the ids are split into lanes that advance in lockstep. All lanes update a
shared model, but each has its own range. Their output is interleaved in the decoder's read order.
Every call starts with an untrained model.
"""

from __future__ import annotations

import numpy as np

MAX_SYMBOLS = 2**20

# Prime, so that lanes are out of phase on periodic text and benefit from each other's updates.
_LANE_LENGTH = 383
# A range is two digits wide. When it drops below one digit, renormalize by shifting in the next.
_DIGIT_BYTES = 3
_DIGIT_BITS = 8 * _DIGIT_BYTES
_RADIX = 1 << _DIGIT_BITS

# The sum of the three masses and the minimum mass of one per symbol must stay below _RADIX.
_ORDER0_MASS = 2**19
_MAX_PREDICTION_MASS = 7 * 2**20

_ORDER2_BITS = 18
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_CONFIDENCE_GAIN = 4
_N_CONFIDENCE_STATES = 2 ** (2 * _CONFIDENCE_BITS + 1)
# The weights converge quickly, so after warm-up they are only updated at this step interval.
_WEIGHT_UPDATE_INTERVAL = 8


def encode(ids: np.ndarray, n_symbols: int) -> bytes:
    """Range-encode token ids, which must be between 0 and ``n_symbols - 1``."""
    if not len(ids):
        return b""
    if not 0 <= ids.min() <= ids.max() < n_symbols <= MAX_SYMBOLS:
        raise ValueError(
            f"Ids must lie below their stated number, and that up to {MAX_SYMBOLS}."
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    )
    model = _ContextMixingModel(n_symbols, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _RADIX**2)
    shifts = []
    for step_ids in np.ascontiguousarray(ids_by_step, np.int32):
        scale = _floor_divide(range_size, model.predict())
        start, width = model.observe(step_ids)
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _RADIX)
        shifts.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        range_size[renorm_lanes] <<= _DIGIT_BITS
    # Accumulate from the last digit to the first to propagate all carries in one pass.
    digits = []
    for renorm_lanes, previous_low in reversed(shifts):
        current_low = low[renorm_lanes]
        digits.append(current_low)
        low[renorm_lanes] = previous_low + (current_low >> _DIGIT_BITS)
    ordered_digits = np.concatenate(
        [low >> _DIGIT_BITS, low, *reversed(digits)]
    ).astype("<u4")
    return ordered_digits.view(np.uint8).reshape(-1, 4)[:, :_DIGIT_BYTES].tobytes()


def decode(encoded: bytes, n_ids: int, n_symbols: int) -> np.ndarray:
    """Decode ``n_ids`` token ids from the output of ``encode``."""
    if not n_ids:
        return np.zeros(0, np.int32)
    n_lanes, n_steps = _lane_shape(n_ids)
    digits = np.ndarray(
        len(encoded) // _DIGIT_BYTES, "<i4", encoded + b"\0", 0, _DIGIT_BYTES
    )
    digits = digits & _RADIX - 1
    model = _ContextMixingModel(n_symbols, n_lanes)
    n_read = 2 * n_lanes
    value = digits[:n_lanes].astype(np.int64) << _DIGIT_BITS | digits[n_lanes:n_read]
    range_size = np.full(n_lanes, _RADIX**2)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = _floor_divide(range_size, model.predict())
        step_ids[:] = model.id_at(_floor_divide(value, scale).astype(np.int32))
        start, width = model.observe(step_ids)
        value -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _RADIX)
        value[renorm_lanes] = (
            value[renorm_lanes] << _DIGIT_BITS
            | digits[n_read : n_read + len(renorm_lanes)]
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
        n_read += len(renorm_lanes)
    return ids_by_step.T.ravel()[:n_ids]


class _ContextMixingModel:
    """Mixture distribution over each lane's next id, stored as integer masses ordered by id.

    An id's mass is its order-0 mass plus the mass of each order that predicts it. Two-row arrays
    hold order 1 in the first row and order 2 in the second.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._counts = np.zeros(n_symbols, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._n_steps = 0
        self._rescale_order0()
        self._memory = np.zeros(2**_ORDER2_BITS + n_symbols, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._credit = np.full((2, _N_CONFIDENCE_STATES), 0.25)
        self._visits = np.full(_N_CONFIDENCE_STATES, 2.0)
        self._weigh_guesses()

    def predict(self) -> np.ndarray:
        """Mix the distributions for the next step and return the total mass per lane."""
        entries = self._memory.take(self._contexts)
        self._guess, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        packed_confidence = self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        self._situation = (
            2 * packed_confidence + (self._guess[0] == self._guess[1])
        ).astype(np.int64)
        self._mass = self._masses.take(self._situation, axis=1)
        return self._starts[-1] + self._mass[0] + self._mass[1]

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target. Prediction mass comes first in an interval."""
        if self._ids_by_point is None:
            self._ids_by_point = np.arange(len(self._widths), dtype=np.int32).repeat(
                self._widths
            )
        order1_first = self._guess[0] <= self._guess[1]
        offsets = target - self._starts.take(self._guess)
        offsets[0] -= self._mass[1] * ~order1_first
        offsets[1] -= self._mass[0] * order1_first
        mass_below = np.minimum(np.maximum(offsets, 0), self._mass)
        return self._ids_by_point.take(target - mass_below[0] - mass_below[1])

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return their pre-update interval starts and widths."""
        hit = self._guess == ids
        mass_below = self._mass * (self._guess < ids)
        hit_mass = self._mass * hit
        start = self._starts.take(ids) + mass_below[0] + mass_below[1]
        width = self._widths.take(ids) + hit_mass[0] + hit_mass[1]
        self._learn_guesses(ids, hit)
        self._learn_counts(ids)
        if (
            self._n_steps < 2 * _WEIGHT_UPDATE_INTERVAL
            or self._n_steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._learn_weights(hit_mass / width)
        return start, width

    def _learn_weights(self, responsibilities: np.ndarray) -> None:
        """Update the weights by online EM, using each order's share of the observed id's mass."""
        self._visits += np.bincount(self._situation, minlength=_N_CONFIDENCE_STATES)
        for totals, responsibility in zip(self._credit, responsibilities):
            totals += np.bincount(self._situation, responsibility, _N_CONFIDENCE_STATES)
        self._weigh_guesses()

    def _weigh_guesses(self) -> None:
        odds = self._credit / (self._visits - self._credit[0] - self._credit[1])
        self._masses = np.clip(odds * self._starts[-1], 1, _MAX_PREDICTION_MASS).astype(
            np.int32
        )

    def _learn_guesses(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Raise confidence on a hit, decrement it on a miss, and replace the prediction on underflow."""
        confidence = np.minimum(
            self._trust + hit * np.int32(_CONFIDENCE_GAIN + 1) - 1, _MAX_CONFIDENCE
        )
        prediction = self._guess + (ids - self._guess) * (confidence < 0)
        entries = prediction << _CONFIDENCE_BITS | np.maximum(confidence, 0)
        # If several lanes share a context, the last lane's entry overwrites the others.
        self._memory[self._contexts.ravel()] = entries.ravel()
        bigram_hashes = (self._contexts[0] << 32 | ids) * _HASH_MULTIPLIER
        self._contexts[1] = bigram_hashes.view(np.uint64) >> 64 - _ORDER2_BITS
        self._contexts[0] = ids + 2**_ORDER2_BITS

    def _learn_counts(self, ids: np.ndarray) -> None:
        """Buffer the ids and refresh the order-0 counts each time the step count doubles."""
        self._uncounted.append(ids)
        self._n_steps += 1
        if self._n_steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), None, len(self._counts)
            )
            self._uncounted = []
            self._rescale_order0()

    def _rescale_order0(self) -> None:
        widths = 1 + self._counts * _ORDER0_MASS // max(self._counts.sum(), 1)
        self._widths = widths.astype(np.int32)
        self._starts = np.append(0, widths.cumsum()).astype(np.int32)
        self._ids_by_point = None


def _lane_shape(n_ids: int) -> tuple[int, int]:
    return -(-n_ids // _LANE_LENGTH), min(n_ids, _LANE_LENGTH)


def _floor_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Floor-divide via float64, which is faster and is exact for values up to ``_RADIX**2``."""
    return (dividend / divisor).astype(np.int64)
