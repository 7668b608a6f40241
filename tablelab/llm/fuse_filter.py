"""A static binary fuse filter over 64-bit keys (Graf and Lemire, 2022).

A key tests positive if the bytes in its three slots, which lie in three consecutive segments, XOR
to its fingerprint. There are no false negatives, and the false positive rate is 1/256. A large
filter takes about nine bits per key.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np

_ARITY = 3


class FuseFilter(NamedTuple):
    """A membership filter for a set of keys, fully serializable from its three fields."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        segment_length, n_slots = _compute_dimensions(len(keys))
        for seed in itertools.count():
            positions, fingerprints = _hash_keys(keys, seed, segment_length, n_slots)
            if (layers := _peel(positions, n_slots)) is not None:
                break
        slots = np.zeros(n_slots, np.uint8)
        for key_idx, slot_idx in reversed(layers):
            slots[slot_idx] = fingerprints[key_idx] ^ np.bitwise_xor.reduce(
                slots[positions[:, key_idx]]
            )
        return cls(seed, segment_length, slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the set."""
        slots = np.frombuffer(self.slots, np.uint8)
        positions, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(slots)
        )
        return np.bitwise_xor.reduce(slots[positions]) == fingerprints


def _compute_dimensions(n_keys: int) -> tuple[int, int]:
    """Return the paper's segment length and slot count, for which peeling almost always works."""
    n = max(n_keys, 2)
    segment_length = 2 ** min(int(math.log(n, 3.33) + 2.25), 18)
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6, n))
    return (
        segment_length,
        max(math.ceil(capacity / segment_length), _ARITY) * segment_length,
    )


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys' slot positions, with shape ``(3, len(keys))``, and their fingerprints."""
    hash1 = _splitmix64(_splitmix64(keys.astype(np.uint64)) + np.uint64(seed))
    hash2 = _splitmix64(hash1)
    segment = (hash1 >> 32) * (n_slots // segment_length - _ARITY + 1) >> 32
    positions = [
        (segment + i) * segment_length + (hash2 >> 20 * i & segment_length - 1)
        for i in range(_ARITY)
    ]
    return np.array(positions, np.int64), hash1.astype(np.uint8)


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64."""
    x = x + 0x9E3779B97F4A7C15
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9
    x = (x ^ x >> 27) * 0x94D049BB133111EB
    return x ^ x >> 31


def _peel(
    positions: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly remove keys in singleton slots; return the layers, or None if any keys remain."""
    n_keys = positions.shape[1]
    slot_counts = np.bincount(positions.ravel(), minlength=n_slots)
    key_idx_xor = np.zeros(n_slots, np.int64)
    np.bitwise_xor.at(
        key_idx_xor, positions.ravel(), np.tile(np.arange(n_keys), _ARITY)
    )
    layers = []
    singletons = np.flatnonzero(slot_counts == 1)
    while len(singletons):
        key_idx, first_idx = np.unique(key_idx_xor[singletons], return_index=True)
        layers.append((key_idx, singletons[first_idx]))
        affected_slots = positions[:, key_idx].ravel()
        np.subtract.at(slot_counts, affected_slots, 1)
        np.bitwise_xor.at(key_idx_xor, affected_slots, np.tile(key_idx, _ARITY))
        singletons = affected_slots[slot_counts[affected_slots] == 1]
    return None if slot_counts.any() else layers
