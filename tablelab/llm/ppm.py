"""Byte-level prediction by partial matching (PPM) with a static model.

Implements method C with exclusion (Moffat, 1990). A byte is predicted from the longest context in
which it was observed. Each longer context costs an escape, whose count is the number of distinct
bytes observed there, and excludes those bytes from the shorter context. Below order 0, the model
falls back to a uniform distribution over the remaining bytes.

An n-gram is a byte and its context packed into an integer, with the predicted byte in the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablelab.llm.arrays import flatten_to_bytes

MAX_ORDER = 6
_BYTES_AT_ONCE = 2**20
# Each text is treated as left-padded with newlines, so its first bytes also have a full context.
_CONTEXT_PADDING = b"\n" * 7


class _TreeLevel(NamedTuple):
    """The nodes at one depth of a context tree, stored as sorted arrays."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM model of orders 0 to ``order`` for one language, built from highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_grams, gram_idx = np.unique(
                _truncate_ngrams(grams, depth), return_inverse=True
            )
            level_counts = np.bincount(gram_idx, counts)
            contexts, context_idx, escape_counts = np.unique(
                level_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, level_counts) + escape_counts
            # Excluding a context's bytes rescales all remaining probabilities in the shorter context
            # by the same factor, so that factor can be folded into the escape probability.
            excluded_mass = np.bincount(context_idx, self._share_in_parent(level_grams))
            escape_weights = (
                escape_counts
                / totals
                / np.maximum(1 - excluded_mass, np.finfo(float).eps)
            )
            bits = -np.log2(level_counts / totals[context_idx])
            self._levels.append(
                _TreeLevel(level_grams, bits, contexts, -np.log2(escape_weights))
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth in range(self.order, -1, -1):
            level = self._levels[depth]
            level_grams = _truncate_ngrams(grams[pending], depth)
            indices, found = _lookup_keys(level.grams, level_grams)
            bits[pending[found]] += level.bits[indices[found]]
            pending = pending[~found]
            indices, found = _lookup_keys(level.contexts, level_grams[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices[found]]
        bits[pending] += 8
        return bits

    def _share_in_parent(self, grams: np.ndarray) -> np.ndarray:
        if not self._levels:
            return np.full(len(grams), 1 / 256)
        parent = self._levels[-1]
        parent_grams = _truncate_ngrams(grams, len(self._levels) - 1)
        return np.exp2(-parent.bits[np.searchsorted(parent.grams, parent_grams)])


def count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their counts. At least one text must be non-empty."""
    chunk_counts = [
        np.unique(grams, return_counts=True) for grams, _ in _iter_ngrams(texts, order)
    ]
    grams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_grams, gram_idx = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(gram_idx, counts).astype(np.int64)


def code_lengths(texts: pa.Array, trees: Sequence[ContextTree]) -> np.ndarray:
    """Return code lengths in bits per text (row) and tree (column). Trees must have the same order."""
    bits = np.zeros((len(texts), len(trees)))
    for grams, offsets in _iter_ngrams(texts, trees[0].order):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, rank = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_idx = rank[encoded.indices.to_numpy()]
        non_empty = np.flatnonzero(np.diff(offsets))
        for column, tree in enumerate(trees):
            bits[non_empty, column] += np.add.reduceat(
                tree.bits(unique_grams)[gram_idx], offsets[non_empty]
            )
    return bits


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded chunks with chunk-relative text offsets."""
    data, offsets = flatten_to_bytes(texts)
    padded = _CONTEXT_PADDING + data.tobytes()
    for start in range(0, len(data), _BYTES_AT_ONCE):
        chunk_size = min(_BYTES_AT_ONCE, len(data) - start)
        grams = np.ndarray(chunk_size, ">i8", padded, start, (1,)).astype(np.int64)
        for prefix_len in range(order, 0, -1):
            prefix_ends = offsets[:-1] + prefix_len - 1 - start
            prefix_ends = prefix_ends[(prefix_ends >= 0) & (prefix_ends < chunk_size)]
            padding = int.from_bytes(_CONTEXT_PADDING[prefix_len:]) << 8 * prefix_len
            grams[prefix_ends] = (
                _truncate_ngrams(grams[prefix_ends], prefix_len - 1) | padding
            )
        yield _truncate_ngrams(grams, order), np.clip(offsets - start, 0, chunk_size)


def _truncate_ngrams(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & (1 << 8 * (order + 1)) - 1


def _lookup_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
