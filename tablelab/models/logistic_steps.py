"""Executor-side aggregation for logistic regression Newton steps. This module is pickled by value.

A block has one column per instance: its predictors, with categorical levels encoded as indices,
followed by its fold ID and its negative and positive counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a block's features to fit in the CPU cache.
_BLOCK_SIZE = 2048


class Encoding(NamedTuple):
    """Each feature's block row index, categorical level index (0 if numeric), center and scale."""

    rows: np.ndarray
    levels: np.ndarray
    centers: np.ndarray
    scales: np.ndarray

    def features(self, instances: np.ndarray) -> np.ndarray:
        """Build the feature matrix: a row of ones for the intercept, then one row per feature."""
        values = instances[self.rows]
        levels = self.levels[:, None]
        unscaled = np.where(levels > 0, values == levels, values)
        scaled = (unscaled - self.centers[:, None]) / self.scales[:, None]
        return np.vstack([np.ones(instances.shape[1]), scaled])


def into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack instance ``values`` into rows of a binary ``block`` and its size, ``n_cases``."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_SIZE):
            values = batch["values"][start : start + _BLOCK_SIZE]
            block = values.flatten().to_numpy().reshape(len(values), -1).T.tobytes()
            yield pa.record_batch({"n_cases": [len(values)], "block": [block]})


def sum_blocks(
    encodings: Mapping[int, Encoding],
    estimates: Mapping[int, np.ndarray],
    blocks: Iterable[tuple[int, bytes]],
) -> Iterator[dict[int, np.ndarray]]:
    """Sum the stacked gradient and information per fold in ``estimates``, holding that fold out."""
    sums = {}
    for n_instances, block in blocks:
        instances = np.frombuffer(block).reshape(-1, n_instances)
        for fold, coefs in estimates.items():
            train = instances.compress(instances[-3] != fold, axis=1)
            block_sums = _compute_newton_sums(
                encodings[fold].features(train), *train[-2:], coefs
            )
            sums[fold] = sums.get(fold, 0) + block_sums
    yield sums


def _compute_newton_sums(
    features: np.ndarray,
    negatives: np.ndarray,
    positives: np.ndarray,
    estimates: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gradient stacked on top of the Fisher information matrix.

    Both class probabilities are computed directly, since ``1 - p`` would round a tiny one to zero.
    """
    with np.errstate(over="ignore", divide="ignore"):
        odds = np.exp(estimates @ features)
        p_pos, p_neg = 1 / (1 + 1 / odds), 1 / (1 + odds)
    weighted = features * ((negatives + positives) * p_pos * p_neg)
    return np.vstack(
        [features @ (positives * p_neg - negatives * p_pos), weighted @ features.T]
    )
