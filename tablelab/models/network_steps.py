"""Executor-side loss and gradient computation for networks. This module is pickled by value.

A block has one row per instance: its features, then its negative and positive counts. Weights use
MLlib's layout: for each layer, one row per input followed by the biases.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a block's activations to fit in the CPU cache.
BLOCK_SIZE = 1024

Sums = dict[int, np.ndarray]


def into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack instance ``values`` into binary ``block`` rows, each for a single ``network``."""
    for batch in batches:
        for network_id in batch["network"].unique():
            values = batch["values"].filter(pc.equal(batch["network"], network_id))
            instances = (
                values.flatten().to_numpy().astype(np.float32).reshape(len(values), -1)
            )
            starts = range(0, len(instances), BLOCK_SIZE)
            blocks = [
                instances[start : start + BLOCK_SIZE].tobytes() for start in starts
            ]
            yield pa.record_batch(
                {"network": pa.repeat(network_id, len(blocks)), "block": blocks}
            )


def sum_blocks(
    layers: Mapping[int, Sequence[int]],
    weights: Mapping[int, np.ndarray],
    blocks: Iterable[tuple[int, bytes]],
) -> Iterator[Sums]:
    """Sum ``[loss, *gradient]`` over the blocks of each network in ``weights``."""
    sums = {}
    for network_id, block in blocks:
        if network_id in weights:
            instances = np.frombuffer(block, np.float32).reshape(
                -1, layers[network_id][0] + 2
            )
            block_sums = _backpropagate(
                _unpack_weights(layers[network_id], weights[network_id]), instances
            )
            sums[network_id] = sums.get(network_id, 0) + block_sums
    yield sums


def add_sums(some: Sums, others: Sums) -> Sums:
    """Merge two results of ``sum_blocks``."""
    return {k: some.get(k, 0) + others.get(k, 0) for k in some | others}


def _backpropagate(matrices: Sequence[np.ndarray], instances: np.ndarray) -> np.ndarray:
    """Return the cross-entropy loss and gradient for sigmoid hidden layers and a softmax output.

    Only the sums need double precision.
    """
    activations = [instances[:, :-2]]
    counts = instances[:, -2:]
    for matrix in matrices[:-1]:
        activations.append(_sigmoid(activations[-1] @ matrix[:-1] + matrix[-1]))
    logit_weights = matrices[-1][:, 1] - matrices[-1][:, 0]
    log_odds = (activations[-1] @ logit_weights[:-1] + logit_weights[-1]).astype(float)
    trials = counts[:, 0] + counts[:, 1]
    positives = counts[:, 1]
    loss = trials @ np.logaddexp(0, log_odds) - positives @ log_odds
    error = (trials * _sigmoid(log_odds) - positives).astype(np.float32)

    gradients = [np.outer(np.append(error @ activations[-1], error.sum()), [-1, 1])]
    delta = error[:, None]
    next_weights = logit_weights[:, None]
    for matrix, (layer_input, layer_output) in reversed(
        [*zip(matrices, pairwise(activations))]
    ):
        delta = np.dot(delta, next_weights[:-1].T)
        next_weights = matrix
        delta *= layer_output
        delta *= np.subtract(1, layer_output, out=layer_output)
        gradients[:0] = layer_input.T @ delta, delta.sum(axis=0)
    return np.concatenate([[loss], *gradients], axis=None)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _unpack_weights(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
    return [
        chunk.reshape(-1, n_out)
        for chunk, n_out in zip(np.split(weights, ends), layers[1:])
    ]
