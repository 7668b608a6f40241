"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated and processed together, one timestep at a time. They are sorted by
descending length, so the active sequences always form a prefix and no padding is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablelab.llm.arrays import lengths_to_offsets, concat_ranges

_DIRECTIONS = np.array([[0], [1]])
_MAX_GRADIENT_NORM = 1.0


class BiLstm(NamedTuple):
    """Model weights. Axis 0 of the LSTM weights is the direction, and the gates are concatenated.

    Each logit is computed from both hidden states and the element's input features. One feature is
    expected to be constant and act as the bias term.
    """

    gates_of_input: np.ndarray
    gates_of_state: np.ndarray
    logit_of_state: np.ndarray
    logit_of_input: np.ndarray

    @classmethod
    def random(cls, n_features: int, n_hidden: int, rng: np.random.Generator) -> BiLstm:
        """Initialize a model with small random weights."""
        shapes = [
            (2, n_features, 4 * n_hidden),
            (2, n_hidden, 4 * n_hidden),
            (2, n_hidden, 1),
        ]
        weights = [rng.normal(0, 0.05, shape) for shape in shapes] + [
            np.zeros(n_features)
        ]
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a logit per row of ``features``. Sequence ``i`` starts at row ``offsets[i]``."""
        return self._forward(features, offsets, None)[0]

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy loss by backpropagation through time."""
        tape = []
        logits, states = self._forward(features, offsets, tape)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_states = d_logits[:, None] * self.logit_of_state.mT
        d_inputs = np.zeros(
            (2, len(features), self.gates_of_state.shape[2]), features.dtype
        )
        d_recurrent = np.zeros_like(self.gates_of_state)
        d_state, d_cell = np.zeros(
            (2, 2, len(offsets), states.shape[2]), features.dtype
        )
        for (
            rows,
            state,
            cell,
            (in_gate, forget_gate, out_gate),
            candidate,
            cell_tanh,
        ) in reversed(tape):
            n = rows.shape[1]
            d_out = d_state[:, :n] + d_states[_DIRECTIONS, rows]
            d_new_cell = d_cell[:, :n] + d_out * out_gate * (1 - cell_tanh**2)
            gate_grads = [
                d_new_cell * candidate * in_gate * (1 - in_gate),
                d_new_cell * cell * forget_gate * (1 - forget_gate),
                d_out * cell_tanh * out_gate * (1 - out_gate),
                d_new_cell * in_gate * (1 - candidate**2),
            ]
            d_inputs[_DIRECTIONS, rows] = d_gates = np.concatenate(gate_grads, axis=2)
            d_recurrent += state.mT @ d_gates
            d_state[:, :n], d_cell[:, :n] = (
                d_gates @ self.gates_of_state.mT,
                d_new_cell * forget_gate,
            )
        d_readout = states.mT @ d_logits[:, None]
        return BiLstm(
            features.T @ d_inputs, d_recurrent, d_readout, features.T @ d_logits
        )

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray, tape: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        n_hidden = self.gates_of_state.shape[1]
        inputs = features @ self.gates_of_input
        # Add a forget gate bias of 1 so that cells retain their state early in training.
        inputs[..., n_hidden : 2 * n_hidden] += 1
        states = np.zeros((2, len(features), n_hidden), features.dtype)
        state = cell = np.zeros((2, len(offsets), n_hidden), features.dtype)
        for rows in _iter_timesteps(offsets):
            state = state[:, : rows.shape[1]]
            cell = cell[:, : rows.shape[1]]
            preacts = inputs[_DIRECTIONS, rows] + state @ self.gates_of_state
            acts, candidate = _sigmoid(preacts[..., :-n_hidden]), np.tanh(
                preacts[..., -n_hidden:]
            )
            gates = in_gate, forget_gate, out_gate = [
                acts[..., i * n_hidden : (i + 1) * n_hidden] for i in range(3)
            ]
            new_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if tape is not None:
                tape.append((rows, state, cell, gates, candidate, cell_tanh))
            state, cell = out_gate * cell_tanh, new_cell
            states[_DIRECTIONS, rows] = state
        state_logits = (states @ self.logit_of_state).sum(axis=0)[:, 0]
        return state_logits + features @ self.logit_of_input, states


def train(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    epochs: int,
    seed: int,
    n_hidden: int = 24,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    weight_decay: float = 0.05,
) -> BiLstm:
    """Fit a model to binary labels with Adam, weight decay and linear learning rate decay to 0."""
    rng = np.random.default_rng(seed)
    model = BiLstm.random(features.shape[1], n_hidden, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    lengths = np.diff(offsets)
    batches = [
        batch
        for _ in range(epochs)
        for batch in _batch_by_length(lengths, batch_size, rng)
    ]
    for step, batch in enumerate(batches, 1):
        rows = concat_ranges(offsets[batch], lengths[batch])
        grads = model.gradient(
            features[rows], lengths_to_offsets(lengths[batch]), labels[rows]
        )
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        clip_divisor = max(grad_norm / _MAX_GRADIENT_NORM, 1)
        step_size = learning_rate * (1 - (step - 1) / len(batches))
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            weights -= step_size * (update + weight_decay * weights)
    return model


def _batch_by_length(
    lengths: np.ndarray, size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return shuffled batches for one epoch, grouping sequences of similar length."""
    order = np.argsort(lengths * rng.uniform(0.5, 1.5, len(lengths)))
    return [
        order[start : start + size]
        for start in rng.permutation(range(0, len(order), size))
    ]


def _iter_timesteps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the active sequences at each timestep."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    strides = np.array([[1], [-1]])
    for step, n in enumerate(n_active):
        yield endpoints[:, :n] + step * strides


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
