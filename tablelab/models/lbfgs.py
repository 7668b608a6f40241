"""L-BFGS with a strong Wolfe line search (Nocedal and Wright, 2006), using MLlib's constants.

Each optimizer is a generator that yields the weights to evaluate and receives their loss and
gradient. This lets any number of optimizers share each pass over the data.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

LossAndGradient = tuple[float, np.ndarray]

_TOLERANCE = 1e-6
_CORRECTIONS = 10
_RECENT_LOSSES = 20
_MAX_TRIALS = 20
_DECREASE, _CURVATURE, _GROWTH = 1e-4, 0.9, 1.5


class _LineSearchTrial(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize_batch(
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, LossAndGradient]],
    initial_weights: Mapping[int, np.ndarray],
    max_iter: int,
) -> dict[int, np.ndarray]:
    """Run L-BFGS from each starting point and return the final weights by key.

    Each call to ``evaluate`` receives the candidate weights of all optimizers still running.
    """
    optimizers = {
        key: _run_lbfgs(weights, max_iter) for key, weights in initial_weights.items()
    }
    pending = {key: next(optimizer) for key, optimizer in optimizers.items()}
    solutions = {}
    while pending:
        for key, loss_and_gradient in evaluate(pending).items():
            try:
                pending[key] = optimizers[key].send(loss_and_gradient)
            except StopIteration as stop:
                solutions[key] = stop.value
                del pending[key]
    return solutions


def _run_lbfgs(
    weights: np.ndarray, max_iter: int
) -> Generator[np.ndarray, LossAndGradient, np.ndarray]:
    loss, gradient = yield weights
    history = deque(maxlen=_CORRECTIONS)
    losses = deque([math.inf], _RECENT_LOSSES)
    for _ in range(max_iter):
        if min(np.linalg.norm(gradient), max(losses) - loss) <= _TOLERANCE:
            break
        direction = _search_direction(gradient, history)
        initial = _LineSearchTrial(0.0, loss, direction @ gradient, gradient)
        accepted = yield from _line_search(weights, direction, initial)
        if accepted:
            weight_delta = accepted.step * direction
            history.append((weight_delta, accepted.gradient - gradient))
            weights = weights + weight_delta
            loss = accepted.loss
            gradient = accepted.gradient
            losses.append(loss)
        elif history:
            history.clear()
        else:
            break
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion on recent weight and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for weight_delta, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction


def _line_search(
    weights: np.ndarray, direction: np.ndarray, initial: _LineSearchTrial
) -> Generator[np.ndarray, LossAndGradient, _LineSearchTrial | None]:
    """Find a step that satisfies the strong Wolfe conditions, or return None on failure."""
    low, high, step = initial, None, 1.0
    for _ in range(_MAX_TRIALS):
        loss, gradient = yield weights + step * direction
        trial = _LineSearchTrial(step, loss, direction @ gradient, gradient)
        if not loss < min(low.loss, initial.loss + _DECREASE * step * initial.slope):
            high = trial
        elif abs(trial.slope) <= -_CURVATURE * initial.slope:
            return trial
        elif trial.slope * (step - low.step) >= 0:
            low, high = trial, low
        else:
            low = trial
        step = _cubic_interpolate(low, high) if high else step * _GROWTH
    return None


def _cubic_interpolate(*endpoints: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic interpolant, clamped to the middle 80% of the interval."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.loss - left.loss, width)
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.step - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
