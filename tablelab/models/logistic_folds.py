"""Batched Newton solver that fits the logistic models of all folds in one pass per iteration.

Instances are packed into blocks once, regardless of the number of folds. Each task then encodes
them per fold, using that fold's scaling and categorical levels.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tablelab.frames import project
from tablelab.functions.sql import quoted
from tablelab.models.design import CategoricalPredictor, Design
from tablelab.models.logistic_steps import Encoding, into_blocks, sum_blocks
from tablelab.models.network_steps import add_sums

# Each task returns a square matrix per fold. Folds are batched only if the total fits this limit.
_MAX_SUM_BYTES = 8 * 2**20
_COLLINEARITY_TOLERANCE = 1e-8


class Solution(NamedTuple):
    """The intercept and the coefficients of a design, with their standard errors."""

    estimates: np.ndarray
    std_errors: np.ndarray


def solve_folds(
    instances_df: DataFrame,
    fold_col: str,
    full_design: Design,
    designs: Mapping[int, Design],
    tolerance: float,
    max_iterations: int,
) -> dict[int, Solution]:
    """Fit each fold's design on the other folds. ``full_design`` must include all their levels.

    A fold is omitted from the result if its features are collinear or its coefficients do not
    converge within ``tolerance``. The result is empty if the designs are too wide to batch.
    """
    active = {k: np.zeros(1 + len(design.names)) for k, design in designs.items()}
    if (
        not active
        or sum(coefs.nbytes * len(coefs) for coefs in active.values()) > _MAX_SUM_BYTES
    ):
        return {}
    encodings = {
        k: _build_encoding(full_design, design) for k, design in designs.items()
    }
    solutions = {}
    blocks = _build_blocks(instances_df, fold_col, full_design).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        for _ in range(max_iterations):
            sums = blocks.mapPartitions(
                partial(sum_blocks, encodings, active)
            ).treeReduce(add_sums)
            previous, active = active, {}
            for k, estimates in previous.items():
                gradient, covariance = sums[k][0], _invert_information(sums[k][1:])
                if covariance is None:
                    continue
                step = covariance @ gradient
                if np.abs(step).max() < tolerance:
                    solutions[k] = Solution(
                        estimates + step, np.sqrt(covariance.diagonal())
                    )
                else:
                    active[k] = estimates + step
            if not active:
                break
    finally:
        blocks.unpersist()
    return solutions


def _build_blocks(instances_df: DataFrame, fold_col: str, full_design: Design) -> RDD:
    predictors = [
        t.place if isinstance(t, CategoricalPredictor) else quoted(t.column)
        for t in full_design.terms
    ]
    exprs = (
        f"double({expr})"
        for expr in [*predictors, quoted(fold_col), "negatives", "positives"]
    )
    valid_df = instances_df.where(full_design.encodable()).where(
        f"{quoted(fold_col)} IS NOT NULL"
    )
    values_df = project(valid_df, [], values=f"array({', '.join(exprs)})")
    return values_df.mapInArrow(into_blocks, "n_cases long, block binary").rdd


def _build_encoding(full_design: Design, design: Design) -> Encoding:
    features = []
    for row, (full_term, term) in enumerate(zip(full_design.terms, design.terms)):
        if isinstance(term, CategoricalPredictor):
            features += [
                (row, 1 + full_term.levels.index(level), 0, 1)
                for level in term.levels[:-1]
            ]
        else:
            features.append((row, 0, term.center, term.scale))
    rows, *other_fields = np.array(features, float).reshape(-1, len(Encoding._fields)).T
    return Encoding(rows.astype(int), *other_fields)


def _invert_information(information: np.ndarray) -> np.ndarray | None:
    scales = np.sqrt(np.outer(information.diagonal(), information.diagonal()))
    if not (np.isfinite(scales).all() and scales.all()):
        return None
    if np.linalg.eigvalsh(information / scales)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.inv(information / scales) / scales
