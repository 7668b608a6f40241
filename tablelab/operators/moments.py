"""Cross-product sums, the sufficient statistics for correlation and least squares.

Because they are plain sums, a single code-generated aggregation computes them, and groups can
be merged by adding their sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tablelab.frames import aggregate, collect_at_most, project
from tablelab.functions.sql import double, quoted

MAX_GROUPS = 100_000

# Thresholds on the fraction of a column's sum of squares left after centring. Below the first,
# cancellation loses too much precision and the sums are recomputed around the column mean.
# Below the second, the remainder is only floating-point noise.
_PRECISION_LOSS_THRESHOLD = 1e-4
_ZERO_VARIANCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Moments:
    """``sums[i, j]`` is the sum of ``v[i] * v[j]`` over rows, with ``v = [1, *(row - origin)]``."""

    origin: np.ndarray
    sums: np.ndarray

    @property
    def count(self) -> int:
        return round(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.origin + self.sums[0, 1:] / max(self.count, 1)

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (centred cross-product sums), exactly zero for constant columns."""
        totals = self.sums[0, 1:]
        products = self.sums[1:, 1:]
        centred = products - np.outer(totals, totals) / max(self.count, 1)
        has_variance = (
            centred.diagonal() > _ZERO_VARIANCE_TOLERANCE * products.diagonal()
        )
        return np.where(np.outer(has_variance, has_variance), centred, 0.0)

    def is_imprecise(self, index: int) -> bool:
        """Check if a column is so far from the origin, given its spread, that precision is lost."""
        return (
            self.scatter[index, index]
            < _PRECISION_LOSS_THRESHOLD * self.sums[index + 1, index + 1]
        )


@dataclass(frozen=True)
class GroupedMoments:
    """Cross-product sums per group, computed around a shared origin."""

    origin: np.ndarray
    groups: dict[tuple, np.ndarray]

    def where(self, predicate: Callable[[tuple], bool]) -> GroupedMoments:
        """Return the groups whose key satisfies ``predicate``."""
        return replace(
            self, groups={key: s for key, s in self.groups.items() if predicate(key)}
        )

    def merged(self, present: Sequence[int] = ()) -> Moments:
        """Merge all groups, skipping those where any column indexed by ``present`` is NULL."""
        required = np.array(present, dtype=int) + 1
        valid_sums = (
            sums
            for sums in self.groups.values()
            if not np.isnan(sums[0, required]).any()
        )
        return Moments(
            self.origin, sum(valid_sums, np.zeros((len(self.origin) + 1,) * 2))
        )


def collect_moments(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> GroupedMoments:
    """Collect the moments of ``columns`` per group, for at most ``MAX_GROUPS`` groups.

    Within a group, each column must be either all finite or all NULL. ``weight`` names a column
    of frequency weights. A second scan is needed only if a column's spread is very small
    relative to its mean.
    """
    grouped = _sum_products(df, columns, by, weight, np.zeros(len(columns)))
    origin = np.zeros(len(columns))
    for index in range(len(columns)):
        moments = grouped.merged(present=[index])
        if moments.is_imprecise(index):
            origin[index] = moments.means[index]
    return _sum_products(df, columns, by, weight, origin) if origin.any() else grouped


def _sum_products(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    weight: str | None,
    origin: np.ndarray,
) -> GroupedMoments:
    shifted_exprs = {
        f"_{index + 1}": f"double({quoted(column)}) - {double(origin[index])}"
        for index, column in enumerate(columns)
    }
    values_df = project(
        df, by, _weight=f"double({quoted(weight)})" if weight else "1D", **shifted_exprs
    )
    size = len(columns) + 1
    upper_indices = np.triu_indices(size)
    products = []
    for pair in zip(*upper_indices):
        factors = [f"_{index}" for index in pair if index]
        products.append(
            " * ".join(["_weight", *factors] if weight or not factors else factors)
        )
    totals_df = aggregate(
        values_df, by, _sums=f"array({', '.join(f'sum({p})' for p in products)})"
    )
    rows = collect_at_most(totals_df, MAX_GROUPS)
    if rows is None:
        raise ValueError(
            f"The table falls into more than {MAX_GROUPS} groups or levels."
        )
    groups = {}
    for *key, flat_sums in rows:
        if flat_sums[0]:
            sums = np.empty((size, size))
            sums[upper_indices] = sums.T[upper_indices] = np.array(
                flat_sums, dtype=float
            )
            groups[tuple(key)] = sums
    return GroupedMoments(origin, groups)
