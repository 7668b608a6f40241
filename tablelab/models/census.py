"""Sufficient statistics for feature encoding and least squares, computed in a single scan.

``SummaryStats`` holds counts and cross-product sums per fold and level. Its size depends on the
model, not on the row count. The statistics are additive across folds, so cross-validation derives
each training split's scaling, levels and normal equations without rescanning the table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType

from tablelab.functions.numbers import all_finite
from tablelab.functions.sql import listed, quoted
from tablelab.models.design import CategoricalPredictor, Design, NumericPredictor
from tablelab.models.scaling import Scaler
from tablelab.operators.moments import GroupedMoments, Moments, collect_moments


class _CrosstabCell(NamedTuple):
    """Grouping key for a fold and a pair of levels.

    Categorical columns are identified by index, and both indices may refer to the same column.
    """

    fold: int | None = None
    category: int = 0
    level: str = ""
    other_category: int = 0
    other_level: str = ""


@dataclass(frozen=True)
class SummaryStats:
    """Counts and sums over complete cases: rows with no NULL or non-finite values."""

    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    cells: GroupedMoments

    @classmethod
    def take(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        fold_col: str | None = None,
        weight: str | None = None,
        crossed: bool = False,
    ) -> SummaryStats:
        """Compute the statistics in one scan of ``df``. Non-numeric columns are categorical.

        ``crossed`` also cross-tabulates each pair of categorical columns, which ``moments``
        requires.
        """
        complete_df, numeric_cols, categorical_cols = _select_complete_cases(
            df, columns
        )
        keys = {"fold": fold_col} if fold_col else {}
        if categorical_cols:
            exprs = [
                f"{index}, string({quoted(c)})"
                for index, c in enumerate(categorical_cols)
            ]
            pairs = list(
                combinations_with_replacement(exprs, 2)
                if crossed
                else zip(exprs, exprs)
            )
            aliases = {field: f"_{field}" for field in _CrosstabCell._fields[1:]}
            stack_sql = f"stack({len(pairs)}, {', '.join(chain(*pairs))}) AS ({listed(aliases.values())})"
            complete_df = complete_df.selectExpr("*", stack_sql)
            keys |= aliases
        moments = collect_moments(
            complete_df, numeric_cols, list(keys.values()), weight
        )
        groups = {
            _CrosstabCell(**dict(zip(keys, key))): sums
            for key, sums in moments.groups.items()
        }
        return cls(numeric_cols, categorical_cols, replace(moments, groups=groups))

    @property
    def count(self) -> int:
        return self._overall().count

    def only(self, fold: int) -> SummaryStats:
        """Return the statistics for a single fold."""
        return replace(self, cells=self.cells.where(lambda cell: cell.fold == fold))

    def without(self, fold: int) -> SummaryStats:
        """Return the statistics for all folds except ``fold``."""
        return replace(
            self, cells=self.cells.where(lambda cell: cell.fold not in (fold, None))
        )

    def scaler(self, column: str) -> Scaler:
        overall = self._overall()
        index = self.numbers.index(column)
        n = overall.count
        mean = float(overall.means[index]) if n else None
        sd = math.sqrt(overall.scatter[index, index] / (n - 1)) if n > 1 else None
        return Scaler(column, mean, sd)

    def levels(self, column: str) -> tuple[str, ...]:
        """Return the observed levels by descending frequency, breaking ties by code point."""
        index = self.categories.index(column)
        counts: Counter[str] = Counter()
        for cell, sums in self.cells.groups.items():
            if cell.category == cell.other_category == index:
                counts[cell.level] += sums[0, 0]
        return tuple(sorted(counts, key=lambda level: (-counts[level], level)))

    def design(
        self, predictors: Sequence[str], scalers: Sequence[Scaler] = ()
    ) -> Design:
        """Build a design that dummy-encodes categoricals and standardizes the scalers' columns.

        The least frequent level of each categorical column is its reference level.
        """
        scaled = {
            s.column: NumericPredictor(s.column, s.output, s.mean or 0.0, s.sd or 1.0)
            for s in scalers
        }
        return Design(
            tuple(
                (
                    CategoricalPredictor(column, self.levels(column))
                    if column in self.categories
                    else scaled.get(column, NumericPredictor(column, column))
                )
                for column in predictors
            )
        )

    def moments(self, design: Design, label: str) -> Moments:
        """Return the moments of the design's unscaled features and the label.

        The statistics must have been computed with ``crossed=True``.
        """
        dummy_indices: dict[tuple[int, str], int] = {}
        dest_idx, src_idx = [0], [0]
        for term in (*design.terms, NumericPredictor(label, label)):
            start = len(dest_idx) + len(dummy_indices)
            if isinstance(term, NumericPredictor):
                dest_idx.append(start)
                src_idx.append(1 + self.numbers.index(term.column))
            else:
                category = self.categories.index(term.column)
                for index, level in enumerate(term.levels[:-1], start):
                    dummy_indices[category, level] = index

        size = len(dest_idx) + len(dummy_indices)
        origin = np.zeros(size)
        sums = np.zeros((size, size))
        origin[dest_idx] = np.append(0.0, self.cells.origin)[src_idx]
        sums[np.ix_(dest_idx, dest_idx)] = self._overall().sums[
            np.ix_(src_idx, src_idx)
        ]
        for cell, cell_sums in self.cells.groups.items():
            i = dummy_indices.get((cell.category, cell.level))
            j = dummy_indices.get((cell.other_category, cell.other_level))
            if i is None or j is None:
                continue
            sums[i, j] = sums[j, i] = sums[i, j] + cell_sums[0, 0]
            if i == j:
                sums[i, dest_idx] = sums[dest_idx, i] = (
                    sums[i, dest_idx] + cell_sums[0, src_idx]
                )
        return Moments(origin[1:], sums)

    def _overall(self) -> Moments:
        return self.cells.where(
            lambda cell: cell.category == cell.other_category == 0
        ).merged()


def unscaled_design(df: DataFrame, predictors: Sequence[str]) -> Design:
    """Fit the feature encoding without scaling.

    No numeric sums are computed, so numeric columns that cannot have missing values are not read.
    """
    complete_df, _, categorical_cols = _select_complete_cases(df, predictors)
    return SummaryStats.take(complete_df, categorical_cols).design(predictors)


def _select_complete_cases(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, tuple[str, ...], tuple[str, ...]]:
    """Return the complete cases for ``columns``, plus the numeric and categorical column names."""
    types = {column: df.schema[column].dataType for column in columns}
    numeric_cols = tuple(
        column for column in columns if isinstance(types[column], NumericType)
    )
    fractional_cols = [c for c in numeric_cols if isinstance(types[c], FractionalType)]
    not_null = " AND ".join(
        ["true", *(f"{quoted(column)} IS NOT NULL" for column in columns)]
    )
    complete_df = df.where(not_null).where(all_finite(fractional_cols))
    return complete_df, numeric_cols, tuple(c for c in columns if c not in numeric_cols)
