"""Ordinary least squares via the normal equations, computed in a single aggregation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.frames import aggregate, derive, create_local_dataframe, project
from tablelab.functions.numbers import all_finite
from tablelab.functions.sql import double, quoted, stack_expr
from tablelab.models.census import SummaryStats
from tablelab.models.design import CategoricalPredictor, Design
from tablelab.models.formula import Formula
from tablelab.models.linear import LinearModel
from tablelab.operators.quantiles import exact_quantiles

# Eigenvalues of the feature correlation matrix below this indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-11
# An unexplained fraction of the label's variance below this is floating-point noise.
_EXACT_FIT_TOLERANCE = 1e-12
_ZERO_TOLERANCE = 1e-9

_RESIDUAL_QUANTILES = {
    "resid_min": 0.0,
    "resid_q1": 0.25,
    "resid_median": 0.5,
    "resid_q3": 0.75,
    "resid_max": 1.0,
}


def fit_least_squares(df: DataFrame, formula: str) -> LinearModel:
    """Fit ``formula`` on the rows with no NULL or non-finite values in its columns."""
    parsed = Formula.parse(formula, df.columns)
    return _solve(SummaryStats.take(df, parsed.columns, crossed=True), parsed)


def regression_summary(df: DataFrame, formula: str) -> DataFrame:
    """Return one row per ``term`` with its ``estimate``, or no rows if there are no complete cases.

    Every row also includes the sample size ``n``, ``r2``, ``rmse``, and the exact minimum,
    quartiles and maximum of the residuals.
    """
    parsed = Formula.parse(formula, df.columns)
    stats = SummaryStats.take(df, parsed.columns, crossed=True)
    model = _solve(stats, parsed)
    metrics = _evaluate_model(model, stats, parsed.label)
    residuals_df = df.select(
        (F.col(quoted(parsed.label)) - model.prediction()).alias("residual")
    )
    quantiles_df = exact_quantiles(
        residuals_df, "residual", list(_RESIDUAL_QUANTILES.values())
    )
    terms_sql = stack_expr(
        zip(model.terms, map(double, model.estimates)), "term", "estimate"
    )
    return project(
        quantiles_df.where("n > 0").selectExpr("*", terms_sql),
        ["term", "estimate", "n"],
        r2=double(metrics.r2),
        rmse=double(metrics.rmse),
        **{
            name: f"quantiles[{index}]"
            for index, name in enumerate(_RESIDUAL_QUANTILES)
        },
    )


def cross_validate_least_squares(
    df: DataFrame, formulas: Mapping[str, str], n_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Return ``(variant, fold, n_heldout, rmse, mean_rmse)`` for each named formula and fold.

    Only rows that are complete for every variant are used. The fits and their held-out errors are
    derived from per-fold sums, so one scan covers any number of variants and folds. Rows with a
    level unseen in training cannot be scored, and excluding them requires an extra scan.
    """
    parsed = {
        variant: Formula.parse(text, df.columns) for variant, text in formulas.items()
    }
    columns = list(
        dict.fromkeys(c for formula in parsed.values() for c in formula.columns)
    )
    stats = SummaryStats.take(df, columns, fold_col, crossed=True)
    fold_ids = range(1, n_folds + 1)
    rows = []
    for variant, formula in parsed.items():
        models = {k: _solve(stats.without(k), formula) for k in fold_ids}
        eval_stats = stats
        n_levels = _count_levels(stats.design(formula.predictors))
        if any(_count_levels(model.design) < n_levels for model in models.values()):
            filters = [
                (F.col(quoted(fold_col)) == k) & m.design.encodable()
                for k, m in models.items()
            ]
            eval_stats = SummaryStats.take(
                df.where(reduce(or_, filters)), columns, fold_col, crossed=True
            )
        fold_metrics = {
            k: _evaluate_model(models[k], eval_stats.only(k), formula.label)
            for k in fold_ids
        }
        rmses = [
            metrics.rmse
            for metrics in fold_metrics.values()
            if metrics.rmse is not None
        ]
        mean_rmse = fmean(rmses) if rmses else None
        rows += [
            (variant, k, metrics.n, metrics.rmse, mean_rmse)
            for k, metrics in fold_metrics.items()
        ]
    schema = "variant string, fold int, n_heldout bigint, rmse double, mean_rmse double"
    return create_local_dataframe(df.sparkSession, rows, schema)


def fit_lines_by_group(df: DataFrame, by: Sequence[str], y: str, x: str) -> DataFrame:
    """Fit a simple linear regression per group and return ``(n, intercept, slope, r2)``.

    Supports any number of groups. The coefficients are NULL if ``x`` is constant within a group,
    and ``r2`` is NULL if either ``x`` or ``y`` is.
    """
    stats_df = aggregate(
        project(df.where(all_finite([x, y])), by, _x=quoted(x), _y=quoted(y)),
        by,
        n="count(*)",
        _mean_x="avg(_x)",
        _mean_y="avg(_y)",
        _covariance="covar_pop(_x, _y)",
        _variance_x="CASE WHEN min(_x) < max(_x) THEN var_pop(_x) END",
        _variance_y="CASE WHEN min(_y) < max(_y) THEN var_pop(_y) END",
    )
    slope = "try_divide(_covariance, _variance_x)"
    exprs = {
        "intercept": f"_mean_y - {slope} * _mean_x",
        "slope": slope,
        "r2": f"{slope} * try_divide(_covariance, _variance_y)",
    }
    thresholded = {
        name: f"if(abs({e}) < {double(_ZERO_TOLERANCE)}, 0D, {e})"
        for name, e in exprs.items()
    }
    return derive(project(stats_df, [*by, "n"], **thresholded), r2="if(r2 > 1, 1D, r2)")


class _RegressionMetrics(NamedTuple):
    n: int
    rmse: float | None
    r2: float | None


def _count_levels(design: Design) -> int:
    return sum(
        len(term.levels)
        for term in design.terms
        if isinstance(term, CategoricalPredictor)
    )


def _evaluate_model(
    model: LinearModel, stats: SummaryStats, label: str
) -> _RegressionMetrics:
    """Compute regression metrics from ``stats``, which must have no levels unseen by the model."""
    moments = stats.moments(model.design, label)
    n = moments.count
    if not n or not model.n_fit:
        return _RegressionMetrics(n, None, None)
    intercept, *slopes = model.estimates
    residual_coefs = np.append(np.negative(slopes), 1.0)
    bias = residual_coefs @ moments.means - intercept
    rss = residual_coefs @ moments.scatter @ residual_coefs + n * bias**2
    tss = moments.scatter[-1, -1]
    rss = rss if rss > _EXACT_FIT_TOLERANCE * tss else 0.0
    return _RegressionMetrics(n, math.sqrt(rss / n), 1 - rss / tss if tss else None)


def _solve(stats: SummaryStats, formula: Formula) -> LinearModel:
    """Solve the normal equations, using the minimum-norm standardized slopes if rank-deficient."""
    design = stats.design(formula.predictors).for_fitting()
    moments = stats.moments(design, formula.label)
    n, n_features = moments.count, len(design.names)
    if not n:
        return LinearModel.unfitted(design, "identity")
    scatter, means = moments.scatter, moments.means
    sxx = scatter[:-1, :-1]
    sxy = scatter[:-1, -1]
    tss = scatter[-1, -1]

    norms = np.sqrt(np.where(sxx.diagonal() > 0, sxx.diagonal(), 1.0))
    scale = np.outer(norms, norms)
    eigvals, eigvecs = np.linalg.eigh(sxx / scale)
    nonzero = eigvals > _COLLINEARITY_TOLERANCE
    inverse = (eigvecs[:, nonzero] / eigvals[nonzero]) @ eigvecs[:, nonzero].T / scale
    slopes = inverse @ sxy
    estimates = np.append(means[-1] - means[:-1] @ slopes, slopes).tolist()

    is_full_rank = bool(nonzero.all())
    std_errors = [None] * (n_features + 1)
    if is_full_rank and n > n_features + 1:
        residual_var = max(tss - sxy @ slopes, 0.0) / (n - n_features - 1)
        unscaled_var = np.append(
            1 / n + means[:-1] @ inverse @ means[:-1], inverse.diagonal()
        )
        std_errors = np.sqrt(unscaled_var * residual_var).tolist()
    return LinearModel(design, "identity", n, is_full_rank, estimates, std_errors)
