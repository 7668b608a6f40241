"""Unpenalized logistic regression using MLlib's binomial generalized linear model.

Rows with identical predictors are first aggregated into one weighted *instance* with counts of
``positives`` and ``negatives``. The likelihood is unchanged, and each iteration scans a table whose
size depends on predictor cardinality rather than row count. Cross-validation models take the same
Newton steps, but share one pass over the data per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import cached, run_concurrently
from tablelab.frames import aggregate, derive, project
from tablelab.functions.numbers import is_binary
from tablelab.functions.sql import double, quoted
from tablelab.models.census import SummaryStats
from tablelab.models.design import Design, NumericPredictor
from tablelab.models.formula import Formula
from tablelab.models.linear import LinearModel, out_of_fold_prediction
from tablelab.models.logistic_folds import solve_folds
from tablelab.models.scaling import Scaler
from tablelab.workspace import materialize

_TOLERANCE = 1e-6
# Typical fits take about seven iterations. An outlier adds one per factor of e in its magnitude.
_MAX_ITERATIONS = 40
_SATURATED_LOG_ODDS = 1e6


@dataclass(frozen=True)
class TrainingData:
    """Materialized training instances and their summary statistics."""

    table: DataFrame
    predictors: tuple[str, ...]
    fold: str | None
    census: SummaryStats

    @classmethod
    def of(
        cls, df: DataFrame, formula: str, fold_col: str | None = None
    ) -> TrainingData:
        """Aggregate rows with a 0/1 label into instances. ``fold_col`` holds 1-based fold IDs."""
        parsed = Formula.parse(formula, df.columns)
        label = quoted(parsed.label)
        aggregated_df = aggregate(
            df.where(is_binary(parsed.label)),
            [*parsed.predictors, *([fold_col] if fold_col else [])],
            trials="count(*)",
            positives=f"count_if({label} = 1)",
            negatives=f"count_if({label} = 0)",
        )
        instances_df = materialize(aggregated_df)
        stats = SummaryStats.take(
            instances_df, parsed.predictors, fold_col, weight="trials"
        )
        return cls(instances_df, parsed.predictors, fold_col, stats)

    def without(self, fold: int) -> TrainingData:
        """Return the training data with the given fold excluded."""
        train_df = self.table.where(f"{quoted(self.fold)} != {fold}")
        return replace(self, table=train_df, census=self.census.without(fold))

    def fit(self, scaled: Sequence[str | Scaler] = ()) -> LinearModel:
        """Fit by maximum likelihood. Columns named in ``scaled`` are standardized on this data."""
        design = self._design(scaled)
        if not self.census.count:
            return LinearModel.unfitted(design, "logit")
        model = _fit_binomial(self.table, design, self.census)
        return model if model.unique else self._refit_without_certain(model)

    def fit_without_each(
        self, n_folds: int, scaled: Sequence[str] = ()
    ) -> list[LinearModel]:
        """Fit one model per fold, learning scaling, levels and coefficients from the other folds.

        Folds that the batched solver cannot solve fall back to individual fits.
        """
        splits = {k: self.without(k) for k in range(1, n_folds + 1)}
        models = self._fit_together(splits, scaled)
        if unsolved := {
            k: partial(splits[k].fit, scaled) for k in splits if k not in models
        }:
            with cached(self.table):
                models |= zip(
                    unsolved,
                    run_concurrently(self.table.sparkSession, unsolved.values()),
                )
        return [models[k] for k in splits]

    def held_out_outcomes(self, models: Sequence[LinearModel]) -> DataFrame:
        """Return out-of-fold scores and label counts for folds 1 to ``len(models)``."""
        held_out_df = self.table.where(f"{quoted(self.fold)} <= {len(models)}")
        scored_df = held_out_df.withColumn(
            "score", out_of_fold_prediction(models, self.fold)
        )
        return project(
            scored_df, [self.fold, "score", "positives", "negatives"]
        ).dropna()

    def _design(self, scaled: Sequence[str | Scaler]) -> Design:
        scalers = [self.census.scaler(s) if isinstance(s, str) else s for s in scaled]
        return self.census.design(self.predictors, scalers).for_fitting()

    def _fit_together(
        self, splits: Mapping[int, TrainingData], scaled: Sequence[str]
    ) -> dict[int, LinearModel]:
        designs = {
            k: split._design(scaled)
            for k, split in splits.items()
            if split.census.count
        }
        standardized, scale_factors, models = {}, {}, {}
        for k, design in designs.items():
            standardized[k], scale_factors[k] = _standardize_design(
                design, splits[k].census
            )
        full_design = self.census.design(self.predictors)
        # A fit that reaches the iteration limit does not count as converged.
        limits = _TOLERANCE, _MAX_ITERATIONS - 1
        for k, solution in solve_folds(
            self.table, self.fold, full_design, standardized, *limits
        ).items():
            rescaled = (
                (values * np.append(1, scale_factors[k])).tolist()
                for values in solution
            )
            models[k] = LinearModel(
                designs[k], "logit", splits[k].census.count, True, *rescaled
            )
        return models

    def _refit_without_certain(self, model: LinearModel) -> LinearModel:
        """Retry a stalled fit without the instances whose predictions are correct and saturated.

        They contribute nothing to the likelihood, but MLlib still gives them a tiny weight, which
        an outlier amplifies until the solver stalls.
        """
        label_sign = F.expr("int(negatives = 0) - int(positives = 0)")
        log_odds = replace(model, link="identity").prediction()
        unsaturated_df = self.table.where(label_sign * log_odds < _SATURATED_LOG_ODDS)
        stats = SummaryStats.take(unsaturated_df, self.predictors, weight="trials")
        if stats.count in (0, model.n_fit):
            return model
        refitted = _fit_binomial(unsaturated_df, model.design, stats)
        return replace(refitted, n_fit=model.n_fit) if refitted.unique else model


def _fit_binomial(
    instances_df: DataFrame, design: Design, stats: SummaryStats
) -> LinearModel:
    n = stats.count
    # MLlib initializes heavily weighted instances closer to their labels, which can cause
    # divergence. Normalizing the weights to sum to 1 starts every instance near even odds.
    weighted_df = derive(
        instances_df, _share="positives / trials", _weight=f"trials / {double(n)}"
    )
    standardized, scale_factors = _standardize_design(design, stats)
    fitted = GeneralizedLinearRegression(
        family="binomial",
        labelCol="_share",
        weightCol="_weight",
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    ).fit(standardized.vectorize(weighted_df))
    estimates = np.append(
        fitted.intercept, fitted.coefficients.toArray() * scale_factors
    ).tolist()
    summary = fitted.summary
    try:
        *slope_errors, intercept_error = summary.coefficientStandardErrors
    except UnsupportedOperationException:
        return LinearModel(
            design, "logit", n, False, estimates, [None] * len(estimates)
        )
    std_errors = (
        np.append(intercept_error, slope_errors * scale_factors) / math.sqrt(n)
    ).tolist()
    converged = summary.numIterations < _MAX_ITERATIONS
    return LinearModel(design, "logit", n, converged, estimates, std_errors)


def _standardize_design(
    design: Design, stats: SummaryStats
) -> tuple[Design, np.ndarray]:
    """Return a design with unit-variance numeric terms, and factors to unscale its coefficients.

    MLlib applies an absolute tolerance to coefficient updates, so it would stop too early on a
    column of very large values.
    """
    terms, scale_factors = [], []
    for term in design.terms:
        if isinstance(term, NumericPredictor):
            sd = stats.scaler(term.column).sd or 1.0
            terms.append(replace(term, scale=sd))
            scale_factors.append(term.scale / sd)
        else:
            terms.append(term)
            scale_factors += [1.0] * len(term.names)
    return Design(tuple(terms)), np.array(scale_factors)
