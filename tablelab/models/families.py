"""Generalized linear models for four families with canonical links, fitted by Newton's method.

Each iteration is a weighted least-squares problem (IRLS) whose normal equations come from a single
aggregation. A step is halved if it would push the mean out of range or increase the deviance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from tablelab.execution import cached
from tablelab.frames import aggregate, derive
from tablelab.functions.numbers import all_finite
from tablelab.functions.sql import double, quoted
from tablelab.models.census import SummaryStats
from tablelab.models.formula import Formula
from tablelab.models.linear import INVERSE_LINK_SQL, LinearModel
from tablelab.workspace import materialize

_MAX_STEPS, _MAX_HALVINGS = 100, 40
# The fit has converged once the predicted relative decrease in deviance falls below this.
_TOLERANCE = 1e-15
_ROUNDING_TOLERANCE = 1e-11
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Family:
    """A GLM family as SQL over the response ``_y``, its ``_mean`` and linear predictor ``_eta``.

    ``direction`` is the sign of the mean's derivative with respect to the linear predictor.
    """

    link: str
    score_of_mean: str
    legal: str
    variance: str
    deviance: str
    dispersed: bool
    direction: int = 1


FAMILIES = {
    "gaussian": Family("identity", "_mean", "true", "1D", "pow(_y - _mean, 2)", True),
    "gamma": Family(
        "inverse",
        "1 / _mean",
        "_y > 0",
        "_mean * _mean",
        "2 * (_y * _eta - 1 - ln(_y * _eta))",
        True,
        direction=-1,
    ),
    "poisson": Family(
        "log",
        "ln(_mean)",
        "_y >= 0",
        "_mean",
        "2 * (if(_y > 0, _y * (ln(_y) - _eta), 0) - _y + _mean)",
        False,
    ),
    "binomial": Family(
        "logit",
        "ln(_mean) - ln(1 - _mean)",
        "_y IN (0D, 1D)",
        "1 / (2 + 2 * cosh(_eta))",
        "2 * (greatest(_eta, 0) - _y * _eta + log1p(exp(-abs(_eta))))",
        False,
    ),
}


@dataclass(frozen=True)
class FitResult:
    """A model with its residual deviance and dispersion, which are None when undefined."""

    model: LinearModel
    deviance: float | None = None
    dispersion: float | None = None


def fit_glm(df: DataFrame, formula: str, family: str) -> FitResult:
    """Fit a GLM by maximum likelihood on complete cases whose response is valid for the family.

    The dispersion is 1 for ``poisson`` and ``binomial``. For ``gaussian`` and ``gamma`` it is the
    sum of squared Pearson residuals divided by the residual degrees of freedom. If there is no
    unique finite solution, the model has ``unique=False`` and no standard errors.
    """
    if family not in FAMILIES:
        raise ValueError(f"The family must be one of {list(FAMILIES)}.")
    parsed = Formula.parse(formula, df.columns)
    family_spec = FAMILIES[family]
    labeled_df = derive(
        df.where(all_finite([parsed.label])), _y=f"{quoted(parsed.label)} + 0D"
    )
    cases_df = aggregate(
        labeled_df.where(family_spec.legal), [*parsed.predictors, "_y"], _n="count(*)"
    )
    with cached(materialize(cases_df)) as cases_df:
        stats = SummaryStats.take(cases_df, [*parsed.predictors, "_y"], weight="_n")
        design = stats.design(parsed.predictors).for_fitting()
        model = replace(
            LinearModel.unfitted(design, family_spec.link), n_fit=stats.count
        )
        mean_df = df.sparkSession.sql(
            f"SELECT {double(stats.scaler('_y').mean)} AS _mean"
        )
        intercept = mean_df.selectExpr(family_spec.score_of_mean).first()[0]
        if intercept is None:
            return FitResult(model)
        initial_model = replace(
            model, estimates=[intercept] + [0.0] * len(design.names)
        )
        return _run_irls(cases_df.where(design.encodable()), initial_model, family_spec)


def _run_irls(cases_df: DataFrame, model: LinearModel, family: Family) -> FitResult:
    deviance, pearson = _goodness_of_fit(cases_df, model, family)
    for _ in range(_MAX_STEPS):
        update = (
            _newton_step(cases_df, model, family) if np.isfinite(deviance) else None
        )
        if update is None:
            break
        step, covariance, predicted_decrease = update
        if predicted_decrease <= _TOLERANCE * deviance + _TOLERANCE**1.5 * model.n_fit:
            return _finalize_fit(model, family, covariance, deviance, pearson)
        for halvings in range(_MAX_HALVINGS):
            candidate = replace(
                model, estimates=(model.estimates + step / 2**halvings).tolist()
            )
            metrics = _goodness_of_fit(cases_df, candidate, family)
            if metrics[0] <= deviance * (1 + _ROUNDING_TOLERANCE):
                model, (deviance, pearson) = candidate, metrics
                break
        else:
            break
    return FitResult(model, deviance)


def _finalize_fit(
    model: LinearModel,
    family: Family,
    covariance: np.ndarray,
    deviance: float,
    pearson: float,
) -> FitResult:
    model, dof = replace(model, unique=True), model.n_fit - len(model.estimates)
    if family.dispersed and dof < 1:
        return FitResult(model, deviance)
    dispersion = pearson / dof if family.dispersed else 1.0
    std_errors = np.sqrt(dispersion * covariance.diagonal()).tolist()
    return FitResult(replace(model, std_errors=std_errors), deviance, dispersion)


def _score_cases(cases_df: DataFrame, model: LinearModel, family: Family) -> DataFrame:
    scored_df = cases_df.withColumn(
        "_eta", replace(model, link="identity").prediction()
    )
    scored_df = derive(scored_df, _mean=INVERSE_LINK_SQL[family.link].format("_eta"))
    return derive(scored_df, _variance=f"greatest({family.variance}, 1e-100D)")


def _goodness_of_fit(
    cases_df: DataFrame, model: LinearModel, family: Family
) -> tuple[float, float]:
    """Return the deviance (infinite if any mean is out of range) and the Pearson chi-squared."""
    deviance = f"sum(_n * coalesce({family.deviance}, double('inf')))"
    pearson = "sum(_n * pow(_y - _mean, 2) / _variance)"
    return _score_cases(cases_df, model, family).selectExpr(deviance, pearson).first()


def _newton_step(
    cases_df: DataFrame, model: LinearModel, family: Family
) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Return the Newton step, inverse Fisher information and predicted decrease in deviance."""
    weighted_df = derive(
        _score_cases(cases_df, model, family),
        _importance="_n * _variance",
        _residual=f"{family.direction} * (_y - _mean) / _variance",
    )
    columns = [*(term.column for term in model.design.terms), "_residual"]
    stats = SummaryStats.take(weighted_df, columns, weight="_importance", crossed=True)
    moments = stats.moments(model.design, "_residual")
    information = moments.sums[:-1, :-1]
    gradient = moments.sums[:-1, -1] + moments.origin[-1] * information[0]
    scale = np.sqrt(np.outer(information.diagonal(), information.diagonal()))
    if not (np.isfinite(scale).all() and scale.all()):
        return None
    if np.linalg.eigvalsh(information / scale)[0] < _COLLINEARITY_TOLERANCE:
        return None
    inverse = np.linalg.inv(information / scale) / scale
    # The sums are centered on an origin, so the intercept has to be shifted back.
    uncenter = np.eye(len(gradient))
    uncenter[0, 1:] = -moments.origin[:-1]
    return (
        uncenter @ inverse @ gradient,
        uncenter @ inverse @ uncenter.T,
        gradient @ inverse @ gradient,
    )
