"""A fitted generalized linear model: its encoding and one coefficient per feature."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.frames import create_local_dataframe
from tablelab.functions.sql import double, quoted, string
from tablelab.models.design import CategoricalPredictor, Design
from tablelab.models.store import load_document, save_document
from tablelab.operators.summaries import Z_95

INTERCEPT = "(Intercept)"

# SQL templates that map the linear predictor to the expected label, keyed by link function.
INVERSE_LINK_SQL = {
    "identity": "{}",
    "logit": "1D / (1D + exp(-({})))",
    "log": "exp({})",
    "inverse": "try_divide(1D, {})",
}
# Models with these links estimate their dispersion from the residuals.
_LINKS_WITH_DISPERSION = ("identity", "inverse")

_NEGLIGIBLE_P_VALUE = 1e-9
_COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, statistic double, p_value double,"
    " ci_low double, ci_high double"
)


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose ``estimates`` and ``std_errors`` are in the order of ``terms``.

    Values that could not be estimated are None. ``unique`` is False if other coefficients would fit
    the ``n_fit`` training rows equally well.
    """

    design: Design
    link: str
    n_fit: int
    unique: bool
    estimates: Sequence[float | None]
    std_errors: Sequence[float | None]

    @classmethod
    def unfitted(cls, design: Design, link: str) -> LinearModel:
        """Return a model that predicts NULL, for when there are no valid training rows."""
        nulls = [None] * (1 + len(design.names))
        return cls(design, link, 0, False, nulls, nulls)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        data = load_document(spark, path)
        return cls(**{**data, "design": Design.from_dict(data["design"])})

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.design.names]

    def prediction(self) -> Column:
        """Return the expected label, or the probability of class 1 for a logistic model.

        The result is NULL for rows with a missing numeric value or a level unseen in training. It
        is a native row-wise expression, so it supports code generation and streaming DataFrames.
        """
        return _build_prediction([self], "0")

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, two-sided test and 95% confidence interval.

        Uses Student's t if the dispersion was estimated, and the normal distribution otherwise.
        """
        dof = self.n_fit - len(self.estimates)
        use_t_test = self.link in _LINKS_WITH_DISPERSION and dof > 0
        critical_value, p_value_fn = (
            _student_t_distribution(spark, dof)
            if use_t_test
            else _normal_distribution()
        )
        rows = []
        for term, estimate, std_error in zip(
            self.terms, self.estimates, self.std_errors
        ):
            inference = [None] * 4
            if std_error:
                statistic = estimate / std_error
                margin = critical_value * std_error
                p_value = p_value_fn(statistic)
                p_value = p_value if p_value >= _NEGLIGIBLE_P_VALUE else 0.0
                inference = [statistic, p_value, estimate - margin, estimate + margin]
            rows.append((term, estimate, std_error, *inference))
        return create_local_dataframe(spark, rows, _COEFFICIENT_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients along with their scaling parameters and categorical levels."""
        save_document(spark, path, asdict(self))


def out_of_fold_prediction(models: Sequence[LinearModel], fold_col: str) -> Column:
    """Score the rows of fold ``k`` with ``models[k - 1]``, covering all folds in one scan."""
    return _build_prediction(models, f"{quoted(fold_col)} - 1")


def _build_prediction(models: Sequence[LinearModel], index_sql: str) -> Column:
    """Build one prediction expression that looks up each model's parameters by ``index_sql``."""

    def lookup(constants: Iterable[str]) -> str:
        return f"get(array({', '.join(constants)}), {index_sql})"

    coef_iters = [iter(model.estimates) for model in models]
    summands = [lookup(double(next(it)) for it in coef_iters)]
    conditions = ["true"]
    for model_terms in zip(*(model.design.terms for model in models)):
        term_coefs = [
            (t, list(islice(it, len(t.names))))
            for t, it in zip(model_terms, coef_iters)
        ]
        term = model_terms[0]
        if isinstance(term, CategoricalPredictor):
            coef_map = lookup(
                _coefficient_map_sql(t.levels, coefs) for t, coefs in term_coefs
            )
            summands.append(f"try_element_at({coef_map}, {term.value})")
        else:
            center = lookup(double(t.center) for t in model_terms)
            slope = lookup(double(coef and coef / t.scale) for t, [coef] in term_coefs)
            summands.append(f"({quoted(term.column)} - {center}) * {slope}")
            conditions.append(term.encodable)
    linear_predictor = (
        f"CASE WHEN {' AND '.join(conditions)} THEN {' + '.join(summands)} END"
    )
    return F.expr(INVERSE_LINK_SQL[models[0].link].format(linear_predictor))


def _normal_distribution() -> tuple[float, Callable[[float], float]]:
    return Z_95, lambda z: math.erfc(abs(z) / math.sqrt(2))


def _student_t_distribution(
    spark: SparkSession, dof: int
) -> tuple[float, Callable[[float], float]]:
    """Return the 95% critical value and a two-sided p-value function.

    Uses Apache Commons Math, as MLlib does.
    """
    dist = getattr(spark._jvm, "org.apache.commons.math3.distribution.TDistribution")(
        float(dof)
    )
    return dist.inverseCumulativeProbability(
        0.975
    ), lambda t: 2 * dist.cumulativeProbability(-abs(t))


def _coefficient_map_sql(levels: Sequence[str], coefs: Sequence[float | None]) -> str:
    """Build a SQL map from each level to its coefficient, with 0 for the reference level."""
    pairs = (
        f"{string(level)}, {double(coef)}" for level, coef in zip(levels, [*coefs, 0.0])
    )
    return f"CAST(map({', '.join(pairs)}) AS map<string, double>)"
