"""Regression models of mpg on a car's other features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.cars.exploration import RESIDUAL_GRID_RESOLUTION
from tablelab.cars.records import NUMERIC_COLUMNS, PREDICTORS
from tablelab.execution import run_concurrently
from tablelab.frames import derive, create_local_dataframe, project
from tablelab.functions.categories import number_to_category
from tablelab.functions.numbers import all_finite
from tablelab.models.design import CategoricalPredictor
from tablelab.models.families import fit_glm
from tablelab.models.least_squares import (
    cross_validate_least_squares,
    fit_least_squares,
    regression_summary,
)
from tablelab.models.linear import LinearModel
from tablelab.operators.binning import histogram_2d
from tablelab.operators.joins import natural_full_join
from tablelab.operators.sampling import assign_fold
from tablelab.sources.tables import materialize_view, register_view

NUM_FOLDS = 10
FORECAST_HORSEPOWERS = range(260, 351, 10)

HORSEPOWER_FORMULA = "mpg ~ hp"
FULL_FORMULA = "mpg ~ ."
FAMILY_FORMULAS = MappingProxyType(
    {
        "gaussian": "mpg ~ hp + wt",
        "gamma": "mpg ~ hp + wt",
        "poisson": "carb ~ hp + wt",
        "binomial": "am ~ hp + wt",
    }
)


def with_cylinder_category(cars: DataFrame, name: str = "cyl") -> DataFrame:
    """Set column ``name`` to the cylinder count as a categorical level, such as ``cyl_6.0``."""
    return cars.withColumn(name, number_to_category("cyl", "cyl_"))


def recode_for_model(model: LinearModel, cars: DataFrame) -> DataFrame:
    """Recode ``cyl`` as a category if the model uses it as a categorical predictor."""
    categorical_cols = [
        term.column
        for term in model.design.terms
        if isinstance(term, CategoricalPredictor)
    ]
    return with_cylinder_category(cars) if "cyl" in categorical_cols else cars


def fit_mpg_model(cars: DataFrame) -> LinearModel:
    """Fit a least-squares model of mpg on all other numeric columns."""
    return fit_least_squares(project(cars, NUMERIC_COLUMNS), FULL_FORMULA)


def numeric_summary(cars: DataFrame) -> DataFrame:
    """Return coefficients, fit statistics and residual quartiles for the all-numeric model."""
    return regression_summary(project(cars, NUMERIC_COLUMNS), FULL_FORMULA)


def category_summary(cars: DataFrame, name: str = "cached_cars") -> DataFrame:
    """Summarize the regression with ``cyl`` as a category. The recoded view stays registered."""
    recoded_df = materialize_view(with_cylinder_category(cars), name)
    summary_df = regression_summary(project(recoded_df, NUMERIC_COLUMNS), FULL_FORMULA)
    # Drop the duplicate prefix, since the levels already include the column name.
    return summary_df.withColumn("term", F.regexp_replace("term", "^cyl_cyl_", "cyl_"))


def fit_glm_coefficients(cars: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Fit one generalized linear model per family concurrently and return the coefficients."""
    fit_actions = [
        partial(fit_glm, cars, formula, family) for family, formula in formulas.items()
    ]
    rows = [
        (family, *term, fit.model.n_fit, fit.deviance, fit.dispersion)
        for family, fit in zip(
            formulas, run_concurrently(cars.sparkSession, fit_actions)
        )
        for term in zip(fit.model.terms, fit.model.estimates, fit.model.std_errors)
    ]
    term_schema = "family string, term string, estimate double, std_error double"
    schema = f"{term_schema}, n bigint, deviance double, dispersion double"
    return create_local_dataframe(cars.sparkSession, rows, schema)


def residual_grid(cars: DataFrame) -> DataFrame:
    """Return a 2D histogram of ``fitted`` mpg and ``residual``, using only complete rows."""
    fitted_df = cars.withColumn("fitted", fit_mpg_model(cars).prediction())
    return histogram_2d(
        derive(fitted_df, residual="mpg - fitted"),
        "fitted",
        "residual",
        RESIDUAL_GRID_RESOLUTION,
    )


def forecast_overlay(
    cars: DataFrame, horsepowers: Sequence[float] = FORECAST_HORSEPOWERS
) -> DataFrame:
    """Full outer join the observed ``(hp, mpg)`` rows with linear forecasts for ``horsepowers``."""
    model = fit_least_squares(cars, HORSEPOWER_FORMULA)
    horsepower_df = create_local_dataframe(
        cars.sparkSession, zip(horsepowers), "hp double"
    )
    grid_df = register_view(horsepower_df, "horsepower_grid")
    forecast_df = grid_df.withColumn(
        "mpg", F.when(F.lit(model.unique), model.prediction())
    )
    return natural_full_join(project(cars, ["hp", "mpg"]), forecast_df)


def score_designs(designs: DataFrame, model: LinearModel) -> DataFrame:
    """Predict mpg for each design. ``status`` gives the reason if a design cannot be scored."""
    status = (
        F.when(~F.coalesce("complete", F.lit(False)), "incomplete")
        .when(model.design.encodable(), "scored")
        .otherwise("unseen_level")
    )
    recoded_df = recode_for_model(
        model, designs.withColumn("complete", all_finite(PREDICTORS))
    )
    scored_df = recoded_df.withColumns(
        {"status": status, "prediction": model.prediction()}
    )
    return project(scored_df, ["design_id", "status", "prediction"])


def compare_regressions(cars: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the cross-validation error of the three models, with folds grouped by ``car_id``."""
    folds_df = assign_fold(
        with_cylinder_category(cars, "cylinders"), "car_id", num_folds
    )
    numeric_formula = f"mpg ~ {' + '.join(PREDICTORS)}"
    formulas = {
        "hp_only": HORSEPOWER_FORMULA,
        "all_numeric": numeric_formula,
        "cyl_category": f"{numeric_formula} - cyl + cylinders",
    }
    return cross_validate_least_squares(folds_df, formulas, num_folds)
