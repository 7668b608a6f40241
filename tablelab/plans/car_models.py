"""Jobs that regress mpg, or another numeric car attribute, on the remaining attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablelab.cars import regression
from tablelab.cars.records import read_cars, read_designs
from tablelab.models.least_squares import fit_lines_by_group
from tablelab.models.linear import LinearModel
from tablelab.workspace import new_scratch_path


def mpg_forecast_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """Combine all observed horsepower and mpg values with a forecast for more powerful engines.

    The forecast is a least-squares line evaluated from 260 to 350 horsepower in steps of 10.
    """
    return regression.forecast_overlay(read_cars(spark, tables))


def mpg_regression_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Regress mpg on all numeric features; return coefficients, fit and residual quartiles."""
    return regression.numeric_summary(read_cars(spark, tables))


def mpg_category_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the regression with cylinders as a categorical feature, using ``cached_cars``."""
    return regression.category_summary(read_cars(spark, tables))


def mpg_coefficient_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the full mpg model's coefficients, standard errors, tests and confidence intervals."""
    return regression.fit_mpg_model(read_cars(spark, tables)).coefficient_table(spark)


def cars_glm_families(
    spark: SparkSession,
    tables: str,
    formulas: Mapping[str, str] = regression.FAMILY_FORMULAS,
) -> DataFrame:
    """Fit GLMs for continuous, positive, count and binary responses, each with a suitable family.

    ``formulas`` maps each family to its formula. Each term's row contains its estimate and
    standard error, along with the model's row count, deviance and dispersion.
    """
    return regression.fit_glm_coefficients(read_cars(spark, tables), formulas)


def mpg_residual_raster(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 2D histogram of fitted mpg and residuals to show where the model fits poorly."""
    return regression.residual_grid(read_cars(spark, tables))


def mpg_regression_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a separate linear regression of mpg on horsepower for each car model."""
    return fit_lines_by_group(read_cars(spark, tables), ["model_name"], "mpg", "hp")


def mpg_regression_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the per-fold error of three mpg regressions under 10-fold cross-validation.

    The models use horsepower only, all features as numeric, and all features with cylinders as
    categorical. All test records for a car are assigned to the same fold.
    """
    return regression.compare_regressions(read_cars(spark, tables))


def car_designs_scoring(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a model on the tested cars, save and reload it, then predict mpg for the car designs.

    Every design is returned: ``status`` indicates whether it was scored, is incomplete or has an
    unseen cylinder count.
    """
    output = output or new_scratch_path(spark, "mpg-model")
    training = regression.with_cylinder_category(read_cars(spark, tables))
    regression.fit_mpg_model(training).save(spark, output)
    return regression.score_designs(
        read_designs(spark, tables), LinearModel.load(spark, output)
    )
