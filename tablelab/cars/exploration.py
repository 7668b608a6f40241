"""Summary statistics and chart data for the car study. NULL, NaN and infinity count as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelab.cars.records import NUMERIC_COLUMNS
from tablelab.operators.binning import histogram, histogram_2d
from tablelab.operators.correlation import (
    correlation_matrix,
    lower_triangle,
    pairwise_correlations,
)
from tablelab.operators.quantiles import quantile_rows
from tablelab.operators.summaries import aggregate_columns

MPG_BIN_WIDTH = 3.0
RESIDUAL_GRID_RESOLUTION = 16


def means(cars: DataFrame) -> DataFrame:
    """Return a single row with the mean of each numeric column."""
    return aggregate_columns(cars, "avg", NUMERIC_COLUMNS)


def quartiles(cars: DataFrame) -> DataFrame:
    """Return the exact quartiles of mpg, one per row."""
    return quantile_rows(cars, "mpg")


def correlations(cars: DataFrame) -> DataFrame:
    """Return the correlation of each ordered pair of numeric columns, using only complete rows."""
    return correlation_matrix(cars, NUMERIC_COLUMNS)


def correlation_triangle(cars: DataFrame) -> DataFrame:
    """Return the lower triangle of the correlation matrix, using pairwise-complete rows."""
    return lower_triangle(pairwise_correlations(cars, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def mpg_bins(cars: DataFrame) -> DataFrame:
    """Return a histogram of mpg."""
    return histogram(cars, "mpg", width=MPG_BIN_WIDTH)


def mpg_weight_grid(cars: DataFrame) -> DataFrame:
    """Return a 2D histogram of mpg and weight, used in place of a scatter plot."""
    return histogram_2d(cars, "mpg", "wt", RESIDUAL_GRID_RESOLUTION)
