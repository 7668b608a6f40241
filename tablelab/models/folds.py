"""Helpers for building DataFrames with one row per cross-validation fold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, create_local_dataframe, project
from tablelab.functions.numbers import finite
from tablelab.functions.sql import quoted


def pad_folds(df: DataFrame, fold_col: str, n_folds: int) -> DataFrame:
    """Add a row of NULLs to each fold so that empty folds still appear when grouping by fold."""
    folds_df = create_local_dataframe(
        df.sparkSession, zip(range(1, n_folds + 1)), f"{quoted(fold_col)} int"
    )
    return df.unionByName(folds_df.coalesce(1), allowMissingColumns=True)


def compute_fold_scaling(
    df: DataFrame, column: str, n_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Return each fold's held-out and training counts, and training mean and stddev of ``column``.

    The table is scanned once, with a separate set of aggregates for each held-out fold.
    """
    values_df = project(
        df.withColumn("_x", finite(column)), ["_x"], _fold=quoted(fold_col)
    )
    stats_sql = ", ".join(
        f"struct({k} AS {quoted(fold_col)}, count_if(_fold = {k}) AS n_assessment,"
        f" count_if(_fold != {k}) AS n_analysis,"
        f" avg(_x) FILTER (WHERE _fold != {k}) AS {quoted(f'mean_{column}')},"
        f" stddev_samp(_x) FILTER (WHERE _fold != {k}) AS {quoted(f'sd_{column}')})"
        for k in range(1, n_folds + 1)
    )
    return aggregate(values_df, [], folds=f"array({stats_sql})").selectExpr(
        "inline(folds)"
    )
