"""Result comparison helpers and single-machine reference implementations of the statistics."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablelab.plans.catalog import JOBS


class JobResults:
    """Results of the named jobs on one folder. Jobs run concurrently because they mostly wait."""

    def __init__(self, spark: SparkSession, folder: str, names: Iterable[str]) -> None:
        self.duck = connect_duckdb(folder)
        with ThreadPoolExecutor(4) as pool:
            self._runs = {
                name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
                for name in names
            }

    def table(self, name: str) -> pa.Table:
        return self._runs[name].result()

    def rows(self, name: str) -> list[tuple]:
        return _to_tuples(self.table(name))

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_to_pandas(connection: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return connection.sql(sql).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_matches_sql(
    result: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(_to_tuples(result), _to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Iterable],
    tolerance: float = 1e-8,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = _to_tuples(actual.toArrow())
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float | None:
    """Compute the AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def one_hot(
    train: pd.DataFrame, rows: pd.DataFrame, columns: Sequence[str]
) -> pd.DataFrame:
    """Build the design matrix of ``rows`` using the levels in ``train``; unseen levels give NaN."""
    features = {"(Intercept)": pd.Series(1.0, rows.index)}
    for column in columns:
        if train[column].dtype != object:
            features[column] = rows[column].astype(float)
            continue
        counts = train[column].value_counts()
        levels = sorted(counts.index, key=lambda level: (-counts[level], level))
        features["(Intercept)"] = features["(Intercept)"].where(
            rows[column].isin(levels)
        )
        for level in levels[:-1]:
            features[f"{column}_{level}"] = (rows[column] == level).astype(float)
    return pd.DataFrame(features)


def least_squares(features: pd.DataFrame, labels: pd.Series) -> pd.Series:
    return pd.Series(np.linalg.lstsq(features, labels, rcond=None)[0], features.columns)


def newton_logit(
    features: pd.DataFrame, labels: pd.Series
) -> tuple[pd.Series, pd.Series]:
    """Return maximum-likelihood logistic regression coefficients and their standard errors."""
    x, y = features.to_numpy(), labels.to_numpy()
    coefficients = np.zeros(x.shape[1])
    for _ in range(60):
        probabilities = logistic(x @ coefficients)
        information = x.T @ (x * (probabilities * (1 - probabilities))[:, None])
        coefficients += np.linalg.solve(information, x.T @ (y - probabilities))
    std_errors = np.sqrt(np.linalg.inv(information).diagonal())
    return pd.Series(coefficients, features.columns), pd.Series(
        std_errors, features.columns
    )


def logistic(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def svd_correspondence(counts: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the 2D row and column principal coordinates of a dense contingency table."""
    proportions = counts.to_numpy() / counts.to_numpy().sum()
    sqrt_row_mass = np.sqrt(proportions.sum(axis=1))
    sqrt_col_mass = np.sqrt(proportions.sum(axis=0))
    expected = np.outer(sqrt_row_mass, sqrt_col_mass)
    u, singular_values, v = np.linalg.svd(
        proportions / expected - expected, full_matrices=False
    )
    u = u[:, :2]
    singular_values = singular_values[:2]
    v = v[:2].T
    scale = singular_values * np.sign(v[np.abs(v).argmax(axis=0), [0, 1]])
    return (
        pd.DataFrame(u * scale / sqrt_row_mass[:, None], counts.index),
        pd.DataFrame(v * scale / sqrt_col_mass[:, None], counts.columns),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan")[0]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value)
        for value in row
        if isinstance(value, (str, int)) or hasattr(value, "year")
    ]
    float_keys = [
        (
            (2, 0)
            if value is None
            else (1, 0) if math.isnan(value) else (0, float(f"{value:.9e}"))
        )
        for value in row
        if value is None or isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, dict):
        return left.keys() == right.keys() and _values_match(
            [*left.values()], [*right.values()], tolerance
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
