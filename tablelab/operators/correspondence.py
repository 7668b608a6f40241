"""Simple correspondence analysis (Greenacre, 1984) of a contingency table of any size.

The table stays sparse and distributed throughout. If either variable has low cardinality, the axes
come from one Gram matrix. Otherwise reciprocal averaging (Hill, 1973) computes them using only joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablelab.frames import (
    aggregate,
    collect_at_most,
    derive,
    create_local_dataframe,
    project,
)
from tablelab.functions.arrays import sparse_vector
from tablelab.functions.sql import double
from tablelab.operators.contingency import cell_counts
from tablelab.operators.moments import collect_moments
from tablelab.operators.reshape import union_tables
from tablelab.workspace import materialize

DIMENSIONS = ("dim1", "dim2")
MAX_GRAM_LEVELS = 2048

_MIN_INERTIA = 1e-12
_NEGLIGIBLE_COORDINATE = 1e-9
# Contributions to an axis that agree to this many decimals count as tied.
_CONTRIBUTION_DECIMALS = 10

# Only two axes are needed, but iterating on extra ones speeds up convergence.
_CANDIDATE_AXES = tuple(f"axis{index}" for index in range(10))
_CONVERGENCE_TOLERANCE = 1e-13


def correspondence_analysis(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return principal coordinates on the two leading axes as ``(variable, level, n, dim1, dim2)``.

    Each axis is oriented so that the level of ``column`` with the largest contribution is positive.
    Coordinates on an axis with no inertia are NULL.
    """
    cells = materialize(cell_counts(df, row, column))
    marginals = {
        side: aggregate(cells, [side], n="sum(n)")
        for side in ("row_level", "column_level")
    }
    local_marginal, transposed = (
        collect_at_most(marginals["column_level"], MAX_GRAM_LEVELS),
        False,
    )
    # The analysis is symmetric, so transpose the table to work from the side with fewer levels.
    if (
        local_marginal is None
        and marginals["row_level"].count() < marginals["column_level"].count()
    ):
        local_marginal, transposed = (
            collect_at_most(marginals["row_level"], MAX_GRAM_LEVELS),
            True,
        )
        cells = cells.toDF("column_level", "row_level", "n")
    if local_marginal is None:
        standard_coords, inertias = _axes_by_averaging(cells)
    else:
        standard_coords, inertias = _axes_from_gram(cells, local_marginal)
    coords_lookup = (
        standard_coords if local_marginal is None else F.broadcast(standard_coords)
    )
    principal_exprs = {
        dim: f"{dim} * sqrt({double(max(i, 0))})"
        for dim, i in zip(DIMENSIONS, inertias)
    }
    principal_coords = [
        _average_coordinates(
            cells, coords_lookup, "column_level", "row_level", DIMENSIONS
        ),
        project(standard_coords, ["column_level", "n"], **principal_exprs),
    ]
    row_coords, column_coords = (
        side.toDF("level", "n", *DIMENSIONS)
        for side in principal_coords[:: -1 if transposed else 1]
    )
    signs = _get_axis_signs(column_coords, inertias)
    oriented_exprs = {
        dim: (
            f"if(abs({dim}) < {double(_NEGLIGIBLE_COORDINATE)}, 0D, {dim} * {signs[dim]})"
            if dim in signs
            else double(None)
        )
        for dim in DIMENSIONS
    }
    return derive(
        union_tables({row: row_coords, column: column_coords}, "variable"),
        **oriented_exprs,
    )


def _get_axis_signs(points: DataFrame, inertias: np.ndarray) -> dict[str, int]:
    """Return the sign of the top-contributing level on each axis with non-negligible inertia."""
    axes = {
        dim: inertia
        for dim, inertia in zip(DIMENSIONS, inertias)
        if inertia >= _MIN_INERTIA
    }
    if not axes:
        return {}
    weighted_points = points.withColumn(
        "share", F.col("n") / points.selectExpr("sum(n)").scalar()
    )
    sign_exprs = {
        dim: f"int(sign(min_by({dim}, struct("
        f"-round(share * {dim} * {dim} / {double(inertia)}, {_CONTRIBUTION_DECIMALS}), level))))"
        for dim, inertia in axes.items()
    }
    return aggregate(weighted_points, [], **sign_exprs).first().asDict()


def _average_coordinates(
    cells: DataFrame, coords: DataFrame, source: str, target: str, axes: tuple[str, ...]
) -> DataFrame:
    """Compute the weighted mean coordinates of co-occurring ``source`` levels per ``target`` level."""
    mean_exprs = {axis: f"sum(n * {axis}) / sum(n)" for axis in axes}
    return aggregate(
        cells.join(coords.drop("n"), source), [target], n="sum(n)", **mean_exprs
    )


def _axes_from_gram(
    cells: DataFrame, marginal: list[Row]
) -> tuple[DataFrame, np.ndarray]:
    """Compute the column levels' standard coordinates and the inertias by eigendecomposition."""
    spark, marginal = cells.sparkSession, sorted(marginal)
    inertias, standard_coords = np.zeros(len(DIMENSIONS)), np.zeros(
        (len(marginal), len(DIMENSIONS))
    )
    if len(marginal) > 1:
        counts = np.array([n for _, n in marginal])
        sqrt_masses = np.sqrt(counts / counts.sum())
        gram = (
            _compute_gram_matrix(cells, [level for level, _ in marginal])
            / counts.sum()
            / np.outer(sqrt_masses, sqrt_masses)
        )
        eigvals, eigvecs = np.linalg.eigh(gram - np.outer(sqrt_masses, sqrt_masses))
        inertias = eigvals[::-1][: len(DIMENSIONS)]
        eigvecs = eigvecs[:, ::-1][:, : len(DIMENSIONS)]
        standard_coords = eigvecs / sqrt_masses[:, None]
    coords_df = create_local_dataframe(
        spark,
        [(level, n, *coords) for (level, n), coords in zip(marginal, standard_coords)],
        "column_level string, n bigint, dim1 double, dim2 double",
    )
    return coords_df, inertias


def _compute_gram_matrix(cells: DataFrame, levels: list[str]) -> np.ndarray:
    """Sum the outer products of the rows' count vectors, each divided by its row total."""
    level_indices = create_local_dataframe(
        cells.sparkSession, enumerate(levels), "place int, column_level string"
    )
    rows = aggregate(
        cells.join(F.broadcast(level_indices), "column_level"),
        ["row_level"],
        total="sum(n)",
        counts="sort_array(collect_list(struct(place, n)))",
    )
    scaled_counts = "transform(counts.n, n -> n / sqrt(total))"
    vectors = rows.select(
        sparse_vector(len(levels), "counts.place", scaled_counts, VectorUDT())
    )
    return RowMatrix(vectors, numCols=len(levels)).computeGramianMatrix().toArray()


def _axes_by_averaging(cells: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Compute the same result as ``_axes_from_gram`` by subspace iteration.

    No levels are collected to the driver. Each averaging step shrinks the minor axes relative to
    the leading ones, so the inertias converge.
    """
    init_exprs = {
        axis: f"xxhash64(column_level, '{axis}') / {2**63}D" for axis in _CANDIDATE_AXES
    }
    standard_coords = derive(
        aggregate(cells, ["column_level"], n="sum(n)"), **init_exprs
    )
    previous_inertias = np.zeros(len(DIMENSIONS))
    inertias = np.full(len(DIMENSIONS), np.inf)
    while np.abs(inertias - previous_inertias).max() > _CONVERGENCE_TOLERANCE:
        row_coords = _average_coordinates(
            cells, standard_coords, "column_level", "row_level", _CANDIDATE_AXES
        )
        column_coords = materialize(
            _average_coordinates(
                cells, row_coords, "row_level", "column_level", _CANDIDATE_AXES
            )
        )
        previous_inertias = inertias
        standard_coords, inertias = _orthonormalize(column_coords)
    return (
        project(
            standard_coords,
            ["column_level", "n"],
            **dict(zip(DIMENSIONS, _CANDIDATE_AXES)),
        ),
        inertias,
    )


def _orthonormalize(coords: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Whiten the candidate axes (uncorrelated, mean 0, variance 1), highest-variance direction first.

    One round of reciprocal averaging scales a principal axis by its inertia, so the standard
    deviations computed here are the inertias.
    """
    moments = collect_moments(coords, _CANDIDATE_AXES, weight="n").merged()
    variances, directions = np.linalg.eigh(moments.scatter / moments.count)
    stddevs, directions = np.sqrt(variances[::-1].clip(0)), directions[:, ::-1]
    stddevs[stddevs < max(_MIN_INERTIA, 1e-7 * stddevs[0])] = 0
    whitened_exprs = {
        axis: " + ".join(
            f"({source_axis} - {double(mean)}) * {double(weight / stddev if stddev else 0)}"
            for source_axis, mean, weight in zip(
                _CANDIDATE_AXES, moments.means, direction
            )
        )
        for axis, direction, stddev in zip(_CANDIDATE_AXES, directions.T, stddevs)
    }
    return (
        project(coords, ["column_level", "n"], **whitened_exprs),
        stddevs[: len(DIMENSIONS)],
    )
