"""1D and 2D histograms. One scan finds the range and another counts; only bin counts are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, project
from tablelab.functions.numbers import all_finite
from tablelab.functions.sql import double, quoted

DEFAULT_BINS = 30


@dataclass(frozen=True)
class _BinAxis:
    """Equal-width bins starting at ``low``. The last bin includes its upper edge."""

    low: float
    width: float
    bins: int

    def bin_of(self, column: str) -> str:
        offset = f"{quoted(column)} - {double(self.low)}"
        return f"int(least(floor(({offset}) / {double(self.width or 1.0)}), {self.bins - 1}))"

    def lower_edge(self, bin_column: str) -> str:
        return f"{double(self.low)} + {quoted(bin_column)} * {double(self.width)}"


def histogram(
    df: DataFrame,
    column: str,
    bins: int = DEFAULT_BINS,
    width: float | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return ``(bin, lower_edge, n)`` for the non-empty bins of a column's finite values.

    Bins start at the minimum. Specify either the number of ``bins`` or their ``width``. ``weight``
    names an optional column of frequency weights.
    """
    if bins < 1 or (width is not None and width <= 0):
        raise ValueError("The number of bins and their width must be positive.")
    finite_df = df.where(all_finite([column]))
    [(low, high)] = _compute_ranges(finite_df, [column])
    if width is None:
        axis = _BinAxis(low, (high - low) / bins, bins)
    else:
        axis = _BinAxis(low, width, max(1, math.ceil((high - low) / width)))
    binned = project(
        finite_df, [], bin=axis.bin_of(column), n=quoted(weight) if weight else "1"
    )
    counts = aggregate(binned, ["bin"], n="sum(n)")
    return project(counts, ["bin"], lower_edge=axis.lower_edge("bin"), n="n")


def standardized_histogram(
    df: DataFrame, column: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the histogram of an integer column, with bin edges expressed as z-scores.

    Bins are assigned with integer arithmetic, so rounding cannot put an edge value in the bin below.
    A column with fewer than two distinct values cannot be standardized and returns no rows.
    """
    values = project(df, [], x=f"bigint({quoted(column)})").where("x IS NOT NULL")
    low, high, mean, stddev = values.selectExpr(
        "min(x)", "max(x)", "avg(x)", "stddev_samp(x)"
    ).first()
    if low == high:
        return project(values.where("false"), [], bin="0", lower_edge="0D", n="0L")
    bin_expr = f"{bins} * (x - {low}) div {high - low}"
    binned = project(values, [], bin=f"int(least({bin_expr}, {bins - 1}))")
    edge_expr = f"({low} + bin * {double(high - low)} / {bins} - {double(mean)}) / {double(stddev)}"
    return project(
        aggregate(binned, ["bin"], n="count(*)"), ["bin"], lower_edge=edge_expr, n="n"
    )


def histogram_2d(df: DataFrame, x: str, y: str, resolution: int) -> DataFrame:
    """Return the bin indices, lower edges and row count ``n`` per non-empty cell of a square grid."""
    finite_df = df.where(all_finite([x, y]))
    axes = {
        column: _BinAxis(low, (high - low) / resolution, resolution)
        for column, (low, high) in zip([x, y], _compute_ranges(finite_df, [x, y]))
    }
    bin_exprs = {f"{column}_bin": axis.bin_of(column) for column, axis in axes.items()}
    edge_exprs = {
        f"{column}_lower": axis.lower_edge(f"{column}_bin")
        for column, axis in axes.items()
    }
    counts = aggregate(
        project(finite_df, [], **bin_exprs), list(bin_exprs), n="count(*)"
    )
    return project(counts, list(bin_exprs), **edge_exprs, n="n")


def _compute_ranges(df: DataFrame, columns: Sequence[str]) -> list[tuple[float, float]]:
    """Return the minimum and maximum of each column, or zeros if the DataFrame is empty."""
    range_exprs = [
        f"array(min({quoted(column)}), max({quoted(column)}))" for column in columns
    ]
    ranges = df.selectExpr(*range_exprs).first()
    return [(float(low or 0), float(high or 0)) for low, high in ranges]
