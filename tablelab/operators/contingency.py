"""Contingency tables for two categorical columns. NULL is treated as the level ``missing``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, collect_at_most, derive, project
from tablelab.functions.sql import over, string, string_literals
from tablelab.operators.levels import level_sql, rank_levels
from tablelab.operators.ordering import RUNNING_FRAME
from tablelab.workspace import materialize

# Maximum number of levels to pivot into columns.
MAX_SHOWN_LEVELS = 10_000


def cell_counts(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return ``(row_level, column_level, n)`` for each non-empty cell, with no cardinality limit."""
    levels = project(df, [], row_level=level_sql(row), column_level=level_sql(column))
    return aggregate(levels, ["row_level", "column_level"], n="count(*)")


def crosstab(df: DataFrame, row: str, column: str) -> DataFrame:
    """Build a wide table with the row levels in ``<row>_<column>`` and a count per column level."""
    cells = materialize(cell_counts(df, row, column))
    return pivot_counts(cells, f"{row}_{column}")


def get_pivot_levels(cells: DataFrame) -> list[str] | None:
    """Return the sorted column levels of ``cell_counts``, or None if there are too many to pivot."""
    rows = collect_at_most(cells.select("column_level").distinct(), MAX_SHOWN_LEVELS)
    return rows and sorted(level for (level,) in rows)


def pivot_counts(
    cells: DataFrame,
    index_column: str,
    levels: Sequence[str] | None = None,
    rest: str | None = None,
) -> DataFrame:
    """Pivot ``cell_counts`` to one column per level, with the row levels in ``index_column``.

    ``levels`` defaults to all observed levels. ``rest`` names an extra column summing unlisted ones.
    """
    if levels is None and (levels := get_pivot_levels(cells)) is None:
        raise ValueError(
            f"Over {MAX_SHOWN_LEVELS} levels cannot be laid out; use cell_counts."
        )
    count_exprs = {
        name: f"sum(if(column_level = {string(level)}, n, 0))"
        for name, level in zip(
            _unique_column_names(levels, taken=[index_column, rest or "", "_row"]),
            levels,
        )
    }
    if rest is not None:
        count_exprs[rest] = (
            f"sum(if(column_level IN ({string_literals(levels)}), 0, n))"
        )
    rows = cells.withColumnRenamed("row_level", "_row")
    pivoted = (
        aggregate(rows, ["_row"], **count_exprs) if count_exprs else rows.select("_row")
    )
    return pivoted.withColumnRenamed("_row", index_column)


def compute_mosaic_tiles(
    df: DataFrame,
    x: str,
    y: str,
    x_order: Sequence[str] = (),
    y_order: Sequence[str] = (),
) -> DataFrame:
    """Compute mosaic plot tiles on the unit square, one per pair of levels.

    A tile's area is its relative frequency. Each level of ``x`` is a bar as wide as its fraction
    of all rows, with the levels of ``y`` stacked within it. Empty cells get zero-height tiles.
    Levels are ordered by ``rank_levels``.
    """
    cells = materialize(cell_counts(df, y, x))
    ranks = rank_levels(
        cells, {"column_level": x_order, "row_level": y_order}, weight="n"
    )
    y_ranks = project(
        ranks.where("variable = 'row_level'"), [], row_level="level", y_rank="rank"
    )
    grid = project(
        ranks.where("variable = 'column_level'"),
        [],
        column_level="level",
        x_rank="rank",
        bar="n",
        x_min="(n_so_far - n) / n_total",
        x_max="n_so_far / n_total",
        y_rank=f"explode(sequence(1, {y_ranks.count()}))",
    )
    tiles = grid.join(y_ranks, "y_rank").join(
        cells, ["column_level", "row_level"], "left"
    )
    stacked = derive(
        tiles.fillna(0, "n"), top=f"sum(n) {over(['x_rank'], 'y_rank', RUNNING_FRAME)}"
    )
    return project(
        stacked,
        [],
        **{y: "row_level", x: "column_level"},
        n="n",
        **{f"{y}_rank": "y_rank", f"{x}_rank": "x_rank"},
        x_min="x_min",
        x_max="x_max",
        y_min="(top - n) / bar",
        y_max="top / bar",
    )


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and the inertia for every pair of columns in a single scan.

    The inertia is the sum of ``n^2 / (row total * column total)`` minus one. Empty cells add
    nothing to that sum, so the tables stay sparse regardless of cardinality.
    """
    pairs = list(combinations(columns, 2))
    if not pairs:
        raise ValueError("At least two columns are needed.")
    pair_structs = ", ".join(
        f"struct({level_sql(x)} AS a, {level_sql(y)} AS b)" for x, y in pairs
    )
    observed = df.selectExpr(
        f"posexplode(array({pair_structs})) AS (pair, cell)"
    ).select("pair", "cell.*")
    cells = aggregate(observed, ["pair", "a", "b"], n="count(*)")
    row_totals = aggregate(cells, ["pair", "a"], row_total="sum(n)")
    column_stats = aggregate(
        cells.join(row_totals, ["pair", "a"]),
        ["pair", "b"],
        column_total="sum(n)",
        row_shares="sum(n / row_total)",
        squares="sum(n / row_total * n)",
    )
    pair_stats = aggregate(
        column_stats,
        ["pair"],
        total="sum(column_total)",
        x_levels="bigint(rint(sum(row_shares)))",
        y_levels="count(*)",
        excess="greatest(sum(squares / column_total) - 1, 0D)",
    )
    return project(
        derive(pair_stats, excess="if(x_levels = 1 OR y_levels = 1, 0D, excess)"),
        [],
        x=f"{_string_array(x for x, _ in pairs)}[pair]",
        y=f"{_string_array(y for _, y in pairs)}[pair]",
        x_levels="x_levels",
        y_levels="y_levels",
        chi_square="excess * total",
        inertia="excess",
    )


def _string_array(values: Iterable[str]) -> str:
    return f"CAST(array({string_literals(values)}) AS array<string>)"


def _unique_column_names(levels: Sequence[str], taken: Sequence[str]) -> list[str]:
    """Convert levels to column names, appending underscores to avoid case-insensitive collisions."""
    names = []
    used = {"", *(name.lower() for name in taken)}
    for name in levels:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names
