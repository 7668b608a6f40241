"""Custom-order ranking of categorical levels, for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.frames import aggregate, derive, project
from tablelab.functions.categories import MISSING
from tablelab.functions.sql import quoted, stack_expr, string, string_literals
from tablelab.operators.lookup import join_lookup
from tablelab.operators.ordering import add_running_totals, slice_by_sort
from tablelab.workspace import materialize


def level_sql(column: str) -> str:
    """Return SQL that casts a column to string and replaces NULL with the level ``missing``."""
    return f"coalesce(string({quoted(column)}), {string(MISSING)})"


def rank_levels(
    df: DataFrame, level_orders: Mapping[str, Sequence[str]], weight: str | None = None
) -> DataFrame:
    """Materialize one row per ``level`` of each ``variable`` in ``level_orders``, in a single scan.

    ``rank`` is a 1-based dense rank within each variable: listed levels that occur come first, in
    the given order, followed by all others in code point order. ``n`` is the level's row count,
    ``n_so_far`` the running total by rank, and ``n_total`` the overall total. ``weight`` names an
    optional column of frequency weights.
    """
    unpivot_expr = stack_expr(
        ((column, level_sql(column)) for column in level_orders), "variable", "level"
    )
    unpivoted = df.selectExpr(unpivot_expr, f"{quoted(weight) if weight else 1} AS n")
    level_counts = aggregate(unpivoted, ["variable", "level"], n="sum(n)", one="1L")
    when_clauses = " ".join(
        f"WHEN {string(column)} THEN array_position(array({string_literals(order)}), level)"
        for column, order in level_orders.items()
    )
    sort_key = F.expr(f"nullif(CASE variable {when_clauses} END, 0)").asc_nulls_last()
    sorted_levels = slice_by_sort(level_counts, ["variable", sort_key, "level"])
    running_totals = add_running_totals(
        sorted_levels, ["variable"], "_position", ["n", "one"]
    )
    output_columns = ["variable", "level", "n", "n_so_far", "n_total"]
    return materialize(project(running_totals, output_columns, rank="int(one_so_far)"))


def add_level_ranks(
    df: DataFrame, level_orders: Mapping[str, Sequence[str]], id_column: str
) -> DataFrame:
    """Add ``<column>_rank`` via ``rank_levels`` and fill NULLs for each column in ``level_orders``.

    ``id_column`` names a row identifier, used to salt the join in case the levels are skewed.
    """
    ranks = rank_levels(df, level_orders)
    ranked = derive(df, **{column: level_sql(column) for column in level_orders})
    for column in level_orders:
        column_ranks = ranks.where(F.col("variable") == column).select("level", "rank")
        ranked = join_lookup(
            ranked,
            column_ranks.toDF(column, f"{column}_rank"),
            column,
            spread_by=id_column,
        )
    return ranked
