"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here, only small
groups are sorted in full. For large groups, rows are counted per slice of the value range, and
only the few slices containing a target rank are shuffled and sorted. Ungrouped quantiles do not
shuffle any input rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, derive, create_local_dataframe, project
from tablelab.functions.numbers import finite
from tablelab.functions.sql import double, double_array_literal, over, quoted
from tablelab.operators.ordering import (
    SLICE,
    RUNNING_FRAME,
    slice_by_value,
    slice_offsets,
)
from tablelab.operators.selection import order_statistics
from tablelab.operators.skew import null_safe_join, split_by_group_size

QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's finite value count ``n`` and ``quantiles`` array (NULL if ``n`` is 0).

    The p-quantile interpolates linearly at position ``p * (n - 1)`` of the sorted values.
    """
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Probabilities between 0 and 1 are needed.")
    if not by:
        return _overall_quantiles(df, column, probabilities)
    positions = [f"({double(p)} * (_n_total - 1))" for p in probabilities]
    values_df = df.select(*map(quoted, by), finite(column).alias("_value"))
    interpolation_expr = "transform(_around, q -> q.low + q.part * (q.high - q.low))"
    return project(
        _neighbours_per_group(values_df, positions, by),
        by,
        n="_n_total",
        quantiles=f"CASE WHEN n > 0 THEN {interpolation_expr} END",
    )


def quantile_rows(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return exact quantiles in ``<column>_percentile``, with one row per group and ``p``."""
    pairs_expr = f"arrays_zip({double_array_literal(probabilities)}, coalesce(quantiles, array()))"
    return exact_quantiles(df, column, probabilities, by).selectExpr(
        *map(quoted, by),
        f"inline({pairs_expr}) AS (p, {quoted(f'{column}_percentile')})",
    )


def _overall_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> DataFrame:
    def get_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(position: float) -> float:
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        return low + position % 1 * (high - low)

    n, values = order_statistics(df, column, get_ranks)
    quantiles = [interpolate(p * (n - 1)) for p in probabilities] if n else None
    return create_local_dataframe(
        df.sparkSession, [(n, quantiles)], "n bigint, quantiles array<double>"
    )


def _neighbours_per_group(
    df: DataFrame, positions: list[str], by: Sequence[str]
) -> DataFrame:
    small_df, large_df, join_hint, _ = split_by_group_size(df, by, "_value")
    neighbours_df = _neighbours_by_sorting(small_df, positions, by)
    if large_df is None:
        return neighbours_df
    return neighbours_df.unionByName(
        _neighbours_by_slicing(large_df, positions, by, join_hint)
    )


def _neighbours_by_sorting(
    df: DataFrame, positions: list[str], by: Sequence[str]
) -> DataFrame:
    """Return each group's value count and the two values bracketing each position."""
    sorted_expr = "sort_array(collect_list(_value))"
    grouped_df = aggregate(df, by, _n_total="count(_value)", _all=sorted_expr)
    neighbour_structs = ", ".join(
        f"struct(get(_all, int(floor({position}))) AS low,"
        f" get(_all, int(ceil({position}))) AS high,"
        f" {position} - floor({position}) AS part)"
        for position in positions
    )
    return project(grouped_df, [*by, "_n_total"], _around=f"array({neighbour_structs})")


def _neighbours_by_slicing(
    df: DataFrame, positions: list[str], by: Sequence[str], join_hint: str
) -> DataFrame:
    """Return each large group's value count and the two values bracketing each position.

    The right side of the join has at most two rows per group and position.
    """
    sliced_df = derive(
        slice_by_value(df.where("_value IS NOT NULL"), "_value"), _n="1L"
    )
    contains_target_rank = " OR ".join(
        f"(ceil({position}) >= _n_before AND floor({position}) < _n_before + _n)"
        for position in positions
    )
    keys = [SLICE, *by]
    target_slices_df = (
        slice_offsets(sliced_df, by, ["_n"]).where(contains_target_rank).drop("_n")
    )
    candidates_df = null_safe_join(sliced_df, target_slices_df.hint(join_hint), keys)
    counts_df = aggregate(
        candidates_df, [*keys, "_value", "_n_before", "_n_total"], _n="sum(_n)"
    )
    ranked_df = derive(
        counts_df, _reach=f"_n_before + sum(_n) {over(keys, '_value', RUNNING_FRAME)}"
    )
    neighbour_structs = ", ".join(
        f"struct(min(_value) FILTER (WHERE _reach > floor({position})) AS low,"
        f" min(_value) FILTER (WHERE _reach > ceil({position})) AS high,"
        f" max({position} - floor({position})) AS part)"
        for position in positions
    )
    return aggregate(
        ranked_df, by, _n_total="max(_n_total)", _around=f"array({neighbour_structs})"
    )
