"""Pearson correlations in long format, with one row per pair of columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame

from tablelab.frames import derive, create_local_dataframe
from tablelab.functions.numbers import all_finite, finite
from tablelab.functions.sql import double, is_finite, quoted, string_literals
from tablelab.operators.moments import Moments, collect_moments

# Twelve columns have at most 4,096 missing-value patterns, and their sums still fit into
# a single codegen function.
_COLUMNS_PER_SCAN = 12


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(x, y, r)`` over the rows where all columns are finite, with 1 on the diagonal.

    Off the diagonal, ``r`` is NULL where either column is constant.
    """
    moments = collect_moments(df.where(all_finite(columns)), columns).merged()
    rows = [
        (x, y, 1.0 if i == j else _pearson(moments, i, j))
        for (i, x), (j, y) in product(enumerate(columns), repeat=2)
    ]
    return create_local_dataframe(df.sparkSession, rows, "x string, y string, r double")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``(x, y, n, r)`` over the ``n`` rows where both are finite; ``r`` is NULL for x = y.

    Rows are aggregated once per missing-value pattern instead of once per pair. Each pair then
    merges the sums of the patterns that contain both its columns. If a pair's values are far from
    the origin of those sums relative to their spread, it is recomputed around its own means to
    avoid precision loss.
    """
    results, imprecise_pairs = {}, {}
    for batch in _batch_columns(list(columns)):
        values = df.select(*map(finite, batch)).toDF(*batch)
        presence_bits = [
            f"if({quoted(c)} IS NULL, 0, {1 << index})" for index, c in enumerate(batch)
        ]
        pattern_moments = collect_moments(
            derive(values, _present=" + ".join(presence_bits)), batch, ["_present"]
        )
        for (i, x), (j, y) in combinations_with_replacement(enumerate(batch), 2):
            moments = pattern_moments.merged(present=[i, j])
            results[x, y] = results[y, x] = (
                moments.count,
                None if i == j else _pearson(moments, i, j),
            )
            if i != j and (moments.is_imprecise(i) or moments.is_imprecise(j)):
                imprecise_pairs[x, y] = moments.means[[i, j]]
    for (x, y), r in zip(imprecise_pairs, _centred_correlations(df, imprecise_pairs)):
        results[x, y] = results[y, x] = (results[x, y][0], r)
    rows = [(x, y, *results[x, y]) for x, y in product(columns, repeat=2)]
    return create_local_dataframe(
        df.sparkSession, rows, "x string, y string, n bigint, r double"
    )


def lower_triangle(correlations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to the pairs in which ``x`` comes after ``y`` in ``columns``."""
    order = f"array({string_literals(columns)})"
    return correlations.where(
        f"array_position({order}, x) > array_position({order}, y)"
    )


def _batch_columns(columns: list[str]) -> Iterator[list[str]]:
    """Yield column batches that each fit in one scan and together cover every pair."""
    if len(columns) <= _COLUMNS_PER_SCAN:
        yield columns
        return
    block_size = _COLUMNS_PER_SCAN // 2
    blocks = [
        columns[start : start + block_size]
        for start in range(0, len(columns), block_size)
    ]
    for first, second in combinations(blocks, 2):
        yield first + second


def _centred_correlations(
    df: DataFrame, means_by_pair: Mapping[tuple[str, str], Sequence[float]]
) -> Sequence[float | None]:
    """Correlate each mean-centred pair in one scan. A column is constant if its min equals its max."""
    corr_exprs = []
    for pair, means in means_by_pair.items():
        both_finite = " AND ".join(
            is_finite(f"double({quoted(column)})") for column in pair
        )
        x, y = (
            f"if({both_finite}, {quoted(c)} - {double(mean)}, NULL)"
            for c, mean in zip(pair, means)
        )
        r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        corr_exprs.append(f"if(min({x}) < max({x}) AND min({y}) < max({y}), {r}, NULL)")
    correlations = df.selectExpr(*corr_exprs).first() if corr_exprs else ()
    return [r and max(-1.0, min(1.0, r)) for r in correlations]


def _pearson(moments: Moments, i: int, j: int) -> float | None:
    scatter = moments.scatter
    denominator = math.sqrt(scatter[i, i]) * math.sqrt(scatter[j, j])
    return max(-1.0, min(1.0, scatter[i, j] / denominator)) if denominator else None
