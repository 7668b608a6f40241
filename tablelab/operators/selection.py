"""Exact order statistics of a column, computed without sorting or shuffling it.

Each scan counts the values below a range and sketches those inside it. The sketch then narrows
the range by a factor of about 2,500 (after Munro and Paterson, 1980). Once a range has fewer values
than the sketch's capacity, the sketch is exact. Two scans handle 80 million rows, and three handle
200 billion. An inaccurate sketch causes extra scans but never affects the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablelab.frames import project
from tablelab.functions.numbers import all_finite
from tablelab.functions.sql import double, quoted
from tablelab.operators.sketches import (
    aggregate_in_two_stages,
    quantile_sketch,
    read_quantiles,
)

SKETCH_SIZE = 32_768
# Divided by the sketch size, gives the margin on each side of a rank: five standard errors.
_REACH = 6.5


class _Range(NamedTuple):
    """An open interval of values."""

    low: float = -math.inf
    high: float = math.inf


class _RangeStats(NamedTuple):
    """Counts of values ``<`` and ``<=`` each bound of a range, and a sketch of those inside it."""

    below_low: int
    up_to_low: int
    below_high: int
    up_to_high: int
    sketch: bytes


def order_statistics(
    df: DataFrame, column: str, get_ranks: Callable[[int], Iterable[int]]
) -> tuple[int, dict[int, float]]:
    """Return the finite value count ``n`` and the value at each 0-based rank in ``get_ranks(n)``."""
    values = project(
        df.where(all_finite([column])), [], x=f"double({quoted(column)}) + 0D"
    )
    [overall_stats] = _tally(values, [_Range()])
    n = overall_stats.up_to_high
    values_by_rank: dict[int, float] = {}
    pending = {_Range(): sorted(set(get_ranks(n))) if n else []}
    range_stats = [overall_stats]
    while pending:
        next_pending = defaultdict(list)
        for (bounds, ranks), stats in zip(pending.items(), range_stats):
            for rank, result in _resolve_ranks(values, bounds, stats, ranks).items():
                if isinstance(result, _Range):
                    next_pending[result].append(rank)
                else:
                    values_by_rank[rank] = result
        pending = next_pending
        range_stats = _tally(values, list(next_pending)) if next_pending else []
    return n, values_by_rank


def _resolve_ranks(
    values: DataFrame, bounds: _Range, stats: _RangeStats, places: Sequence[int]
) -> dict[int, float | _Range]:
    """Map each rank in ``places`` to its value or, if unresolved, to the next range to search."""
    results: dict[int, float | _Range] = {}
    n_in_range = stats.below_high - stats.up_to_low
    relative_ranks = {}
    for rank in places:
        if rank < stats.below_low:
            results[rank] = _Range(high=bounds.low)
        elif rank < stats.up_to_low:
            results[rank] = bounds.low
        elif rank < stats.below_high:
            relative_ranks[rank] = (rank - stats.up_to_low + 0.5) / n_in_range
        elif rank < stats.up_to_high:
            results[rank] = bounds.high
        elif bounds.high < math.inf:
            results[rank] = _Range(low=bounds.high)
        else:
            raise RuntimeError("The table has lost rows since it was first scanned.")
    if n_in_range < SKETCH_SIZE:
        exact_values = read_quantiles(
            values.sparkSession, stats.sketch, relative_ranks.values()
        )
        return results | dict(zip(relative_ranks, exact_values))

    # Adjacent ranks share a search range.
    centres = [relative_ranks.get(rank - 1, p) for rank, p in relative_ranks.items()]
    margin = _REACH / SKETCH_SIZE
    endpoints = [
        p
        for centre in centres
        for p in (max(centre - margin, 0), min(centre + margin, 1))
    ]
    cuts = read_quantiles(values.sparkSession, stats.sketch, endpoints)
    return results | dict(zip(relative_ranks, map(_Range, cuts[::2], cuts[1::2])))


def _tally(values: DataFrame, ranges: Sequence[_Range]) -> list[_RangeStats]:
    aggregates = []
    for low, high in (map(double, bounds) for bounds in ranges):
        for condition in (f"x < {low}", f"x <= {low}", f"x < {high}", f"x <= {high}"):
            aggregates.append((f"count_if({condition})", "coalesce(sum({}), 0)"))
        in_range_expr = f"if(x > {low} AND x < {high}, x, NULL)"
        aggregates.append(quantile_sketch(in_range_expr, SKETCH_SIZE))
    named_aggregates = {f"_{index}": pair for index, pair in enumerate(aggregates)}
    row = aggregate_in_two_stages(values, [], named_aggregates).first()
    return [_RangeStats(*fields) for fields in batched(row, len(_RangeStats._fields))]
