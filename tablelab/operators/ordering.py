"""Row numbers and running totals that never send a whole table or group through one task.

A standard window sorts each group in a single task. These operators first range-partition the
rows into slices of roughly equal size. Each slice is processed independently, and only its
total is propagated to later slices as an offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame

from tablelab.execution import get_salt_bucket_count
from tablelab.frames import aggregate, derive, project
from tablelab.functions.sql import over, quoted
from tablelab.operators.sketches import compute_quantile_cuts
from tablelab.workspace import materialize

SLICE = "_slice"
RUNNING_FRAME = "ROWS UNBOUNDED PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Many small slices spread more evenly across hash partitions and are quick to sort.
_ROWS_PER_SLICE = 4096
MAX_SLICES = 16_384


def slice_by_value(df: DataFrame, column: str) -> DataFrame:
    """Bucket a column of finite doubles into an ascending ``SLICE`` index, using one scan.

    Slice boundaries are approximate quantiles. They affect load balancing but never the
    result. Equal values share a slice, so aggregate them before sorting it.
    """
    min_slices = get_salt_bucket_count(df.sparkSession)
    cuts = compute_quantile_cuts(
        df, column, lambda n: min(max(min_slices, n // _ROWS_PER_SLICE), MAX_SLICES)
    )
    splits = [-math.inf, *(cuts or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol=SLICE).transform(df)


def slice_by_sort(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort by arbitrary keys and add ``SLICE`` and a ``_position`` that increments within a slice.

    Ties are broken by source partition ID, so heavily duplicated keys are spread across slices
    like any other rows. The result is materialized to keep slice assignments stable.
    """
    tagged_df = derive(df, _source="spark_partition_id()")
    sorted_df = tagged_df.orderBy(*sort_keys, "_source").drop("_source")
    position_exprs = {
        SLICE: "spark_partition_id()",
        "_position": "monotonically_increasing_id()",
    }
    return materialize(derive(sorted_df, **position_exprs))


def add_row_numbers(
    df: DataFrame, sort_keys: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Sort ``df`` and number its rows from ``start``. Output partitions follow the sort order."""
    sliced_df = slice_by_sort(df, sort_keys)
    slice_stats = sorted(
        aggregate(sliced_df, [SLICE], first="min(_position)", n="count(*)").collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE] + 1 if slice_stats else 1)
    for index, first_position, n in slice_stats:
        offsets[index] = start - first_position
        start += n
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"
    return project(sliced_df, df.columns, **{name: f"_position + {offset_expr}"})


def slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per group and slice, adding ``<measure>_before`` and ``<measure>_total``."""
    sums_df = aggregate(
        sliced_df, [*by, SLICE], **{m: f"sum({quoted(m)})" for m in measures}
    )
    offset_exprs = {}
    for measure in measures:
        name = quoted(measure)
        offset_exprs[f"{measure}_before"] = (
            f"sum({name}) {over(by, SLICE, RUNNING_FRAME)} - {name}"
        )
        offset_exprs[f"{measure}_total"] = (
            f"sum({name}) {over(by, SLICE, UNBOUNDED_FRAME)}"
        )
    return derive(sums_df, **offset_exprs)


def add_running_totals(
    sliced_df: DataFrame, by: Sequence[str], sort_key: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_so_far``, in ascending ``sort_key`` order, and ``<measure>_total`` per group.

    Each slice gets an extra leading row holding the totals of the preceding slices.
    This avoids a join and preserves groups with NULL keys.
    """
    offsets_df = project(
        slice_offsets(sliced_df, by, measures),
        [*by, SLICE, *(f"{measure}_total" for measure in measures)],
        _carried="true",
        **{measure: quoted(f"{measure}_before") for measure in measures},
    )
    window = over(
        [SLICE, *by], f"_carried NULLS LAST, {quoted(sort_key)}", RUNNING_FRAME
    )
    total_exprs = {}
    for measure in measures:
        total_exprs[f"{measure}_so_far"] = f"sum({quoted(measure)}) {window}"
        total_exprs[f"{measure}_total"] = (
            f"first({quoted(f'{measure}_total')}) {window}"
        )
    combined_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True)
    return (
        derive(combined_df, **total_exprs)
        .where("_carried IS NULL")
        .drop("_carried", SLICE)
    )
