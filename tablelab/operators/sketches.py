"""Sketch-based approximate aggregations that use a single scan and bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.frames import aggregate, create_local_dataframe, project
from tablelab.functions.numbers import finite
from tablelab.functions.sql import double, double_array_literal, quoted, stack_expr

# Each scan task builds a sketch of up to a megabyte. These are first merged into this many
# groups, so the input to the final merge is bounded regardless of the number of tasks.
_MERGE_GROUPS = 256

# A KLL sketch of this size has a rank error of about 0.00014 (one standard deviation).
_QUANTILE_SKETCH_SIZE = 8192
# A HyperLogLog sketch with 2^14 registers has an error of about 0.8% (one standard deviation).
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch has an error of at most this factor * item count / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def aggregate_in_two_stages(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute one column per ``(partial, merge)`` pair of SQL aggregate expressions.

    In the merge expression, ``{}`` is a placeholder for the partial result column.
    """
    partials_df = aggregate(
        df.selectExpr(
            "*", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS _merge_group"
        ),
        [*by, "_merge_group"],
        **{name: partial for name, (partial, _) in aggregates.items()},
    )
    merge_exprs = {
        name: merge.format(quoted(name)) for name, (_, merge) in aggregates.items()
    }
    return aggregate(partials_df, by, **merge_exprs)


def quantile_sketch(
    expression: str, size: int = _QUANTILE_SKETCH_SIZE
) -> tuple[str, str]:
    """Build partial and merge SQL for a KLL sketch (Karnin et al., 2016) of a double expression."""
    return (
        f"kll_sketch_agg_double({expression}, {size})",
        f"kll_merge_agg_double({{}}, {size})",
    )


def quantile_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each column's finite values into one quantile sketch per group."""
    finite_df = df.withColumns({column: finite(column) for column in columns})
    return aggregate_in_two_stages(
        finite_df, by, {c: quantile_sketch(quoted(c)) for c in columns}
    )


def sketch_count(sketch: str) -> str:
    """Build SQL for the exact number of values added to a quantile sketch."""
    return f"coalesce(kll_sketch_get_n_double({quoted(sketch)}), 0)"


def sketch_quantiles(sketch: str, probabilities: Iterable[float]) -> str:
    """Build SQL for an array of a sketch's approximate quantiles, empty if the sketch is empty."""
    quantiles_expr = f"kll_sketch_get_quantile_double({quoted(sketch)}, {double_array_literal(probabilities)})"
    return f"if({sketch_count(sketch)} > 0, {quantiles_expr}, array())"


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``(measure, p, n, estimate)`` per column and probability; ``n`` counts finite values."""
    unpivot_expr = stack_expr(zip(columns, map(quoted, columns)), "measure", "sketch")
    estimates_expr = sketch_quantiles("sketch", probabilities)
    estimates_df = (
        quantile_sketches(df, columns)
        .selectExpr(unpivot_expr)
        .selectExpr(
            "measure", f"{sketch_count('sketch')} AS n", f"{estimates_expr} AS found"
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({double_array_literal(probabilities)}, found)) AS (p, estimate)",
        )
    )
    return project(estimates_df, ["measure", "p", "n", "estimate"])


def read_quantiles(
    spark: SparkSession, sketch: bytes, probabilities: Collection[float]
) -> list[float]:
    """Read quantiles from a collected sketch. Spark evaluates this without launching a job."""
    if not probabilities:
        return []
    sketch_df = create_local_dataframe(spark, [(sketch,)], "sketch binary")
    return sketch_df.selectExpr(sketch_quantiles("sketch", probabilities)).first()[0]


def compute_quantile_cuts(
    df: DataFrame, column: str, get_bucket_count: Callable[[int], int]
) -> list[float]:
    """Return sorted, distinct cut points that split a column into roughly equal-sized buckets.

    ``get_bucket_count(n)`` gives the target number of buckets for ``n`` finite values.
    """
    sketches_df = quantile_sketches(df, [column])
    sketch, n = sketches_df.selectExpr(quoted(column), sketch_count(column)).first()
    n_buckets = get_bucket_count(n)
    probabilities = [index / n_buckets for index in range(1, n_buckets)]
    return sorted(set(read_quantiles(df.sparkSession, sketch, probabilities)))


def approximate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct non-null values per column, as ``(subject, estimate)``."""
    # Hash the values first because the sketch ignores empty strings.
    hash_exprs = {
        c: f"if({quoted(c)} IS NULL, NULL, xxhash64({quoted(c)}))" for c in columns
    }
    aggregates = {
        column: (
            f"hll_sketch_agg({hash_expr}, {_DISTINCT_SKETCH_BITS})",
            "hll_union_agg({})",
        )
        for column, hash_expr in hash_exprs.items()
    }
    sketches_df = aggregate_in_two_stages(df, [], aggregates)
    estimates = [
        (column, f"hll_sketch_estimate({quoted(column)})") for column in columns
    ]
    return sketches_df.selectExpr(stack_expr(estimates, "subject", "estimate"))


def frequent_items(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return ``(column, estimate, n_total)`` for values with an estimated share >= ``min_share``.

    Every estimate is within ``error * n_total`` of the true count. NULL is not counted.
    """
    if not 0 < error < min_share:
        raise ValueError("The error must be positive and smaller than the share.")
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    max_items = math.ceil(1 / (min_share - error))
    sketch_exprs = (
        f"approx_top_k_accumulate({quoted(column)}, {capacity})",
        f"approx_top_k_combine({{}}, {capacity})",
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    items_df = project(df.where(f"{quoted(column)} IS NOT NULL"), [column], _all="true")
    merged_df = aggregate_in_two_stages(
        items_df, ["_all"], {"sketch": sketch_exprs, "n_total": ("count(*)", "sum({})")}
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items})) AS ({quoted(column)}, estimate)",
        "n_total",
    ).where(f"estimate >= {double(min_share)} * n_total")
