"""Top-N rows per group, and categorical levels ranked by a measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import get_salt_bucket_count
from tablelab.frames import aggregate, derive, project
from tablelab.functions.numbers import all_finite, finite
from tablelab.functions.sql import over, quoted
from tablelab.operators.ordering import add_row_numbers
from tablelab.operators.skew import null_safe_join, split_by_group_size
from tablelab.workspace import materialize


def top_n(df: DataFrame, by: Sequence[str], value: str, n: int, name: str) -> DataFrame:
    """Return the top ``n`` rows per group by finite ``value``, including ties.

    Spark applies the rank limit inside each task before the shuffle, so a group of any size
    shuffles only ``n`` rows per task, plus ties. If ties may make up a large part of the
    table, use ``top_n_with_heavy_ties``.
    """
    rank_expr = f"rank() {over(by, f'{quoted(value)} DESC')}"
    return derive(df.where(all_finite([value])), **{name: rank_expr}).where(
        f"{quoted(name)} <= {n}"
    )


def top_n_with_heavy_ties(
    df: DataFrame, by: Sequence[str], value: str, n: int, name: str
) -> DataFrame:
    """Return the same rows as ``top_n``, salting large groups to spread ties across tasks."""
    small_df, large_df, *_ = split_by_group_size(df, by, value)
    top_df = top_n(small_df, by, value, n, name)
    if large_df is None:
        return top_df
    return top_df.unionByName(_top_n_salted(large_df, by, value, n, name))


def order_by_mean(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rank levels by the ascending mean of their finite values, as ``(column, n, mean, place)``.

    Levels without values sort last, and ties are broken by the level itself.
    """
    levels_df = aggregate(
        df.withColumn("_value", finite(value)),
        [column],
        n="count(_value)",
        mean="avg(_value)",
    )
    ranked_df = add_row_numbers(
        levels_df, [F.asc_nulls_last("mean"), quoted(column)], "place"
    )
    return derive(ranked_df, place="int(place)")


def _top_n_salted(
    df: DataFrame, by: Sequence[str], value: str, n: int, name: str
) -> DataFrame:
    """Compute the top ``n`` rows per group from the top ``n`` candidates of each salt bucket.

    Group-wide ranks are derived from candidate counts per value and joined back on the salted key.
    """
    salted_df = derive(
        df,
        _heat=f"pmod(spark_partition_id(), {get_salt_bucket_count(df.sparkSession)})",
    )
    candidates_df = materialize(
        top_n(salted_df, [*by, "_heat"], value, n, name).drop(name)
    )
    keys = [*by, "_heat", value]
    descending = f"{quoted(value)} DESC"
    n_at_or_above = f"sum(_n) {over(by, descending, 'RANGE UNBOUNDED PRECEDING')}"
    n_tied = f"sum(_n) {over(by, descending, 'RANGE CURRENT ROW')}"
    ranks_df = project(
        aggregate(candidates_df, keys, _n="count(*)"),
        keys,
        _above=f"{n_at_or_above} - {n_tied}",
    )
    top_df = null_safe_join(candidates_df, ranks_df.where(f"_above < {n}"), keys)
    return project(top_df, df.columns, **{name: "int(_above) + 1"})
