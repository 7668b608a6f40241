"""Skew handling: isolate groups that are too large for one task, so only those are split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.frames import aggregate
from tablelab.functions.sql import quoted
from tablelab.workspace import materialize

MAX_SMALL_GROUP = 20_000
MAX_BROADCAST_GROUPS = 200_000


class SizeSplit(NamedTuple):
    """Rows split by group size. ``large`` is None if there are no large groups.

    ``strategy`` is the join hint for a table that has a few rows per large group, such as the
    table of their ``keys``.
    """

    small: DataFrame
    large: DataFrame | None
    strategy: str
    keys: DataFrame | None = None


def split_by_group_size(
    df: DataFrame, by: Sequence[str], column: str | None = None
) -> SizeSplit:
    """Split ``df`` by group size, counting rows (or non-null ``column`` values) in one scan."""
    if not by:
        return SizeSplit(df.where("false"), df, "broadcast")
    sizes_df = aggregate(df, by, _size=f"count({quoted(column) if column else '*'})")
    large_keys_df = materialize(
        sizes_df.where(f"_size > {MAX_SMALL_GROUP}").drop("_size")
    )
    n_large = large_keys_df.count()
    # A sort-merge join lets adaptive query execution split the skewed partitions.
    join_hint = "broadcast" if n_large <= MAX_BROADCAST_GROUPS else "merge"
    if not n_large:
        return SizeSplit(df, None, join_hint)
    small_df = null_safe_join(df, large_keys_df.hint(join_hint), by, "left_anti")
    large_df = null_safe_join(df, large_keys_df.hint(join_hint), by, "left_semi")
    return SizeSplit(small_df, large_df, join_hint, large_keys_df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so NULL matches NULL as it does in GROUP BY."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    return joined_df.drop(*right_aliases.values())
