"""Selecting, unpivoting and nesting columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.execution import get_shuffle_partitions
from tablelab.frames import aggregate, project
from tablelab.functions.sql import listed, quoted
from tablelab.operators.ordering import add_running_totals, slice_by_sort

CHUNK_SIZE = 100_000


def columns_starting_with(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``."""
    return [column for column in df.columns if column.startswith(prefix)]


def map_columns(
    df: DataFrame,
    function: Callable[[str], Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace each of ``columns`` (default: all) with ``function(name)``."""
    names = df.columns if columns is None else columns
    return df.withColumns({name: function(name) for name in names})


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot ``columns`` (default: all except ``ids``) to long format, keeping NULL values."""
    value_columns = None if columns is None else list(map(quoted, columns))
    return df.unpivot(list(map(quoted, ids)), value_columns, key, value)


def union_tables(tables: Mapping[str | int, DataFrame], label_column: str) -> DataFrame:
    """Union the tables by name, prepending each row's source label as ``label_column``."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_column), "*") for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def nest(df: DataFrame, columns: Sequence[str], name: str = "data") -> DataFrame:
    """Move ``columns`` into a single struct column."""
    other_columns = [column for column in df.columns if column not in columns]
    return project(df, other_columns, **{name: f"struct({listed(columns)})"})


def unnest(df: DataFrame, column: str = "data") -> DataFrame:
    """Explode an array of structs into one row per struct, repeating the other columns."""
    other_columns = [quoted(name) for name in df.columns if name != column]
    return df.selectExpr(*other_columns, f"inline({quoted(column)})")


def collect_sorted_chunks(
    df: DataFrame, by: Sequence[str], column: str = "data", piece_size: int = CHUNK_SIZE
) -> DataFrame:
    """Collect each group's sorted values, including duplicates, into numbered array chunks.

    Chunking bounds the row size however large the group is. Equal values are run-length encoded
    for the shuffle and expanded only within their chunk.
    """
    value = quoted(column)
    runs_df = aggregate(df, [*by, column], _n="count(*)")
    runs_df = add_running_totals(
        slice_by_sort(runs_df, [*map(quoted, by), value]), by, column, ["_n"]
    )
    start, end = "(_n_so_far - _n)", "_n_so_far"
    chunk_ids = (
        f"sequence({start} div {piece_size} + 1, ({end} - 1) div {piece_size} + 1)"
    )
    chunk_runs_df = project(
        runs_df.selectExpr("*", f"explode({chunk_ids}) AS piece"),
        [*by, "piece", column],
        _copies=f"int(least({end}, piece * {piece_size})"
        f" - greatest({start}, (piece - 1) * {piece_size}))",
    )
    # The encoded runs are small but expand into large arrays. An explicit partition count stops
    # Spark from coalescing them into a few tasks based on their shuffle size.
    chunk_runs_df = chunk_runs_df.repartition(
        get_shuffle_partitions(df.sparkSession), *map(quoted, by), "piece"
    )
    sorted_expr = f"sort_array(collect_list(struct({value} AS item, _copies)))"
    expanded_expr = f"flatten(transform({sorted_expr}, part -> array_repeat(part.item, part._copies)))"
    return aggregate(chunk_runs_df, [*by, "piece"], **{column: expanded_expr})
