"""Random sampling, dataset splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from tablelab.frames import derive, project
from tablelab.functions.hashing import unit_hash
from tablelab.functions.sql import double, over, string

DEFAULT_SEED = 42

_SAMPLE_BUCKETS = 64
_ROW_INDEX_MASK = 2**33 - 1


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    One scan assigns each row a random key, and the ``n`` smallest keys are kept. Each task's
    candidates are first reduced in a fixed number of buckets, so the final sort does not grow
    with the number of tasks.
    """
    keyed_df = derive(
        df,
        _lot=f"rand({seed})",
        _heat=f"pmod(spark_partition_id(), {_SAMPLE_BUCKETS})",
        _earlier=f"monotonically_increasing_id() & {_ROW_INDEX_MASK}",
    )
    # Prune before sorting: if the expected number of smaller keys earlier in a row's partition
    # exceeds this threshold, its probability of being sampled is below 1e-20.
    candidates_df = keyed_df.where(f"_lot * _earlier <= {2 * n + 100}")
    ranked_df = derive(candidates_df, _place=f"row_number() {over(['_heat'], '_lot')}")
    return project(
        ranked_df.where(f"_place <= {n}").orderBy("_lot").limit(n), df.columns
    )


def assign_split(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float],
    seed: int = DEFAULT_SEED,
    name: str = "split",
) -> DataFrame:
    """Add the column ``name``, assigning keys to named splits in proportion to ``weights``.

    A row's split depends only on the hash of its key, not on partitioning or other rows.
    Rows with a NULL key get NULL.
    """
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    when_clauses = " ".join(
        f"WHEN _draw < {double(bound / total)} THEN {string(split_name)}"
        for split_name, bound in zip(weights, accumulate(weights.values()))
    )
    hashed_df = df.withColumn("_draw", unit_hash(key, name, seed))
    return derive(hashed_df, **{name: f"CASE {when_clauses} END"}).drop("_draw")


def assign_fold(
    df: DataFrame, key: str, n_folds: int, seed: int = DEFAULT_SEED, name: str = "fold"
) -> DataFrame:
    """Add the column ``name``, hashing keys uniformly into folds 1 to ``n_folds``.

    All folds stay in one table, so holding out a fold is a filter rather than a union of scans.
    """
    if n_folds < 1:
        raise ValueError("At least one fold is needed.")
    hashed_df = df.withColumn("_draw", unit_hash(key, name, seed))
    return derive(hashed_df, **{name: f"int(floor({n_folds} * _draw)) + 1"}).drop(
        "_draw"
    )
