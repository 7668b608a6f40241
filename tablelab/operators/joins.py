"""Full outer joins that handle skewed join keys.

Spark neither broadcasts nor splits a skewed full outer join automatically, so both are done here.
All shared columns are used as join keys and appear once in the output; NULL keys never match.
Pass the potentially skewed side as ``facts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import get_salt_bucket_count
from tablelab.frames import collect_at_most, derive, project
from tablelab.operators.skew import split_by_group_size
from tablelab.sources.tables import materialize_to_parquet

MAX_BROADCAST_ROWS = 10_000


def natural_full_join(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Full outer join the tables, broadcasting a small ``lookup`` to avoid shuffling ``facts``.

    Falls back to ``salted_full_join`` if ``lookup`` exceeds ``MAX_BROADCAST_ROWS``.
    """
    if collect_at_most(lookup.selectExpr("1"), MAX_BROADCAST_ROWS) is None:
        return salted_full_join(facts, lookup)
    join_keys = _get_join_keys(facts, lookup)
    broadcast_lookup = F.broadcast(lookup)
    matched_keys = (
        project(facts, join_keys)
        .join(broadcast_lookup, join_keys, "left_semi")
        .distinct()
    )
    unmatched = lookup.join(F.broadcast(matched_keys), join_keys, "left_anti")
    return facts.join(broadcast_lookup, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def salted_full_join(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Full outer join two large tables, salting hot keys to distribute their rows across all tasks.

    Only hot keys, identified by row count, are salted, and their lookup rows are replicated for
    every salt. Salts are assigned round-robin, so duplicate rows are distributed too. They are
    materialized before the join, so a retried task sees the same salts.
    """
    join_keys = _get_join_keys(facts, lookup)
    split = split_by_group_size(facts, join_keys)
    if split.large is None:
        return facts.join(lookup, join_keys, "full")
    n_salts = get_salt_bucket_count(facts.sparkSession)
    hot_keys = split.keys.hint(split.strategy)
    round_robin_expr = "monotonically_increasing_id() + spark_partition_id()"
    salted_facts = materialize_to_parquet(
        derive(split.large, _salt=f"int(({round_robin_expr}) % {n_salts})"), "salted"
    )
    hot_lookup = lookup.join(hot_keys, join_keys, "left_semi")
    hot_lookup = hot_lookup.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS _salt"
    )
    salted_join = salted_facts.join(hot_lookup, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
    unsalted_join = split.small.join(
        lookup.join(hot_keys, join_keys, "left_anti"), join_keys, "full"
    )
    return unsalted_join.unionByName(salted_join)


def _get_join_keys(left: DataFrame, right: DataFrame) -> list[str]:
    join_keys = [column for column in left.columns if column in right.columns]
    if not join_keys:
        raise ValueError("The tables share no column to join on.")
    return join_keys
