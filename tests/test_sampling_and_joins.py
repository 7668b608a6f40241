from collections import Counter

import pytest

from tablelab.operators import joins, skew
from tablelab.operators.lookup import join_lookup
from tablelab.operators.sampling import assign_fold, assign_split, sample_rows
from tests.support import assert_same_rows, final_plan, setting


def test_sampling_is_uniform_across_skewed_partitions(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=1).union(
        spark.range(90_000, 100_000, numPartitions=9)
    )
    sampled_ids = {row.id for row in sample_rows(skewed_df, 1000).collect()}
    assert len(sampled_ids) == 1000
    assert Counter(key // 10_000 for key in sampled_ids) == pytest.approx(
        dict.fromkeys(range(10), 100), abs=40
    )


def test_sample_larger_than_input_returns_all_rows(spark):
    assert_same_rows(sample_rows(spark.range(7), 100), zip(range(7)))


def test_split_assignment_is_deterministic_per_key(spark):
    weights = {"a": 3, "b": 0, "c": 1}
    splits = dict(assign_split(spark.range(4000), "id", weights).collect())
    subset_splits = dict(
        assign_split(spark.range(0, 4000, 7).repartition(3), "id", weights).collect()
    )
    assert subset_splits.items() <= splits.items()
    assert Counter(splits.values()) == pytest.approx({"a": 3000, "c": 1000}, abs=120)
    assert (
        dict(assign_split(spark.range(4000), "id", weights, seed=1).collect()) != splits
    )


def test_folds_are_balanced_within_split_using_same_seed(spark):
    train_df = assign_split(spark.range(5000), "id", {"in": 0.8, "out": 0.2}).where(
        "split = 'in'"
    )
    sizes = Counter(row.fold for row in assign_fold(train_df, "id", 10).collect())
    assert sizes == pytest.approx(dict.fromkeys(range(1, 11), 400), abs=80)


@pytest.mark.parametrize("most_broadcast, small_group", [(100, 100), (0, 100), (0, 1)])
def test_natural_full_join_matches_builtin_join(
    monkeypatch, table, most_broadcast, small_group
):
    monkeypatch.setattr(skew, "MAX_SMALL_GROUP", small_group)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", most_broadcast)
    fact_df = table(
        "k int, a int", [(1, 0), (None, 0), (None, 0), *((2, a % 9) for a in range(20))]
    )
    lookup_df = table("k int, b int", [(2, 1), (2, 2), (3, 3), (3, 3), (None, 4)])
    assert_same_rows(
        joins.natural_full_join(fact_df, lookup_df),
        fact_df.join(lookup_df, "k", "full").collect(),
    )


def test_small_lookup_avoids_sort_merge_join(spark, table):
    joined_df = joins.natural_full_join(
        spark.range(1000), table("id bigint, b int", [(1, 1), (-1, 2)])
    )
    assert "SortMergeJoin" not in final_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_salting_distributes_hot_key_with_duplicate_rows(spark, hot_key):
    fact_df = spark.range(40_000).selectExpr(
        f"if(id > 10, {hot_key}, id) AS k", "7 AS a"
    )
    lookup_df = spark.range(50).selectExpr("id AS k", "id AS b")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_ids = (
            joins.salted_full_join(fact_df, lookup_df)
            .selectExpr("spark_partition_id()")
            .collect()
        )
    assert len(partition_ids) == fact_df.join(lookup_df, "k", "full").count()
    assert max(Counter(partition_ids).values()) < 0.6 * len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
@pytest.mark.parametrize(
    "most_bytes, spread_by", [(1000, "id"), (100, None), (100, "id")]
)
def test_lookup_is_broadcast_only_if_small(
    monkeypatch, spark, table, most_bytes, spread_by, how
):
    monkeypatch.setattr("tablelab.operators.lookup.MAX_BROADCAST_BYTES", most_bytes)
    fact_df = spark.range(400).selectExpr("if(id < 9, nullif(id, 0), 1) AS k", "id")
    lookup_df = table(
        "k long, names array<string>", [(1, ["a" * 99]), (2, None), (77, [])]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = join_lookup(fact_df, lookup_df, "k", how, spread_by)
        assert ("Broadcast" in final_plan(joined_df)) == (most_bytes == 1000)
    assert_same_rows(joined_df, fact_df.join(lookup_df, "k", how).collect())


def test_large_lookup_join_distributes_hot_key(monkeypatch, spark):
    monkeypatch.setattr("tablelab.operators.lookup.MAX_BROADCAST_BYTES", 0)
    fact_df = spark.range(0, 4000, 1, 1).selectExpr("id div 9999 AS k", "id")
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", 16),
    ):
        joined_df = join_lookup(
            fact_df,
            spark.range(5).selectExpr("id AS k", "id AS b"),
            "k",
            spread_by="id",
        )
        partition_sizes = Counter(
            joined_df.selectExpr("spark_partition_id()", "b").collect()
        )
    assert max(partition_sizes.values()) < 0.35 * partition_sizes.total()
