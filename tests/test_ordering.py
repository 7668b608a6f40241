"""Tests for order-dependent operators: correctness and handling of skewed groups."""

import math
import random
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tablelab.operators import quantiles, selection, skew
from tablelab.operators.ordering import (
    SLICE,
    add_row_numbers,
    add_running_totals,
    slice_by_sort,
    slice_by_value,
)
from tablelab.operators.ranking import order_by_mean, top_n, top_n_with_heavy_ties
from tablelab.operators.reshape import collect_sorted_chunks, nest, unnest
from tablelab.plans.car_reports import cars_sorted_export
from tests.support import assert_same_rows, final_plan, setting


@pytest.fixture(autouse=True)
def unmerged_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "small", "other"]
    return [
        (rng.choice(groups), rng.choice([5.0, rng.gauss(5, 3)])) for _ in range(900)
    ]


@pytest.fixture
def values(table, rows):
    return table("g string, x double", rows)


def test_rows_are_numbered_across_partitions(values, rows):
    numbered = add_row_numbers(values, [values.x.desc()], "place", start=0).collect()
    assert [row.place for row in numbered] == list(range(len(rows)))
    assert [row.x for row in numbered] == sorted((x for _, x in rows), reverse=True)


def test_slice_by_sort_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr("int(id < 0) AS x")
    sizes = Counter(row[SLICE] for row in slice_by_sort(duplicates_df, ["x"]).collect())
    assert max(sizes.values()) <= 1500


def test_slice_by_value_balances_clustered_values(spark):
    clustered_df = spark.range(8000).selectExpr(
        "if(id = 0, 1e9, 0.5D + id * 1e-12) AS x"
    )
    sizes = Counter(row[SLICE] for row in slice_by_value(clustered_df, "x").collect())
    assert max(sizes.values()) <= 600


def test_running_totals_are_computed_per_group(values, rows):
    counts_df = values.groupBy("g", "x").count()
    totals_df = add_running_totals(
        slice_by_value(counts_df, "x"), ["g"], "x", ["count"]
    )
    expected = []
    for group in {g for g, _ in rows}:
        keys, counts = zip(*sorted(Counter(x for g, x in rows if g == group).items()))
        expected += [
            (group, x, cumsum, sum(counts))
            for x, cumsum in zip(keys, accumulate(counts))
        ]
    assert_same_rows(
        totals_df.select("g", "x", "count_so_far", "count_total"), expected
    )


@pytest.mark.parametrize(
    "largest_small, most_broadcast", [(10_000, 10), (150, 10), (0, 0)]
)
def test_quantiles_are_exact_on_every_path(
    monkeypatch, table, rows, largest_small, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_SMALL_GROUP", largest_small)
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", most_broadcast)
    edge_cases = [
        ("single", -2.0),
        ("none", None),
        ("none", math.nan),
        ("hot", math.inf),
    ]
    probabilities = [0, 0.001, 0.25, 0.5, 0.9, 1]
    expected = [("single", 1, [-2.0] * 6), ("none", 0, None)]
    for group in {g for g, _ in rows}:
        group_values = [x for g, x in rows if g == group]
        expected.append(
            (
                group,
                len(group_values),
                np.quantile(group_values, probabilities).tolist(),
            )
        )
    actual = quantiles.exact_quantiles(
        table("g string, x double", rows + edge_cases), "x", probabilities, ["g"]
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("sketch_size, reach", [(2048, 6.5), (64, 6.5), (200, 0.01)])
def test_selection_is_exact_despite_sketch_error(
    monkeypatch, values, rows, sketch_size, reach
):
    monkeypatch.setattr(selection, "SKETCH_SIZE", sketch_size)
    monkeypatch.setattr(selection, "_REACH", reach)
    sorted_values = sorted(x for _, x in rows)
    ranks = [0, 100, 101, 450, 700, 899]
    actual = selection.order_statistics(values, "x", lambda n: ranks)
    assert actual == (len(rows), {rank: sorted_values[rank] for rank in ranks})


def test_quantiles_of_large_input_take_two_scans(monkeypatch, spark):
    monkeypatch.setattr(selection, "_tally", scan_spy := Mock(wraps=selection._tally))
    actual = quantiles.exact_quantiles(spark.range(3_000_002), "id", [0, 0.25, 0.5, 1])
    assert actual.first().quantiles == [0, 750_000.25, 1_500_000.5, 3_000_001]
    assert scan_spy.call_count == 2


def test_quantiles_interpolate(table):
    actual = quantiles.quantile_rows(table("x int", zip([1, 2, 3, 4, None])), "x")
    assert_same_rows(actual, [(0.25, 1.75), (0.5, 2.5), (0.75, 3.25)])


@pytest.mark.parametrize("operator", [top_n, top_n_with_heavy_ties])
@pytest.mark.parametrize("largest_small", [10_000, 150, 0])
def test_top_n_includes_ties(monkeypatch, values, rows, operator, largest_small):
    monkeypatch.setattr(skew, "MAX_SMALL_GROUP", largest_small)
    ranked = [(g, x, 1 + sum(h == g and y > x for h, y in rows)) for g, x in rows]
    assert_same_rows(
        operator(values, ["g"], "x", 30, "rank"),
        [row for row in ranked if row[2] <= 30],
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_top_n_with_heavy_ties_avoids_partition_skew(spark, by):
    tied_df = spark.range(64_000, numPartitions=16).selectExpr(
        "id", "id < 0 AS g", "int(id < 0) AS x"
    )
    top_df = top_n_with_heavy_ties(tied_df, by, "x", 10, "rank")
    partition_sizes = Counter(top_df.selectExpr("spark_partition_id()").collect())
    assert partition_sizes.total() == 64_000
    assert max(partition_sizes.values()) <= 32_000


def test_top_n_applies_partial_limit_before_shuffle(values):
    plan = final_plan(top_n(values, ["g"], "x", 3, "rank"))
    assert "3, Partial" in plan.split("Exchange")[-1]


def test_order_by_mean_sorts_nulls_last(table):
    incomes_df = table(
        "job string, pay double", [("c", 1.0), ("a", None), ("b", 1.0), ("d", 0.5)]
    )
    assert [
        row.job for row in order_by_mean(incomes_df, "job", "pay").collect()
    ] == list("dbca")


def test_collected_chunks_are_sorted_full_and_lossless(table, rows):
    rows = [*rows, ("hot", None), ("hot", None)]
    chunks_df = collect_sorted_chunks(
        nest(table("g string, x double", rows), ["x"]), ["g"], piece_size=50
    )
    expected = []
    for group in {g for g, _ in rows}:
        group_values = sorted(
            (x for g, x in rows if g == group), key=lambda x: (x is not None, x)
        )
        for chunk_id, start in enumerate(range(0, len(group_values), 50), start=1):
            expected.append(
                (group, chunk_id, [{"x": x} for x in group_values[start : start + 50]])
            )
    assert_same_rows(chunks_df, expected)
    assert_same_rows(unnest(chunks_df).drop("piece"), rows)


def test_exported_files_preserve_sort_order(spark, sample, tmp_path):
    total = cars_sorted_export(spark, sample, str(tmp_path / "cars")).count()
    files = sorted((tmp_path / "cars").glob("part-*"))
    assert len(files) > 1
    assert pd.concat(map(pd.read_parquet, files)).ordinal.tolist() == list(
        range(1, total + 1)
    )
