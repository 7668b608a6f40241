import math

import numpy as np
import pandas as pd
import pytest

from tablelab.operators import contingency, correspondence, lookup, thinned_roc
from tablelab.operators.binning import histogram
from tablelab.operators.classification import (
    area_under_roc,
    select_valid_predictions,
    roc_curve,
)
from tablelab.operators.correlation import correlation_matrix, pairwise_correlations
from tablelab.operators.levels import add_level_ranks
from tablelab.operators.sketches import approximate_quantiles, frequent_items
from tablelab.plans import scores, scores_sql
from tablelab.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    query_to_pandas,
    to_pandas,
    pairwise_auc,
    svd_correspondence,
)


def assert_close_polyline(
    approx_roc, exact_roc, max_distance=0.002, auc_tolerance=0.0005
):
    assert len(approx_roc) <= 2000
    assert approx_roc.point.tolist() == list(range(len(approx_roc)))
    approx_points = approx_roc[["fpr", "tpr"]].to_numpy()
    exact_points = exact_roc[["fpr", "tpr"]].to_numpy()
    assert approx_points[[0, -1]].tolist() == [[0, 0], [1, 1]]
    assert set(map(tuple, approx_points)) <= set(map(tuple, exact_points))
    interpolated_fpr = np.interp(
        exact_points.sum(axis=1), approx_points.sum(axis=1), approx_points[:, 0]
    )
    assert (
        np.abs(interpolated_fpr - exact_points[:, 0]).max() * math.sqrt(2)
        <= max_distance
    )
    assert approx_roc.auc.unique() == pytest.approx(
        [np.trapezoid(approx_roc.tpr, approx_roc.fpr)]
    )
    assert approx_roc.auc.iloc[0] == pytest.approx(
        np.trapezoid(exact_roc.tpr, exact_roc.fpr), abs=auc_tolerance
    )


def test_histogram_includes_maximum_in_last_bin(spark):
    bins = histogram(spark.range(11), "id", bins=5)
    assert_same_rows(
        bins, [(0, 0.0, 2), (1, 2.0, 2), (2, 4.0, 2), (3, 6.0, 2), (4, 8.0, 3)]
    )
    assert_same_rows(
        histogram(spark.range(7), "id", width=3), [(0, 0.0, 3), (1, 3.0, 4)]
    )


def test_correlations_are_numerically_stable_with_large_offset(spark):
    base_df = pd.DataFrame(
        np.random.default_rng(1).integers(0, 50, (500, 2)), columns=["a", "b"]
    )
    actual = correlation_matrix(spark.createDataFrame(base_df + 1e12), ["a", "b"])
    assert actual.where("x < y").first().r == pytest.approx(
        base_df.a.corr(base_df.b), abs=1e-12
    )


def test_pairwise_correlation_ignores_outlier_in_incomplete_row(table):
    rows = [(float(i), float(i * i), 1.0) for i in range(20)] + [(1e15, None, 1.0)]
    actual = pairwise_correlations(
        table("a double, b double, c double", rows), ["a", "b", "c"]
    )
    expected = np.corrcoef(np.arange(20), np.arange(20) ** 2)[0, 1]
    assert actual.where("x = 'a' AND y = 'b'").first().r == pytest.approx(expected)


def test_pair_with_large_offset_is_not_treated_as_constant(table):
    rows = [(1e6 + i, float(i)) for i in range(20)] + [(0.0, None)] * 20
    actual = pairwise_correlations(table("a double, b double", rows), ["a", "b"])
    assert_same_rows(actual.where("x < y"), [("a", "b", 20, 1.0)])


def test_blockwise_correlations_of_wide_table_match_pandas(spark):
    rng = np.random.default_rng(2)
    df = pd.DataFrame(rng.normal(size=(60, 14)), columns=[f"c.{i}" for i in range(14)])
    df = df.mask(rng.random(df.shape) < 0.2)
    corr = df.corr()
    pair_counts = df.notna().astype(int).T @ df.notna().astype(int)
    expected = [
        (x, y, int(pair_counts[x][y]), None if x == y else corr[x][y])
        for x in df
        for y in df
    ]
    assert_same_rows(
        pairwise_correlations(spark.createDataFrame(df), list(df)), expected
    )


def test_correlation_is_null_when_column_is_constant_within_pair(table):
    rows = [(0.1, float(y)) for y in range(50)] + [(7.0, None)]
    actual = pairwise_correlations(table("a double, b double", rows), ["a", "b"])
    assert actual.where("x < y").collect() == [("a", "b", 50, None)]


def test_crosstab_column_names_are_unique(table):
    pairs = table(
        "a string, b string",
        [("p", "x"), ("p", "X"), (None, ""), ("p", "a_b"), ("p", "x")],
    )
    crosstab_df = contingency.crosstab(pairs, "a", "b")
    assert crosstab_df.columns == ["a_b", "_", "X", "a_b_", "x_"]
    assert_same_rows(crosstab_df, [("p", 0, 1, 1, 2), ("missing", 1, 0, 0, 0)])


def test_crosstab_rejects_too_many_levels(monkeypatch, spark):
    monkeypatch.setattr(contingency, "MAX_SHOWN_LEVELS", 3)
    with pytest.raises(ValueError, match="levels"):
        contingency.crosstab(spark.range(4).selectExpr("id AS a", "id AS b"), "a", "b")


@pytest.mark.parametrize("gram_levels", [1000, 0])
@pytest.mark.parametrize("width", [3, 14])
def test_both_correspondence_solvers_match_svd(monkeypatch, table, gram_levels, width):
    monkeypatch.setattr(correspondence, "MAX_GRAM_LEVELS", gram_levels)
    rng = np.random.default_rng(4)
    latent_factor = rng.random(3000)
    pairs = pd.DataFrame(
        {
            name: (size * rng.normal(latent_factor, 0.1).clip(0, 0.999))
            .astype(int)
            .astype(str)
            for name, size in (("a", 20), ("b", width))
        }
    )
    coordinates = svd_correspondence(pd.crosstab(pairs.a, pairs.b))
    expected = [
        (name, *point)
        for name, df in zip("ab", coordinates)
        for point in df.itertuples()
    ]
    actual = correspondence.correspondence_analysis(
        table("a string, b string", pairs.to_numpy()), "a", "b"
    )
    assert_same_rows(actual.drop("n"), expected, tolerance=1e-6)


def test_correspondence_uses_lower_cardinality_variable(monkeypatch, table):
    monkeypatch.setattr(correspondence, "MAX_GRAM_LEVELS", 5)
    monkeypatch.delattr(correspondence, "_axes_by_averaging")
    rng = np.random.default_rng(5)
    pairs = pd.DataFrame(
        {"a": rng.integers(4, size=500), "b": rng.integers(30, size=500)}
    )
    pairs = pairs.astype(str)
    coordinates = svd_correspondence(pd.crosstab(pairs.a, pairs.b))
    expected = [
        (name, *point)
        for name, df in zip("ab", coordinates)
        for point in df.itertuples()
    ]
    actual = correspondence.correspondence_analysis(
        table("a string, b string", pairs.to_numpy()), "a", "b"
    )
    assert_same_rows(actual.drop("n"), expected)


@pytest.mark.parametrize("most_broadcast", [2**20, 0])
def test_listed_levels_rank_first_and_absent_levels_are_skipped(
    monkeypatch, table, most_broadcast
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", most_broadcast)
    values = ["b", None, "é", "z", "B", "missing", "z"]
    level_orders = {"a": ["z", "absent", "missing"], "key": []}
    ranked_df = add_level_ranks(
        table("key int, a string", enumerate(values)), level_orders, "key"
    )
    assert [row.a_rank for row in sorted(ranked_df.collect())] == [4, 2, 5, 1, 3, 2, 1]


def test_mosaic_has_no_level_limit(monkeypatch, spark):
    monkeypatch.setattr(contingency, "MAX_SHOWN_LEVELS", 2)
    pairs = spark.range(600).selectExpr("id % 200 AS a", "id % 7 AS b")
    tiles = contingency.compute_mosaic_tiles(pairs, "a", "b").toArrow().to_pandas()
    assert len(tiles) == 200 * 7
    areas = (tiles.x_max - tiles.x_min) * (tiles.y_max - tiles.y_min)
    assert areas.tolist() == pytest.approx((tiles.n / 600).tolist())


def test_2x2_correspondence_has_one_axis_and_breaks_sign_tie(table):
    pairs = table("a string, b string", [("p", "x"), ("q", "y")])
    actual = correspondence.correspondence_analysis(pairs, "a", "b").drop(
        "variable", "n"
    )
    assert_same_rows(
        actual,
        [("p", 1.0, None), ("q", -1.0, None), ("x", 1.0, None), ("y", -1.0, None)],
    )


def test_independent_variables_have_no_axes(table):
    pairs = table("a string, b string", [(a, b) for a in "ppqr" for b in "xyyz"])
    actual = correspondence.correspondence_analysis(pairs, "a", "b")
    assert actual.select("dim1", "dim2").collect() == [(None, None)] * 6


def test_saved_negative_zero_is_valid_label(table, tmp_path):
    saved_df = write_table(
        table("score double, label double", [(0.3, -0.0)] * 40), str(tmp_path / "t")
    )
    assert select_valid_predictions(saved_df, "label", "score").count() == 40


def test_auc_gives_half_credit_for_tied_scores(table):
    scored_df = table(
        "score double, label int", [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
    )
    assert area_under_roc(
        select_valid_predictions(scored_df, "label", "score")
    ).collect() == [(2, 2, 0.875)]


@pytest.mark.parametrize("most_broadcast", [10, 0])
def test_approximate_roc_handles_heavy_ties_and_class_imbalance(
    monkeypatch, table, most_broadcast
):
    monkeypatch.setattr(thinned_roc, "MAX_BROADCAST_CURVES", most_broadcast)
    rng = np.random.default_rng(5)
    labels = (rng.random(40_000) < 0.02).astype(int)
    values = np.where(rng.random(40_000) < 0.3, 0.5, rng.normal(3 * labels))
    scored_df = table("s double, y int", zip(values, labels)).selectExpr(
        "*", "string(NULL) AS g"
    )
    exact_roc = to_pandas(
        roc_curve(select_valid_predictions(scored_df, "y", "s"))
    ).sort_values("point")
    approx_roc = to_pandas(
        thinned_roc.approximate_roc(scored_df, "y", "s", ["g"])
    ).sort_values("point")
    assert np.trapezoid(exact_roc.tpr, exact_roc.fpr) == pytest.approx(
        pairwise_auc(labels, values)
    )
    assert_close_polyline(approx_roc, exact_roc)


def test_approximate_roc_bounds_size_and_error_per_classifier(spark, sample, duck):
    exact_curves = query_to_pandas(duck, scores_sql.SCORE_ROC_CURVES).fillna(
        {"classifier_name": ""}
    )
    approx_curves = to_pandas(scores.score_roc_thinned(spark, sample)).fillna(
        {"classifier_name": ""}
    )
    assert set(approx_curves.classifier_name) == set(exact_curves.classifier_name)
    for name, approx_roc in approx_curves.sort_values("point").groupby(
        "classifier_name"
    ):
        exact_roc = exact_curves[exact_curves.classifier_name == name].sort_values(
            "point"
        )
        assert_close_polyline(approx_roc, exact_roc)


def test_quantile_sketches_meet_error_bound_after_compaction(spark):
    estimates = approximate_quantiles(
        spark.range(2_000_000, numPartitions=16), ["id"], [0.25, 0.75]
    )
    assert {
        row.p: row.estimate / row.n for row in estimates.collect()
    } == pytest.approx({0.25: 0.25, 0.75: 0.75}, abs=0.001)


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_size(spark):
    items = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hot', if(id % 300 = 1, 'warm', string(id))) AS x"
    )
    actual = {
        row.x: row.estimate
        for row in frequent_items(items, "x", 0.002, 0.001).collect()
    }
    assert actual == pytest.approx({"hot": 100_000, "warm": 1000}, abs=300)
