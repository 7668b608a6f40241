import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression

from tablelab.models.census import unscaled_design
from tablelab.models.families import fit_glm
from tablelab.models.formula import Formula
from tablelab.models.least_squares import (
    cross_validate_least_squares,
    fit_least_squares,
    regression_summary,
)
from tablelab.models.linear import LinearModel
from tablelab.models.logistic import TrainingData
from tablelab.models.network import NetworkSettings, fit_network, score_out_of_fold
from tablelab.models.scaling import Scaler
from tests.support import (
    assert_same_rows,
    least_squares,
    to_pandas,
    logistic,
    newton_logit,
    one_hot,
    pairwise_auc,
)

PREDICTORS = ["x", "shade", "z", "size"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    data = pd.DataFrame(
        {
            "x": rng.normal(size=400),
            "shade": rng.choice(["", "it's", "${red}"], 400, p=[0.5, 0.3, 0.2]),
            "z": rng.normal(50, 5, 400),
            "size": rng.choice(["big", "small"], 400, p=[0.7, 0.3]),
            "fold": np.arange(400) % 3 + 1,
        }
    )
    signal = data.x + (data.shade == "") - (data["size"] == "big")
    flag = (rng.random(400) < logistic(signal)).astype(int)
    return data.assign(y=signal + rng.normal(size=400), flag=flag)


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows).checkpoint()


@pytest.mark.parametrize(
    "text, predictors",
    [
        ("y ~ b + a", "ba"),
        ("y~.", "abc"),
        ("y ~ . - b", "ac"),
        ("y ~ c + . + a", "cab"),
    ],
)
def test_parses_valid_formulas(text, predictors):
    assert Formula.parse(text, ["a", "y", "b", "c"]) == Formula("y", tuple(predictors))


@pytest.mark.parametrize("text", ["y", "y ~", "~ a", "y ~ a + q", "y ~ a * a"])
def test_rejects_invalid_formulas(text):
    with pytest.raises(ValueError, match="label ~"):
        Formula.parse(text, ["a", "y"])


def test_scaler_applies_fitted_statistics(table):
    scaler = Scaler.fit(table("x int", zip([1, 2, 3, None])), "x")
    assert scaler.transform(table("x int", zip([4, None]))).collect() == [
        (4, 2),
        (None, None),
    ]
    constant_df = table("x double", zip([0.1] * 7))
    assert Scaler.fit(constant_df, "x").transform(constant_df).first().scaled_x is None


def test_least_squares_matches_mllib(df):
    formula = "y ~ . - fold - flag"
    model = fit_least_squares(df, formula)
    recoded_df = df.replace("", "none")
    mllib_model = LinearRegression().fit(
        RFormula(formula=formula).fit(recoded_df).transform(recoded_df)
    )
    *slope_errors, intercept_error = mllib_model.summary.coefficientStandardErrors
    assert model.terms == ["(Intercept)", "x", "shade_", "shade_it's", "z", "size_big"]
    assert model.estimates == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )
    assert model.std_errors == pytest.approx([intercept_error, *slope_errors])


def test_least_squares_handles_collinear_features(df, rows):
    collinear_df = df.selectExpr(
        "y", "x", "2 * x + 1 AS twin", "0.1D AS constant", "'one' AS level"
    )
    assert not fit_least_squares(collinear_df, "y ~ .").unique
    assert regression_summary(collinear_df, "y ~ .").first().r2 == pytest.approx(
        rows.y.corr(rows.x) ** 2
    )


def test_cross_validation_skips_rows_with_unseen_levels(spark, rows):
    rows = rows.copy()
    rows.loc[[0, 3], "shade"], rows.loc[[3, 4], "size"] = "lone", ["odd", "other"]
    actual = cross_validate_least_squares(
        spark.createDataFrame(rows), {"all": "y ~ . - fold - flag"}, 4
    )
    expected = [(4, 0, None)]
    for fold, held_out in rows.groupby("fold"):
        train = rows[rows.fold != fold]
        estimates = least_squares(one_hot(train, train, PREDICTORS), train.y)
        errors = (
            held_out.y - one_hot(train, held_out, PREDICTORS) @ estimates
        ).dropna()
        expected.append((fold, len(errors), (errors**2).mean() ** 0.5))
    assert_same_rows(actual.select("fold", "n_heldout", "rmse"), expected)


def test_logistic_fit_handles_heavily_duplicated_rows(spark, rows):
    skewed = pd.concat([rows, rows.iloc[[0] * 20_000]], ignore_index=True)
    training_data = TrainingData.of(
        spark.createDataFrame(skewed), "flag ~ . - fold - y"
    )
    estimates, std_errors = newton_logit(
        one_hot(skewed, skewed, PREDICTORS), skewed.flag
    )
    model = training_data.fit()
    assert training_data.table.count() == len(rows)
    assert model.unique
    assert dict(zip(model.terms, model.estimates)) == pytest.approx(estimates.to_dict())
    assert dict(zip(model.terms, model.std_errors)) == pytest.approx(
        std_errors.to_dict()
    )


@pytest.mark.parametrize("flag", [0, 1])
def test_logistic_fit_does_not_stop_early_on_outlier(spark, rows, flag):
    rows = rows.copy()
    rows.loc[0, ["x", "flag"]] = 2e9, flag
    model = TrainingData.of(spark.createDataFrame(rows), "flag ~ x + size").fit()
    estimates, _ = newton_logit(one_hot(rows, rows, ["x", "size"]), rows.flag)
    assert model.estimates == pytest.approx(estimates.tolist(), rel=1e-5)


def test_logistic_fold_models_share_spark_jobs(spark, df):
    folds_df = df.selectExpr("x", "shade", "flag", "int(z * 100) % 8 + 1 AS fold")
    training_data = TrainingData.of(folds_df, "flag ~ x + shade", "fold")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "logistic-folds")
    try:
        models = training_data.fit_without_each(8)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [model.unique for model in models] == [True] * 8
    assert len(sc.statusTracker().getJobIdsForGroup("logistic-folds")) < 10


@pytest.mark.parametrize("predictors", ["x + shade + z + size", "x + twin", "level"])
def test_logistic_fold_models_match_separate_fits(df, predictors):
    edge_case_df = df.selectExpr(
        "if(z < 41, NULL, x) AS x",
        "if(fold = 2, z, 2 * x) AS twin",
        "if(fold = 1 AND z > 52, 'own', shade) AS shade",
        "if(z < 43, NULL, fold) AS fold",
        *("z", "size", "flag", "'one' AS level"),
    )
    training_data = TrainingData.of(edge_case_df, f"flag ~ {predictors}", "fold")
    scaled_columns = ["x"] if "x" in predictors else []
    for fold, model in enumerate(
        training_data.fit_without_each(3, scaled_columns), start=1
    ):
        expected = training_data.without(fold).fit(scaled_columns)
        assert (model.design, model.n_fit) == (expected.design, expected.n_fit)
        assert model.unique == expected.unique
        assert model.estimates == pytest.approx(expected.estimates)
        assert model.std_errors == pytest.approx(expected.std_errors)


def test_separable_classes_are_reported_and_still_scored(df):
    separable_df = df.selectExpr("x", "1D AS constant", "int(x > 0) AS flag")
    model = TrainingData.of(separable_df, "flag ~ .").fit()
    scores = to_pandas(separable_df.select("flag", model.prediction().alias("score")))
    assert not model.unique
    assert pairwise_auc(scores.flag, scores.score) == 1


def test_intercept_only_model_predicts_base_rate(df, rows):
    model = TrainingData.of(
        df.selectExpr("flag", "'one' AS level"), "flag ~ level"
    ).fit()
    assert logistic(model.estimates[0]) == pytest.approx(rows.flag.mean())


def test_saved_model_round_trips_and_predicts_null_for_unseen_or_invalid_values(
    spark, df, table, tmp_path
):
    model = TrainingData.of(df, "flag ~ x + shade").fit(["x"])
    model.save(spark, str(tmp_path / "model"))
    loaded = LinearModel.load(spark, str(tmp_path / "model"))
    assert loaded == model
    new_rows = [
        (0.0, "${red}"),
        (0.0, "new"),
        (0.0, None),
        (None, ""),
        (math.nan, ""),
        (math.inf, ""),
    ]
    scores = [
        row[0]
        for row in table("x double, shade string", new_rows)
        .select(loaded.prediction())
        .collect()
    ]
    assert 0 < scores[0] < 1
    assert scores[1:] == [None] * 5


def test_network_is_robust_to_outliers(df):
    outlier_df = df.selectExpr(
        "if(z > 61, 1e9, z) AS z", "fold", "int(z BETWEEN 50 AND 61) AS flag"
    )
    scores = to_pandas(
        fit_network(outlier_df.where("fold != 1"), "flag ~ z").score(
            outlier_df.where("fold = 1")
        )
    )
    assert pairwise_auc(scores.flag, scores.probability) > 0.9


def test_network_learns_nonlinear_decision_boundary(df):
    nonlinear_df = df.selectExpr("x", "size", "fold", "int(abs(x) > 0.7) AS flag")
    network = fit_network(
        nonlinear_df.where("fold != 1"), "flag ~ x + size", NetworkSettings(seed=1)
    )
    scores = to_pandas(network.score(nonlinear_df.where("fold = 1")))
    assert network.model.getLayers() == [2, 64, 64, 2]
    assert pairwise_auc(scores.flag, scores.probability) > 0.95


def test_network_trained_on_aggregated_rows_matches_mllib_on_raw_rows(df):
    categorical_df = df.selectExpr(
        "shade", "string(x > 0) AS side", "int(x + z / 5 > 10) AS flag"
    )
    settings = NetworkSettings(hidden=(5, 4), iterations=6)
    network = fit_network(categorical_df, "flag ~ shade + side", settings)
    mllib_model = MultilayerPerceptronClassifier(
        labelCol="flag",
        layers=[3, 5, 4, 2],
        maxIter=6,
        seed=settings.seed,
        blockSize=400,
    ).fit(network.design.vectorize(categorical_df).coalesce(1))
    assert network.model.weights.toArray() == pytest.approx(
        mllib_model.weights.toArray(), abs=1e-3
    )


def test_fold_networks_share_spark_jobs_without_data_leakage(spark, df):
    nonlinear_df = df.selectExpr(
        "x", "int(z * 100) % 6 + 1 AS fold", "int(abs(x) > 0.7) AS flag"
    )
    sc = spark.sparkContext

    def score_and_count_jobs(iterations):
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"network-{iterations}")
        try:
            scores = score_out_of_fold(
                nonlinear_df, "flag ~ x", 6, NetworkSettings(iterations=iterations)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return scores, len(sc.statusTracker().getJobIdsForGroup(job_group))

    (scores, short_run_jobs), (_, long_run_jobs) = score_and_count_jobs(
        2
    ), score_and_count_jobs(22)
    assert long_run_jobs - short_run_jobs < 3 * 20
    reference_model = fit_network(
        nonlinear_df.where("fold != 2"), "flag ~ x", NetworkSettings(iterations=2)
    )
    expected = reference_model.score(nonlinear_df.where("fold = 2")).collect()
    assert_same_rows(scores.where("fold = 2"), expected, tolerance=1e-5)


def test_high_cardinality_column_is_encoded_but_rejected_for_fitting(spark):
    rows = spark.range(5000).selectExpr("id", "format_string('%04d', id) AS level")
    design = unscaled_design(rows, ["id", "level"])
    size_and_position = "size(features)", "array_position(slice(features, 2, 9999), 1D)"
    one_hot_sum = "aggregate(features, -id + 0D, (total, value) -> total + value)"
    actual = design.encode(rows).selectExpr("id", *size_and_position, one_hot_sum)
    expected = [(key, 5000, key + 1, 1.0) for key in range(4999)] + [
        (4999, 5000, 0, 0.0)
    ]
    assert_same_rows(actual, expected)
    with pytest.raises(ValueError, match="more than 4096 features"):
        design.for_fitting()


def test_poisson_fit_on_one_categorical_predictor_recovers_log_means(table):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", 8.0),
        ("b", 0.0),
        ("b", 2.0),
        ("b", -1.0),
        (None, 5.0),
    ]
    model = fit_glm(table("x string, y double", rows), "y ~ x", "poisson").model
    assert (model.n_fit, model.terms) == (5, ["(Intercept)", "x_a"])
    assert model.estimates == pytest.approx([0, math.log(4)], abs=1e-7)
    assert model.std_errors == pytest.approx([(1 / 2) ** 0.5, (1 / 2 + 1 / 12) ** 0.5])


def test_gamma_fit_recovers_from_step_to_negative_means(table):
    rows = [(0.0, y) for y in (1.0, 2.0, 3.0)] * 10 + [(1.0, 500.0)]
    model = fit_glm(table("x double, y double", rows), "y ~ x", "gamma").model
    assert model.estimates == pytest.approx([1 / 2, 1 / 500 - 1 / 2])


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 0.0), (2.0, 0.0)], [(1.0, 0.0), (1.0, 1.0)]]
)
def test_glm_reports_non_unique_fit(table, rows):
    model = fit_glm(table("x double, y double", rows), "y ~ x", "binomial").model
    assert (model.n_fit, model.unique, model.std_errors) == (
        len(rows),
        False,
        [None, None],
    )
