"""Tests for profile jobs with no SQL equivalent, using NumPy references and holdout accuracy."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tablelab.models.scaling import Scaler
from tablelab.operators import contingency
from tablelab.plans import common_sql, profile_files, profile_models, profile_reports
from tablelab.plans.catalog import STATEMENTS
from tablelab.profiles import study
from tablelab.profiles.classifiers import PREDICTORS
from tests.support import (
    JobResults,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    query_to_pandas,
    logistic,
    newton_logit,
    one_hot,
    pairwise_auc,
    setting,
    svd_correspondence,
)

JOB_NAMES = [
    "classifier_comparison",
    "neural_net_holdout_scores",
    "logistic_cross_validation",
    "cross_validation_roc_curves",
    "cross_validation_chart_data",
    "profiles_stream_scoring",
    "logistic_coefficients",
    "binomial_glm_coefficients",
    "logistic_test_set_scores",
    "drinks_drugs_correspondence",
    "town_job_correspondence",
    "profiles_sample_export",
    "profiles_csv_inferred_load",
    "profiles_preview",
]


@pytest.fixture(scope="module")
def results(spark, sample):
    return JobResults(spark, sample, JOB_NAMES)


@pytest.fixture(scope="module")
def profiles(duck):
    return query_to_pandas(duck, f"SELECT * FROM {common_sql.PROFILES}")


@pytest.fixture(scope="module")
def training(profiles):
    return profiles[profiles.split == "training"].dropna(subset="age")


@pytest.fixture(scope="module")
def held_out(training):
    return {
        fold: score_rows(training[training.fold != fold], rows)
        for fold, rows in training.groupby("fold")
    }


def predict_probabilities(train_df, df, columns=PREDICTORS):
    estimates, _ = newton_logit(
        one_hot(train_df, train_df, columns), train_df.not_working
    )
    return logistic(
        (one_hot(train_df, df, columns) * estimates).sum(axis=1, skipna=False)
    )


def score_rows(train_df, df):
    return df.assign(score=predict_probabilities(train_df, df)).dropna(subset="score")


def nan_to_none(values):
    return [None if math.isnan(value) else value for value in values]


def test_logistic_coefficients(results, profiles):
    rows = profiles.dropna(subset="age")
    rows = rows.assign(scaled_age=(rows.age - rows.age.mean()) / rows.age.std())
    estimates, _ = newton_logit(
        one_hot(rows, rows, ["scaled_age", *PREDICTORS[1:]]), rows.not_working
    )
    assert_same_rows(results.rows("logistic_coefficients"), estimates.items())


def test_binomial_coefficient_table(results, training):
    rows = training.assign(
        scaled_age=(training.age - training.age.mean()) / training.age.std()
    )
    rows = rows[rows.fold != 1]
    features = one_hot(rows, rows, ["scaled_age", "sex", "drinks", "drugs"])
    expected = []
    for term, estimate, std_error in zip(
        features, *newton_logit(features, rows.not_working)
    ):
        p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
        interval = (estimate - 1.96 * std_error, estimate + 1.96 * std_error)
        expected.append(
            (term, estimate, std_error, estimate / std_error, p_value, *interval)
        )
    assert_same_rows(
        results.rows("binomial_glm_coefficients"), expected, tolerance=1e-6
    )


def test_cross_validation_matches_ten_separate_fits(results, training, held_out):
    fold_aucs = {
        fold: pairwise_auc(rows.not_working, rows.score)
        for fold, rows in held_out.items()
    }
    mean_auc = np.mean(list(fold_aucs.values()))
    expected = [
        (
            f"Fold{fold:02d}",
            int((training.fold != fold).sum()),
            len(held_out[fold]),
            auc,
            mean_auc,
        )
        for fold, auc in fold_aucs.items()
    ]
    assert_same_rows(results.rows("logistic_cross_validation"), expected)


def test_each_fold_has_full_roc_curve(results, held_out):
    expected = []
    for fold, rows in held_out.items():
        negatives, positives = (
            rows.score[rows.not_working == label] for label in (0, 1)
        )
        expected.append((f"Fold{fold:02d}", 0, None, 0.0, 0.0))
        for point, threshold in enumerate(
            sorted(set(rows.score), reverse=True), start=1
        ):
            rates = ((negatives >= threshold).mean(), (positives >= threshold).mean())
            expected.append((f"Fold{fold:02d}", point, threshold, *rates))
    assert_same_rows(results.rows("cross_validation_roc_curves"), expected)


def test_chart_data_joins_roc_points_with_fold_auc(results):
    fold_aucs = results["logistic_cross_validation"].set_index("resample").auc
    curves = results.rows("cross_validation_roc_curves")
    expected = [(fold, fold_aucs[fold], *point) for fold, *point in curves]
    assert_same_rows(results.rows("cross_validation_chart_data"), expected)


def test_holdout_metrics_and_saved_roc_curve(
    spark, sample, training, held_out, tmp_path
):
    summary = profile_models.logistic_holdout_evaluation(
        spark, sample, str(tmp_path / "roc")
    )
    rows = held_out[1]
    predicted = rows.score > 0.5
    actual = rows.not_working == 1
    true_positives = (predicted & actual).sum()
    auc = pairwise_auc(rows.not_working, rows.score)
    sizes = [int((training.fold != 1).sum()), len(rows)]
    precision_recall_f1 = [
        true_positives / predicted.sum(),
        true_positives / actual.sum(),
        2 * true_positives / (predicted.sum() + actual.sum()),
    ]
    assert_same_rows(
        summary, [[*sizes, (predicted == actual).mean(), *precision_recall_f1, auc]]
    )
    curve = pd.read_parquet(tmp_path / "roc").sort_values("point")
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(auc)


def test_model_fit_on_training_set_scores_test_set(results, profiles, training):
    rows = profiles[profiles.split == "testing"]
    expected = zip(
        rows.profile_id,
        rows.not_working,
        nan_to_none(predict_probabilities(training, rows)),
    )
    assert_same_rows(results.rows("logistic_test_set_scores"), expected)


def test_streaming_scores_match_batch_scores(results, duck, profiles):
    records = query_to_pandas(duck, f"SELECT * FROM {common_sql.FILE_PROFILES}")
    expected = nan_to_none(
        predict_probabilities(profiles.dropna(subset="age"), records)
    )
    assert None in expected
    assert_same_rows(
        results.rows("profiles_stream_scoring"), zip(records.profile_id, expected)
    )


def test_neural_net_holdout_auc_is_comparable_to_logistic_model(results, held_out):
    scores = results["neural_net_holdout_scores"]
    assert sorted(scores.profile_id) == sorted(held_out[1].profile_id)
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert scores.auc.unique() == pytest.approx(
        [pairwise_auc(scores.not_working, scores.probability)]
    )
    assert (
        scores.auc[0] > pairwise_auc(held_out[1].not_working, held_out[1].score) - 0.05
    )


def test_classifier_comparison(results, training, held_out):
    [(n, logistic_auc, glm_auc, net_auc)] = results.rows("classifier_comparison")
    aucs_without_essays = [
        pairwise_auc(
            rows.not_working,
            predict_probabilities(
                training[training.fold != fold], rows, PREDICTORS[:-1]
            ),
        )
        for fold, rows in held_out.items()
    ]
    assert n == sum(map(len, held_out.values()))
    assert logistic_auc == pytest.approx(
        results["logistic_cross_validation"].mean_auc[0]
    )
    assert glm_auc == pytest.approx(np.mean(aucs_without_essays))
    assert logistic_auc - 0.05 < net_auc <= 1


@pytest.mark.parametrize("row, column", [("drinks", "drugs"), ("town", "job")])
def test_correspondence_matches_dense_svd(results, profiles, row, column):
    normalized = (
        profiles[[row, column]]
        .fillna("missing")
        .map(lambda v: v.encode().lower().strip(b" ").decode())
    )
    coordinates = svd_correspondence(pd.crosstab(normalized[row], normalized[column]))
    expected = [
        (name, *point)
        for name, df in zip((row, column), coordinates)
        for point in df.itertuples()
    ]
    actual = results[f"{row}_{column}_correspondence"][
        ["variable", "level", "dim1", "dim2"]
    ]
    assert_same_rows(actual.itertuples(index=False), expected)


def test_correspondence_points_include_counts_and_labels(
    spark, results, profiles, awkward
):
    job_counts = (
        results["town_job_correspondence"]
        .query("variable == 'job'")
        .set_index("level")
        .n
    )
    jobs = profiles.job.fillna("missing").str.lower().str.strip(" ")
    assert job_counts.to_dict() == jobs.value_counts().to_dict()
    points = profile_reports.drinks_drugs_correspondence(spark, awkward).select(
        "level", "label"
    )
    assert {point for point in points.collect() if point.level != point.label} == {
        ("a_b", "a b")
    }


@pytest.mark.parametrize("most_columns", [100, 2])
def test_saved_crosstab_includes_all_levels(
    monkeypatch, spark, sample, profiles, tmp_path, most_columns
):
    monkeypatch.setattr(contingency, "MAX_SHOWN_LEVELS", most_columns)
    crosstab_df = profile_reports.drinks_drugs_crosstab(
        spark, sample, str(tmp_path / "table")
    )
    expected = pd.crosstab(profiles.drinks, profiles.drugs)
    assert crosstab_df.count() == len(expected)
    saved = pd.read_parquet(tmp_path / "table")
    if most_columns > expected.shape[1]:
        wide_df = saved.set_index("drinks_drugs")
    else:
        wide_df = saved.pivot(
            index="row_level", columns="column_level", values="n"
        ).fillna(0)
    assert wide_df.to_dict() == expected.to_dict()


def test_saved_training_table_preserves_town_and_essays(spark, awkward, tmp_path):
    profile_files.training_table_from_csv(spark, awkward, str(tmp_path / "table"))
    columns = ["profile_id", "town", *common_sql.ESSAYS]
    sql = f"SELECT {', '.join(columns)} FROM {common_sql.FILE_PROFILES} WHERE split = 'training'"
    saved = pq.read_table(tmp_path / "table", columns=columns)
    assert_matches_sql(saved, connect_duckdb(awkward), sql)


def raw_records(duck):
    source = common_sql.csv_fields("profile_files")
    rows = duck.execute(f"SELECT list_resize(fields, 21) FROM ({source})").fetchall()
    return [tuple(fields) for (fields,) in rows]


def test_sample_export_contains_1000_unmodified_records(results, duck):
    sampled = Counter(results.rows("profiles_sample_export"))
    assert sampled.total() == 1000
    assert sampled <= Counter(raw_records(duck))


def test_schema_inference_casts_only_clean_columns(results, duck):
    expected = [
        (int(key), age and int(age), *texts) for key, age, *texts in raw_records(duck)
    ]
    assert Counter(results.rows("profiles_csv_inferred_load")) == Counter(expected)


def test_preview_shows_five_complete_rows(results, duck):
    preview = results["profiles_preview"].sort_values("ordinal")
    assert tuple(preview.column_name) == common_sql.PROFILE_FIELDS
    assert list(preview.data_type) == ["bigint", "int", *["string"] * 19]
    string_rows = duck.execute(
        "SELECT COLUMNS(*)::VARCHAR FROM member_profiles"
    ).fetchall()
    assert len(set(zip(*preview.first_values)) & set(string_rows)) == 5


def test_saved_scaler_transforms_new_data(spark, sample, training, tmp_path):
    profile_reports.age_scaler_fit_apply(spark, sample, str(tmp_path / "scaler"))
    scaled_df = Scaler.load(spark, str(tmp_path / "scaler")).transform(
        spark.sql("SELECT 50 AS age")
    )
    assert_same_rows(scaled_df, [(50, (50 - training.age.mean()) / training.age.std())])


def test_design_matrix_metadata_includes_feature_names(spark, sample):
    encoded_df = profile_models.formula_design_matrix(
        spark, sample, "not_working ~ sex + age"
    )
    assert encoded_df.schema["features"].metadata["names"] == ["sex_m", "sex_f", "age"]


def test_study_output_tables_match_sql_and_overview(spark, sample, duck, tmp_path):
    output_dir = tmp_path / "study"
    overview = profile_files.profile_study_run(spark, sample, str(output_dir)).first()
    training_sql = (
        f"(SELECT * FROM {common_sql.FILE_PROFILES} WHERE split = 'training')"
    )
    job_by_table = {
        "label_balance": "label_balance",
        "summaries": "profiles_describe",
        "income_histogram": "income_histogram",
        "essay_length_histogram": "essay_length_histogram",
        "ethnicity_counts": "ethnicity_counts",
        "religion_rates": "religion_not_working_rates",
        "drinks_drugs_mosaic": "drinks_drugs_mosaic",
    }
    for table, job in job_by_table.items():
        sql = STATEMENTS[job].replace(common_sql.PROFILES, training_sql)
        assert_matches_sql(pq.read_table(output_dir / table), duck, sql)

    records = query_to_pandas(duck, f"SELECT * FROM {common_sql.FILE_PROFILES}")
    outputs = {
        table_dir.name: pd.read_parquet(table_dir) for table_dir in output_dir.iterdir()
    }
    assert all(len(table) for table in outputs.values())
    assert overview.n_records == len(records)
    assert (
        overview.n_training
        == len(outputs["training"])
        == (records.split == "training").sum()
    )
    assert overview.training_rate == pytest.approx(
        outputs["training"].not_working.mean()
    )
    assert overview.n_terms == outputs["topic_term_weights"].term.nunique()
    assert overview.mean_cv_auc == pytest.approx(outputs["fold_auc"].auc.mean())
    net_scores = outputs["network_predictions"]
    assert overview.net_auc == pytest.approx(
        pairwise_auc(net_scores.not_working, net_scores.probability)
    )


def test_study_compacts_small_files(monkeypatch, spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for key in range(80):
        (input_dir / f"{key}.csv").write_text(f"profile_id,age\n{key},30\n")
    monkeypatch.setattr(study, "study_profiles", lambda profiles, *_: profiles)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8m"):
        profiles = study.run_profile_study(
            spark, str(input_dir), str(tmp_path / "study")
        )
    assert sorted(row.profile_id for row in profiles.collect()) == list(range(80))
    assert len(profiles.inputFiles()) <= 20


def test_study_handles_empty_input(spark, empty):
    assert profile_files.profile_study_run(spark, empty).collect() == [
        (0, 0, None, 0, None, None)
    ]
