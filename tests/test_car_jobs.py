"""Test the car jobs that have no SQL equivalent against NumPy reference implementations."""

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression

from tablelab.cars.records import NUMERIC_COLUMNS, PREDICTORS
from tablelab.cars.regression import fit_mpg_model
from tablelab.plans import car_reports, common_sql
from tablelab.plans.catalog import STATEMENTS
from tests.support import (
    JobResults,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    query_to_pandas,
    least_squares,
    to_pandas,
    logistic,
    one_hot,
)

JOB_NAMES = [
    "cars_stream_scoring",
    "mpg_regression_summary",
    "mpg_category_regression",
    "mpg_regression_cross_validation",
    "mpg_coefficient_intervals",
    "cars_glm_families",
    "mpg_residual_raster",
    "car_designs_scoring",
    "cars_quantiles_approx",
    "cars_scatter_sample",
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark):
    return JobResults(spark, request.getfixturevalue(request.param), JOB_NAMES)


@pytest.fixture(scope="module")
def cars(results):
    fold_sql = f"floor(10 * {common_sql.uniform_hash_sql('fold', 'car_id')})::INT + 1"
    return query_to_pandas(
        results.duck, f"SELECT *, {fold_sql} AS fold FROM {common_sql.FINITE_CARS}"
    )


@pytest.fixture(scope="module")
def complete(cars):
    return cars.dropna(subset=NUMERIC_COLUMNS)


def recode_cylinders(cars):
    return cars.assign(cyl=(cars.cyl + 0.0).map(str))


def predict(train, rows, columns=PREDICTORS):
    estimates = least_squares(one_hot(train, train, columns), train.mpg)
    return one_hot(train, rows, columns) @ estimates


def to_nullable_rows(df):
    return df.astype(object).where(df.notna(), None).itertuples(index=False)


@pytest.mark.parametrize("name", ["mpg_regression_summary", "mpg_category_regression"])
def test_regression_summary(results, complete, name):
    rows = recode_cylinders(complete) if "category" in name else complete
    estimates = least_squares(one_hot(rows, rows, PREDICTORS), rows.mpg)
    residuals = rows.mpg - predict(rows, rows)
    mse = (residuals**2).mean()
    fit_stats = [len(rows), 1 - mse / rows.mpg.var(ddof=0), mse**0.5]
    quantiles = np.quantile(residuals, [0, 0.25, 0.5, 0.75, 1])
    assert_same_rows(
        results.rows(name),
        [(*term, *fit_stats, *quantiles) for term in estimates.items()],
    )


def test_coefficient_intervals(results, complete):
    features = one_hot(complete, complete, PREDICTORS)
    residual_variance = (complete.mpg - predict(complete, complete)).var(
        ddof=features.shape[1]
    )
    std_errors = np.sqrt(
        residual_variance * np.linalg.inv(features.T @ features).diagonal()
    )
    estimates = least_squares(features, complete.mpg)
    # Truncated series expansion of Student's t critical value, accurate enough at this sample size.
    z = NormalDist().inv_cdf(0.975)
    dof = len(features) - features.shape[1]
    t_critical = z + (z**3 + z) / 4 / dof + (5 * z**5 + 16 * z**3 + 3 * z) / 96 / dof**2
    margins = t_critical * std_errors
    actual = results["mpg_coefficient_intervals"].drop(columns="p_value")
    expected = [
        estimates,
        std_errors,
        estimates / std_errors,
        estimates - margins,
        estimates + margins,
    ]
    assert_same_rows(to_nullable_rows(actual), zip(features, *expected), tolerance=1e-7)


def test_small_sample_t_tests_match_mllib(spark, complete):
    small_df = spark.createDataFrame(complete[["mpg", *PREDICTORS]].head(32))
    encoded_df = RFormula(formula="mpg ~ .").fit(small_df).transform(small_df)
    summary = LinearRegression(solver="normal").fit(encoded_df).summary
    expected = zip([*PREDICTORS, "(Intercept)"], summary.tValues, summary.pValues)
    actual = (
        fit_mpg_model(small_df)
        .coefficient_table(spark)
        .select("term", "statistic", "p_value")
    )
    assert_same_rows(actual, expected, tolerance=1e-7)


def log_ratio(y, mean):
    return y * np.log(np.where(y > 0, y, 1) / mean)


# Per GLM family: valid-response filter, inverse link, variance function, half the unit deviance.
FAMILIES = {
    "gaussian": (
        "mpg == mpg",
        np.positive,
        np.ones_like,
        lambda y, mu: (y - mu) ** 2 / 2,
    ),
    "gamma": (
        "mpg > 0",
        np.reciprocal,
        np.square,
        lambda y, mu: y / mu - 1 - np.log(y / mu),
    ),
    "poisson": (
        "carb >= 0",
        np.exp,
        np.positive,
        lambda y, mu: log_ratio(y, mu) - y + mu,
    ),
    "binomial": (
        "am in (0, 1)",
        logistic,
        lambda mu: mu * (1 - mu),
        lambda y, mu: log_ratio(y, mu) + log_ratio(1 - y, 1 - mu),
    ),
}


@pytest.mark.parametrize("family", FAMILIES)
def test_glm_estimates_solve_likelihood_equations(results, cars, family):
    valid_filter, inverse_link, variance_fn, half_deviance = FAMILIES[family]
    rows = cars[[valid_filter.split()[0], "hp", "wt"]]
    rows = rows[np.isfinite(rows).all(axis=1)].query(valid_filter)
    x = one_hot(rows, rows, ["hp", "wt"])
    y = rows.iloc[:, 0]
    actual = (
        results["cars_glm_families"].query("family == @family").drop(columns="family")
    )
    means = inverse_link(x @ actual.set_index("term").estimate)
    covariance = np.linalg.inv(x.T @ x.mul(variance_fn(means), axis=0))
    pearson_dispersion = ((y - means) ** 2 / variance_fn(means)).sum() / (len(y) - 3)
    dispersion = pearson_dispersion if family in ("gaussian", "gamma") else 1.0
    std_errors = np.sqrt(dispersion * covariance.diagonal())
    assert np.abs(covariance @ (x.T @ (y - means)) / std_errors).max() < 1e-5
    fit_stats = (len(y), 2 * half_deviance(y, means).sum(), dispersion)
    expected = [(*term, *fit_stats) for term in zip(x, std_errors)]
    assert_same_rows(to_nullable_rows(actual.drop(columns="estimate")), expected)


def test_residual_raster_matches_2d_histogram(results, complete):
    fitted = predict(complete, complete)
    counts, x_edges, y_edges = np.histogram2d(fitted, complete.mpg - fitted, bins=16)
    cells = np.argwhere(counts).tolist()
    expected = [(i, j, x_edges[i], y_edges[j], int(counts[i, j])) for i, j in cells]
    assert_same_rows(results.rows("mpg_residual_raster"), expected)


def test_recoded_cars_view_stays_registered(spark, results, cars):
    levels = to_pandas(spark.table("cached_cars")).cyl
    assert len(levels) == len(cars)
    assert "cyl_6.0" in set(levels)


def test_cross_validation_matches_separate_fits(results, complete):
    variants = {
        "hp_only": (complete, ["hp"]),
        "all_numeric": (complete, PREDICTORS),
        "cyl_category": (recode_cylinders(complete), PREDICTORS),
    }
    expected = []
    for variant, (rows, columns) in variants.items():
        errors = {
            fold: (
                held_out.mpg - predict(rows[rows.fold != fold], held_out, columns)
            ).dropna()
            for fold, held_out in rows.groupby("fold")
        }
        rmse = {fold: (error**2).mean() ** 0.5 for fold, error in errors.items()}
        mean_rmse = np.mean(list(rmse.values()))
        expected += [
            (variant, fold, len(errors[fold]), rmse[fold], mean_rmse) for fold in errors
        ]
    assert_same_rows(results.rows("mpg_regression_cross_validation"), expected)


def test_design_scoring_returns_prediction_and_status(results, complete):
    designs = query_to_pandas(results.duck, "SELECT * FROM car_designs").replace(
        [np.inf, -np.inf], np.nan
    )
    prediction = predict(recode_cylinders(complete), recode_cylinders(designs))
    status = np.select(
        [designs[list(PREDICTORS)].isna().any(axis=1), prediction.isna()],
        ["incomplete", "unseen_level"],
        "scored",
    )
    expected = pd.DataFrame(
        {"id": designs.design_id, "status": status, "prediction": prediction}
    )
    assert_same_rows(results.rows("car_designs_scoring"), to_nullable_rows(expected))


def test_streaming_predictions_match_batch(results, complete):
    select_exprs = [
        f"{common_sql.parse_decimal(f'fields[{i}]')} AS {name}"
        for i, name in enumerate(NUMERIC_COLUMNS, 1)
    ]
    source_sql = common_sql.csv_fields("car_files")
    records = query_to_pandas(
        results.duck, f"SELECT {', '.join(select_exprs)} FROM ({source_sql})"
    )
    expected = records[["mpg", "hp", "wt"]].assign(
        prediction=predict(complete, records)
    )
    assert_same_rows(results.rows("cars_stream_scoring"), to_nullable_rows(expected))


def test_approximate_quartiles_are_within_rank_error_bound(results, cars):
    rows = results.rows("cars_quantiles_approx")
    assert len({row[:2] for row in rows}) == 33
    for column, p, n, estimate in rows:
        values = cars[column].dropna()
        assert n == len(values)
        assert (values < estimate).sum() <= (p + 0.001) * n + 1
        assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_scatter_sample_is_subset_of_source_table(results):
    sample_counts = Counter(map(repr, results.rows("cars_scatter_sample")))
    source_counts = Counter(
        map(repr, results.duck.execute("SELECT car_id, hp, mpg FROM cars").fetchall())
    )
    assert sample_counts.total() == 100
    assert sample_counts <= source_counts


def test_study_overview_and_output_tables_match_reference(
    spark, sample, duck, tmp_path
):
    output = tmp_path / "study"
    overview = car_reports.car_study_run(spark, sample, str(output))
    job_by_table = {
        "means": "cars_column_means",
        "quartiles": "mpg_quartiles",
        "correlation_matrix": "cars_correlation_matrix",
        "correlation_triangle": "cars_correlation_triangle",
        "histogram": "mpg_histogram",
        "raster": "mpg_weight_raster",
    }
    for table, job in job_by_table.items():
        assert_matches_sql(pq.read_table(output / table), duck, STATEMENTS[job])

    cars = query_to_pandas(duck, f"SELECT * FROM {common_sql.FINITE_CARS}")
    complete = cars.dropna(subset=NUMERIC_COLUMNS)
    r2 = [
        predict(rows, rows).var() / rows.mpg.var()
        for rows in (complete, recode_cylinders(complete))
    ]
    stats = [
        len(cars),
        cars.mpg.mean(),
        cars.mpg.median(),
        cars.mpg.corr(cars.wt),
        len(complete),
    ]
    assert_same_rows(overview, [[*stats, *r2]])
    with pytest.raises(FileExistsError):
        car_reports.car_study_run(spark, sample, str(output))


def test_study_returns_null_statistics_for_empty_input(spark, empty):
    assert car_reports.car_study_run(spark, empty).collect() == [
        (0, None, None, None, 0, None, None)
    ]


def test_validation_splits_valid_and_quarantined_records(spark, awkward, tmp_path):
    counts = to_pandas(
        car_reports.car_files_validation(spark, awkward, str(tmp_path))
    ).sum()
    valid, quarantined = (
        pd.read_parquet(tmp_path / subdir) for subdir in ("good", "quarantine")
    )
    assert len(valid) == counts.n_good
    assert (valid[list(NUMERIC_COLUMNS)].dtypes == float).all()
    assert valid.mpg.dropna().between(3, 100).all()
    assert Counter(quarantined.reason) == {
        "wrong_width": counts.n_wrong_width,
        "bad_number": counts.n_bad_number,
    }
    csv_by_file = dict(
        connect_duckdb(awkward)
        .execute("SELECT file_id, csv_text FROM car_files")
        .fetchall()
    )
    assert all(
        row.record in csv_by_file[row.file_id] for row in quarantined.itertuples()
    )
