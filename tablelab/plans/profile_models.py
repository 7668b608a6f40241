"""Jobs that fit and evaluate classifiers for the ``not_working`` label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelab.execution import run_concurrently
from tablelab.frames import create_local_dataframe, project
from tablelab.models.census import unscaled_design
from tablelab.models.formula import Formula
from tablelab.models.linear import LinearModel
from tablelab.models.network import NetworkSettings
from tablelab.operators.reshape import unnest
from tablelab.operators.sampling import DEFAULT_SEED
from tablelab.profiles import classifiers
from tablelab.profiles.features import IS_TESTING, IS_TRAINING, with_split
from tablelab.profiles.records import LABEL, read_profiles, with_essay_length
from tablelab.sources.tables import write_table
from tablelab.workspace import materialize, new_scratch_path


def formula_design_matrix(
    spark: SparkSession, tables: str, formula: str = classifiers.FORMULA
) -> DataFrame:
    """Build the label and features for a formula, with feature names in the column metadata.

    Categorical columns are dummy-encoded, dropping the least frequent level. Profiles with a
    missing numeric value are excluded.
    """
    profiles = with_essay_length(read_profiles(spark, tables))
    parsed_formula = Formula.parse(formula, profiles.drop("profile_id").columns)
    design = unscaled_design(profiles, parsed_formula.predictors)
    return project(
        design.encode(profiles), ["profile_id", parsed_formula.label, "features"]
    )


def logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the logistic regression on all profiles and return its coefficients.

    Coefficients are in log-odds: per standard deviation of age, per essay character, and for each
    categorical level relative to the least frequent one.
    """
    model = classifiers.fit_classifier(
        classifiers.select_model_inputs(read_profiles(spark, tables))
    )
    return create_local_dataframe(
        spark, zip(model.terms, model.estimates), "term string, estimate double"
    )


def binomial_glm_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return binomial GLM coefficients with standard errors, significance tests and 95% CIs.

    The model excludes essay length and is fitted on all training folds except the first.
    """
    return classifiers.binomial_coefficients(_read_training_folds(spark, tables))


def logistic_holdout_evaluation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the classifier on folds 2-10, return its metrics on fold 1 and write the ROC curve."""
    output = output or new_scratch_path(spark, "holdout-roc")
    validation = classifiers.CrossValidation(
        _read_training_folds(spark, tables), folds=1
    )
    summary, _ = run_concurrently(
        spark, [validation.summary, lambda: write_table(validation.curves(), output)]
    )
    return summary


def logistic_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Return the classifier's per-fold and mean AUC from 10-fold cross-validation.

    Scaling and categorical levels are fitted without the held-out fold. Profiles with a missing
    age or a level unseen in training are not scored.
    """
    return classifiers.CrossValidation(_read_training_folds(spark, tables)).areas()


def cross_validation_roc_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Return the held-out ROC curves for all ten folds."""
    return classifiers.CrossValidation(_read_training_folds(spark, tables)).curves()


def cross_validation_chart_data(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each fold's AUC and nested ROC curve, and return them unnested for plotting."""
    fold_results = classifiers.CrossValidation(
        _read_training_folds(spark, tables)
    ).nested()
    saved_results = write_table(
        fold_results, output or new_scratch_path(spark, "fold-results")
    )
    return unnest(saved_results.drop("piece"), "roc")


def logistic_test_set_scores(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the classifier on the full training set, save and reload it, and score the test set.

    Profiles with a missing age or a level unseen in training are kept, with a NULL
    probability.
    """
    output = output or new_scratch_path(spark, "not-working-model")
    profiles = materialize(
        with_split(classifiers.select_model_inputs(read_profiles(spark, tables)))
    )
    classifiers.fit_classifier(profiles.where(IS_TRAINING)).save(spark, output)
    probability = LinearModel.load(spark, output).prediction().alias("probability")
    return profiles.where(IS_TESTING).select("profile_id", LABEL, probability)


def neural_net_holdout_scores(
    spark: SparkSession,
    tables: str,
    seed: int = DEFAULT_SEED,
    iterations: int = NetworkSettings.iterations,
) -> DataFrame:
    """Train the neural network on folds 2-10, then score and evaluate fold 1."""
    settings = NetworkSettings(iterations=iterations, seed=seed)
    return classifiers.network_scores(_read_training_folds(spark, tables), settings)


def classifier_comparison(
    spark: SparkSession,
    tables: str,
    seed: int = DEFAULT_SEED,
    iterations: int = NetworkSettings.iterations,
) -> DataFrame:
    """Compare mean held-out AUC for the logistic model, reduced binomial GLM and neural network.

    All three are refitted on the same ten folds to measure the gain from essay length and from a
    non-linear model.
    """
    settings = NetworkSettings(iterations=iterations, seed=seed)
    return classifiers.compare_classifiers(
        _read_training_folds(spark, tables), settings
    )


def _read_training_folds(spark: SparkSession, tables: str) -> DataFrame:
    return classifiers.build_training_folds(read_profiles(spark, tables))
