"""Classifiers that predict the not-working label from age, sex, habits and essay length."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.execution import run_concurrently, spread
from tablelab.frames import aggregate, create_local_dataframe, project
from tablelab.functions.categories import numbered_label
from tablelab.functions.sql import double
from tablelab.models.linear import LinearModel
from tablelab.models.logistic import TrainingData
from tablelab.models.network import NetworkSettings, score_out_of_fold
from tablelab.operators.classification import (
    DEFAULT_THRESHOLD,
    area_under_roc,
    class_metrics,
    select_valid_predictions,
    roc_curve,
)
from tablelab.operators.reshape import collect_sorted_chunks, nest, union_tables
from tablelab.profiles.features import NUM_FOLDS, filter_training_profiles, with_folds
from tablelab.profiles.records import LABEL, with_essay_length
from tablelab.workspace import materialize

PREDICTORS = ("age", "sex", "drinks", "drugs", "essay_length")
FORMULA = f"{LABEL} ~ {' + '.join(PREDICTORS)}"
SMALL_FORMULA = f"{FORMULA} - essay_length"
SCALED_COLUMNS = ("age",)


def select_model_inputs(profiles: DataFrame) -> DataFrame:
    """Select the key, label and predictors of cleaned profiles, a small fraction of the data."""
    with_length = (
        profiles if "essay_length" in profiles.columns else with_essay_length(profiles)
    )
    return project(with_length, ["profile_id", LABEL, *PREDICTORS])


def build_training_folds(profiles: DataFrame) -> DataFrame:
    """Return the training profiles' model inputs with a ``fold`` column for cross-validation."""
    return with_folds(select_model_inputs(filter_training_profiles(profiles)))


def fit_classifier(inputs: DataFrame) -> LinearModel:
    """Fit a logistic regression on all ``select_model_inputs`` rows with a non-null age."""
    return TrainingData.of(inputs, FORMULA).fit(SCALED_COLUMNS)


class CrossValidation:
    """Logistic regression cross-validation, holding out each of the first ``folds`` folds."""

    def __init__(
        self, folded: DataFrame, folds: int = NUM_FOLDS, formula: str = FORMULA
    ) -> None:
        data = TrainingData.of(folded, formula, "fold")
        self.models: Sequence[LinearModel] = data.fit_without_each(
            folds, SCALED_COLUMNS
        )
        self.outcomes = materialize(data.held_out_outcomes(self.models))

    def areas(self) -> DataFrame:
        """Return ``(resample, n_fit, n_heldout, auc, mean_auc)`` per fold, including empty ones."""
        auc_rows = area_under_roc(self.outcomes, ["fold"]).collect()
        metrics_by_fold = {
            row.fold: (row.n_pos + row.n_neg, row.auc) for row in auc_rows
        }
        valid_aucs = [row.auc for row in auc_rows if row.auc is not None]
        mean_auc = fmean(valid_aucs) if valid_aucs else None
        auc_df = create_local_dataframe(
            self.outcomes.sparkSession,
            [
                (fold, model.n_fit, *metrics_by_fold.get(fold, (0, None)), mean_auc)
                for fold, model in enumerate(self.models, start=1)
            ],
            "fold int, n_fit bigint, n_heldout bigint, auc double, mean_auc double",
        )
        return _rename_fold_to_resample(auc_df)

    def curves(self) -> DataFrame:
        """Return the ROC curves of all folds in one DataFrame, keyed by ``resample``."""
        return _rename_fold_to_resample(roc_curve(self.outcomes, ["fold"]))

    def nested(self) -> DataFrame:
        """Return each fold's ``auc`` with its ROC curve as numbered chunks in the ``roc`` array."""
        points = nest(self.curves(), ["point", "threshold", "fpr", "tpr"], "roc")
        auc_df = F.broadcast(project(self.areas(), ["resample", "auc"]))
        return collect_sorted_chunks(points, ["resample"], "roc").join(
            auc_df, "resample"
        )

    def summary(self, fold: int = 1) -> DataFrame:
        """Return a single row of metrics for the given held-out fold."""
        outcomes = self.outcomes.where(f"fold = {fold}")
        auc_row = area_under_roc(outcomes).first()
        return project(
            class_metrics(outcomes).where("class_label = 1"),
            [],
            n_fit=f"{self.models[fold - 1].n_fit}L",
            n_heldout=f"{auc_row.n_pos + auc_row.n_neg}L",
            accuracy="accuracy",
            precision_1="class_precision",
            recall_1="class_recall",
            f_measure_1="f_measure",
            auc=double(auc_row.auc),
        )


def binomial_coefficients(folded: DataFrame) -> DataFrame:
    """Return the coefficients of the model without essay length, fitted with fold 1 held out.

    Age is scaled using all training profiles, to match the training table.
    """
    data = TrainingData.of(folded, SMALL_FORMULA, "fold")
    model = data.without(1).fit(
        [data.census.scaler(column) for column in SCALED_COLUMNS]
    )
    return model.coefficient_table(folded.sparkSession)


def network_scores(
    folded: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Score fold 1 with a neural network trained on the other folds, adding ``auc`` to each row."""
    inputs = materialize(spread(folded))
    scored = score_out_of_fold(inputs, FORMULA, 1, settings)
    auc_row = area_under_roc(
        select_valid_predictions(scored, LABEL, "probability")
    ).first()
    return project(
        scored,
        ["profile_id", LABEL, "probability"],
        prediction=f"int(probability > {double(DEFAULT_THRESHOLD)})",
        auc=double(auc_row.auc),
    )


def compare_classifiers(
    folded: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Return one row with the mean held-out AUC of both logistic models and the neural network."""
    inputs = materialize(folded)
    logistic_outcomes, small_model_outcomes, network_predictions = run_concurrently(
        inputs.sparkSession,
        [
            lambda: CrossValidation(inputs).outcomes,
            lambda: CrossValidation(inputs, formula=SMALL_FORMULA).outcomes,
            lambda: score_out_of_fold(inputs, FORMULA, NUM_FOLDS, settings),
        ],
    )
    outcomes = {
        "logistic": logistic_outcomes,
        "glm": small_model_outcomes,
        "net": select_valid_predictions(
            network_predictions, LABEL, "probability", ["fold"]
        ),
    }
    return aggregate(
        area_under_roc(union_tables(outcomes, "model"), ["model", "fold"]),
        [],
        n_heldout="coalesce(sum(n_pos + n_neg) FILTER (WHERE model = 'logistic'), 0)",
        **{
            f"{model}_auc": f"avg(auc) FILTER (WHERE model = '{model}')"
            for model in outcomes
        },
    )


def _rename_fold_to_resample(df: DataFrame) -> DataFrame:
    labelled = df.withColumn("fold", numbered_label("fold", "Fold", width=2))
    return labelled.withColumnRenamed("fold", "resample")
