"""Jobs that evaluate external classifiers from the ``classifier_scores`` table.

Only rows with an outcome of 0 or 1 and a finite score are included. A NULL classifier name is
treated as a separate classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelab.frames import project
from tablelab.functions.sql import over
from tablelab.operators.classification import (
    area_under_roc,
    calibration_curve,
    class_metrics,
    select_valid_predictions,
    roc_curve,
)
from tablelab.operators.thinned_roc import approximate_roc
from tablelab.sources.tables import read_table

_SCHEMA = (
    "case_id bigint, classifier_name string, fold int, outcome double, score double"
)
_CLASSIFIER_KEYS = ("classifier_name",)


def score_classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each classifier's accuracy and per-class precision, recall and F-measure.

    A score above 0.5 predicts class 1.
    """
    return class_metrics(_read_valid_predictions(spark, tables), _CLASSIFIER_KEYS)


def score_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier.

    AUC is the probability that a positive row scores above a negative one, counting ties as half.
    """
    return area_under_roc(_read_valid_predictions(spark, tables), _CLASSIFIER_KEYS)


def score_auc_by_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each classifier's AUC per fold, with the mean, minimum and maximum across folds."""
    group_keys = [*_CLASSIFIER_KEYS, "fold"]
    fold_aucs = area_under_roc(
        _read_valid_predictions(spark, tables, group_keys).where("fold IS NOT NULL"),
        group_keys,
    )
    return project(
        fold_aucs,
        group_keys,
        n="n_pos + n_neg",
        auc="auc",
        mean_auc=f"avg(auc) {over(_CLASSIFIER_KEYS)}",
        min_auc=f"min(auc) {over(_CLASSIFIER_KEYS)}",
        max_auc=f"max(auc) {over(_CLASSIFIER_KEYS)}",
    )


def score_roc_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full ROC curve for each classifier.

    There is one point per distinct score, so the result can be as large as the input table.
    """
    return roc_curve(_read_valid_predictions(spark, tables), _CLASSIFIER_KEYS)


def score_roc_thinned(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each classifier's downsampled ROC curve for plotting, along with its AUC."""
    return approximate_roc(
        _read_scores(spark, tables), "outcome", "score", _CLASSIFIER_KEYS
    )


def score_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each classifier's mean score with the observed positive rate in ten score bins."""
    return calibration_curve(_read_valid_predictions(spark, tables), _CLASSIFIER_KEYS)


def _read_scores(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "classifier_scores", _SCHEMA)


def _read_valid_predictions(
    spark: SparkSession, tables: str, by: Sequence[str] = _CLASSIFIER_KEYS
) -> DataFrame:
    return select_valid_predictions(_read_scores(spark, tables), "outcome", "score", by)
