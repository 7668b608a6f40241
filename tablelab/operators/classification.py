"""Exact, scalable evaluation metrics for binary classifier scores.

The operators take *predictions*: a DataFrame with a ``score`` and the counts of ``positives`` and
``negatives`` that each row represents. ``select_valid_predictions`` builds one from labeled scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, derive, project
from tablelab.functions.numbers import all_finite, is_binary
from tablelab.functions.sql import double, over, quoted
from tablelab.operators.ordering import (
    SLICE,
    RUNNING_FRAME,
    add_running_totals,
    slice_by_value,
)

DEFAULT_THRESHOLD = 0.5


def select_valid_predictions(
    df: DataFrame, label_column: str, score_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Select rows with a 0/1 label and a finite score as ``(score, positives, negatives)``."""
    return project(
        df.where(is_binary(label_column)).where(all_finite([score_column])),
        by,
        score=f"double({quoted(score_column)})",
        positives=f"bigint({quoted(label_column)} = 1)",
        negatives=f"bigint({quoted(label_column)} = 0)",
    )


def class_metrics(
    predictions: DataFrame, by: Sequence[str] = (), threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F-measure, plus overall accuracy.

    A score above ``threshold`` predicts class 1. A ratio with a zero denominator is NULL.
    """
    above_threshold = f"score > {double(threshold)}"
    confusion = aggregate(
        predictions,
        by,
        hits=f"coalesce(sum(if({above_threshold}, positives, 0)), 0)",
        misses=f"coalesce(sum(if({above_threshold}, 0, positives)), 0)",
        false_alarms=f"coalesce(sum(if({above_threshold}, negatives, 0)), 0)",
        rejections=f"coalesce(sum(if({above_threshold}, 0, negatives)), 0)",
    )
    class_counts = confusion.selectExpr(
        "*",
        "stack(2, 0, rejections, misses, false_alarms, 1, hits, false_alarms, misses)"
        " AS (class_label, tp, fp, fn)",
    )
    return project(
        class_counts,
        [*by, "class_label", "tp", "fp", "fn"],
        class_precision="try_divide(tp, tp + fp)",
        class_recall="try_divide(tp, tp + fn)",
        f_measure="try_divide(2 * tp, 2 * tp + fp + fn)",
        accuracy="try_divide(hits + rejections, hits + rejections + misses + false_alarms)",
    )


def area_under_roc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the area under the ROC curve as ``(n_pos, n_neg, auc)``.

    ``auc`` is the probability that a positive scores higher than a negative, counting ties as half.
    Pairs within a slice of the score range are counted by sorting that slice. Pairs across
    slices are counted from the slice totals. ``auc`` is NULL if either class is absent.
    """
    running_positives = (
        f"sum(positives) {over([SLICE, *by], '_falling', RUNNING_FRAME)}"
    )
    score_counts = derive(
        _aggregate_by_score(predictions, by),
        wins=f"negatives * ({running_positives} - positives / 2D)",
    )
    slice_totals = aggregate(
        score_counts,
        [*by, SLICE],
        **{name: f"sum({name})" for name in ("positives", "negatives", "wins")},
    )
    preceding_positives = (
        f"double(sum(positives) {over(by, SLICE, RUNNING_FRAME)} - positives)"
    )
    return aggregate(
        derive(slice_totals, wins=f"wins + negatives * {preceding_positives}"),
        by,
        n_pos="coalesce(sum(positives), 0)",
        n_neg="coalesce(sum(negatives), 0)",
        auc="try_divide(sum(wins), double(sum(positives)) * sum(negatives))",
    )


def roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(point, threshold, fpr, tpr)`` for the origin and for each distinct score.

    Groups missing either class produce no rows.
    """
    score_counts = derive(_aggregate_by_score(predictions, by), points="1L")
    totals = add_running_totals(
        score_counts, by, "_falling", ["points", "positives", "negatives"]
    )
    point_expr = (
        "struct(points_so_far AS point, 0D - _falling AS threshold,"
        " negatives_so_far / negatives_total AS fpr, positives_so_far / positives_total AS tpr)"
    )
    origin_expr = "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return totals.where("positives_total > 0 AND negatives_total > 0").selectExpr(
        *map(quoted, by),
        f"inline(if(points_so_far = 1, array({origin_expr}, {point_expr}), array({point_expr})))",
    )


def calibration_curve(
    predictions: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return ``(band, n, mean_score, observed)`` for equal-width score bins over [0, 1].

    AUC measures only ranking. Comparing the mean score with the observed positive rate shows
    whether the scores are calibrated probabilities.
    """
    bin_expr = f"int(least(floor(score * {bins}), {bins - 1}))"
    return aggregate(
        derive(
            predictions.where("score BETWEEN 0 AND 1"),
            band=bin_expr,
            _n="positives + negatives",
        ),
        [*by, "band"],
        n="sum(_n)",
        mean_score="sum(score * _n) / sum(_n)",
        observed="sum(positives) / sum(_n)",
    )


def _aggregate_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and distinct score, in slices ordered by descending score."""
    negated_scores = project(
        predictions, [*by, "positives", "negatives"], _falling="0D - score"
    )
    return aggregate(
        slice_by_value(negated_scores, "_falling"),
        [*by, SLICE, "_falling"],
        positives="sum(positives)",
        negatives="sum(negatives)",
    )
