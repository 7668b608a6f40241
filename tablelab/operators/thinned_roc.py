"""Downsampled ROC curves for plotting, computed in two scans without sorting or shuffling scores.

The first scan selects thresholds from approximate quantiles of each class's scores. The second
counts the rows at each threshold and between adjacent thresholds. Every point is therefore exact,
heavily tied scores keep their linear segment, and any other segment spans about 1/500 of either
axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablelab.frames import aggregate, derive, project
from tablelab.functions.sql import over
from tablelab.operators.classification import select_valid_predictions
from tablelab.operators.ordering import RUNNING_FRAME, UNBOUNDED_FRAME
from tablelab.operators.sketches import (
    quantile_sketches,
    sketch_count,
    sketch_quantiles,
)
from tablelab.operators.skew import null_safe_join
from tablelab.workspace import materialize

# Each threshold yields up to two points, keeping each curve under 2,000 points.
_THRESHOLDS_PER_CLASS = 499
# Thresholds take up to 8 KB per curve.
MAX_BROADCAST_CURVES = 4096


def approximate_roc(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Return ``(point, fpr, tpr, auc)`` for each group of predictions that contains both classes.

    ``auc`` is the area under the returned curve, within about 0.001 of the exact AUC.
    """
    predictions = derive(
        select_valid_predictions(df, label, score, by), _falling="0D - score"
    )
    thresholds = materialize(_compute_thresholds(predictions, by))
    # A sort-merge join lets adaptive query execution split skewed partitions.
    join_hint = "broadcast" if thresholds.count() <= MAX_BROADCAST_CURVES else "merge"
    bucketed = _with_threshold_bucket(
        null_safe_join(predictions, thresholds.hint(join_hint), by), by
    )
    origin_points = project(thresholds, by, positives="0L", negatives="0L", _step="-1")
    bucket_counts = aggregate(
        bucketed.unionByName(origin_points),
        [*by, "_step"],
        positives="sum(positives)",
        negatives="sum(negatives)",
    )
    running_window = over(by, "_step", RUNNING_FRAME)
    full_window = over(by, "_step", UNBOUNDED_FRAME)
    points = derive(
        bucket_counts,
        point=f"row_number() {running_window} - 1",
        fpr=f"sum(negatives) {running_window} / sum(negatives) {full_window}",
        tpr=f"sum(positives) {running_window} / sum(positives) {full_window}",
        _run=f"negatives / sum(negatives) {full_window}",
        _rise=f"positives / sum(positives) {full_window}",
    )
    auc_expr = f"sum(_run * (tpr - _rise / 2)) {full_window}"
    return project(points, [*by, "point", "fpr", "tpr"], auc=auc_expr)


def _compute_thresholds(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    class_scores = {
        name: f"if({name} > 0, _falling, NULL)" for name in ("positives", "negatives")
    }
    sketches = quantile_sketches(
        project(predictions, by, **class_scores), list(class_scores), by
    )
    ranks = [
        (i + 1) / (_THRESHOLDS_PER_CLASS + 1) for i in range(_THRESHOLDS_PER_CLASS)
    ]
    quantiles_sql = ", ".join(sketch_quantiles(name, ranks) for name in class_scores)
    two_class_groups = sketches.where(
        " AND ".join(f"{sketch_count(name)} > 0" for name in class_scores)
    )
    return project(
        two_class_groups, by, _cuts=f"sort_array(array_union({quantiles_sql}))"
    )


def _with_threshold_bucket(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each row's bucket (``_step``) by binary search: odd at a threshold, otherwise even."""
    index_expr, search_exprs = "0", {}
    for bit in reversed(range((2 * _THRESHOLDS_PER_CLASS).bit_length())):
        candidate = f"{index_expr} + {2**bit}"
        search_exprs[f"_passed{bit}"] = (
            f"if(get(_cuts, {candidate} - 1) <= _falling, {candidate}, {index_expr})"
        )
        index_expr = f"_passed{bit}"
    bucket_expr = f"2 * {index_expr} - int(get(_cuts, {index_expr} - 1) <=> _falling)"
    return project(
        df, [*by, "positives", "negatives"], **search_exprs, _step=bucket_expr
    ).drop(*search_exprs)
