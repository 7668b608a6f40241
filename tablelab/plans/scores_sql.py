"""DuckDB reference queries for the ``scores`` jobs."""

_VALID_PREDICTIONS = (
    "(SELECT * FROM classifier_scores WHERE outcome IN (0, 1) AND isfinite(score))"
)

# Compute AUC via the Mann-Whitney U statistic, using the mid-ranks of the positives in each group.
_AUC_TEMPLATE = f"""
SELECT {{by}}, count(*) FILTER (outcome = 1) AS n_pos, count(*) FILTER (outcome = 0) AS n_neg,
       (sum(mid_rank * outcome) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank
      FROM {_VALID_PREDICTIONS} WINDOW ranked AS (PARTITION BY {{by}} ORDER BY score))
GROUP BY {{by}}
"""

SCORE_CLASSIFICATION_METRICS = f"""
SELECT classifier_name, class_label,
       count(*) FILTER (predicted = class_label AND outcome = class_label) AS tp,
       count(*) FILTER (predicted = class_label AND outcome != class_label) AS fp,
       count(*) FILTER (predicted != class_label AND outcome = class_label) AS fn,
       tp / nullif(tp + fp, 0) AS class_precision, tp / nullif(tp + fn, 0) AS class_recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f_measure,
       avg((predicted = outcome)::INT) AS accuracy
FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class_label FROM {_VALID_PREDICTIONS})
GROUP BY classifier_name, class_label
"""

SCORE_AUC = _AUC_TEMPLATE.format(by="classifier_name")

SCORE_AUC_BY_FOLD = f"""
SELECT classifier_name, fold, n_pos + n_neg AS n, auc, avg(auc) OVER folds AS mean_auc,
       min(auc) OVER folds AS min_auc, max(auc) OVER folds AS max_auc
FROM ({_AUC_TEMPLATE.format(by="classifier_name, fold")}) WHERE fold IS NOT NULL
WINDOW folds AS (PARTITION BY classifier_name)
"""

SCORE_ROC_CURVES = f"""
WITH steps AS (
    SELECT classifier_name, score, sum(outcome) AS positives, sum(1 - outcome) AS negatives
    FROM {_VALID_PREDICTIONS} GROUP BY ALL
    UNION ALL SELECT DISTINCT classifier_name, NULL, 0, 0 FROM {_VALID_PREDICTIONS})
SELECT classifier_name, row_number() OVER falling - 1 AS point, score AS threshold,
       sum(negatives) OVER falling / sum(negatives) OVER whole AS fpr,
       sum(positives) OVER falling / sum(positives) OVER whole AS tpr
FROM steps
WINDOW whole AS (PARTITION BY classifier_name),
       falling AS (PARTITION BY classifier_name ORDER BY score DESC NULLS FIRST)
QUALIFY sum(positives) OVER whole > 0 AND sum(negatives) OVER whole > 0
"""

SCORE_CALIBRATION = f"""
SELECT classifier_name, least(floor(score * 10), 9)::INT AS band, count(*) AS n,
       avg(score) AS mean_score, avg(outcome) AS observed
FROM {_VALID_PREDICTIONS} WHERE score BETWEEN 0 AND 1 GROUP BY 1, 2
"""
