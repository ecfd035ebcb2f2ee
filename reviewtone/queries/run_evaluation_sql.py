"""Reference SQL for the prediction log evaluation queries."""

from reviewtone.queries.inputs_sql import WEIGHTED_METRICS, auc, band, class_metrics

_PAIRS = """pairs AS (
    SELECT *, true_label AS label FROM prediction_log
    WHERE true_label IS NOT NULL AND prediction IS NOT NULL
)"""

_ALL_FINITE = "len([p FOR p IN probabilities IF isfinite(p)]) = len(probabilities)"

_BINARY_SCORES = f"""scores AS (
    SELECT run_name, true_label AS label, probabilities[2] AS score FROM prediction_log
    WHERE true_label IN (0, 1) AND len(probabilities) = 2 AND {_ALL_FINITE}
)"""


def _class_auc(source: str) -> str:
    class_scores = f"""(
    SELECT run_name, class_id, score, CAST(true_label = class_id AS INTEGER) AS label
    FROM (
        SELECT run_name, true_label, unnest(probabilities) AS score,
            CAST(generate_subscripts(probabilities, 1) - 1 AS INTEGER) AS class_id
        FROM {source} WHERE true_label IS NOT NULL
    )
    WHERE isfinite(score)
)"""
    return auc(class_scores, "run_name, class_id")


RUN_METRICS = f"""
WITH {_PAIRS}, usable AS (
    SELECT * FROM pairs WHERE {_ALL_FINITE}
), regular AS (
    SELECT run_name, max(len(probabilities)) AS k FROM usable GROUP BY run_name
    HAVING min(len(probabilities)) = k AND k >= 2
        AND count(DISTINCT label) = k AND min(label) = 0 AND max(label) = k - 1
), overall AS (
    SELECT run_name, if(k = 2, any_value(auc) FILTER (class_id = 1),
        sum(auc * n_positive) / sum(n_positive)) AS roc_auc
    FROM {_class_auc("usable")} JOIN regular USING (run_name) GROUP BY run_name, k
)
SELECT run_name, {WEIGHTED_METRICS}, any_value(roc_auc) AS roc_auc
FROM {class_metrics("pairs", "run_name")} LEFT JOIN overall USING (run_name)
GROUP BY run_name"""

ONE_VS_REST_AUC = f"""
SELECT run_name, class_id, n_positive AS n_class, n_negative AS n_rest, auc
FROM {_class_auc("prediction_log")}"""

PER_CLASS_REPORT = f"""
WITH {_PAIRS}, classes AS {class_metrics("pairs", "run_name")}, summary AS (
    SELECT run_name, {WEIGHTED_METRICS} FROM classes GROUP BY run_name
)
SELECT run_name, CAST(class_id AS VARCHAR) AS row_name, precision_value, recall_value, f1_value,
    CAST(support AS BIGINT) AS support
FROM classes
UNION ALL
SELECT run_name, 'accuracy', accuracy, accuracy, accuracy, n FROM summary
UNION ALL
SELECT run_name, 'macro avg', avg(precision_value), avg(recall_value), avg(f1_value),
    CAST(sum(support) AS BIGINT)
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, n FROM summary"""

CONFUSION_COUNTS = f"""
WITH {_PAIRS}, classes AS {class_metrics("pairs", "run_name")}, grid AS (
    SELECT run_name, actual.class_id AS true_label, called.class_id AS prediction
    FROM classes AS actual JOIN classes AS called USING (run_name)
)
SELECT run_name, true_label, prediction, count(prediction_id) AS n
FROM grid LEFT JOIN pairs USING (run_name, true_label, prediction) GROUP BY ALL"""

ROC_POINTS = f"""
WITH {_BINARY_SCORES}, steps AS (
    SELECT run_name, score, [count(*) FILTER (label = 0), count(*) FILTER (label = 1)] AS step
    FROM scores GROUP BY run_name, score
), corners AS (
    SELECT run_name, score AS threshold,
        sum(step[1]) OVER along / sum(step[1]) OVER run AS fpr,
        sum(step[2]) OVER along / sum(step[2]) OVER run AS tpr
    FROM steps
    WINDOW run AS (PARTITION BY run_name), along AS (PARTITION BY run_name ORDER BY score DESC)
    QUALIFY (row_number() OVER along = 1 OR step IS DISTINCT FROM lead(step) OVER along)
        AND sum(step[1]) OVER run > 0 AND sum(step[2]) OVER run > 0
)
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY threshold DESC) AS point_index,
    threshold, fpr, tpr
FROM corners
UNION
SELECT run_name, 0, CAST('inf' AS DOUBLE), 0, 0 FROM corners"""

BAND_ACCURACY = f"""
SELECT run_name, {band("list_max(probabilities)")} AS band, count(*) AS n,
    avg(list_max(probabilities)) AS mean_confidence, count(true_label) AS n_labelled,
    avg(CAST(prediction = true_label AS DOUBLE)) AS accuracy
FROM prediction_log WHERE prediction IS NOT NULL AND len(probabilities) > 0 AND {_ALL_FINITE}
GROUP BY run_name, band"""

THRESHOLD_SWEEP = f"""
WITH {_BINARY_SCORES}, calls AS (
    SELECT *, score > threshold_pct / CAST(100 AS DOUBLE) AS is_called
    FROM (SELECT *, CAST(unnest(generate_series(0, 100)) AS INTEGER) AS threshold_pct FROM scores)
)
SELECT run_name, threshold_pct,
    count(*) FILTER (is_called AND label = 1) AS tp,
    count(*) FILTER (is_called AND label = 0) AS fp,
    count(*) FILTER (NOT is_called AND label = 0) AS tn,
    count(*) FILTER (NOT is_called AND label = 1) AS fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision_value,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_value,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_value
FROM calls GROUP BY run_name, threshold_pct"""

CALIBRATION_BINS = f"""
WITH {_BINARY_SCORES}
SELECT run_name, CAST(least(floor(score * 10), 9) AS INTEGER) AS score_bin, count(*) AS n,
    avg(score) AS mean_score, avg(label) AS positive_share,
    avg((score - label) ** 2) AS brier_score
FROM scores WHERE score BETWEEN 0 AND 1 GROUP BY run_name, score_bin"""
