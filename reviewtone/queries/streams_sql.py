"""Batch reference SQL for the final output of the streaming jobs."""

from reviewtone.queries.inputs_sql import (
    CHANGED_REVIEWS,
    SCORED,
    WEIGHTED_METRICS,
    class_metrics,
    docs,
    score_report,
    stop_list,
)

_SCORED_REQUESTS = (
    f"WITH {docs('(SELECT DISTINCT * FROM score_requests)', 'request_id')}, {SCORED}"
)

REQUEST_SCORES = f"{_SCORED_REQUESTS} {score_report('request_id')}"

SCORES_BY_ACTIVE_MODEL = f"""{_SCORED_REQUESTS}, in_force AS (
    SELECT id, (
        SELECT model_name FROM saved_models WHERE saved_at <= received_at
        ORDER BY saved_at DESC, model_name LIMIT 1
    ) AS model_name
    FROM docs
)
SELECT id AS request_id, model_name, p AS p_positive, prediction
FROM in_force LEFT JOIN model_scores USING (id, model_name)"""

HOURLY_SENTIMENT = f"""{_SCORED_REQUESTS}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) FILTER (p > 0.5) AS n_positive,
    count(*) FILTER (p <= 0.5) AS n_negative, count(*) FILTER (p IS NULL) AS n_unscored,
    avg(confidence) AS mean_confidence
FROM scored WHERE sent_at IS NOT NULL GROUP BY hour_start"""

PRODUCT_ALERTS = f"""{_SCORED_REQUESTS}
SELECT product_id, window_start, count(*) AS n_scored, count(*) FILTER (p <= 0.5) AS n_negative,
    n_negative >= 3 AND 2 * n_negative > n_scored AS is_alert
FROM (
    SELECT product_id, p,
        time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM scored WHERE sent_at IS NOT NULL AND product_id IS NOT NULL AND p IS NOT NULL
)
GROUP BY product_id, window_start"""

UNKNOWN_TERMS = f"""{_SCORED_REQUESTS}
SELECT sent_date, CAST(row_number() OVER (
        PARTITION BY sent_date ORDER BY n_requests DESC, term) AS INTEGER) AS term_rank,
    term, n_requests
FROM (
    SELECT CAST(sent_at AS DATE) AS sent_date, term, count(DISTINCT id) AS n_requests
    FROM (SELECT id, sent_at, unnest(words) AS term FROM docs WHERE sent_at IS NOT NULL)
    WHERE length(term) >= 2 AND term NOT IN {stop_list("vectorizer")}
        AND term NOT IN (SELECT term FROM model_terms WHERE model_name = 'baseline')
    GROUP BY sent_date, term
)
QUALIFY term_rank <= 20"""

DAILY_RUN_METRICS = f"""
WITH pairs AS (
    SELECT run_name, CAST(logged_at AS DATE) AS log_date, true_label AS label, prediction
    FROM prediction_log WHERE true_label IS NOT NULL AND prediction IS NOT NULL
)
SELECT run_name, log_date, n, accuracy, weighted_f1
FROM (
    SELECT run_name, log_date, {WEIGHTED_METRICS}
    FROM {class_metrics("pairs", "run_name, log_date")} GROUP BY run_name, log_date
)"""

REQUEST_CONFUSION_COUNTS = f"""{_SCORED_REQUESTS}, verdicts AS (
    SELECT request_id, sentiment FROM request_labels
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY labelled_at DESC, label_id DESC) = 1
), matches AS (
    SELECT request_id, CAST(verdicts.sentiment IS NOT DISTINCT FROM 1 AS INTEGER) AS label,
        prediction
    FROM scored JOIN verdicts USING (request_id) WHERE verdicts.sentiment IS DISTINCT FROM 0
)
SELECT label, prediction, count(request_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (label, prediction)
LEFT JOIN matches USING (label, prediction) GROUP BY label, prediction"""

UNLABELLED_LOW_CONFIDENCE_REQUESTS = f"""{_SCORED_REQUESTS}
SELECT request_id, product_id, review_text, p AS p_positive, confidence
FROM scored ANTI JOIN request_labels USING (request_id) WHERE confidence < 0.6"""

PRODUCT_TOTALS = f"""
WITH {docs(CHANGED_REVIEWS)}, {SCORED}
SELECT product_id, count(*) AS n_reviews, count(*) FILTER (p > 0.5) AS n_positive,
    count(*) FILTER (p <= 0.5) AS n_negative
FROM scored WHERE product_id IS NOT NULL GROUP BY product_id"""
