"""Reference SQL for the queries on released models."""

from reviewtone.queries.inputs_sql import (
    SCORED,
    WEIGHTED_METRICS,
    auc,
    class_metrics,
    docs,
    labelled_docs,
    lower,
    score_report,
    stop_list,
    utc_month,
)

REVIEW_SCORES = f"WITH {docs('reviews')}, {SCORED} {score_report('review_id')}"

# Append a one-letter token (never in the vocabulary) so empty text gets an intercept-only score.
HOLDOUT_METRICS = f"""
WITH docs AS (
    SELECT doc_id AS id, split_name, sentiment AS label,
        regexp_extract_all({lower("cleaned_text")} || ' a', '[a-z]+') AS words
    FROM processed_reviews
    WHERE split_name = 'test' AND cleaned_text IS NOT NULL AND sentiment IN (0, 1)
), {SCORED}
SELECT {WEIGHTED_METRICS},
    (SELECT auc FROM {auc("(SELECT *, round(p, 9) AS score FROM scored)", "split_name")}) AS roc_auc
FROM {class_metrics("scored", "split_name")}"""

TOP_COEFFICIENTS = """
SELECT model_name, direction, CAST(row_number() OVER (
        PARTITION BY model_name, direction
        ORDER BY if(direction = 'positive', -coefficient, coefficient), term) AS INTEGER)
        AS term_rank,
    term, coefficient
FROM (SELECT *, unnest(['positive', 'negative']) AS direction FROM model_terms)
QUALIFY term_rank <= 20"""

COEFFICIENT_STATS = """
SELECT model_name, count(*) AS n_terms, avg(abs(coefficient)) AS mean_abs,
    max(abs(coefficient)) AS max_abs, min(abs(coefficient)) AS min_abs,
    stddev_pop(coefficient) AS std_signed
FROM model_terms GROUP BY model_name"""

TOP_CONTRIBUTIONS = f"""
WITH {docs("reviews")}, {SCORED}
SELECT id AS review_id, CAST(row_number() OVER (
        PARTITION BY id ORDER BY round(abs(weight * coefficient), 9) DESC, term) AS INTEGER)
        AS term_rank,
    term, weight * coefficient AS contribution
FROM weights QUALIFY term_rank <= 3"""

METRICS_BY_CATEGORY = f"""
WITH {labelled_docs()}, {SCORED}, placed AS (
    SELECT coalesce(category, '(unknown)') AS category, label, prediction, round(p, 9) AS score
    FROM scored LEFT JOIN products USING (product_id)
)
SELECT category, count(*) AS n, avg(CAST(label = prediction AS DOUBLE)) AS accuracy,
    coalesce(avg(CAST(prediction = 0 AS DOUBLE)) FILTER (label = 0), 0) AS negative_recall,
    any_value(auc) AS roc_auc
FROM placed JOIN {auc("placed", "category")} USING (category)
GROUP BY category"""

MONTHLY_DRIFT = f"""
WITH {labelled_docs()}, {SCORED}, coverage AS (
    SELECT id, count(*) AS n_words, count(*) FILTER (
        word NOT IN (SELECT term FROM model_terms WHERE model_name = 'baseline')) AS n_unknown
    FROM (SELECT id, unnest(words) AS word FROM docs)
    WHERE length(word) >= 2 AND word NOT IN {stop_list("vectorizer")}
    GROUP BY id
)
SELECT {utc_month("posted_at")} AS month_start, count(*) AS n,
    avg(CAST(label = prediction AS DOUBLE)) AS accuracy, avg(confidence) AS mean_confidence,
    sum(n_unknown) / sum(n_words) AS unknown_share
FROM scored LEFT JOIN coverage USING (id)
WHERE posted_at IS NOT NULL GROUP BY month_start"""

MODEL_COMPARISON = f"""
WITH {labelled_docs()}, {SCORED}, verdicts AS (
    SELECT id, model_name, prediction = label AS is_right FROM model_scores
    UNION ALL
    SELECT NULL, model_name, NULL FROM saved_models
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM verdicts AS a JOIN verdicts AS b
    ON a.id IS NOT DISTINCT FROM b.id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

MOST_CONFIDENT_ERRORS = f"""
WITH {labelled_docs()}, {SCORED}
SELECT label, CAST(row_number() OVER (
        PARTITION BY label ORDER BY round(confidence, 9) DESC, review_id) AS INTEGER) AS error_rank,
    review_id, confidence, review_text
FROM scored WHERE prediction <> label QUALIFY error_rank <= 50"""
