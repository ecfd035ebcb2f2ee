"""Reference SQL for the product queries."""

from reviewtone.queries.inputs_sql import SCORED, docs, utc_month

_SCORED_REVIEWS = (
    f"WITH {docs('(FROM reviews WHERE product_id IS NOT NULL)')}, {SCORED}"
)

SENTIMENT_SUMMARY = f"""{_SCORED_REVIEWS}
SELECT product_id, category, count(*) AS n_reviews, count(p) AS n_scored,
    count(*) FILTER (p <= 0.5) AS n_negative, n_negative / nullif(n_scored, 0) AS negative_share,
    avg(p) AS mean_p_positive
FROM scored LEFT JOIN products USING (product_id) GROUP BY product_id, category"""

ISSUE_SPIKES = f"""{_SCORED_REVIEWS}, months AS (
    SELECT product_id, {utc_month("posted_at")} AS month_start, count(*) AS n_scored,
        count(*) FILTER (p <= 0.5) AS n_negative
    FROM scored WHERE posted_at IS NOT NULL AND p IS NOT NULL GROUP BY product_id, month_start
)
SELECT *, n_negative >= 3 AND prior_scored >= 3
    AND n_negative * prior_scored >= 2 * prior_negative * n_scored AS is_spike
FROM (
    SELECT *, CAST(coalesce(sum(n_scored) OVER earlier, 0) AS BIGINT) AS prior_scored,
        CAST(coalesce(sum(n_negative) OVER earlier, 0) AS BIGINT) AS prior_negative
    FROM months
    WINDOW earlier AS (
        PARTITION BY product_id ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

COMPLAINT_TERMS = f"""{_SCORED_REVIEWS}
SELECT product_id, CAST(row_number() OVER (
        PARTITION BY product_id ORDER BY round(total_weight, 6) DESC, term) AS INTEGER)
        AS term_rank,
    term, n_reviews, total_weight
FROM (
    SELECT product_id, term, count(*) AS n_reviews, sum(weight) AS total_weight
    FROM scored JOIN weights USING (id) WHERE p <= 0.5 AND coefficient < 0
    GROUP BY product_id, term
)
QUALIFY term_rank <= 5"""
