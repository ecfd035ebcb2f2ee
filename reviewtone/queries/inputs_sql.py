"""Shared DuckDB SQL fragments for the reference queries."""

WHITE_SPACE = (
    r"\x09-\x0d\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def lower(text_expr: str) -> str:
    """Build a full Unicode lowercase expression, mapping U+0130 to ``i`` plus a combining dot."""
    return f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"


def without_tags(text_expr: str) -> str:
    """Build an expression that strips HTML tags."""
    return f"regexp_replace({text_expr}, '<[^>]+>', '', 'g')"


def stop_list(list_name: str) -> str:
    """Build a subquery that selects the stop words in the named list."""
    return f"(SELECT word FROM stop_words WHERE list_name = '{list_name}')"


def utc_month(timestamp: str) -> str:
    """Build an expression that truncates a timestamp to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def docs(source: str, id_column: str = "review_id") -> str:
    """Build the ``docs`` CTE, which adds ``id`` and tokenized ``words`` to ``source``."""
    text_expr = lower(without_tags("coalesce(review_text, '')"))
    return f"""docs AS (
    SELECT *, {id_column} AS id, regexp_extract_all({text_expr}, '[a-z]+') AS words FROM {source}
)"""


def labelled_docs(source: str = "reviews") -> str:
    """Build the ``docs`` CTE for non-neutral reviews with at least one token, adding ``label``."""
    return f"""docs AS (
    WITH {docs(source)}
    SELECT *, CAST(sentiment IS NOT DISTINCT FROM 1 AS INTEGER) AS label
    FROM docs WHERE sentiment IS DISTINCT FROM 0 AND len(words) > 0
)"""


def auc(source: str, keys: str) -> str:
    """Build a subquery for rank-sum AUC per group from ``label`` and ``score`` columns."""
    return f"""(
    SELECT {keys}, count(*) FILTER (label = 1) AS n_positive,
        count(*) FILTER (label = 0) AS n_negative,
        (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM {source}
    )
    GROUP BY {keys}
)"""


def class_metrics(source: str, keys: str) -> str:
    """Build a subquery for per-class metrics from ``label`` and ``prediction`` columns."""
    return f"""(
    SELECT {keys}, class_id, sum(is_true) AS support, sum(is_predicted) AS predicted,
        sum(is_correct) AS correct,
        coalesce(correct / nullif(predicted, 0), 0) AS precision_value,
        coalesce(correct / nullif(support, 0), 0) AS recall_value,
        2 * correct / (predicted + support) AS f1_value
    FROM (
        SELECT {keys}, label AS class_id, 1 AS is_true, 0 AS is_predicted,
            CAST(label = prediction AS INTEGER) AS is_correct
        FROM {source}
        UNION ALL
        SELECT {keys}, prediction, 0, 1, 0 FROM {source}
    )
    GROUP BY {keys}, class_id
)"""


def band(confidence: str) -> str:
    """Build a CASE expression that maps a confidence score to its band."""
    return f"""CASE WHEN {confidence} >= 0.9 THEN 'Very High' WHEN {confidence} >= 0.75 THEN 'High'
        WHEN {confidence} >= 0.6 THEN 'Moderate' WHEN {confidence} IS NOT NULL THEN 'Low' END"""


def score_report(id_column: str) -> str:
    """Build a query that selects the scoring output columns from the ``scored`` CTE."""
    return f"""
SELECT {id_column}, prediction, ['Negative', 'Positive'][prediction + 1] AS sentiment,
    1 - p AS p_negative, p AS p_positive, confidence, {band("confidence")} AS band,
    CASE WHEN p IS NULL
        THEN 'Text is empty after preprocessing. Please enter more substantive text.' END AS error
FROM scored"""


def ngram_counts_cte(max_n: int) -> str:
    """Build the ``tf`` CTE, which counts n-grams of up to ``max_n`` words per row of ``docs``."""
    return f"""tf AS (
    WITH kept AS (
        SELECT id, list(word ORDER BY place) AS words
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        WHERE length(word) >= 2 AND word NOT IN {stop_list("vectorizer")}
        GROUP BY id
    ), lengths AS (
        SELECT *, unnest(generate_series(1, {max_n})) AS n_words FROM kept
    )
    SELECT id, term, count(*) AS tf
    FROM (
        SELECT id, unnest([
            array_to_string(words[start : start + n_words - 1], ' ')
            FOR start IN generate_series(1, len(words) - n_words + 1)
        ]) AS term
        FROM lengths
    )
    GROUP BY id, term
)"""


# Accuracy and support-weighted metrics, aggregated over the output of ``class_metrics``.
WEIGHTED_METRICS = """CAST(coalesce(sum(support), 0) AS BIGINT) AS n,
    sum(correct) / sum(support) AS accuracy,
    sum(precision_value * support) / sum(support) AS weighted_precision,
    sum(recall_value * support) / sum(support) AS weighted_recall,
    sum(f1_value * support) / sum(support) AS weighted_f1"""

# Requires the ``docs`` and ``tf`` CTEs.
VOCABULARY = """vocabulary AS (
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index, df, cf,
        1 + ln((1 + (SELECT count(*) FROM docs)) / (1 + df)) AS idf
    FROM (
        SELECT term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS cf
        FROM tf GROUP BY term
        HAVING df >= 2 AND df <= 0.95 * (SELECT count(*) FROM docs)
        ORDER BY cf DESC, term LIMIT 5000
    )
)"""

# Requires the ``docs`` CTE. Defines ``model_weights`` and ``model_scores`` for all saved models,
# and ``weights`` and ``scored`` for the live model.
SCORED = """model_weights AS (
    SELECT id, model_name, term, coefficient,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, model_name)) AS weight
    FROM (
        SELECT id, model_name, term, coefficient, (1 + ln(count(*))) * idf AS raw
        FROM (SELECT id, unnest(words) AS term FROM docs) JOIN model_terms USING (term)
        GROUP BY id, model_name, term, coefficient, idf
    )
), model_scores AS (
    SELECT docs.*, models.model_name,
        CASE WHEN len(words) > 0 THEN 1 / (1 + exp(-intercept - coalesce(total, 0))) END AS p,
        CAST(p > 0.5 AS INTEGER) AS prediction, greatest(p, 1 - p) AS confidence
    FROM docs
    JOIN (SELECT id, unnest((SELECT list(model_name) FROM saved_models)) AS model_name FROM docs)
        AS models USING (id)
    JOIN saved_models USING (model_name)
    LEFT JOIN (
        SELECT id, model_name, sum(weight * coefficient) AS total FROM model_weights GROUP BY ALL
    ) USING (id, model_name)
), weights AS (
    SELECT * FROM model_weights WHERE model_name = 'baseline'
), scored AS (
    SELECT * FROM model_scores WHERE model_name = 'baseline'
)"""

# Snapshot of the reviews after applying the latest upsert or delete for each review.
CHANGED_REVIEWS = """(
    WITH winners AS (
        SELECT * FROM review_changes
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT review_id, product_id, sentiment, review_text, change_id
    FROM winners WHERE NOT is_deleted
    UNION ALL
    SELECT review_id, product_id, sentiment, review_text, NULL
    FROM reviews ANTI JOIN winners USING (review_id)
)"""
