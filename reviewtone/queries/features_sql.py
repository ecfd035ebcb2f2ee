"""Reference SQL for the vocabulary and feature queries."""

from reviewtone.queries.inputs_sql import (
    SCORED,
    VOCABULARY,
    docs,
    labelled_docs,
    lower,
    ngram_counts_cte,
    stop_list,
)

_WEIGHTS = """weights AS (
    SELECT id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
    FROM (SELECT *, (1 + ln(tf.tf)) * idf AS raw FROM tf JOIN vocabulary USING (term))
)"""

_FITTED = f"WITH {labelled_docs()}, {ngram_counts_cte(1)}, {VOCABULARY}, {_WEIGHTS}"


def _processed_docs(split_name: str) -> str:
    return f"""docs AS (
    SELECT doc_id AS id, regexp_extract_all({lower("cleaned_text")}, '[a-z]+') AS words
    FROM processed_reviews
    WHERE split_name = '{split_name}' AND cleaned_text IS NOT NULL AND sentiment IN (0, 1)
)"""


NGRAM_COUNTS = f"""
WITH {docs("reviews")}, {ngram_counts_cte(3)}
SELECT term AS ngram, CAST(len(string_split(term, ' ')) AS INTEGER) AS n_words, count(*) AS df,
    CAST(sum(tf) AS BIGINT) AS cf
FROM tf GROUP BY term HAVING df >= 2"""

WORD_VOCABULARY = f"{_FITTED} SELECT * FROM vocabulary"

BIGRAM_VOCABULARY = f"""
WITH {labelled_docs()}, {ngram_counts_cte(2)}, {VOCABULARY}
SELECT * FROM vocabulary"""

PRUNING_REPORT = f"""{_FITTED}, outcomes AS (
    SELECT word, count(*) AS cf, CASE
        WHEN length(word) = 1 THEN 'too_short'
        WHEN word IN {stop_list("vectorizer")} THEN 'stop_word'
        WHEN count(DISTINCT id) < 2 THEN 'too_rare'
        WHEN count(DISTINCT id) > 0.95 * (SELECT count(*) FROM docs) THEN 'too_common'
        WHEN word IN (SELECT term FROM vocabulary) THEN 'kept'
        ELSE 'over_cap' END AS outcome
    FROM (SELECT id, unnest(words) AS word FROM docs) GROUP BY word
)
SELECT outcome, count(word) AS n_words, CAST(coalesce(sum(cf), 0) AS BIGINT) AS occurrences
FROM (
    SELECT unnest(['too_short', 'stop_word', 'too_rare', 'too_common', 'kept', 'over_cap'])
        AS outcome
) LEFT JOIN outcomes USING (outcome)
GROUP BY outcome"""

TFIDF_WEIGHTS = (
    f"{_FITTED} SELECT id AS review_id, term, term_index, weight FROM weights"
)

HOLDOUT_WEIGHTS = f"""
WITH vocabulary AS (
    WITH {_processed_docs("train")}, {ngram_counts_cte(1)}, {VOCABULARY} SELECT * FROM vocabulary
), {_processed_docs("test")}, {ngram_counts_cte(1)}, {_WEIGHTS}
SELECT id AS doc_id, term, term_index, weight FROM weights"""

SAVED_MODEL_WEIGHTS = f"""
WITH {docs("reviews")}, {SCORED}
SELECT id AS review_id, term_index, weight
FROM weights JOIN (
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index
    FROM model_terms WHERE model_name = 'baseline'
) USING (term)"""

FEATURE_MATRIX_STATS = f"""{_FITTED}
SELECT *, 100 * (1 - n_nonzero / (n_rows * n_terms)) AS sparsity_pct
FROM (
    SELECT count(*) AS n_rows, (SELECT count(*) FROM vocabulary) AS n_terms,
        (SELECT count(*) FROM weights) AS n_nonzero,
        count(*) FILTER (id NOT IN (SELECT id FROM weights)) AS n_zero_rows
    FROM docs
)"""

TOP_TERMS = f"""{_FITTED}
SELECT CAST(row_number() OVER (ORDER BY round(mean_weight, 9) DESC, term) AS INTEGER) AS term_rank,
    term, mean_weight
FROM (
    SELECT term, sum(weight) / (SELECT count(*) FROM docs) AS mean_weight FROM weights GROUP BY term
)
QUALIFY term_rank <= 20"""

TOP_TERMS_BY_LABEL = f"""{_FITTED}
SELECT label, CAST(row_number() OVER (
        PARTITION BY label ORDER BY round(mean_weight, 9) DESC, term) AS INTEGER) AS term_rank,
    term, mean_weight
FROM (
    SELECT label, term, sum(weight) / n AS mean_weight
    FROM weights JOIN (SELECT id, label, count(*) OVER (PARTITION BY label) AS n FROM docs)
        USING (id)
    GROUP BY label, term, n
)
QUALIFY term_rank <= 20"""
