"""Reference SQL for the maintenance queries, fully recomputed from the updated reviews."""

from reviewtone.queries.inputs_sql import (
    CHANGED_REVIEWS,
    SCORED,
    VOCABULARY,
    docs,
    labelled_docs,
    ngram_counts_cte,
)


def _vocabulary_of(source: str) -> str:
    return f"(WITH {labelled_docs(source)}, {ngram_counts_cte(1)}, {VOCABULARY} FROM vocabulary)"


SCORES_AFTER_CHANGES = f"""
WITH {docs(CHANGED_REVIEWS)}, {SCORED}
SELECT review_id, product_id, sentiment, change_id, p AS p_positive, prediction FROM scored"""

VOCABULARY_AFTER_CHANGES = f"""
SELECT term, df, cf, idf, term NOT IN (SELECT term FROM {_vocabulary_of("reviews")}) AS is_new
FROM {_vocabulary_of(CHANGED_REVIEWS)}"""
