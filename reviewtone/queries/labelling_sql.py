"""Reference SQL for the labelling queries."""

from reviewtone.queries.inputs_sql import docs

BINARY_LABELS = """
SELECT review_id, review_text, CAST(sentiment IS NOT DISTINCT FROM 1 AS INTEGER) AS label
FROM reviews WHERE sentiment IS DISTINCT FROM 0"""

TEXT_LABEL_PAIRS = """
SELECT review_id, review_text, sentiment
FROM reviews WHERE review_text IS NOT NULL AND sentiment IS NOT NULL"""

CLASS_DISTRIBUTION = """
SELECT CAST(sentiment IS NOT DISTINCT FROM 1 AS INTEGER) AS label, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (sentiment IS NULL) AS n_missing,
    count(*) FILTER (sentiment NOT IN (-1, 1)) AS n_out_of_range
FROM reviews WHERE sentiment IS DISTINCT FROM 0 GROUP BY label"""

CLEANING_LOSS = f"""
WITH {docs("reviews")}
SELECT count(*) AS rows_before, count(*) FILTER (len(words) = 0) AS rows_removed,
    count(*) FILTER (len(words) > 0) AS rows_remaining
FROM docs WHERE sentiment IS DISTINCT FROM 0"""
