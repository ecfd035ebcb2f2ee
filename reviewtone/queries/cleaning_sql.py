"""Reference SQL for the cleaning queries. Tokenization is omitted: SQL lacks NFKD normalization."""

from reviewtone.queries.inputs_sql import WHITE_SPACE, docs, lower, without_tags

_STOP_WORDS_COLUMN = "(SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'cleaning') AS stops"


def _join_without_stop_words(words: str) -> str:
    filtered_words = (
        f"[word FOR word IN {words} IF NOT list_contains(stops, {lower('word')})]"
    )
    return f"coalesce(array_to_string({filtered_words}, ' '), '')"


CLEANED_REVIEWS = f"""
WITH {docs("reviews")}
SELECT review_id, sentiment, product_id, review_text, array_to_string(words, ' ') AS cleaned_text
FROM docs WHERE len(words) > 0"""

CLEANING_OPTIONS = f"""
WITH {docs("reviews")}
SELECT review_id, coalesce(array_to_string(cased, ' '), '') AS cased_text,
    {_join_without_stop_words("cased")} AS cased_no_stop,
    {_join_without_stop_words("words")} AS lower_no_stop
FROM (
    SELECT *, regexp_extract_all({without_tags("review_text")}, '[a-zA-Z]+') AS cased, {_STOP_WORDS_COLUMN}
    FROM docs
)"""

TEXT_WITHOUT_TAGS = f"""
SELECT review_id, {without_tags("review_text")} AS stripped_text FROM reviews"""

LETTERS_ONLY = f"""
SELECT review_id, regexp_replace(review_text, '[^a-zA-Z{WHITE_SPACE}]', ' ', 'g') AS spaces_kept,
    regexp_replace(review_text, '[^a-zA-Z]', ' ', 'g') AS letters_only
FROM reviews"""

COLLAPSED_WHITE_SPACE = f"""
SELECT review_id,
    trim(regexp_replace(review_text, '[{WHITE_SPACE}]+', ' ', 'g'), ' ') AS normalized_text
FROM reviews"""

TEXT_WITHOUT_STOP_WORDS = f"""
SELECT review_id,
    CASE WHEN review_text IS NOT NULL THEN {_join_without_stop_words("pieces")} END AS filtered_text
FROM (
    SELECT *, regexp_extract_all(review_text, '[^{WHITE_SPACE}]+') AS pieces, {_STOP_WORDS_COLUMN} FROM reviews
)"""
