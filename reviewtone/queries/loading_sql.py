"""Reference SQL for the loading queries, excluding raw exports, which SQL cannot parse."""

from reviewtone.sources.delimited import MISSING_MARKERS

PROCESSED_SPLIT_AS_LOADED = f"""
SELECT doc_id, split_name,
    CASE WHEN cleaned_text NOT IN {MISSING_MARKERS} THEN cleaned_text END AS cleaned_text, sentiment
FROM processed_reviews WHERE split_name IN ('train', 'test')"""
