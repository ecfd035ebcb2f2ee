"""Queries for the full review text cleaning pipeline and its individual steps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from reviewtone.functions import text
from reviewtone.functions.terms import Analyzer
from reviewtone.operators.preparation import with_cleaned_text
from reviewtone.queries import inputs


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with their cleaned text, dropping those that are empty after cleaning."""
    cleaned_df = with_cleaned_text(inputs.reviews(spark, data_dir), col("review_text"))
    return cleaned_df.select(
        "review_id", "sentiment", "product_id", "review_text", "cleaned_text"
    )


def clean_text_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review three ways: preserving case, removing stop words, and both."""
    raw_text = col("review_text")
    stop_words = inputs.stop_words(spark, data_dir, "cleaning")
    return _select_review_columns(
        spark,
        data_dir,
        cased_text=text.Cleaner(lowercase=False).clean(raw_text),
        cased_no_stop=text.Cleaner(lowercase=False, stop_words=stop_words).clean(
            raw_text
        ),
        lower_no_stop=text.Cleaner(stop_words=stop_words).clean(raw_text),
    )


def strip_html_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each review."""
    return _select_review_columns(
        spark, data_dir, stripped_text=text.strip_tags(col("review_text"))
    )


def keep_letters_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-letters in each review with spaces, with and without preserving whitespace."""
    raw_text = col("review_text")
    return _select_review_columns(
        spark,
        data_dir,
        spaces_kept=text.replace_non_letters(raw_text),
        letters_only=text.replace_non_letters(raw_text, keep_white_space=False),
    )


def collapse_white_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse runs of whitespace to single spaces and trim each review."""
    normalized = text.collapse_whitespace(col("review_text"))
    return _select_review_columns(spark, data_dir, normalized_text=normalized)


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the stop words in the ``cleaning`` list from each review."""
    stop_words = inputs.stop_words(spark, data_dir, "cleaning")
    filtered = text.drop_stop_words(col("review_text"), stop_words)
    return _select_review_columns(spark, data_dir, filtered_text=filtered)


def tokenize_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw review with lowercasing, accent folding and stop word removal."""
    analyzer = Analyzer(
        inputs.stop_words(spark, data_dir, "vectorizer"), multilingual=True
    )
    return _select_review_columns(
        spark, data_dir, words=analyzer.words(col("review_text"))
    ).select(
        "review_id",
        array_join("words", " ").alias("tokens"),
        size("words").cast("bigint").alias("n_tokens"),
    )


def _select_review_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        inputs.reviews(spark, data_dir)
        .withColumns(columns)
        .select("review_id", *columns)
    )
