"""Preprocessing of raw reviews into labelled, cleaned text, with statistics on dropped rows."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reviewtone.functions.labels import binary_label, is_neutral
from reviewtone.functions.text import Cleaner


def require_columns(df: DataFrame, *column_names: str) -> None:
    """Raise a ``ValueError`` naming the first required column missing from ``df``, if any."""
    for name in column_names:
        if name not in df.columns:
            raise ValueError(
                f"The column {name!r} is missing; there are only {df.columns}"
            )


def drop_incomplete_rows(
    df: DataFrame, text_column: str, label_column: str
) -> DataFrame:
    """Drop rows with a null text or label."""
    require_columns(df, text_column, label_column)
    return df.filter(col(text_column).isNotNull() & col(label_column).isNotNull())


def with_binary_label(reviews_df: DataFrame, sentiment: Column) -> DataFrame:
    """Drop neutral reviews and add ``label``: 1 for positive reviews, 0 otherwise."""
    return reviews_df.filter(~is_neutral(sentiment)).withColumn(
        "label", binary_label(sentiment)
    )


def with_cleaned_text(
    df: DataFrame, text: Column, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Add ``cleaned_text`` and drop rows whose text is empty after cleaning."""
    return df.filter(cleaner.leaves_words(text)).withColumn(
        "cleaned_text", cleaner.clean(text)
    )


def build_review_corpus(
    reviews_df: DataFrame, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Return the reviews usable for training, with ``label`` and the ``text`` to vectorize."""
    require_columns(reviews_df, "review_text", "sentiment")
    raw_text = col("review_text")
    valid_df = with_binary_label(reviews_df, col("sentiment")).filter(
        cleaner.leaves_words(raw_text)
    )
    return valid_df.withColumn("text", cleaner.for_letter_runs(raw_text))


def build_processed_corpus(
    df: DataFrame,
    text_column: str = "cleaned_text",
    label_column: str = "sentiment",
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return the rows of a processed split with non-null ``text`` and a ``label`` in ``classes``."""
    require_columns(df, "split_name")
    complete_df = drop_incomplete_rows(df, text_column, label_column)
    valid_df = complete_df.filter(col(label_column).isin(*classes))
    return valid_df.withColumns({"text": col(text_column), "label": col(label_column)})


def ingestion_stats(
    records_df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count parsed and malformed records, and the total and per-field nulls in parsed records."""
    is_parsed = ~col("is_malformed")
    null_counts = {name: count_if(is_parsed & col(name).isNull()) for name in fields}
    return records_df.groupBy(*by).agg(
        count_if(is_parsed).alias("n_rows"),
        count_if("is_malformed").alias("n_skipped"),
        lit(len(fields)).alias("n_columns"),
        reduce(add, null_counts.values()).alias("missing_cells"),
        *(count.alias(f"missing_{name}") for name, count in null_counts.items()),
    )


def class_balance(reviews_df: DataFrame, sentiment: Column) -> DataFrame:
    """Compute each binary class's size, proportion, and null and out-of-range sentiment counts."""
    counts_df = (
        with_binary_label(reviews_df, sentiment)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(sentiment.isNull()).alias("n_missing"),
            count_if(~sentiment.isin(-1, 1)).alias("n_out_of_range"),
        )
    )
    global_window = Window.partitionBy()
    share = col("n_rows") / F.sum("n_rows").over(global_window)
    return counts_df.select(
        "label", "n_rows", share.alias("share"), "n_missing", "n_out_of_range"
    )


def cleaning_stats(
    df: DataFrame, text: Column, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Count the input rows, the rows left empty by cleaning and the rows remaining."""
    return df.select(cleaner.leaves_words(text).alias("stays")).agg(
        F.count("*").alias("rows_before"),
        count_if(~col("stays")).alias("rows_removed"),
        count_if("stays").alias("rows_remaining"),
    )
