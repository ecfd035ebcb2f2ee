"""Queries for labelling reviews and splitting them into train and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.operators import preparation, splitting
from reviewtone.runtime import checkpoint
from reviewtone.sources.tables import read_table


def binary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-neutral reviews, labelled 1 if positive and 0 otherwise."""
    reviews = read_table(spark, data_dir, "reviews")
    labelled = preparation.with_binary_label(reviews, col("sentiment"))
    return labelled.select("review_id", "review_text", "label")


def text_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review text and recorded sentiment, dropping rows where either is missing."""
    reviews = read_table(spark, data_dir, "reviews")
    complete_reviews = preparation.drop_incomplete_rows(
        reviews, "review_text", "sentiment"
    )
    return complete_reviews.select("review_id", "review_text", "sentiment")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance, with counts of negatives whose sentiment is missing or invalid."""
    return preparation.class_balance(
        read_table(spark, data_dir, "reviews"), col("sentiment")
    )


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled reviews that are empty after text cleaning."""
    return preparation.cleaning_stats(
        binary_labels(spark, data_dir), col("review_text")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the usable reviews, with exact sizes per label."""
    return splitting.stratified_split(
        checkpoint(_load_usable_labels(spark, data_dir)), ["review_id"]
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 hash split whose assignments are stable as the corpus grows."""
    return splitting.hash_split(_load_usable_labels(spark, data_dir), ["review_id"])


def _load_usable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = preparation.build_review_corpus(read_table(spark, data_dir, "reviews"))
    return corpus.select("review_id", "label")
