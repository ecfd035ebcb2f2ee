"""Shared loaders for query inputs: tables, stop word lists and models from a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reviewtone.functions.terms import Analyzer
from reviewtone.models.sentiment import SentimentModel, SentimentTrainer
from reviewtone.models.tfidf import TfidfVectorizer
from reviewtone.operators.preparation import build_processed_corpus, build_review_corpus
from reviewtone.runtime import unique_folder_path, work_area
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.review_files import unpack_archive
from reviewtone.sources.tables import read_table, read_text_table, stop_list

LIVE_MODEL = "baseline"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored reviews."""
    return read_text_table(spark, data_dir, "reviews")


def labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-neutral reviews that are non-empty after cleaning, with ``text`` and ``label``."""
    return build_review_corpus(reviews(spark, data_dir))


def processed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed corpus, which is already cleaned and split."""
    return read_text_table(spark, data_dir, "processed_reviews")


def processed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the processed corpus, with ``text`` and ``label``."""
    return build_processed_corpus(processed_reviews(spark, data_dir))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``product_id`` to ``category`` lookup from the products table."""
    return read_table(spark, data_dir, "products").select("product_id", "category")


def logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log, renaming ``true_label`` to ``label``."""
    return read_table(spark, data_dir, "prediction_log").withColumnRenamed(
        "true_label", "label"
    )


def unpack_raw_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived raw exports into a new directory and return its path."""
    export_dir = unique_folder_path(spark, "exports")
    unpack_archive(read_table(spark, data_dir, "review_files"), export_dir)
    return export_dir


@contextmanager
def staged_exports(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory of unpacked raw exports and remove it on exit."""
    with work_area(spark, "exports") as staging_area:
        export_dir = f"{staging_area.folder}/files"
        unpack_archive(read_table(spark, data_dir, "review_files"), export_dir)
        yield export_dir


def stop_words(spark: SparkSession, data_dir: str, *list_names: str) -> tuple[str, ...]:
    """Load stop words from the named lists: ``cleaning``, ``vectorizer`` or both."""
    return stop_list(read_table(spark, data_dir, "stop_words"), *list_names)


def vectorizer(
    spark: SparkSession, data_dir: str, **analyzer_settings
) -> TfidfVectorizer:
    """Build a default TF-IDF vectorizer using the stop words in ``data_dir``."""
    return TfidfVectorizer(
        Analyzer(stop_words(spark, data_dir, "vectorizer"), **analyzer_settings)
    )


def trainer(spark: SparkSession, data_dir: str) -> SentimentTrainer:
    """Build a trainer with the baseline model's settings."""
    return SentimentTrainer(vectorizer(spark, data_dir))


def live_model(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Load the released model used for scoring."""
    return ModelRegistry(spark, data_dir).model(LIVE_MODEL)
