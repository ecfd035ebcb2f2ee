"""Saving and loading fitted models.

A model folder contains a vectorizer and a classifier, each a single-row Parquet table, so any tool
can inspect them and loading executes no serialized code. The vectorizer is saved with its cleaner
and analyzer settings to keep preprocessing consistent between training and scoring.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from reviewtone.functions.terms import Analyzer
from reviewtone.functions.text import Cleaner
from reviewtone.models.classifier import LinearClassifier
from reviewtone.models.sentiment import SentimentModel
from reviewtone.models.tfidf import TfidfModel
from reviewtone.runtime import collect_bounded, run_concurrently, create_small_df
from reviewtone.sources import storage
from reviewtone.sources.tables import table_path, write_table

_SCHEMAS = {
    "vectorizer": (
        "lowercase boolean, cleaning_stop_words array<string>, stop_words array<string>,"
        " ngram_range array<int>, multilingual boolean, terms array<string>, idf array<double>"
    ),
    "classifier": (
        "classes array<int>, coefficients array<array<double>>, intercepts array<double>,"
        " vectorizer_fingerprint string"
    ),
}


def save_vectorizer(
    spark: SparkSession,
    vectorizer: TfidfModel,
    folder: str,
    cleaner: Cleaner = Cleaner(),
) -> None:
    """Save a fitted vectorizer to a model folder, overwriting any existing one."""
    analyzer = vectorizer.analyzer
    row = (
        cleaner.lowercase,
        cleaner.stop_words,
        analyzer.stop_words,
        analyzer.ngram_range,
        analyzer.multilingual,
        vectorizer.terms,
        vectorizer.vocabulary["idf"].to_pylist(),
    )
    _save_component(spark, row, folder, "vectorizer")


def load_vectorizer(spark: SparkSession, folder: str) -> TfidfModel:
    """Load the vectorizer from a model folder. Raises if it is missing or has no terms."""
    return _as_vectorizer(_load_component(spark, folder, "vectorizer"))


def save_classifier(
    spark: SparkSession,
    classifier: LinearClassifier,
    folder: str,
    vectorizer_fingerprint: str | None = None,
) -> None:
    """Save a classifier to a model folder, overwriting any existing one."""
    row = (
        classifier.classes,
        classifier.coefficients.tolist(),
        classifier.intercepts.tolist(),
        vectorizer_fingerprint,
    )
    _save_component(spark, row, folder, "classifier")


def load_classifier(spark: SparkSession, folder: str) -> LinearClassifier:
    """Load the classifier from a model folder. Raises if it is missing."""
    return _as_classifier(_load_component(spark, folder, "classifier"))


def save_model(spark: SparkSession, model: SentimentModel, folder: str) -> None:
    """Save the model's vectorizer and classifier, creating the folder if needed."""
    run_concurrently(
        spark,
        partial(save_vectorizer, spark, model.vectorizer, folder, model.cleaner),
        partial(
            save_classifier,
            spark,
            model.classifier,
            folder,
            model.vectorizer.fingerprint,
        ),
    )


def load_model(spark: SparkSession, folder: str) -> SentimentModel:
    """Load a model. Raises on a missing component or a vectorizer fingerprint mismatch."""
    vectorizer_row, classifier_row = run_concurrently(
        spark,
        partial(_load_component, spark, folder, "vectorizer"),
        partial(_load_component, spark, folder, "classifier"),
    )
    vectorizer = _as_vectorizer(vectorizer_row)
    if classifier_row.vectorizer_fingerprint not in (None, vectorizer.fingerprint):
        raise ValueError(
            f"The classifier in {folder} was trained with another vectorizer"
        )
    cleaner = Cleaner(
        vectorizer_row.lowercase, tuple(vectorizer_row.cleaning_stop_words)
    )
    return SentimentModel(vectorizer, _as_classifier(classifier_row), cleaner)


def _save_component(spark: SparkSession, row: tuple, folder: str, piece: str) -> None:
    write_table(create_small_df(spark, [row], _SCHEMAS[piece]), folder, piece)


def _load_component(spark: SparkSession, folder: str, piece: str) -> Row:
    path = table_path(folder, piece)
    storage.require_path(spark, path, piece)
    rows = collect_bounded(
        spark.read.schema(_SCHEMAS[piece]).parquet(path), 1, f"rows in {path}"
    )
    if not rows:
        raise FileNotFoundError(f"The {piece} at {path} was not saved completely")
    return rows[0]


def _as_vectorizer(row: Row) -> TfidfModel:
    if not row.terms:
        raise ValueError("The saved vectorizer is not fitted: it has no terms")
    analyzer = Analyzer(tuple(row.stop_words), tuple(row.ngram_range), row.multilingual)
    return TfidfModel(pa.table({"term": row.terms, "idf": row.idf}), analyzer)


def _as_classifier(row: Row) -> LinearClassifier:
    return LinearClassifier(
        np.array(row.coefficients), np.array(row.intercepts), tuple(row.classes)
    )
