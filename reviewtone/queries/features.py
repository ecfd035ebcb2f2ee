"""Vocabulary and TF-IDF feature queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, size, split

from reviewtone.functions.text import extract_alpha_tokens, strip_tags
from reviewtone.models.tfidf import TfidfModel
from reviewtone.operators.features import (
    top_terms_by_mean_weight,
    explode_features,
    matrix_stats,
    with_terms,
)
from reviewtone.operators.splitting import TEST, TRAIN, side
from reviewtone.operators.vocabulary import count_terms, is_term, pruning_report
from reviewtone.plans.scoring import write_feature_table
from reviewtone.queries import inputs
from reviewtone.runtime import checkpoint, unique_folder_path
from reviewtone.sources.model_files import load_vectorizer, save_vectorizer
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import read_text_table


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the n-grams of up to three words that appear in at least two reviews."""
    texts_df = inputs.reviews(spark, data_dir).select(
        strip_tags(col("review_text")).alias("text")
    )
    counts_df = inputs.vectorizer(spark, data_dir, ngram_range=(1, 3)).count(texts_df)
    return counts_df.filter(is_term() & (col("df") >= 2)).select(
        col("term").alias("ngram"),
        size(split("term", " ")).alias("n_words"),
        "df",
        "cf",
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned vocabulary of the labelled reviews, with term indexes, counts and IDF."""
    corpus_df = inputs.labelled_reviews(spark, data_dir)
    return inputs.vectorizer(spark, data_dir).fit(corpus_df).term_table(spark)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary of unigrams and bigrams under a shared size limit."""
    corpus_df = inputs.labelled_reviews(spark, data_dir)
    return (
        inputs.vectorizer(spark, data_dir, ngram_range=(1, 2))
        .fit(corpus_df)
        .term_table(spark)
    )


def multilingual_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on raw multilingual documents, with accent folding."""
    documents_df = read_text_table(spark, data_dir, "documents").filter(
        col("text").isNotNull()
    )
    return (
        inputs.vectorizer(spark, data_dir, multilingual=True)
        .fit(documents_df)
        .term_table(spark)
    )


def vocabulary_pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many terms, and how much of the text, each pruning rule removes."""
    vectorizer = inputs.vectorizer(spark, data_dir)
    tokens = extract_alpha_tokens(lower("text"))
    counts_df = checkpoint(
        count_terms(inputs.labelled_reviews(spark, data_dir), tokens)
    )
    return pruning_report(counts_df, vectorizer.analyzer.stop_words, vectorizer.rules)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vectorizer on the labelled reviews and return their non-zero TF-IDF weights."""
    features_df, vectorizer = _vectorize_reviews(spark, data_dir)
    return _extract_term_weights(features_df, vectorizer, "review_id")


def tfidf_holdout_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vectorizer on the training set, save and reload it, and return the test set's weights."""
    split_df = inputs.processed_split(spark, data_dir)
    folder = unique_folder_path(spark, "vectorizer")
    save_vectorizer(
        spark, inputs.vectorizer(spark, data_dir).fit(side(split_df, TRAIN)), folder
    )
    vectorizer = load_vectorizer(spark, folder)
    return _extract_term_weights(
        vectorizer.transform(side(split_df, TEST)), vectorizer, "doc_id"
    )


def vectorize_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each review's vector using the live model's vectorizer; return the non-zero weights."""
    vectorizer = ModelRegistry(spark, data_dir).vectorizer(inputs.LIVE_MODEL)
    reviews_df = inputs.reviews(spark, data_dir)
    features_df = write_feature_table(
        reviews_df, vectorizer, unique_folder_path(spark, "features")
    )
    return explode_features(features_df, "review_id")


def feature_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape and sparsity of the labelled reviews' feature matrix."""
    features_df, vectorizer = _vectorize_reviews(spark, data_dir)
    return matrix_stats(features_df, vectorizer.size)


def top_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by mean TF-IDF weight in the labelled reviews."""
    return top_terms_by_mean_weight(*_vectorize_reviews(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by mean TF-IDF weight for each sentiment label."""
    return top_terms_by_mean_weight(*_vectorize_reviews(spark, data_dir), by=["label"])


def _vectorize_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TfidfModel]:
    corpus_df = inputs.labelled_reviews(spark, data_dir)
    return inputs.vectorizer(spark, data_dir).fit_transform(corpus_df)


def _extract_term_weights(
    features_df: DataFrame, vectorizer: TfidfModel, id_column: str
) -> DataFrame:
    weights_df = with_terms(explode_features(features_df, id_column), vectorizer)
    return weights_df.select(id_column, "term", "term_index", "weight")
