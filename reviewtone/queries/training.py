"""Sentiment model training queries."""

from datetime import UTC, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewtone.functions.scores import predicted_label
from reviewtone.functions.terms import Analyzer
from reviewtone.functions.text import has_words, strip_tags
from reviewtone.models.candidates import Candidate
from reviewtone.models.sentiment import SentimentTrainer
from reviewtone.models.tfidf import TfidfVectorizer
from reviewtone.operators.interpretation import with_odds_ratio
from reviewtone.operators.joins import join_lookup
from reviewtone.operators.preparation import build_review_corpus
from reviewtone.operators.splitting import TEST, TRAIN, side
from reviewtone.plans.refit import refit_model
from reviewtone.plans.release import release_if_better
from reviewtone.plans.segment_models import fit_per_segment
from reviewtone.plans.training import (
    train_from_exports,
    train_multiclass,
    train_on_split,
)
from reviewtone.queries import inputs
from reviewtone.runtime import unique_folder_path, create_small_df
from reviewtone.sources.model_files import load_model, save_model
from reviewtone.sources.tables import read_table, table_path

THREE_CLASSES = {-1: "Negative", 0: "Neutral", 1: "Positive"}
THREE_CLASS_HOLDOUT_START = datetime(2024, 10, 1, tzinfo=UTC)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train end to end on the raw exports and return each valid record with its split and score."""
    folder = unique_folder_path(spark, "training")
    trainer = inputs.trainer(spark, data_dir)
    with inputs.staged_exports(spark, data_dir) as exports:
        result = train_from_exports(spark, exports, folder, trainer)
    return result.predictions.select(
        "cleaned_text", "label", "split_name", _p_positive(), "prediction"
    )


def train_on_processed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the processed split, save the model and its reports, and score the test set."""
    result = train_on_split(
        inputs.processed_reviews(spark, data_dir),
        unique_folder_path(spark, "training"),
        inputs.trainer(spark, data_dir),
    )
    return result.predictions.select("doc_id", "sentiment", _p_positive(), "prediction")


def retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled reviews, save and reload the model, and score each request."""
    folder = unique_folder_path(spark, "model")
    corpus = inputs.labelled_reviews(spark, data_dir)
    save_model(spark, inputs.trainer(spark, data_dir).fit(corpus), folder)

    p_positive = (
        load_model(spark, folder).p_positive(col("review_text")).alias("p_positive")
    )
    requests = read_table(spark, data_dir, "score_requests")
    scores = requests.select("request_id", p_positive).dropDuplicates(["request_id"])
    return scores.withColumn("prediction", predicted_label(col("p_positive")))


def fit_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline classifier on all labelled reviews and return its coefficients."""
    model = inputs.trainer(spark, data_dir).fit(
        inputs.labelled_reviews(spark, data_dir)
    )
    return with_odds_ratio(model.coefficient_table(spark, with_intercept=True))


def training_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the processed training set and return the running minimum objective per iteration."""
    train_df = side(inputs.processed_split(spark, data_dir), TRAIN)
    history = inputs.trainer(spark, data_dir).fit(train_df).classifier.objective_history
    running_min = enumerate(accumulate(history, min))
    return create_small_df(spark, running_min, "iteration int, objective double")


def bigram_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a unigram and bigram model.

    Stop words are retained so that negations such as "not good" become features.
    """
    split_df = inputs.processed_split(spark, data_dir)
    trainer = SentimentTrainer(TfidfVectorizer(Analyzer(ngram_range=(1, 2))))
    predictions = trainer.fit(side(split_df, TRAIN)).predict(side(split_df, TEST))
    return predictions.select("doc_id", "sentiment", _p_positive(), "prediction")


def three_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a negative/neutral/positive model on earlier reviews and score the time-based holdout."""
    corpus = _three_class_corpus(spark, data_dir)
    model = inputs.trainer(spark, data_dir).fit(side(corpus, TRAIN))
    model.classifier.require_classes(THREE_CLASSES)

    probabilities = (
        col("probabilities")[index].alias(f"p_{name.lower()}")
        for index, name in enumerate(THREE_CLASSES.values())
    )
    predictions = model.predict(side(corpus, TEST))
    return predictions.select("review_id", *probabilities, "confidence", "prediction")


def evaluate_multiclass_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class precision, recall, F1 and AUC for a saved and reloaded three-class model."""
    return train_multiclass(
        _three_class_corpus(spark, data_dir),
        THREE_CLASSES,
        unique_folder_path(spark, "training"),
        inputs.trainer(spark, data_dir),
    )


def release_model_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a newly trained model with the active model. Never modifies ``data_dir``."""
    folder = unique_folder_path(spark, "release")
    return release_if_better(
        spark,
        reviews_path=table_path(data_dir, "reviews"),
        registry_folder=data_dir,
        report_folder=f"{folder}/reports",
        trainer=inputs.trainer(spark, data_dir),
        publish_folder=f"{folder}/registry",
    )


def per_category_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vectorizer and classifier per product category and return the coefficients."""
    categories = inputs.categories(spark, data_dir)
    corpus = build_review_corpus(
        join_lookup(inputs.reviews(spark, data_dir), categories, "product_id")
    )
    settings = Candidate(inputs.stop_words(spark, data_dir, "vectorizer"))
    return with_odds_ratio(fit_per_segment(corpus, "category", settings))


def refit_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the live model with its existing vectorizer and return the old and new coefficients."""
    old_model = inputs.live_model(spark, data_dir)
    new_model = refit_model(
        old_model,
        inputs.labelled_reviews(spark, data_dir),
        unique_folder_path(spark, "refit"),
    )
    pairs = zip(
        old_model.weights(with_intercept=True), new_model.weights(with_intercept=True)
    )
    rows = [(term, old_coef, new_coef) for (term, old_coef), (_, new_coef) in pairs]
    schema = "term string, old_coefficient double, coefficient double"
    return with_odds_ratio(create_small_df(spark, rows, schema))


def _three_class_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_text = col("review_text")
    split_name = when(col("posted_at") < THREE_CLASS_HOLDOUT_START, TRAIN).otherwise(
        TEST
    )
    return (
        inputs.reviews(spark, data_dir)
        .filter(col("sentiment").isin(*THREE_CLASSES) & has_words(raw_text))
        .dropna(subset=["posted_at"])
        .withColumns({"text": strip_tags(raw_text), "label": col("sentiment")})
        .withColumn("split_name", split_name)
    )


def _p_positive() -> Column:
    return col("probabilities")[1].alias("p_positive")
