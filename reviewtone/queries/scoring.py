"""Queries for scoring stored reviews with released models and interpreting those models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.functions.text import strip_tags
from reviewtone.functions.times import month_start
from reviewtone.operators import interpretation, monitoring
from reviewtone.operators.features import with_terms
from reviewtone.operators.joins import join_lookup
from reviewtone.plans.evaluation import evaluate_on_split
from reviewtone.plans.scoring import score_table
from reviewtone.queries import inputs
from reviewtone.runtime import checkpoint, unique_folder_path
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import read_table, table_path

UNKNOWN_CATEGORY = "(unknown)"


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and return each review's class, probabilities and band, or an error."""
    return score_table(
        spark,
        input_path=table_path(data_dir, "reviews"),
        model_location=data_dir,
        output_folder=unique_folder_path(spark, "scoring"),
        model_name=inputs.LIVE_MODEL,
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live model on the processed test set and return its metrics."""
    return evaluate_on_split(
        inputs.live_model(spark, data_dir),
        inputs.processed_reviews(spark, data_dir),
        unique_folder_path(spark, "evaluation"),
    )


def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by coefficient for each sentiment and released model."""
    model_terms = read_table(spark, data_dir, "model_terms")
    return interpretation.strongest_terms(model_terms, by=["model_name"])


def coefficient_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coefficient magnitudes and standard deviation for each released model."""
    model_terms = read_table(spark, data_dir, "model_terms")
    return interpretation.coefficient_summary(model_terms, by=["model_name"])


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three terms with the largest absolute contribution to each review's score."""
    vectorizer, coefficients = ModelRegistry(spark, data_dir).weights(inputs.LIVE_MODEL)
    features = vectorizer.vector(strip_tags(col("review_text"))).alias("features")
    vectorized = inputs.reviews(spark, data_dir).select("review_id", features)
    top_terms = interpretation.top_contributions(vectorized, "review_id", coefficients)
    return with_terms(top_terms, vectorizer).select(
        "review_id", "term_rank", "term", "contribution"
    )


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's accuracy, negative-class recall and AUC per product category."""
    corpus = inputs.labelled_reviews(spark, data_dir)
    scored = monitoring.with_p_positive(corpus, inputs.live_model(spark, data_dir))
    # Score first so the text columns can be dropped before the join.
    scores = checkpoint(scored.select("review_id", "product_id", "label", "p_positive"))
    enriched = join_lookup(scores, inputs.categories(spark, data_dir), "product_id")
    metrics = monitoring.binary_quality(
        enriched.fillna(UNKNOWN_CATEGORY, ["category"]), ["category"]
    )
    return metrics.select("category", "n", "accuracy", "negative_recall", "roc_auc")


def monthly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's monthly accuracy, mean confidence and out-of-vocabulary rate."""
    dated_reviews = inputs.labelled_reviews(spark, data_dir).filter(
        col("posted_at").isNotNull()
    )
    return monitoring.drift(
        dated_reviews.withColumn("month_start", month_start(col("posted_at"))),
        inputs.live_model(spark, data_dir),
        inputs.stop_words(spark, data_dir, "vectorizer"),
        "month_start",
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of released models, count reviews both, one or neither classify correctly."""
    registry = ModelRegistry(spark, data_dir)
    models = (
        (release.name, registry.model_of(release)) for release in registry.releases()
    )
    return monitoring.head_to_head(inputs.labelled_reviews(spark, data_dir), models)


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's 50 highest-confidence misclassifications for each label."""
    corpus = inputs.labelled_reviews(spark, data_dir)
    scored = monitoring.with_p_positive(corpus, inputs.live_model(spark, data_dir))
    errors = monitoring.confident_errors(scored, "review_id")
    return errors.select(
        "label", "error_rank", "review_id", "confidence", "review_text"
    )
