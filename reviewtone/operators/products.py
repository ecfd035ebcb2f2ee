"""Product-level aggregations of predicted sentiment.

Reviews may be heavily skewed by product, so they are partially aggregated within each task before
any shuffle, join or ranking by product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if

from reviewtone.functions.scores import round_for_comparison, logistic, predicted_label
from reviewtone.functions.times import month_start
from reviewtone.functions.vectors import dot
from reviewtone.models.sentiment import SentimentModel
from reviewtone.operators.features import explode_features
from reviewtone.operators.ranking import top_per_group
from reviewtone.runtime import with_column_computed_once, create_small_df


def sentiment_summary(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Aggregate review counts and sentiment metrics for each reviewed product."""
    return (
        _scored(reviews, model)
        .groupBy("product_id")
        .agg(
            count("*").alias("n_reviews"),
            count("p_positive").alias("n_scored"),
            count_if("is_negative").alias("n_negative"),
            avg(col("is_negative").cast("double")).alias("negative_share"),
            avg("p_positive").alias("mean_p_positive"),
        )
    )


def issue_spikes(
    reviews: DataFrame, model: SentimentModel, min_reviews: int = 3, factor: int = 2
) -> DataFrame:
    """Return monthly counts per product, with ``is_spike`` flagging spikes in the negative rate.

    A spike requires a negative rate of at least ``factor`` times the rate over all prior months,
    at least ``min_reviews`` negative reviews, and at least ``min_reviews`` prior scored reviews.
    """
    valid_reviews = reviews.filter(
        col("posted_at").isNotNull() & model.can_score(col("review_text"))
    )
    monthly_counts = (
        _scored(valid_reviews, model)
        .groupBy("product_id", month_start(col("posted_at")).alias("month_start"))
        .agg(count("*").alias("n_scored"), count_if("is_negative").alias("n_negative"))
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    n_scored = col("n_scored")
    n_negative = col("n_negative")
    history = monthly_counts.withColumns(
        {
            "prior_scored": F.sum(n_scored).over(cumulative_window) - n_scored,
            "prior_negative": F.sum(n_negative).over(cumulative_window) - n_negative,
        }
    )
    # Compare the rates by cross-multiplying, using decimals to avoid bigint overflow.
    prior_scored, prior_negative = (
        col(name).cast("decimal(18, 0)") for name in ("prior_scored", "prior_negative")
    )
    has_min_reviews = (n_negative >= min_reviews) & (prior_scored >= min_reviews)
    meets_rate_threshold = (
        n_negative * prior_scored >= factor * n_scored * prior_negative
    )
    return history.withColumn("is_spike", has_min_reviews & meets_rate_threshold)


def complaints(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    """Return the reviews that a binary model predicts as negative, with their ``features``."""
    text = col("review_text")
    classifier = model.classifier
    scorable_df = reviews.filter(model.can_score(text))
    features_df = with_column_computed_once(
        scorable_df, "features", model.features(text)
    )
    margin = dot(col("features"), classifier.coefficients[0]) + float(
        classifier.intercepts[0]
    )
    return features_df.filter(predicted_label(logistic(margin)) == 0)


def complaint_terms(
    reviews: DataFrame, model: SentimentModel, limit: int = 5
) -> DataFrame:
    """Return each product's top negative terms by total weight in reviews predicted negative."""
    negative_terms = create_small_df(
        reviews.sparkSession,
        [
            (index, term)
            for index, (term, weight) in enumerate(model.weights())
            if weight < 0
        ],
        "term_index int, term string",
    )
    term_totals = (
        explode_features(
            complaints(reviews.dropna(subset=["product_id"]), model), "product_id"
        )
        .join(broadcast(negative_terms), "term_index")
        .groupBy("product_id", "term")
        .agg(count("*").alias("n_reviews"), F.sum("weight").alias("total_weight"))
    )
    order = [round_for_comparison(col("total_weight"), 6).desc(), "term"]
    top_terms = top_per_group(term_totals, ["product_id"], order, limit, "term_rank")
    return top_terms.select(
        "product_id", "term_rank", "term", "n_reviews", "total_weight"
    )


def _scored(reviews: DataFrame, model: SentimentModel) -> DataFrame:
    product_reviews = reviews.filter(col("product_id").isNotNull())
    scored_df = product_reviews.withColumn(
        "p_positive", model.p_positive(col("review_text"))
    )
    return scored_df.withColumn("is_negative", predicted_label(col("p_positive")) == 0)
