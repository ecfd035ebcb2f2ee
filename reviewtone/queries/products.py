"""Product-level sentiment queries based on the live model's scores."""

from pyspark.sql import DataFrame, SparkSession

from reviewtone.operators import products
from reviewtone.plans.themes import discover_themes
from reviewtone.queries import inputs
from reviewtone.runtime import unique_folder_path


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize predicted sentiment per reviewed product, with its category where available."""
    model = inputs.live_model(spark, data_dir)
    summary = products.sentiment_summary(inputs.reviews(spark, data_dir), model)
    enriched = summary.join(inputs.categories(spark, data_dir), "product_id", "left")
    return enriched.select("product_id", "category", *summary.columns[1:])


def product_issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per product, flagging months when the negative review rate doubles."""
    model = inputs.live_model(spark, data_dir)
    return products.issue_spikes(inputs.reviews(spark, data_dir), model)


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five complaint terms in each product's negative reviews."""
    model = inputs.live_model(spark, data_dir)
    return products.complaint_terms(inputs.reviews(spark, data_dir), model)


def discover_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reviews predicted as negative into complaint themes shared across products."""
    return discover_themes(
        inputs.reviews(spark, data_dir),
        inputs.live_model(spark, data_dir),
        inputs.stop_words(spark, data_dir, "cleaning", "vectorizer"),
        unique_folder_path(spark, "themes"),
    )
