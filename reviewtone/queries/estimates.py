"""Approximate queries for cases where exact results are too expensive to compute."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.functions.text import strip_tags
from reviewtone.functions.times import month_start
from reviewtone.operators import estimates
from reviewtone.operators.calibration import with_confidence
from reviewtone.operators.metrics import confusion_cells
from reviewtone.operators.roc import binary_scores
from reviewtone.queries import inputs
from reviewtone.queries.run_evaluation import BY_RUN

CONFIDENCE_PERCENTS = (5, 25, 50, 75, 95)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary run's ROC AUC from per-class quantile sketches."""
    scores_df = binary_scores(inputs.logged_predictions(spark, data_dir))
    return estimates.estimate_auc(scores_df, BY_RUN)


def approx_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each binary run's ROC curve at 101 points, so it can be plotted at any data size."""
    scores_df = binary_scores(inputs.logged_predictions(spark, data_dir))
    return estimates.estimate_roc(scores_df, BY_RUN)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles for each run and predicted class."""
    confidence_df = with_confidence(inputs.logged_predictions(spark, data_dir))
    group_columns = [*BY_RUN, "prediction"]
    quantiles_df = estimates.estimate_quantiles(
        confidence_df, "confidence", CONFIDENCE_PERCENTS, group_columns
    )
    return quantiles_df.withColumnRenamed("estimate", "confidence_estimate")


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each run's accuracy, to separate gains from noise."""
    confusion_df = confusion_cells(inputs.logged_predictions(spark, data_dir), BY_RUN)
    return estimates.accuracy_interval(confusion_df, BY_RUN)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly growth in distinct words and n-grams, to help size a vocabulary."""
    dated_df = inputs.reviews(spark, data_dir).filter(col("posted_at").isNotNull())
    with_month_df = dated_df.withColumn("month_start", month_start(col("posted_at")))
    return estimates.vocabulary_growth(
        with_month_df, _review_words(spark, data_dir), "month_start"
    )


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent bigrams without counting every rare one."""
    reviews_df = inputs.reviews(spark, data_dir)
    return estimates.frequent_pairs(reviews_df, _review_words(spark, data_dir))


def _review_words(spark: SparkSession, data_dir: str) -> Column:
    return inputs.vectorizer(spark, data_dir).analyzer.words(
        strip_tags(col("review_text"))
    )
