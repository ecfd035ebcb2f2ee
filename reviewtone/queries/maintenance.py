"""Incremental maintenance of derived tables as reviews are inserted, updated and deleted."""

from pyspark.sql import DataFrame, SparkSession

from reviewtone.plans.scored_reviews import ScoredReviews
from reviewtone.plans.term_counts import TermCounts
from reviewtone.queries import inputs
from reviewtone.runtime import unique_folder_path
from reviewtone.sources.tables import read_table


def merge_review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the scored reviews table, merge the changes and return the current snapshot."""
    model = inputs.live_model(spark, data_dir)
    table = ScoredReviews(spark, unique_folder_path(spark, "scored-reviews"), model)
    table.initialize(inputs.reviews(spark, data_dir))
    table.merge(read_table(spark, data_dir, "review_changes"))
    return table.current()


def refresh_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the term counts, apply the review changes and return the updated vocabulary."""
    counts = TermCounts(
        spark,
        unique_folder_path(spark, "term-counts"),
        inputs.vectorizer(spark, data_dir),
    )
    counts.initialize(inputs.reviews(spark, data_dir))
    counts.refresh(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_changes"),
    )
    return counts.vocabulary_changes()
