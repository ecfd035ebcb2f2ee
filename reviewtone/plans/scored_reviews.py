"""Incrementally maintain a table of scored reviews from inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewtone.functions.scores import predicted_label
from reviewtone.models.sentiment import SentimentModel
from reviewtone.operators.changes import get_latest_changes, filter_newer_changes
from reviewtone.sources.keyed_table import KeyedTable

_SCHEMA = (
    "review_id bigint, product_id bigint, sentiment int, p_positive double, change_id bigint,"
    " changed_at timestamp, is_deleted boolean"
)


class ScoredReviews:
    """Versioned table of reviews, each with its score and latest applied change.

    Deleted reviews are kept as tombstones so that an older, late-arriving change cannot restore
    them. Only changed reviews are rescored and written.
    """

    def __init__(self, spark: SparkSession, folder: str, model: SentimentModel) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/scored_reviews", _SCHEMA, ["review_id"]
        )
        self.model = model

    def initialize(self, reviews_df: DataFrame) -> None:
        """Score all reviews as version 0, unless the table exists already."""
        if self.table.latest_version() is None:
            initial_df = reviews_df.withColumns(
                {
                    "change_id": lit(None),
                    "changed_at": lit(None),
                    "is_deleted": lit(False),
                }
            )
            self.table.replace(self._scored(initial_df), version=0)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert changes as a single new version, ignoring any that were already applied."""
        version = self.table.latest_version()
        if version is None:
            raise FileNotFoundError(f"There are no scored reviews at {self.table.path}")
        self.table.upsert(self.revisions(changes_df, as_of=version), version + 1)

    def revisions(self, changes_df: DataFrame, as_of: int) -> DataFrame:
        """Return the rescored row for each changed review, with its previous row in ``before``."""
        existing_df = self.table.lookup(changes_df, as_of)
        return self._scored(
            filter_newer_changes(get_latest_changes(changes_df), existing_df)
        )

    def current(self, as_of: int | None = None) -> DataFrame:
        """Return the non-deleted reviews with their ``prediction``."""
        active_df = self.table.read(as_of).filter(~col("is_deleted"))
        prediction = predicted_label(col("p_positive")).alias("prediction")
        return active_df.select(
            "review_id",
            "product_id",
            "sentiment",
            "change_id",
            "p_positive",
            prediction,
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        p_positive = self.model.p_positive(col("review_text"))
        return df.withColumn("p_positive", p_positive).drop("review_text")
