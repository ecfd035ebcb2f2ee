"""Incremental per-product sentiment totals, maintained from a stream of review changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from reviewtone.functions.scores import predicted_label
from reviewtone.models.sentiment import SentimentModel
from reviewtone.plans.scored_reviews import ScoredReviews
from reviewtone.runtime import cached
from reviewtone.sources.keyed_table import KeyedTable
from reviewtone.streaming.runner import StreamOptions, start_foreach_batch


class ProductTotals:
    """Updates product totals by retracting each changed review's old row and adding its new row.

    The scored reviews table tracks the last change applied to each review, so stale out-of-order
    changes are ignored. A product is deleted when its review count reaches zero.
    """

    _SCHEMA = (
        "product_id bigint, n_reviews bigint, n_positive bigint, n_negative bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, model: SentimentModel) -> None:
        self.spark = spark
        self.folder = folder
        self.reviews = ScoredReviews(spark, folder, model)
        self.totals = KeyedTable(
            spark, f"{folder}/product_totals", self._SCHEMA, ["product_id"]
        )

    def start(
        self,
        reviews: DataFrame,
        changes: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start the query from the ``reviews`` snapshot, or resume from its checkpoint."""
        self.reviews.initialize(reviews)
        if self.totals.latest_version() is None:
            self.totals.replace(
                _aggregate_signed_totals(self.reviews.table.read(as_of=0), sign=1),
                version=0,
            )
        return start_foreach_batch(changes, self._apply, self.folder, options)

    def read(self) -> DataFrame:
        """Return the current totals for each product."""
        return self.totals.read()

    def _apply(self, changes: DataFrame, version: int) -> None:
        with cached(self.reviews.revisions(changes, as_of=version - 1)) as revisions:
            self.reviews.table.upsert(revisions, version)
            deltas = _aggregate_signed_totals(revisions, sign=1).union(
                _aggregate_signed_totals(revisions.select("before.*"), sign=-1)
            )
            self.totals.add(deltas, version, remove_when=col("n_reviews") == 0)


def _aggregate_signed_totals(scored_reviews: DataFrame, sign: int) -> DataFrame:
    prediction = predicted_label(col("p_positive"))
    return (
        scored_reviews.filter(~col("is_deleted") & col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            (sign * count("*")).alias("n_reviews"),
            (sign * count_if(prediction == 1)).alias("n_positive"),
            (sign * count_if(prediction == 0)).alias("n_negative"),
        )
    )
