"""Manual review queue for low-confidence predictions awaiting a verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reviewtone.functions.scores import CONFIDENCE_BANDS, confidence
from reviewtone.models.sentiment import SentimentModel
from reviewtone.runtime import cached, with_column_computed_once
from reviewtone.sources.keyed_table import KeyedTable
from reviewtone.streaming.runner import StreamOptions, start_foreach_batch
from reviewtone.streaming.verdicts import with_verdicts


class ReviewQueue:
    """Queues requests with confidence below ``confidence_threshold`` and no verdict yet.

    Any verdict permanently resolves its request, even if it arrives before the request. Resolved
    IDs are stored in a separate table, so no text is held in streaming state and no entry expires.
    """

    _SCHEMA = (
        "request_id bigint, product_id bigint, review_text string, p_positive double,"
        " confidence double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SentimentModel,
        confidence_threshold: float = CONFIDENCE_BANDS["Moderate"],
    ) -> None:
        self.folder = folder
        self.model = model
        self.below = confidence_threshold
        self.queue = KeyedTable(spark, f"{folder}/queue", self._SCHEMA, ["request_id"])
        self.settled = KeyedTable(
            spark, f"{folder}/settled", "request_id bigint", ["request_id"]
        )

    def start(
        self,
        requests: DataFrame,
        verdicts: DataFrame,
        options: StreamOptions = StreamOptions(),
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        p_positive = self.model.p_positive(col("review_text"))
        low_confidence = (
            with_column_computed_once(requests, "p_positive", p_positive)
            .select("request_id", "product_id", "review_text", "p_positive")
            .withColumn("confidence", confidence(col("p_positive")))
            .filter(col("confidence") < self.below)
        )
        events = with_verdicts(low_confidence, verdicts)
        return start_foreach_batch(events, self._update, self.folder, options)

    def read(self) -> DataFrame:
        """Return the requests currently awaiting review."""
        return self.queue.read()

    def _update(self, batch_df: DataFrame, version: int) -> None:
        is_verdict = col("verdict").isNotNull()
        with cached(batch_df):
            reviewed_ids = batch_df.filter(is_verdict).select("request_id").distinct()
            upserted_ids = self.settled.upsert(reviewed_ids, version)
            low_confidence = batch_df.filter(~is_verdict).drop("verdict")
            resolved_ids = self.settled.lookup(low_confidence, version)
            deduplicated = low_confidence.dropDuplicates(["request_id"])
            inserts = deduplicated.join(resolved_ids, "request_id", "left_anti")
            deletes = self.queue.lookup(upserted_ids, version - 1).select("request_id")
            changes = inserts.unionByName(deletes, allowMissingColumns=True)
            self.queue.upsert(changes, version, remove_when=col("confidence").isNull())
