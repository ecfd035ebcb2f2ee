"""Streaming monitors for live traffic.

Each monitor is a streaming aggregation whose updated rows are upserted into a keyed table. Late
rows update their event-time window, and each micro-batch writes only the affected windows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, explode
from pyspark.sql.streaming import StreamingQuery

from reviewtone.functions.scores import confidence, predicted_label
from reviewtone.functions.terms import unknown_words
from reviewtone.functions.text import strip_tags
from reviewtone.functions.times import utc_date
from reviewtone.models.sentiment import SentimentModel
from reviewtone.operators.metrics import confusion_cells, summary_metrics
from reviewtone.operators.ranking import top_per_group
from reviewtone.sources.keyed_table import KeyedTable
from reviewtone.streaming.runner import (
    StreamOptions,
    start_foreach_batch,
    deduplicate_stream,
)
from reviewtone.streaming.scoring import score_and_deduplicate


class HourlySentiment:
    """Counts positive, negative and unscorable requests in hourly windows on ``sent_at``."""

    _SCHEMA = (
        "hour_start timestamp, n_positive bigint, n_negative bigint, n_unscored bigint,"
        " mean_confidence double"
    )

    def __init__(self, spark: SparkSession, folder: str, model: SentimentModel) -> None:
        self.folder = folder
        self.model = model
        self.table = KeyedTable(spark, f"{folder}/hours", self._SCHEMA, ["hour_start"])

    def start(
        self, requests: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        p_positive = col("p_positive")
        hourly_stats = (
            score_and_deduplicate(
                requests.dropna(subset=["sent_at"]), self.model, "sent_at", options
            )
            .groupBy(F.window("sent_at", "1 hour"))
            .agg(
                count_if(predicted_label(p_positive) == 1).alias("n_positive"),
                count_if(predicted_label(p_positive) == 0).alias("n_negative"),
                count_if(p_positive.isNull()).alias("n_unscored"),
                avg(confidence(p_positive)).alias("mean_confidence"),
            )
            .withColumn("hour_start", col("window.start"))
        )
        return start_foreach_batch(
            hourly_stats, self.table.upsert, self.folder, options
        )

    def read(self) -> DataFrame:
        """Return the current hourly aggregates."""
        return self.table.read()


class ProductAlerts:
    """Flags sliding windows in which a product's scored requests are mostly negative.

    An alert also requires at least ``min_negative`` negative requests in the window.
    """

    _SCHEMA = (
        "product_id bigint, window_start timestamp, n_scored bigint, n_negative bigint,"
        " is_alert boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: SentimentModel,
        window: str = "24 hours",
        slide: str = "6 hours",
        min_negative: int = 3,
    ) -> None:
        self.folder = folder
        self.model = model
        self.window = window
        self.slide = slide
        self.min_negative = min_negative
        keys = ["product_id", "window_start"]
        self.table = KeyedTable(spark, f"{folder}/windows", self._SCHEMA, keys)

    def start(
        self, requests: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        valid_requests = requests.dropna(subset=["sent_at", "product_id"])
        n_negative = col("n_negative")
        is_alert = (n_negative >= self.min_negative) & (
            2 * n_negative > col("n_scored")
        )
        window_stats = (
            score_and_deduplicate(
                valid_requests, self.model, "sent_at", options, "product_id"
            )
            .dropna(subset=["p_positive"])
            .groupBy("product_id", F.window("sent_at", self.window, self.slide))
            .agg(
                count("*").alias("n_scored"),
                count_if(predicted_label(col("p_positive")) == 0).alias("n_negative"),
            )
            .withColumns({"window_start": col("window.start"), "is_alert": is_alert})
        )
        return start_foreach_batch(
            window_stats, self.table.upsert, self.folder, options
        )

    def read(self) -> DataFrame:
        """Return the current counts and alert flag for each product and window."""
        return self.table.read()


class UnknownTerms:
    """Ranks each day's out-of-vocabulary terms (not in ``known_words``) by request count."""

    _SCHEMA = "sent_date date, term_rank int, term string, n_requests bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        known_words: Collection[str],
        limit: int = 20,
    ) -> None:
        self.folder = folder
        self.limit = limit
        self.known_words = tuple(known_words)
        keys = ["sent_date", "term_rank"]
        self.table = KeyedTable(spark, f"{folder}/top_terms", self._SCHEMA, keys)

    def start(
        self, requests: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        words = unknown_words(strip_tags(col("review_text")), self.known_words).alias(
            "words"
        )
        request_words = requests.dropna(subset=["sent_at"]).select(
            "request_id", "sent_at", words
        )
        term_counts = (
            deduplicate_stream(request_words, "request_id", "sent_at", options)
            .select("sent_at", explode("words").alias("term"))
            .groupBy(F.window("sent_at", "1 day"), "term")
            .agg(count("*").alias("n_requests"))
            .select(
                utc_date(col("window.start")).alias("sent_date"), "term", "n_requests"
            )
        )
        return start_foreach_batch(term_counts, self._rerank, self.folder, options)

    def read(self) -> DataFrame:
        """Return the current top terms for each day."""
        return self.table.read()

    def _rerank(self, updated_counts: DataFrame, version: int) -> None:
        # Counts never decrease, so only the previous top N and this batch's terms are candidates.
        previous_top = self.table.read(as_of=version - 1)
        candidates = (
            previous_top.drop("term_rank")
            .unionByName(updated_counts)
            .groupBy("sent_date", "term")
            .agg(F.max("n_requests").alias("n_requests"))
        )
        order_by = [desc("n_requests"), "term"]
        ranking = top_per_group(
            candidates, ["sent_date"], order_by, self.limit, "term_rank"
        )
        self.table.upsert(
            ranking.join(previous_top, previous_top.columns, "left_anti"), version
        )


class RunningMetrics:
    """Maintains the daily confusion matrix, accuracy and weighted F1 for each logged run."""

    _DAY = ["run_name", "log_date"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.cells = KeyedTable(
            spark,
            f"{folder}/daily_confusion",
            "run_name string, log_date date, label int, prediction int, n bigint",
            [*self._DAY, "label", "prediction"],
        )
        self.metrics = KeyedTable(
            spark,
            f"{folder}/daily_metrics",
            "run_name string, log_date date, n bigint, accuracy double, weighted_f1 double",
            self._DAY,
        )

    def start(
        self, log: DataFrame, options: StreamOptions = StreamOptions()
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        predictions = options.watermarked(log, "logged_at").withColumns(
            {"label": col("true_label"), "day": F.window("logged_at", "1 day")}
        )
        confusion_counts = confusion_cells(predictions, ["run_name", "day"])
        daily_counts = confusion_counts.withColumn(
            "log_date", utc_date(col("day.start"))
        )
        return start_foreach_batch(
            daily_counts, self._revise_days, self.folder, options
        )

    def read(self) -> DataFrame:
        """Return the current daily metrics for each run."""
        return self.metrics.read()

    def _revise_days(self, updated_counts: DataFrame, version: int) -> None:
        upserted = self.cells.upsert(updated_counts, version)
        affected_day_counts = self.cells.lookup(
            upserted.select(*self._DAY), as_of=version
        )
        self.metrics.upsert(summary_metrics(affected_day_counts, self._DAY), version)
