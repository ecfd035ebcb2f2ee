"""Incrementally maintain term counts so that a vocabulary can be rebuilt without a full recount."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewtone.models.tfidf import TfidfModel, TfidfVectorizer
from reviewtone.operators.changes import get_latest_changes, filter_newer_changes
from reviewtone.operators.preparation import build_review_corpus
from reviewtone.operators.vocabulary import document_count, select_vocabulary
from reviewtone.runtime import checkpoint, run_concurrently
from reviewtone.sources.keyed_table import KeyedTable

_COUNTS_SCHEMA = "term string, df bigint, cf bigint"
_APPLIED_SCHEMA = (
    "review_id bigint, change_id bigint, changed_at timestamp, is_deleted boolean, sentiment int,"
    " review_text string"
)


class TermCounts:
    """Versioned term counts for the labelled reviews, with a record of the changes applied.

    A refresh subtracts the counts for each changed review's old text and adds those for its new
    text. It writes the counts first and the applied changes last, and only the second write commits
    the version. A refresh interrupted between the two writes can therefore be retried safely.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vectorizer: TfidfVectorizer
    ) -> None:
        self.spark = spark
        self.vectorizer = vectorizer
        self.counts = KeyedTable(
            spark, f"{folder}/term_counts", _COUNTS_SCHEMA, ["term"]
        )
        self.applied = KeyedTable(
            spark, f"{folder}/applied", _APPLIED_SCHEMA, ["review_id"]
        )

    @property
    def version(self) -> int:
        """The latest committed version, equal to the number of refreshes that applied changes."""
        return self.applied.latest_version() or 0

    def initialize(self, reviews_df: DataFrame) -> None:
        """Write the term counts for all reviews as version 0, unless counts already exist."""
        if self.counts.latest_version() is None:
            self.counts.replace(
                self.vectorizer.count(build_review_corpus(reviews_df)), version=0
            )

    def refresh(self, reviews_df: DataFrame, changes_df: DataFrame) -> None:
        """Apply new changes. ``reviews_df`` must be the snapshot used to initialize the counts."""
        if self.counts.latest_version() is None:
            raise FileNotFoundError(f"There are no term counts at {self.counts.path}")
        version = self.version + 1
        pending_df = checkpoint(
            filter_newer_changes(
                get_latest_changes(changes_df), self.applied.lookup(changes_df)
            )
        )
        if pending_df.isEmpty():
            return

        first_changes_df = pending_df.filter(col("before").isNull()).select("review_id")
        signed_df = (
            _with_sign(pending_df.filter(~col("is_deleted")), 1)
            .union(
                _with_sign(
                    pending_df.filter(~col("before.is_deleted")).select("before.*"), -1
                )
            )
            .union(
                _with_sign(
                    reviews_df.join(first_changes_df, "review_id", "left_semi"), -1
                )
            )
        )
        counts_df = self.vectorizer.count(build_review_corpus(signed_df), by=["sign"])
        deltas_df = counts_df.withColumns(
            {name: col(name) * col("sign") for name in ("df", "cf")}
        )
        self.counts.add(deltas_df, version, remove_when=col("df") == 0)
        self.applied.upsert(pending_df, version)

    def fit(self) -> TfidfModel:
        """Fit a vectorizer from the stored counts, equivalent to a full fit on the updated reviews."""
        return self.vectorizer.fit_counts(self.counts.read(self.version))

    def vocabulary_changes(self) -> DataFrame:
        """Return the current vocabulary, with ``is_new`` set for terms added by the last refresh."""
        current_df, previous_df = run_concurrently(
            self.spark,
            partial(self._vocabulary, self.version),
            partial(self._vocabulary, max(self.version - 1, 0)),
        )
        previous_terms_df = previous_df.select("term", lit(False).alias("is_new"))
        return current_df.join(previous_terms_df, "term", "left").fillna(
            True, ["is_new"]
        )

    def _vocabulary(self, version: int) -> DataFrame:
        counts_df = self.counts.read(version)
        return select_vocabulary(
            counts_df, self.vectorizer.rules, document_count(counts_df)
        )


def _with_sign(reviews_df: DataFrame, sign: int) -> DataFrame:
    return reviews_df.select("sentiment", "review_text", lit(sign).alias("sign"))
