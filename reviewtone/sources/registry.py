"""Registry of released binary classifiers, stored in two tables keyed by model name."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros

from reviewtone.models.classifier import LinearClassifier
from reviewtone.models.sentiment import SentimentModel
from reviewtone.models.tfidf import TfidfModel
from reviewtone.operators.vocabulary import MAX_TERMS
from reviewtone.runtime import collect_bounded, create_small_df
from reviewtone.sources import storage
from reviewtone.sources.tables import table_path

_SCHEMAS = {
    "saved_models": "model_name string, intercept double, saved_at timestamp",
    "model_terms": "model_name string, term string, idf double, coefficient double",
}
_EPOCH = datetime.fromtimestamp(0, UTC)


class MissingModelError(FileNotFoundError):
    """Raised when a model or its terms are missing from the registry."""


@dataclass(frozen=True)
class Release:
    """One row of ``saved_models``."""

    name: str
    intercept: float
    saved_at: datetime

    @property
    def saved_micros(self) -> int:
        """``saved_at`` in microseconds since the Unix epoch."""
        return (self.saved_at - _EPOCH) // timedelta(microseconds=1)


@dataclass(frozen=True)
class ModelRegistry:
    """A registry backed by ``saved_models`` and ``model_terms``. Reads are never cached."""

    spark: SparkSession
    data_dir: str

    def releases(self) -> list[Release]:
        """Return all releases, sorted by name."""
        return _collect_releases(self._read("saved_models"))

    def latest(self) -> Release:
        """Return the active (most recently saved) release, breaking ties by ascending name."""
        releases = _collect_releases(_get_latest_release(self._read("saved_models")))
        if not releases:
            raise MissingModelError(f"There is no saved model in {self.data_dir}")
        return releases[0]

    def in_force(self, start_micros: int, end_micros: int) -> list[Release]:
        """Return the releases that may be active during an inclusive time range."""
        df = self._read("saved_models")
        saved_at = col("saved_at")
        start, end = (
            timestamp_micros(lit(micros)) for micros in (start_micros, end_micros)
        )
        in_range_df = df.filter((saved_at > start) & (saved_at <= end))
        return _collect_releases(
            _get_latest_release(df.filter(saved_at <= start)).union(in_range_df)
        )

    def model(self, name: str) -> SentimentModel:
        """Load a model by name. Raises if the model or its terms are missing."""
        releases = _collect_releases(self._named(name))
        if not releases:
            raise MissingModelError(
                f"There is no saved model named {name!r} in {self.data_dir}"
            )
        return _as_model(releases[0], self._required_terms(name))

    def model_of(self, release: Release) -> SentimentModel:
        """Load the model for a release. A release with no terms yields an intercept-only model."""
        return _as_model(release, self._terms(release.name))

    def vectorizer(self, name: str) -> TfidfModel:
        """Load a model's vectorizer using only ``model_terms``. Raises if it has no terms."""
        return _as_vectorizer(self._required_terms(name))

    def weights(self, name: str) -> tuple[TfidfModel, list[float]]:
        """Load a model's vectorizer and term coefficients from ``model_terms``."""
        terms = self._terms(name)
        return _as_vectorizer(terms), [row.coefficient for row in terms]

    def publish(self, name: str, model: SentimentModel, saved_at: datetime) -> None:
        """Append a model to the registry unless a release with that name already exists.

        Terms are written first so a scoring job never reads a release without them.
        """
        if not model.is_plain_binary:
            raise ValueError(
                "The registry holds only binary models of single, cleaned words"
            )
        registry_exists = storage.exists(
            self.spark, table_path(self.data_dir, "saved_models")
        )
        if registry_exists and not self._named(name).isEmpty():
            return
        idf = model.vectorizer.vocabulary["idf"].to_pylist()
        terms = zip(model.vectorizer.terms, idf, model.classifier.coefficients[0])
        self._append("model_terms", [(name, *term) for term in terms])
        self._append("saved_models", [(name, model.classifier.intercepts[0], saved_at)])

    def _read(self, table: str) -> DataFrame:
        path = table_path(self.data_dir, table)
        storage.require_path(self.spark, path, "model table")
        return self.spark.read.schema(_SCHEMAS[table]).parquet(path)

    def _named(self, name: str) -> DataFrame:
        return self._read("saved_models").filter(col("model_name") == name)

    def _append(self, table: str, rows: list[tuple]) -> None:
        df = create_small_df(self.spark, rows, _SCHEMAS[table]).coalesce(1)
        df.write.mode("append").parquet(table_path(self.data_dir, table))

    def _terms(self, name: str) -> list[Row]:
        df = (
            self._read("model_terms")
            .filter(col("model_name") == name)
            .drop("model_name")
        )
        # Deduplicate by term, since retrying an interrupted publish appends the terms again.
        rows_by_term = {
            row.term: row for row in collect_bounded(df, MAX_TERMS, "model terms")
        }
        return sorted(rows_by_term.values())

    def _required_terms(self, name: str) -> list[Row]:
        terms = self._terms(name)
        if not terms:
            raise MissingModelError(
                f"The model {name!r} in {self.data_dir} has no terms"
            )
        return terms


def _get_latest_release(releases: DataFrame) -> DataFrame:
    return releases.orderBy(desc("saved_at"), "model_name").limit(1)


def _collect_releases(releases: DataFrame) -> list[Release]:
    rows = releases.select("model_name", "intercept", unix_micros("saved_at")).collect()
    return [
        Release(name, intercept, _EPOCH + timedelta(microseconds=micros))
        for name, intercept, micros in sorted(rows)
    ]


def _as_vectorizer(terms: list[Row]) -> TfidfModel:
    columns = {
        "term": pa.array([row.term for row in terms], pa.string()),
        "idf": pa.array([row.idf for row in terms], pa.float64()),
    }
    return TfidfModel(pa.table(columns))


def _as_model(release: Release, terms: list[Row]) -> SentimentModel:
    classifier = LinearClassifier.binary(
        [row.coefficient for row in terms], release.intercept
    )
    return SentimentModel(_as_vectorizer(terms), classifier)
