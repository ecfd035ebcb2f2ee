"""An end-to-end sentiment model: cleaning settings, a fitted vectorizer and a classifier."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reviewtone.functions.scores import logistic, score_columns
from reviewtone.functions.terms import Analyzer
from reviewtone.functions.text import Cleaner, strip_tags
from reviewtone.functions.vectors import constant_array, tfidf_dot
from reviewtone.models.classifier import LinearClassifier, LogisticTrainer
from reviewtone.models.tfidf import TfidfModel, TfidfVectorizer
from reviewtone.operators.preparation import require_columns
from reviewtone.operators.vocabulary import MAX_TERMS
from reviewtone.runtime import create_small_df

INTERCEPT_TERM = "(intercept)"

Item = TypeVar("Item")


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A fitted text scoring pipeline. Scoring needs no shuffle, so it is suitable for streaming."""

    vectorizer: TfidfModel
    classifier: LinearClassifier
    cleaner: Cleaner = Cleaner()

    def __post_init__(self) -> None:
        if self.classifier.coefficients.shape[1] != self.vectorizer.size:
            raise ValueError(
                "The classifier does not have one coefficient for each term"
            )

    @property
    def is_plain_binary(self) -> bool:
        """Whether this is a non-multilingual unigram model with default cleaning and 0/1 labels."""
        analyzer = self.vectorizer.analyzer
        uses_plain_unigrams = (
            analyzer.ngram_range == (1, 1) and not analyzer.multilingual
        )
        return (
            uses_plain_unigrams
            and self.cleaner.is_default
            and self.classifier.classes == (0, 1)
        )

    def can_score(self, raw_text: Column) -> Column:
        """Check whether raw text contains any word, including out-of-vocabulary words."""
        if self.vectorizer.analyzer.multilingual:
            return raw_text.isNotNull() & strip_tags(raw_text).rlike(r"\p{L}")
        return self.cleaner.leaves_words(raw_text)

    def features(self, raw_text: Column) -> Column:
        """Compute the TF-IDF vector of raw text."""
        if self.vectorizer.analyzer.multilingual:
            # Only strip tags: cleaning would remove letters that a multilingual vectorizer uses.
            return self.vectorizer.vector(strip_tags(raw_text))
        return self.vectorizer.vector(self.cleaner.for_letter_runs(raw_text))

    def p_positive(self, raw_text: Column) -> Column:
        """Return the positive-class probability, or null if the text is empty after cleaning."""
        if len(self.classifier.classes) != 2:
            raise ValueError(
                "Only a binary model has a single positive probability; use predict"
            )
        probabilities = self.classifier.probabilities(self.features(raw_text))
        return when(self.can_score(raw_text), probabilities[1])

    def score(self, df: DataFrame, id_column: str, text_column: str) -> DataFrame:
        """Return the class, probabilities, confidence and band for each raw text, or an error."""
        require_columns(df, id_column, text_column)
        scored = df.select(
            id_column, self.p_positive(col(text_column)).alias("p_positive")
        )
        columns = score_columns(col("p_positive"))
        return scored.select(
            id_column, *(value.alias(name) for name, value in columns.items())
        )

    def predict(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``probabilities``, ``confidence`` and ``prediction`` for already cleaned text."""
        features_df = self.vectorizer.transform(df, text_column)
        return self.classifier.transform(features_df).drop("features")

    def weights(
        self, row: int = 0, with_intercept: bool = False
    ) -> list[tuple[str, float]]:
        """Return the (term, coefficient) pairs for one row of the coefficient matrix."""
        pairs = list(
            zip(self.vectorizer.terms, self.classifier.coefficients[row].tolist())
        )
        if with_intercept:
            pairs.append((INTERCEPT_TERM, float(self.classifier.intercepts[row])))
        return pairs

    def coefficient_table(
        self, spark: SparkSession, row: int = 0, with_intercept: bool = False
    ) -> DataFrame:
        """Return ``weights`` as a DataFrame with columns ``term`` and ``coefficient``."""
        pairs = self.weights(row, with_intercept)
        return create_small_df(spark, pairs, "term string, coefficient double")


def batch_by_term_count(
    items: Iterable[Item], count_terms: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Batch consecutive models or configs to limit the number of terms sent with each task."""
    batch, total_terms = [], 0
    for item in items:
        if batch and total_terms + count_terms(item) > MAX_TERMS:
            yield batch
            batch, total_terms = [], 0
        batch.append(item)
        total_terms += count_terms(item)
    yield batch


def batch_models(
    models: Iterable[tuple[Item, SentimentModel]],
) -> Iterator[dict[Item, SentimentModel]]:
    """Batch (key, model) pairs using ``batch_by_term_count``.

    Lazily loaded models are held in memory one batch at a time.
    """
    return map(dict, batch_by_term_count(models, lambda pair: pair[1].vectorizer.size))


def p_positive_by_choice(
    models: Sequence[SentimentModel], text: Column, model_index: Column
) -> Column:
    """Return the positive-class probability of tag-free text from the model at ``model_index``.

    The models are serialized with the tasks, so pass a single batch from ``batch_models``.
    """
    if not all(model.is_plain_binary for model in models):
        raise ValueError(
            "Only binary models of single, cleaned words can be scored together"
        )
    if not models:
        return lit(None).cast("double")
    dot_product = tfidf_dot(
        Analyzer().lookup_input(text),
        [model.vectorizer.vocabulary for model in models],
        [model.classifier.coefficients[0] for model in models],
        model_index,
    )
    intercepts = constant_array(
        [model.classifier.intercepts[0] for model in models], "double"
    )
    return logistic(dot_product + intercepts[model_index])


@dataclass(frozen=True)
class SentimentTrainer:
    """The training configuration for a sentiment model."""

    vectorizer: TfidfVectorizer = TfidfVectorizer()
    classifier: LogisticTrainer = LogisticTrainer()
    cleaner: Cleaner = Cleaner()

    def fit(self, corpus: DataFrame, text_column: str = "text") -> SentimentModel:
        """Fit on ``label`` and text already cleaned by ``cleaner``. Scans the text twice."""
        require_columns(corpus, text_column, "label")
        features_df, vectorizer = self.vectorizer.fit_transform(corpus, text_column)
        classifier = self.classifier.fit(features_df, vectorizer.size)
        return SentimentModel(vectorizer, classifier, self.cleaner)
