"""TF-IDF vectorizer with sublinear term frequency, smoothed IDF and L2 normalization."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reviewtone.functions.terms import ENGLISH_STOP_WORDS, Analyzer
from reviewtone.functions.vectors import tfidf_vector
from reviewtone.operators.vocabulary import (
    MAX_TERMS,
    VocabularyRules,
    count_terms,
    count_words,
    document_count,
    is_term,
    select_vocabulary,
)
from reviewtone.runtime import cached, create_small_df


class EmptyVocabularyError(ValueError):
    """Raised when no term in the training text satisfies the vocabulary rules."""

    def __init__(
        self, detail: str = "no term meets the document frequency bounds"
    ) -> None:
        super().__init__(f"The vocabulary is empty: {detail}")


@dataclass(frozen=True, eq=False)
class TfidfModel:
    """A fitted TF-IDF vectorizer.

    ``vocabulary`` has the columns ``term`` and ``idf``, plus ``df`` and ``cf`` after fitting. It is
    sorted by term, and a term's position is its feature index. ``n_documents`` is also available
    only after fitting.
    """

    vocabulary: pa.Table
    analyzer: Analyzer = Analyzer()
    n_documents: int | None = None

    @property
    def size(self) -> int:
        return len(self.vocabulary)

    @property
    def terms(self) -> list[str]:
        """The terms in index order."""
        return self.vocabulary["term"].to_pylist()

    @property
    def fingerprint(self) -> str:
        """The SHA-256 digest of the terms and IDF weights, used to compare vectorizers."""
        idf_bytes = self.vocabulary["idf"].to_numpy().astype("<f8").tobytes()
        return hashlib.sha256("\n".join(self.terms).encode() + idf_bytes).hexdigest()

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with a ``term_index`` column."""
        indexes = pa.array(range(self.size), pa.int32())
        return spark.createDataFrame(
            self.vocabulary.add_column(1, "term_index", indexes)
        )

    def fit_report(self, spark: SparkSession) -> DataFrame:
        """Return the training matrix's shape and sparsity, derived from the fitted counts."""
        n_nonzero = sum(self.vocabulary["df"].to_pylist())
        sparsity = 100 * (1 - n_nonzero / (self.n_documents * self.size))
        schema = "n_rows bigint, n_terms bigint, n_nonzero bigint, sparsity_pct double"
        return create_small_df(
            spark, [(self.n_documents, self.size, n_nonzero, sparsity)], schema
        )

    def vector(self, text: Column) -> Column:
        """Return a sparse ML vector, possibly all zeros as out-of-vocabulary terms are ignored."""
        return tfidf_vector(self.analyzer.lookup_input(text), [self.vocabulary], lit(0))

    def transform(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``features`` column with each row's TF-IDF vector."""
        return df.withColumn("features", self.vector(col(text_column)))


@dataclass(frozen=True)
class TfidfVectorizer:
    """An unfitted TF-IDF vectorizer, configured for cleaned English text by default."""

    analyzer: Analyzer = Analyzer(ENGLISH_STOP_WORDS)
    rules: VocabularyRules = VocabularyRules()

    def count(
        self, df: DataFrame, text_column: str = "text", by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute term counts for each group in ``df``."""
        text = col(text_column)
        if self.analyzer.ngram_range[1] > 1:
            return count_terms(df, self.analyzer.terms(text), by)
        if self.analyzer.multilingual:
            counts_df = count_terms(df, Analyzer(multilingual=True).terms(text), by)
        else:
            counts_df = count_words(df, text, by)
        # With unigrams only, stop words can be filtered after tokenization, using Spark codegen.
        is_stop_word = col("term").isin(list(self.analyzer.stop_words))
        return counts_df.filter(~is_term() | ~is_stop_word)

    def fit(self, df: DataFrame, text_column: str = "text") -> TfidfModel:
        """Learn the vocabulary in one scan, collecting only the selected terms to the driver."""
        counts_df = self.count(df, text_column)
        if isinstance(self.rules.min_df, int):
            # Most distinct terms are rare, so drop them before caching and ranking.
            counts_df = counts_df.filter(
                col("df") >= when(is_term(), self.rules.min_df).otherwise(0)
            )
        with cached(counts_df):
            return self.fit_counts(counts_df)

    def fit_counts(self, counts_df: DataFrame) -> TfidfModel:
        """Learn the vocabulary from a materialized table of term counts."""
        n_documents = document_count(counts_df)
        min_doc_count, max_doc_count = self.rules.df_bounds(n_documents)
        if max_doc_count < min_doc_count:
            raise EmptyVocabularyError(
                f"max_df is below min_df for {n_documents} documents"
            )
        vocabulary = (
            select_vocabulary(counts_df, self.rules, n_documents)
            .limit(MAX_TERMS + 1)
            .toArrow()
        )
        if len(vocabulary) > MAX_TERMS:
            raise ValueError(
                f"There are over {MAX_TERMS:,} terms; set max_features or min_df"
            )
        if len(vocabulary) == 0:
            raise EmptyVocabularyError()
        return TfidfModel(vocabulary.sort_by("term"), self.analyzer, n_documents)

    def fit_transform(
        self, df: DataFrame, text_column: str = "text"
    ) -> tuple[DataFrame, TfidfModel]:
        """Fit on ``df`` and return it with a ``features`` column, along with the fitted model."""
        model = self.fit(df, text_column)
        return model.transform(df, text_column), model
