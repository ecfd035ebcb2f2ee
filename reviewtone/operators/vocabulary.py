"""Term counting and vocabulary selection.

A term counts table has ``term``, ``df`` (document frequency) and ``cf`` (collection frequency). It
also has a sentinel row for the empty term, counted once per document. That row stores the corpus
size, so a vocabulary can be built from a single scan, and counts can be added and subtracted.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    get,
    length,
    lit,
    log,
    posexplode_outer,
    sort_array,
    when,
)
from pyspark.sql.types import AtomicType, StructType

from reviewtone.functions import kernels
from reviewtone.functions.terms import Analyzer
from reviewtone.runtime import create_small_df

DOCUMENT_COUNT_KEY = ""

# Maximum vocabulary size that may be collected to the driver and serialized with tasks.
MAX_TERMS = 2_000_000

PRUNING_OUTCOMES = (
    "too_short",
    "stop_word",
    "too_rare",
    "too_common",
    "over_cap",
    "kept",
)


@dataclass(frozen=True)
class VocabularyRules:
    """Rules that keep the ``max_features`` most frequent terms with ``min_df <= df <= max_df``.

    An int bound is a document count; a float is a fraction of documents. ``max_features=None``
    keeps every term within the bounds, and fails if there are more than ``MAX_TERMS``.
    """

    max_features: int | None = 5000
    min_df: int | float = 2
    max_df: int | float = 0.95

    def __post_init__(self) -> None:
        if self.max_features is not None and not 1 <= self.max_features <= MAX_TERMS:
            raise ValueError(
                f"max_features must be 1 to {MAX_TERMS:,}, not {self.max_features}"
            )
        for bound in (self.min_df, self.max_df):
            if bound < 0 or (isinstance(bound, float) and bound > 1):
                raise ValueError(
                    f"{bound} is neither a number nor a share of documents"
                )

    def df_bounds(self, n_documents: int) -> tuple[float, float]:
        """Return the minimum and maximum document frequency allowed for the given corpus size."""
        low, high = (
            bound * n_documents if isinstance(bound, float) else float(bound)
            for bound in (self.min_df, self.max_df)
        )
        return low, high


def count_terms(
    documents: DataFrame, terms: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute term counts per group, in one scan and one pre-aggregated shuffle."""
    # Sorting makes duplicate terms adjacent, so only the first occurrence counts towards df.
    tokenized_df = documents.select(
        *by, sort_array(concat(terms, array(lit(DOCUMENT_COUNT_KEY)))).alias("terms")
    )
    # A plain posexplode would make Spark add a non-empty filter that tokenizes the text again.
    occurrences = tokenized_df.select(
        "*", posexplode_outer("terms").alias("position", "term")
    )
    is_first = ~get("terms", col("position") - 1).eqNullSafe(col("term"))
    return occurrences.groupBy(*by, "term").agg(
        count_if(is_first).alias("df"), count("*").alias("cf")
    )


def count_words(
    documents: DataFrame, text: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same counts as ``count_terms`` for ``text`` tokenized by ``Analyzer()``.

    Words are counted per Arrow batch, which is far cheaper than exploding to a row per occurrence.
    """
    key_fields = documents.select(*by).schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in key_fields):
        # Arrow cannot group by nested values.
        return count_terms(documents, Analyzer().terms(text), by)
    schema = StructType(
        [*key_fields, *StructType.fromDDL("term string, df bigint, cf bigint")]
    )
    column_names = schema.names

    def count_words_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts, *group_keys = batch.columns
            yield pa.record_batch(kernels.word_counts(texts, group_keys), column_names)

    normalized_df = documents.select(Analyzer().lookup_input(text).alias("term"), *by)
    totals = (F.sum(name).alias(name) for name in ("df", "cf"))
    return (
        normalized_df.mapInArrow(count_words_per_batch, schema)
        .groupBy(*by, "term")
        .agg(*totals)
    )


def is_term() -> Column:
    """Return a predicate that excludes the document count sentinel row from a term counts table."""
    return col("term") != DOCUMENT_COUNT_KEY


def frequency_order() -> list[Column]:
    """Return the sort order for vocabulary selection: descending ``cf``, then term by code point."""
    return [desc("cf"), asc("term")]


def document_count(counts: DataFrame) -> int:
    """Return the number of documents a term counts table was built from."""
    return counts.filter(~is_term()).agg(F.sum("df")).first()[0] or 0


def smoothed_idf(n_documents: Column | int) -> Column:
    """Compute the smoothed inverse document frequency ``1 + ln((1 + n) / (1 + df))``."""
    return 1 + log((1 + n_documents) / (1 + col("df")))


def select_vocabulary(
    counts: DataFrame, rules: VocabularyRules, n_documents: int
) -> DataFrame:
    """Filter a term counts table by ``rules`` and add ``idf``."""
    vocabulary = counts.filter(
        is_term() & col("df").between(*rules.df_bounds(n_documents))
    )
    if rules.max_features is not None:
        vocabulary = vocabulary.orderBy(*frequency_order()).limit(rules.max_features)
    return vocabulary.select("term", "df", "cf", smoothed_idf(n_documents).alias("idf"))


def pruning_report(
    word_counts: DataFrame, stop_words: Collection[str], rules: VocabularyRules
) -> DataFrame:
    """Count the words and occurrences for each of ``PRUNING_OUTCOMES``.

    ``word_counts`` is a materialized term counts table of all words, including short and stop words.
    """
    min_df, max_df = rules.df_bounds(document_count(word_counts))
    outcome = (
        when(length("term") < 2, "too_short")
        .when(col("term").isin(list(stop_words)), "stop_word")
        .when(col("df") < min_df, "too_rare")
        .when(col("df") > max_df, "too_common")
        .otherwise("kept" if rules.max_features is None else "over_cap")
    )
    words = word_counts.filter(is_term()).withColumn("outcome", outcome)
    if rules.max_features is not None:
        candidates = words.filter(col("outcome") == "over_cap").orderBy(
            *frequency_order()
        )
        top_terms = candidates.limit(rules.max_features).select(
            "term", lit("kept").alias("won")
        )
        words = words.join(broadcast(top_terms), "term", "left")
        words = words.withColumn("outcome", coalesce("won", "outcome"))

    outcome_defaults = create_small_df(
        words.sparkSession,
        [(name, 0) for name in PRUNING_OUTCOMES],
        "outcome string, cf bigint",
    )
    return (
        words.unionByName(outcome_defaults, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(count("term").alias("n_words"), F.sum("cf").alias("occurrences"))
    )
