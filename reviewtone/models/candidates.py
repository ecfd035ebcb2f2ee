"""Train multiple binary models on subsets (parts) of one corpus with shared text processing.

The first scan counts terms per part, and each model's vocabulary is built from the counts for its
parts. The second scan writes the feature vectors for all models. The solvers then run concurrently,
each as a distributed job on its own rows, so no model's training data has to fit in one task.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, explode, get, inline

from reviewtone.functions.terms import Analyzer
from reviewtone.functions.vectors import constant_array, tfidf_vectors
from reviewtone.models.classifier import LogisticTrainer, SingleClassError
from reviewtone.models.sentiment import (
    SentimentModel,
    batch_by_term_count,
    batch_models,
    p_positive_by_choice,
)
from reviewtone.models.tfidf import EmptyVocabularyError, TfidfModel, TfidfVectorizer
from reviewtone.operators.ranking import top_per_group
from reviewtone.operators.vocabulary import (
    VocabularyRules,
    frequency_order,
    is_term,
    smoothed_idf,
)
from reviewtone.runtime import (
    StagingArea,
    cached,
    collect_bounded,
    run_concurrently,
    create_small_df,
    work_area,
)


@dataclass(frozen=True)
class Candidate:
    """The hyperparameters of one model and the ``part`` values that select its training rows."""

    stop_words: tuple[str, ...] = ()
    rules: VocabularyRules = VocabularyRules()
    c: float = 1.0
    parts: tuple[int, ...] = ()


@dataclass(frozen=True)
class FitResult:
    """The result of fitting a candidate: either a model or the error that prevented the fit."""

    n_rows: int
    model: SentimentModel | None = None
    failure: ValueError | None = None

    def required(self) -> SentimentModel:
        """Return the model, or raise the stored error if the fit failed."""
        if self.model is None:
            raise self.failure
        return self.model


def fit_candidates(
    corpus: DataFrame, candidates: Sequence[Candidate]
) -> list[FitResult]:
    """Fit every candidate on unigrams, in two scans of ``text``, ``label`` and ``part``.

    If the combined vocabularies could be too large, candidates are fitted in batches, with two
    scans per batch.
    """
    if any(candidate.rules.max_features is None for candidate in candidates):
        raise ValueError("Every candidate needs a max_features")
    results = []
    for batch in filter(
        None,
        batch_by_term_count(candidates, lambda candidate: candidate.rules.max_features),
    ):
        with work_area(corpus.sparkSession, "candidates") as staging:
            results += _fit_batch(corpus, batch, staging)
    return results


def score_members(
    df: DataFrame,
    models: Sequence[SentimentModel],
    parts_by_model: Sequence[Sequence[int]],
) -> DataFrame:
    """Score each row once per model assigned to its ``part``.

    Adds ``p_positive`` and ``member``, the index of the model.
    """
    scored_dfs = []
    for batch in batch_models(enumerate(models)):
        exploded = explode_by_member(df, [parts_by_model[index] for index in batch])
        p_positive = p_positive_by_choice(
            list(batch.values()), col("text"), col("member")
        )
        member = col("member") + min(batch, default=0)
        scored_dfs.append(
            exploded.withColumns({"p_positive": p_positive, "member": member})
        )
    return reduce(DataFrame.union, scored_dfs)


def explode_by_member(
    df: DataFrame, parts_by_member: Sequence[Sequence[int]]
) -> DataFrame:
    """Emit each row once per member assigned to its ``part``. Members and parts are 0-based."""
    return df.withColumn("member", explode(_members_for_part(parts_by_member)))


def _fit_batch(
    corpus: DataFrame, candidates: Sequence[Candidate], staging: StagingArea
) -> list[FitResult]:
    # Candidates that differ only in ``c`` share one vocabulary and one set of features.
    members = list(dict.fromkeys(replace(candidate, c=1.0) for candidate in candidates))
    parts = sorted({part for member in members for part in member.parts})
    train_df = corpus.filter(col("part").isin(parts)).select("text", "label", "part")
    with cached(
        TfidfVectorizer(Analyzer()).count(train_df, by=("part", "label"))
    ) as counts:
        class_counts = _class_sizes(counts, members, len(parts))
        vocabularies = _build_vocabularies(
            counts, members, [counter.total() for counter in class_counts]
        )
    errors = list(map(_get_validation_error, class_counts, vocabularies))
    if not all(errors):
        # Partition by member so that each fit reads only its own files.
        examples = staging.store(
            _build_examples(train_df, members, vocabularies), "examples", ["member"]
        )

    def fit(candidate: Candidate) -> FitResult:
        member = members.index(replace(candidate, c=1.0))
        if errors[member]:
            return FitResult(class_counts[member].total(), failure=errors[member])
        vectorizer = TfidfModel(vocabularies[member], Analyzer(candidate.stop_words))
        member_examples = examples.filter(col("member") == member)
        classifier = LogisticTrainer(candidate.c).fit_stored(
            member_examples, vectorizer.size, class_counts[member]
        )
        return FitResult(
            class_counts[member].total(), SentimentModel(vectorizer, classifier)
        )

    return run_concurrently(
        corpus.sparkSession, *(partial(fit, candidate) for candidate in candidates)
    )


def _members_for_part(parts_by_member: Sequence[Sequence[int]]) -> Column:
    n_parts = 1 + max((part for parts in parts_by_member for part in parts), default=0)
    members_by_part = [
        [member for member, parts in enumerate(parts_by_member) if part in parts]
        for part in range(n_parts)
    ]
    return get(constant_array(members_by_part, "array<int>"), "part")


def _class_sizes(
    counts: DataFrame, candidates: Sequence[Candidate], n_parts: int
) -> list[Counter]:
    doc_counts = counts.filter(~is_term()).select("part", "label", "df")
    counts_by_part = {}
    for part, label, n_docs in collect_bounded(
        doc_counts, 2 * n_parts, "pairs of part and label"
    ):
        if label not in (0, 1):
            raise ValueError(f"Labels must be 0 or 1, not {label}")
        counts_by_part.setdefault(part, Counter())[label] = n_docs
    return [
        sum(
            (counts_by_part.get(part, Counter()) for part in candidate.parts), Counter()
        )
        for candidate in candidates
    ]


def _build_vocabularies(
    counts: DataFrame, candidates: Sequence[Candidate], n_rows: Sequence[int]
) -> list[pa.Table]:
    spark = counts.sparkSession
    settings = create_small_df(
        spark,
        [
            (member, n, *candidate.rules.df_bounds(n), candidate.rules.max_features)
            for member, (candidate, n) in enumerate(zip(candidates, n_rows))
        ],
        "member int, n bigint, min_df double, max_df double, max_features int",
    )
    stop_words = create_small_df(
        spark,
        [
            (member, word)
            for member, candidate in enumerate(candidates)
            for word in candidate.stop_words
        ],
        "member int, term string",
    )
    eligible_terms = (
        explode_by_member(
            counts.filter(is_term()), [candidate.parts for candidate in candidates]
        )
        .join(broadcast(stop_words), ["member", "term"], "left_anti")
        .groupBy("member", "term")
        .agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))
        .join(broadcast(settings), "member")
        .filter(col("df").between(col("min_df"), col("max_df")))
    )
    max_vocabulary_size = max(candidate.rules.max_features for candidate in candidates)
    selected_terms = (
        top_per_group(
            eligible_terms, ["member"], frequency_order(), max_vocabulary_size, "place"
        )
        .filter(col("place") <= col("max_features"))
        .select("member", "term", "df", "cf", smoothed_idf(col("n")).alias("idf"))
        .toArrow()
        .sort_by("term")
    )
    return [
        selected_terms.filter(pc.field("member") == member).drop_columns("member")
        for member in range(len(candidates))
    ]


def _get_validation_error(
    class_counts: Counter, vocabulary: pa.Table
) -> ValueError | None:
    if len(vocabulary) == 0:
        return EmptyVocabularyError()
    if len(class_counts) < 2:
        return SingleClassError(sorted(class_counts))
    return None


def _build_examples(
    train_df: DataFrame,
    candidates: Sequence[Candidate],
    vocabularies: Sequence[pa.Table],
) -> DataFrame:
    """Build each row's features for every member that trains on it, tokenizing the text once."""
    members = _members_for_part([candidate.parts for candidate in candidates])
    vectors = tfidf_vectors(Analyzer().lookup_input(col("text")), vocabularies, members)
    examples = inline(arrays_zip("vectors", members)).alias("features", "member")
    return train_df.withColumn("vectors", vectors).select(examples, "label")
