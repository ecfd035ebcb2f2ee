"""Toxic passage detection using maximal-scoring segments of per-word log-odds.

Discriminative words are scored by their toxic-versus-clean log-odds under a Dirichlet prior. All
other words share the slightly negative log-odds of being non-discriminative. A segment is reported
as a passage if its score is unlikely to occur by chance in clean text of the same length. The
surprisal of a document's passages is summed and converted to a probability. Both steps are
calibrated on out-of-fold scores for all labelled rows.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, least, lit

from reviewtone.llm.batches import Columns, map_slices, apply_text_udf
from reviewtone.llm.lexicon import Lexicon, LexiconTrainer, build_weighted_examples
from reviewtone.llm.segments import ExtremeValues, Segment, maximal_segments
from reviewtone.llm.tokens import WORD_CHARACTERS, plain_words
from reviewtone.runtime import work_area

TOXICITY_THRESHOLD = 0.5

_BINS_PER_UNIT = 10
_MAX_BIN = 10_000

_PREDICTION_SCHEMA = """
    score double,
    passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>
"""


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A toxicity model that reports segments with an E-value up to ``max_e_value`` as passages.

    The E-value is the number of segments expected to score at least as high by chance. The
    log-odds that a text is toxic are ``intercept + slope * ln(1 + evidence)``.
    """

    lexicon: Lexicon
    chance: ExtremeValues = ExtremeValues()
    intercept: float = -8.0
    slope: float = 4.0
    max_e_value: float = 0.05

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct with the text's toxicity ``score`` (0 to 1) and its toxic ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``e_value``.
        Text that is null, empty or has no discriminative words gets no passages and the minimum
        score.
        """
        return apply_text_udf(self.verdicts, _PREDICTION_SCHEMA, text)

    def verdicts(self, texts: pa.Array) -> Columns:
        """Compute the output fields of ``assess`` for a batch of texts."""
        word_counts, segments_by_text = _find_segments(self.lexicon, texts)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in segments_by_text]
        for index in np.flatnonzero(list(map(len, segments_by_text))):
            segments, n_words = segments_by_text[index], word_counts[index]
            evidence[index] = self.evidence(
                [segment.score for segment in segments], n_words
            )
            passages[index] = self._passages(texts[index], segments, n_words)
        log_odds = self.intercept + self.slope * np.log1p(evidence)
        return {"score": _logistic(log_odds), "passages": passages}

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the total surprisal of all passages.

        Falls back to the top segment's surprisal if there are no passages. Never negative.
        """
        surprisals = [self.chance.surprise(score, n_words) for score in scores]
        passage_total = sum(
            value for value in surprisals if value >= -math.log(self.max_e_value)
        )
        return max([passage_total, *surprisals])

    def _passages(
        self, text: pa.Scalar, segments: list[Segment], n_words: int
    ) -> list[dict]:
        passages, word_spans = [], None
        for segment in segments:
            e_value = math.exp(-self.chance.surprise(segment.score, n_words))
            if e_value <= self.max_e_value:
                word_spans = word_spans or _word_spans(text)
                span = {
                    "start": word_spans[segment.first][0],
                    "end": word_spans[segment.last][1],
                }
                passages.append({**span, "log_odds": segment.score, "e_value": e_value})
        return passages


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, trainer: LexiconTrainer = LexiconTrainer()
) -> ToxicityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Documents with conflicting labels are treated as toxic. If either class has too few examples,
    no word is discriminative and every text gets the same score.
    """
    with work_area(docs.sparkSession, "toxicity") as staging:
        examples = build_weighted_examples(docs, labels, staging)
        lexicon, out_of_fold_lexicons = trainer.fit(examples, staging)
        schema = "toxic int, weight double, n_words bigint, scores array<double>"
        out_of_fold_scores = map_slices(
            examples, partial(_score_out_of_fold, out_of_fold_lexicons), schema
        )
        out_of_fold_scores = staging.store(out_of_fold_scores, "segments")
        model = ToxicityModel(
            lexicon,
            _fit_null_distribution(out_of_fold_scores.filter(col("toxic") == 0)),
        )
        return _calibrate_probability(model, out_of_fold_scores)


def _find_segments(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[np.ndarray, list[list[Segment]]]:
    """Return the word count and maximal-scoring segments of each text."""
    words = plain_words(texts)
    scores = lexicon.scores(words.distinct)[words.codes]
    segments_by_text = []
    for start, stop in pairwise(words.offsets.tolist()):
        text_scores = scores[start:stop]
        positions = np.flatnonzero(text_scores > 0)
        prefix_sums = np.cumsum(text_scores)[positions] if len(positions) else positions
        columns = (
            values.tolist()
            for values in (
                positions,
                positions,
                prefix_sums - text_scores[positions],
                prefix_sums,
            )
        )
        segments_by_text.append(maximal_segments(map(Segment, *columns)))
    return np.diff(words.offsets), segments_by_text


def _word_spans(text: pa.Scalar) -> list[tuple[int, int]]:
    masked_text = pc.replace_substring_regex(
        text, f"[^ {WORD_CHARACTERS}]", " "
    ).as_py()
    return [word.span() for word in re.finditer("[^ ]+", masked_text)]


def _score_out_of_fold(
    out_of_fold_lexicons: Sequence[Lexicon], batch: pa.RecordBatch
) -> Columns:
    batch = batch.sort_by("fold")
    n_words, scores = [], []
    for fold, lexicon in enumerate(out_of_fold_lexicons):
        word_counts, segments_by_text = _find_segments(
            lexicon, batch["text"].filter(pc.equal(batch["fold"], fold))
        )
        n_words += word_counts.tolist()
        scores += [
            [segment.score for segment in segments] for segments in segments_by_text
        ]
    return dict(
        toxic=batch["toxic"], weight=batch["weight"], n_words=n_words, scores=scores
    )


def _fit_null_distribution(non_toxic_df: DataFrame) -> ExtremeValues:
    n_words = non_toxic_df.agg(F.sum(col("n_words") * col("weight"))).first()[0] or 0
    histogram = _histogram(non_toxic_df.withColumn("value", explode("scores")))
    return ExtremeValues.fit(
        histogram["value"].to_numpy(), histogram["weight"].to_numpy(), n_words
    )


def _calibrate_probability(
    model: ToxicityModel, out_of_fold_scores: DataFrame
) -> ToxicityModel:
    """Fit a logistic regression of label on evidence, with a weak prior at the model's values."""

    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, n_words: pa.Array) -> pa.Array:
        return pa.array(
            map(model.evidence, scores.to_pylist(), n_words.to_pylist()), pa.float64()
        )

    histogram = _histogram(
        out_of_fold_scores.withColumn("value", compute_evidence("scores", "n_words"))
    )
    values, labels, weights = (
        histogram[name].to_numpy() for name in ("value", "toxic", "weight")
    )
    features = np.column_stack([np.ones(len(values)), np.log1p(values)])
    prior = np.array([model.intercept, model.slope])
    precision = 0.1 * np.eye(2)
    params = prior
    for _ in range(200):
        probs = _logistic(features @ params)
        gradient = features.T @ (weights * (probs - labels)) + precision @ (
            params - prior
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features + precision
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1, np.abs(step).max())
    return replace(model, intercept=float(params[0]), slope=max(float(params[1]), 0.0))


def _histogram(df: DataFrame) -> pa.Table:
    """Sum the weights by binned ``value`` and label, in ascending order. Output size is bounded."""
    value = (
        least(F.round(col("value") * _BINS_PER_UNIT), lit(_MAX_BIN)) / _BINS_PER_UNIT
    )
    binned = df.groupBy(value.alias("value"), "toxic").agg(
        F.sum("weight").alias("weight")
    )
    return binned.toArrow().sort_by([("value", "ascending"), ("toxic", "ascending")])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
