"""Language identification using averaged, hashed subword embeddings and a linear softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample. Its scores are then
calibrated on a labelled holdout set, so that the rejection threshold can be interpreted as a
probability.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from reviewtone.llm.batches import Columns, map_slices, apply_text_udf, sanitize_text
from reviewtone.llm.tokens import (
    Tokens,
    ngram_hashes,
    lengths_to_offsets,
    parent_indices,
    plain_words,
    positions_within_lists,
    string_buffers,
)
from reviewtone.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LONGEST_SUBWORD = 4
_BUCKET_BITS = 18

# Hold out one text in ten for calibration, but only for languages with enough texts.
_CALIBRATION_FOLDS = 10
_MIN_TEXTS_FOR_HOLDOUT = 30

# Calibration search grid: (logit scale, subword count at which half of that scale applies).
_CALIBRATION_GRID = tuple(
    product(np.geomspace(0.25, 8, 16).tolist(), (0.0, 8.0, 32.0, 128.0))
)

_BATCH_SIZE = 64
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier. Its size depends on the hash bucket count, not the corpus."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def identify(self, text: Column | str = "text", min_score: float = 0.5) -> Column:
        """Return a struct of ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

        Texts scoring below ``min_score`` are rejected; the default rejects predictions that are
        more likely wrong than right. A text that is null or has no letters is labelled ``und``,
        scores 0 and is rejected. Ties are broken by language name. A model with no languages
        predicts ``und`` for every text, but only rejects those without letters.
        """
        return apply_text_udf(
            partial(self.verdicts, min_score=min_score), _PREDICTION_SCHEMA, text
        )

    def verdicts(self, texts: pa.Array, min_score: float) -> Columns:
        """Compute the prediction fields of ``identify`` for an array of texts."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return {"lang_pred": predictions, "score": scores, "rejected": ~has_letter}
        probs = _softmax(
            _apply_calibration(*self.logits(texts), self.sharpness, self.half_length)
        )
        predictions[has_letter] = np.array(self.languages, object)[
            probs[has_letter].argmax(axis=1)
        ]
        scores[has_letter] = probs[has_letter].max(axis=1)
        return {
            "lang_pred": predictions,
            "score": scores,
            "rejected": ~has_letter | (scores < min_score),
        }

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each text."""
        words, offsets, buckets = _extract_subwords(texts)
        text_indices = parent_indices(words.offsets)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[words.codes], len(texts))

        lengths = sum_per_text(np.diff(offsets))
        sums = [
            sum_per_text(np.add.reduceat(row[buckets], offsets[:-1]))
            for row in self.embeddings
        ]
        return (
            np.column_stack(sums) / np.maximum(lengths, 1)[:, None] @ self.weights,
            lengths,
        )


@dataclass(frozen=True)
class LanguageTrainer:
    """Trains a model on at most ``max_texts`` distinct texts, with an equal quota per language.

    Each text is represented by ``draws`` evenly spaced subwords, so at most ``max_texts * draws``
    values are collected to the driver. Calibration uses the entire holdout set.
    """

    max_texts: int = 16_000
    draws: int = 512
    dimensions: int = 16
    steps: int = 1500
    learning_rate: float = 0.5
    seed: int = 0

    def fit(self, labelled: DataFrame) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters."""
        examples = labelled.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna()
        counts_by_lang = dict(
            collect_bounded(
                examples.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
        lang_names = lit(list(counts_by_lang)).cast("array<string>")
        counts = lit(list(counts_by_lang.values())).cast("array<bigint>")
        n_texts = map_from_arrays(lang_names, counts)[col("lang")]

        # Split on the text hash so duplicates cannot leak between the training and holdout sets.
        text_hash = xxhash64("text", lit(self.seed))
        is_holdout = (n_texts >= _MIN_TEXTS_FOR_HOLDOUT) & (
            pmod(text_hash, lit(_CALIBRATION_FOLDS)) == 0
        )
        in_sample = (text_hash / 2.0**64 + 0.5) * n_texts <= self.max_texts / max(
            len(counts_by_lang), 1
        )
        valid_examples = examples.filter(col("text").rlike(r"\p{L}"))
        sample = self._collect(
            valid_examples.filter(in_sample & ~is_holdout).withColumn("key", text_hash)
        )
        if not sample.num_rows:
            return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))

        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        features = pc.list_flatten(sample["draws"]).to_numpy().reshape(-1, self.draws)
        model = LanguageModel(
            tuple(languages), *self._descend(features, labels, len(languages))
        )
        return _calibrate(model, valid_examples.filter(is_holdout))

    def _collect(self, sample: DataFrame) -> pa.Table:
        schema = "key bigint, lang string, draws array<int>"
        features = map_slices(
            sample, partial(_sample_subwords, n_draws=self.draws), schema
        )
        return (
            features.distinct()
            .orderBy(xxhash64("key"), "lang")
            .limit(self.max_texts)
            .toArrow()
        )

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, n_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Minimize cross-entropy with mini-batch SGD, sampling 16 to 128 subwords per text."""
        rng = np.random.default_rng(self.seed)
        # Initialize embeddings to zero so that subwords unseen in training favour no language.
        embeddings = np.zeros((self.dimensions, 2**_BUCKET_BITS), np.float32)
        weights = rng.normal(0, 1, (self.dimensions, n_languages))
        for lr in np.linspace(self.learning_rate, 0, self.steps, endpoint=False):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            length = 2 ** rng.integers(4, 8)
            buckets = features[
                batch_indices[:, None],
                rng.integers(self.draws, size=(_BATCH_SIZE, length)),
            ]
            hidden = embeddings[:, buckets].mean(axis=2)
            logit_grads = _softmax(hidden.T @ weights)
            logit_grads[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
            updates = (lr / length * weights @ logit_grads.T).astype(np.float32)
            for row, update in zip(embeddings, updates, strict=True):
                np.subtract.at(row, buckets.ravel(), np.repeat(update, length))
            weights -= lr / _BATCH_SIZE * hidden @ logit_grads
        if n_languages < self.dimensions:
            # The linear layer commutes with averaging, so precompute it if there are few languages.
            return (weights.T @ embeddings).astype(np.float32), np.eye(n_languages)
        return embeddings, weights


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    """Grid-search the calibration that minimizes holdout log loss, with Platt's label smoothing."""

    def compute_losses(batch: pa.RecordBatch) -> Columns:
        logits, lengths = model.logits(batch["text"])
        labels = pc.index_in(
            batch["lang"], value_set=pa.array(model.languages)
        ).to_numpy()
        target_losses, uniform_losses = [], []
        for params in _CALIBRATION_GRID:
            neg_log_probs = -np.log(
                _softmax(_apply_calibration(logits, lengths, *params)) + 1e-300
            )
            target_losses.append(neg_log_probs[np.arange(len(labels)), labels].sum())
            uniform_losses.append(neg_log_probs.mean(axis=1).sum())
        grid_indices = np.arange(len(_CALIBRATION_GRID))
        counts = np.full(len(_CALIBRATION_GRID), len(labels))
        return {
            "choice": grid_indices,
            "n": counts,
            "on_target": target_losses,
            "on_any": uniform_losses,
        }

    supported_examples = holdout.filter(col("lang").isin(*model.languages))
    batch_losses = map_slices(
        supported_examples,
        compute_losses,
        "choice int, n bigint, on_target double, on_any double",
    )
    loss = F.sum("on_target") + F.sum("on_any") / F.sum("n")
    best = (
        batch_losses.groupBy("choice")
        .agg(loss.alias("loss"))
        .orderBy("loss", "choice")
        .first()
    )
    if best is None:
        return model
    scale, half_length = _CALIBRATION_GRID[best.choice]
    return replace(model, sharpness=scale, half_length=half_length)


def _apply_calibration(
    logits: np.ndarray, lengths: np.ndarray, scale: float, half_length: float
) -> np.ndarray:
    """Scale the logits, using a smaller factor for short texts because their averages are noisy."""
    return logits * (scale * lengths / np.maximum(lengths + half_length, 1))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_subwords(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the words, plus offsets and hash buckets for each distinct word's character n-grams.

    Words are padded with a space on each side to distinguish boundary n-grams from interior ones.
    """
    words = plain_words(texts, r"\p{L}\p{M}")
    padded = pc.binary_join_element_wise(" ", words.distinct.cast(pa.string()), " ", "")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        string_buffers(padded)[1].tobytes().decode().encode("utf-32-le"), "<u4"
    )

    hashes = ngram_hashes(code_points.astype(np.uint64), _LONGEST_SUBWORD)
    buckets = np.column_stack(
        [(h >> (64 - _BUCKET_BITS)).astype(np.int32) for h in hashes]
    )
    within_word = positions_within_lists(offsets)[:, None] >= np.arange(
        _LONGEST_SUBWORD
    )
    within_word[:, 0] = code_points != ord(" ")
    return (
        words,
        lengths_to_offsets(within_word.sum(axis=1))[offsets],
        buckets[within_word],
    )


def _sample_subwords(batch: pa.RecordBatch, n_draws: int) -> Columns:
    """Sample hash buckets of evenly spaced subwords from each text, skipping those with no words."""
    words, offsets, buckets = _extract_subwords(batch["text"])
    word_starts = lengths_to_offsets(np.diff(offsets)[words.codes])
    text_offsets = word_starts[words.offsets]
    non_empty = np.flatnonzero(np.diff(text_offsets))
    positions = (
        text_offsets[non_empty, None]
        + np.diff(text_offsets)[non_empty, None] * np.arange(n_draws) // n_draws
    )
    word_indices = np.searchsorted(word_starts, positions, side="right") - 1
    samples = buckets[
        offsets[words.codes[word_indices]] + positions - word_starts[word_indices]
    ]
    return {
        "key": batch["key"].take(non_empty),
        "lang": batch["lang"].take(non_empty),
        "draws": [*samples],
    }
