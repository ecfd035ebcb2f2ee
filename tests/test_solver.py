"""Test that the solver converges quickly with the loss scaled to simulate a large corpus."""

import random
from itertools import product

import numpy as np
import pytest

from reviewtone import (
    Analyzer,
    LinearClassifier,
    LogisticTrainer,
    SentimentModel,
    TfidfVectorizer,
)
from reviewtone.plans.refit import refit_model
from reviewtone.runtime import create_small_df
from tests.support import brute_force

# c=1000 gives the same objective as replicating each row 1,000 times.
WEAKLY_REGULARIZED_TRAINER = LogisticTrainer(c=1000)


def phrase_corpus(spark, n_classes):
    """Generate a synthetic corpus of fixed phrases with occasional words dropped at random."""
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrst"
    documents, labels = [], []
    for _ in range(1500):
        phrases = rng.choices(range(20), [1 / rank for rank in range(1, 21)], k=4)
        words = [
            f"q{letters[phrase]}{suffix}" for phrase in phrases for suffix in "xyz"
        ]
        documents.append([word for word in words if rng.random() > 0.002])
        labels.append(phrases[0] % n_classes)
    df = create_small_df(
        spark, zip(map(" ".join, documents), labels), "text string, label int"
    )
    return df, documents, labels


def max_abs_gradient(classifier, documents, labels):
    """Return the infinity norm of the objective's gradient, which is zero at the optimum."""
    idf = {term: stats[2] for term, stats in brute_force.vocabulary(documents).items()}
    matrix = brute_force.TfidfMatrix(documents, idf)
    weights = np.column_stack([classifier.coefficients, classifier.intercepts])
    probabilities = brute_force.ReferenceSolution(idf, weights, 0.0).probabilities(
        documents
    )
    targets = np.equal.outer(classifier.classes[-len(weights) :], labels)
    gradient = WEAKLY_REGULARIZED_TRAINER.c * matrix.transposed_times(
        probabilities - targets
    )
    gradient[:, :-1] += classifier.coefficients
    return np.abs(gradient).max()


def test_refit_converges_quickly_regardless_of_checkpoint_interval(spark, tmp_path):
    corpus, documents, labels = phrase_corpus(spark, 2)
    vectorizer = TfidfVectorizer(Analyzer()).fit(corpus)
    model = SentimentModel(
        vectorizer, LinearClassifier.binary([0] * vectorizer.size, 0)
    )

    baseline = refit_model(
        model, corpus, f"{tmp_path}/a", WEAKLY_REGULARIZED_TRAINER, save_every=1000
    ).classifier
    assert baseline.converged and len(baseline.objective_history) <= 25
    assert (
        max_abs_gradient(baseline, documents, labels)
        < 1e-3 * WEAKLY_REGULARIZED_TRAINER.c
    )

    checkpointed = refit_model(
        model, corpus, f"{tmp_path}/b", WEAKLY_REGULARIZED_TRAINER, save_every=3
    ).classifier
    assert checkpointed.objective_history == pytest.approx(
        baseline.objective_history, rel=1e-12
    )


def test_three_class_fit_converges_quickly(spark):
    corpus, documents, labels = phrase_corpus(spark, 3)
    features_df, vectorizer = TfidfVectorizer(Analyzer()).fit_transform(corpus)

    classifier = LogisticTrainer(WEAKLY_REGULARIZED_TRAINER.c, max_iterations=50).fit(
        features_df, vectorizer.size
    )

    assert classifier.converged
    assert (
        max_abs_gradient(classifier, documents, labels)
        < 1e-3 * WEAKLY_REGULARIZED_TRAINER.c
    )
    np.testing.assert_allclose(classifier.coefficients.sum(axis=0), 0, atol=1e-9)


def test_fit_converges_quickly_with_long_tail_vocabulary(spark):
    # Generate synthetic documents in which most vocabulary words are rare.
    rng = random.Random(7)
    words = list(map("".join, product("abcdefghijk", repeat=3)))
    sampling_weights = [1 / (20 + rank) for rank in range(len(words))]
    documents = [rng.choices(words, sampling_weights, k=30) for _ in range(20_000)]
    labels = [words.index(document[0]) % 3 for document in documents]
    corpus = create_small_df(
        spark, zip(map(" ".join, documents), labels), "text string, label int"
    )
    features_df, vectorizer = TfidfVectorizer(Analyzer()).fit_transform(corpus)

    classifier = WEAKLY_REGULARIZED_TRAINER.fit(features_df, vectorizer.size)

    assert classifier.converged and len(classifier.objective_history) <= 25
    assert (
        max_abs_gradient(classifier, documents, labels)
        < 1e-3 * WEAKLY_REGULARIZED_TRAINER.c
    )
