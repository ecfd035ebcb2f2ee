"""Tests that the fingerprint collision rate estimates weighted Jaccard similarity."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reviewtone.llm.fingerprints import N_SAMPLES, compute_fingerprints, likeness
from reviewtone.runtime import create_small_df
from tests.llm.corpora import documents, make_edge_case_documents


def compute_similarities(spark, pairs):
    texts = [text for pair in pairs for text in pair]
    fingerprints = dict(compute_fingerprints(documents(spark, texts)).collect())
    rows = [
        (fingerprints[i], fingerprints[i + 1]) for i in range(0, len(fingerprints), 2)
    ]
    similarities = create_small_df(spark, rows, "a string, b string").select(
        likeness("a", "b")
    )
    return [row[0] for row in similarities.collect()]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [10]),
        ([9, 1, 2], [1, 9, 2]),
        ([40, 5, 1], [50, 4, 0]),
    ],
)
def test_collision_rate_matches_weighted_jaccard(spark, first, second):
    def make_text(trial, counts):
        return " ".join(
            Counter({f"t{trial}w{i}": n for i, n in enumerate(counts)}).elements()
        )

    pairs = [
        (make_text(trial, first), make_text(trial, second)) for trial in range(500)
    ]
    estimates = compute_similarities(spark, pairs)
    jaccard = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    expected_std = np.sqrt(jaccard * (1 - jaccard) / N_SAMPLES)
    assert np.mean(estimates) == pytest.approx(
        jaccard, abs=4 * expected_std / np.sqrt(500)
    )
    assert np.std(estimates) == pytest.approx(expected_std, rel=0.15)


def test_ignores_word_order_case_and_punctuation(spark):
    words = [f"w{i % 70}" for i in range(200)]
    shuffled = ", ".join(random.Random(8).sample(words, 200)).upper()
    pairs = [(" ".join(words), shuffled), (None, "?!"), ("", "word"), ("one", "two")]
    assert compute_similarities(spark, pairs) == [1.0, 1.0, 0.0, 0.0]


def test_handles_edge_case_documents(spark):
    docs, ids, _ = make_edge_case_documents(spark)
    fingerprints = dict(compute_fingerprints(docs).collect())
    assert {key: len(value) for key, value in fingerprints.items()} == {
        doc_id: 0 if doc_id in (0, 1, 2) else 8 * N_SAMPLES for doc_id in ids
    }
    assert (
        fingerprints[4]
        == compute_fingerprints(documents(spark, ["one two three"])).first().fingerprint
    )
    assert compute_fingerprints(documents(spark, [])).collect() == []


def test_plan_splits_text_once_and_has_no_python_udfs(spark, capsys):
    compute_fingerprints(documents(spark, ["a"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1 and not re.search("Python|Pandas|Arrow", plan)
