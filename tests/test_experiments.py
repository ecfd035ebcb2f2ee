"""Tests that jointly fitted models match those fitted individually by a reference solver."""

import math
from datetime import date

import numpy as np
import pytest

from reviewtone.models.candidates import Candidate
from reviewtone.plans.experiments import cross_validate, compute_learning_curve
from reviewtone.queries import inputs
from tests.support import brute_force
from tests.support.brute_force import examples, compute_metrics
from tests.support.compare import assert_same_rows, read_parquet_rows

TOLERANCE = 1e-4


def load_train_test_examples(data_dir, stop_words=None):
    names = ("train", "test")
    return [
        examples(brute_force.load_processed_split(data_dir, name, stop_words))
        for name in names
    ]


def test_learning_curve_trains_on_saved_subsets(spark, data_dir, tmp_path):
    percents = (1, 10, 25, 50, 100)
    settings = Candidate(inputs.stop_words(spark, data_dir, "vectorizer"))
    split = inputs.processed_split(spark, data_dir)

    curve = compute_learning_curve(
        split, settings, "doc_id", percents, str(tmp_path)
    ).collect()

    train = brute_force.load_processed_split(data_dir, "train")
    test = examples(brute_force.load_processed_split(data_dir, "test"))
    subset_rows = read_parquet_rows(tmp_path, "subsets")
    expected, previous_ids = [], set()
    for percent in percents:
        ids = {row["doc_id"] for row in subset_rows if row["train_pct"] == percent}
        assert len(ids) == math.ceil(len(train) * percent / 100)
        assert ids >= previous_ids
        previous_ids = ids
        subset = examples([row for row in train if row["doc_id"] in ids])
        metrics = (None,) * 3
        if brute_force.can_fit(*subset):
            metrics = compute_metrics(brute_force.fit(*subset), *test)
        expected.append((percent, len(ids), *metrics))
    assert_same_rows(curve, expected, TOLERANCE)


def test_cross_validation_writes_per_fold_metrics(spark, odd_dir, tmp_path):
    corpus = inputs.labelled_reviews(spark, odd_dir)

    scored = cross_validate(
        corpus, Candidate(), "review_id", str(tmp_path), n_folds=3
    ).collect()

    fold_metrics = read_parquet_rows(tmp_path, "fold_metrics")
    assert sorted(metrics["fold"] for metrics in fold_metrics) == [0, 1, 2]
    for metrics in fold_metrics:
        rows = [row for row in scored if row.fold == metrics["fold"]]
        labels, scores = np.array([(row.label, row.p_positive) for row in rows]).T
        assert metrics["accuracy"] == pytest.approx(((scores > 0.5) == labels).mean())
        assert metrics["roc_auc"] == pytest.approx(brute_force.auc(labels, scores))
        assert 0 < metrics["weighted_f1"] <= 1
