"""Test trained models against the optimum found by an independent reference Newton solver."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from reviewtone import LogisticTrainer, SentimentTrainer
from reviewtone.queries import inputs, training
from tests.support import brute_force
from tests.support.brute_force import examples
from tests.support.compare import assert_same_rows, read_parquet_rows

TOLERANCE = 1e-4


def with_odds_ratios(optimum):
    return [
        (term, weight, math.exp(weight))
        for term, weight in optimum.coefficients().items()
    ]


def expected_test_scores(train, test):
    scores = brute_force.fit(*examples(train)).p_positive(examples(test)[0])
    return [
        (row["doc_id"], row["label"], p, int(p > 0.5)) for row, p in zip(test, scores)
    ]


def test_training_job_fits_on_train_split_only(spark, data_dir):
    rows = training.train_sentiment_model(spark, data_dir).collect()

    expected_counts = Counter(
        example[1:] for example in brute_force.export_examples(data_dir)
    )
    assert Counter((row.label, row.cleaned_text) for row in rows) == expected_counts
    assert sum(row.split_name == "test" for row in rows) == math.ceil(len(rows) / 5)

    stop_words = brute_force.stop_list(data_dir, "vectorizer")
    documents = [
        brute_force.terms(row.cleaned_text.split(), stop_words) for row in rows
    ]
    train = [
        (terms, row.label)
        for terms, row in zip(documents, rows)
        if row.split_name == "train"
    ]
    expected = brute_force.fit(*zip(*train)).p_positive(documents)
    assert [row.p_positive for row in rows] == pytest.approx(expected, abs=TOLERANCE)
    assert all(row.prediction == (row.p_positive > 0.5) for row in rows)


def test_coefficients_match_reference_solver(spark, data_dir):
    optimum = brute_force.fit(*examples(brute_force.labelled_reviews(data_dir)))
    coefficients_df = training.fit_classifier_coefficients(spark, data_dir)
    assert_same_rows(coefficients_df.collect(), with_odds_ratios(optimum), TOLERANCE)


def test_converges_to_optimum_with_weak_regularization(spark, sample_dir):
    optimum = brute_force.fit(
        *examples(brute_force.labelled_reviews(sample_dir)), c=100
    )
    trainer = SentimentTrainer(
        inputs.vectorizer(spark, sample_dir), LogisticTrainer(c=100)
    )
    model = trainer.fit(inputs.labelled_reviews(spark, sample_dir))
    assert model.classifier.converged
    coefficients = dict(model.weights(with_intercept=True))
    assert coefficients == pytest.approx(optimum.coefficients(), abs=0.005)


def test_candidate_is_evaluated_on_latest_reviews(spark, data_dir):
    reviews = [
        row for row in brute_force.labelled_reviews(data_dir) if row["posted_at"]
    ]
    reviews.sort(key=lambda row: (row["posted_at"], row["review_id"]))
    train = reviews[: len(reviews) * 4 // 5]
    test = reviews[len(reviews) * 4 // 5 :]
    accuracy, *_ = brute_force.compute_metrics(
        brute_force.fit(*examples(train)), *examples(test)
    )

    candidate, incumbent = sorted(
        training.release_model_if_better(spark, data_dir).collect()
    )

    assert candidate[:3] == ("candidate", len(test), pytest.approx(accuracy))
    assert incumbent[:2] == ("incumbent", len(test))
    assert (
        candidate.is_live
        == (candidate.weighted_f1 > incumbent.weighted_f1)
        != incumbent.is_live
    )


def test_training_on_processed_split(spark, data_dir):
    train, test = (
        brute_force.load_processed_split(data_dir, name) for name in ("train", "test")
    )
    scored_df = training.train_on_processed_split(spark, data_dir)
    assert_same_rows(scored_df.collect(), expected_test_scores(train, test), TOLERANCE)


def test_training_on_bigrams_without_stop_word_removal(spark, data_dir):
    train, test = (
        brute_force.load_processed_split(data_dir, name, stop_words=(), longest=2)
        for name in ("train", "test")
    )
    scored_df = training.bigram_classifier(spark, data_dir)
    assert_same_rows(scored_df.collect(), expected_test_scores(train, test), TOLERANCE)


def test_reloaded_model_scores_each_request_once(spark, data_dir):
    optimum = brute_force.fit(*examples(brute_force.labelled_reviews(data_dir)))
    words_by_request = {
        row["request_id"]: brute_force.words(row["review_text"])
        for row in read_parquet_rows(data_dir, "score_requests")
    }
    scores = optimum.p_positive(list(words_by_request.values()))
    expected = [
        (request_id, p, int(p > 0.5)) if words else (request_id, None, None)
        for (request_id, words), p in zip(words_by_request.items(), scores)
    ]
    assert_same_rows(
        training.retrain_and_serve(spark, data_dir).collect(), expected, TOLERANCE
    )


def test_objective_converges_monotonically_in_few_iterations(spark, data_dir):
    optimum = brute_force.fit(
        *examples(brute_force.load_processed_split(data_dir, "train"))
    )

    iterations, objectives = zip(
        *sorted(training.training_convergence(spark, data_dir).collect())
    )

    assert iterations == tuple(range(len(iterations)))
    assert 2 <= len(iterations) <= 50
    assert list(objectives) == sorted(objectives, reverse=True)
    assert optimum.objective - 1e-9 <= objectives[-1] <= optimum.objective * (1 + 1e-6)


def three_class_scores(data_dir):
    """Fit the reference model on earlier reviews; return later reviews and their probabilities."""
    stop_words = brute_force.stop_list(data_dir, "vectorizer")
    train, test = [], []
    for row in read_parquet_rows(data_dir, "reviews"):
        words = brute_force.words(row["review_text"])
        if words and row["posted_at"] and row["sentiment"] in (-1, 0, 1):
            row |= {
                "terms": brute_force.terms(words, stop_words),
                "label": row["sentiment"],
            }
            (train if row["posted_at"] < datetime(2024, 10, 1) else test).append(row)
    return test, brute_force.fit(*examples(train)).probabilities(examples(test)[0])


def test_three_class_report_matches_reference_metrics(spark, data_dir):
    test, probabilities = three_class_scores(data_dir)
    labels = np.array(examples(test)[1]) + 1
    predictions = probabilities.argmax(axis=0)
    expected = []
    for class_index, name in enumerate(("Negative", "Neutral", "Positive")):
        is_true = labels == class_index
        is_predicted = predictions == class_index
        tp, support, n_predicted = np.sum(
            [is_true & is_predicted, is_true, is_predicted], 1
        ).tolist()
        metrics = (
            tp / max(n_predicted, 1),
            tp / support,
            2 * tp / (support + n_predicted),
        )
        expected.append(
            (
                name,
                support,
                *metrics,
                brute_force.auc(is_true, probabilities[class_index]),
            )
        )
    means = np.average(
        [row[2:] for row in expected], axis=0, weights=[row[1] for row in expected]
    )
    expected.append(("weighted avg", len(test), *means.tolist()))
    report_df = training.evaluate_multiclass_model(spark, data_dir)
    assert_same_rows(report_df.collect(), expected, TOLERANCE)


def test_three_class_scores_match_multinomial_reference(spark, data_dir):
    test, probabilities = three_class_scores(data_dir)
    expected = [
        (row["review_id"], *p, max(p), p.index(max(p)) - 1)
        for row, p in zip(test, probabilities.T.tolist())
    ]
    scored_df = training.three_class_classifier(spark, data_dir)
    assert_same_rows(scored_df.collect(), expected, TOLERANCE)


def test_per_category_models_match_independent_fits(spark, data_dir):
    category_by_product = {
        row["product_id"]: row["category"]
        for row in read_parquet_rows(data_dir, "products")
    }
    reviews = brute_force.labelled_reviews(data_dir)
    expected = []
    for category in set(category_by_product.values()) - {None}:
        category_examples = examples(
            [
                row
                for row in reviews
                if category_by_product.get(row["product_id"]) == category
            ]
        )
        if brute_force.can_fit(*category_examples):
            expected += [
                (category, *row)
                for row in with_odds_ratios(brute_force.fit(*category_examples))
            ]
    coefficients_df = training.per_category_classifiers(spark, data_dir)
    assert_same_rows(coefficients_df.collect(), expected, TOLERANCE)


def test_refit_reuses_saved_vectorizer(spark, data_dir):
    term_rows, model_rows = (
        [
            row
            for row in read_parquet_rows(data_dir, table)
            if row["model_name"] == "baseline"
        ]
        for table in ("model_terms", "saved_models")
    )
    old_coefficients = {row["term"]: row["coefficient"] for row in term_rows}
    old_coefficients["(intercept)"] = model_rows[0]["intercept"]
    idf = {row["term"]: row["idf"] for row in term_rows}
    optimum = brute_force.fit(
        *examples(brute_force.labelled_reviews(data_dir)), idf=idf
    )
    expected = [
        (term, old_coefficients[term], *new_values)
        for term, *new_values in with_odds_ratios(optimum)
    ]
    assert_same_rows(
        training.refit_saved_model(spark, data_dir).collect(), expected, TOLERANCE
    )
