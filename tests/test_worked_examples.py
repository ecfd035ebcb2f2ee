"""Test report queries against hand-calculated results on small synthetic datasets.

The baseline model scores a review whose only model term is "good" as 3/4, "bad" or "poor" as 1/4,
and "awful" as 1/10. A review with no model terms scores exactly 1/2 and is classified as negative.
"""

from datetime import date, datetime
from math import log, sqrt

import pytest

from reviewtone.queries import features, products, run_evaluation, scoring
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import NEW_YEAR, write_edge_case_tables

JANUARY = datetime(2024, 1, 31, 23, 59)
FEBRUARY = datetime(2024, 2, 1)
WEIGHTS = {"good": log(3), "bad": -log(3), "poor": -log(3), "awful": -log(9)}
TABLES = {
    "saved_models": [("baseline", 0.0, NEW_YEAR), ("cheerful", 1.0, NEW_YEAR)],
    "model_terms": [
        ("baseline", term, 2.0, weight) for term, weight in WEIGHTS.items()
    ],
    "stop_words": [("vectorizer", "the")],
    "products": [(1, "tea"), (2, None)],
    "reviews": [
        (1, 1, 1, "Good", JANUARY),
        (2, 1, 1, "the mug", JANUARY),
        (3, -1, 1, "a bad mug", JANUARY),
        (4, None, 1, "good!", FEBRUARY),
        (5, 1, 2, "poor", FEBRUARY),
        (6, 1, 7, "bad", None),
        (7, 0, 7, "awful", FEBRUARY),
        (8, 1, 8, "123", FEBRUARY),
    ],
    "prediction_log": [
        (number, "run", label, int(score > 0.5), [1 - score, score], NEW_YEAR)
        for number, (label, score) in enumerate(
            [(1, 1.0), (0, 0.9), (1, 0.75), (None, 0.6), (1, 0.5), (0, 0.25)]
        )
    ],
}


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_query(query, **table_overrides):
        write_edge_case_tables(tmp_path, **(TABLES | table_overrides))
        return query(spark, str(tmp_path)).collect()

    return run_query


def make_reviews(*groups):
    """Build review rows from (product ID, timestamp, whitespace-separated review texts) tuples."""
    rows = [
        (product_id, text, ts)
        for product_id, ts, texts in groups
        for text in texts.split()
    ]
    return [(review_id, 1, *row) for review_id, row in enumerate(rows)]


def test_product_summary(rows_of):
    expected = [
        (1, "tea", 4, 4, 2, 0.5, (0.75 + 0.5 + 0.25 + 0.75) / 4),
        (2, None, 1, 1, 1, 1.0, 0.25),
        (7, None, 2, 2, 2, 1.0, 0.175),
        (8, None, 1, 0, 0, None, None),
    ]
    assert_same_rows(rows_of(products.product_sentiment_summary), expected)


def test_flags_spike_when_negative_share_exactly_doubles(rows_of):
    reviews = make_reviews(
        (1, JANUARY, "bad good good good"),
        (1, FEBRUARY, "bad bad mug good good good 123"),
        (2, JANUARY, "bad good good good"),
        (2, FEBRUARY, "bad bad bad good good good good"),
        (3, JANUARY, "good good"),
        (3, FEBRUARY, "bad bad bad"),
    )
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    expected = [
        (1, january, 4, 1, 0, 0, False),
        (1, february, 6, 3, 4, 1, True),
        (2, january, 4, 1, 0, 0, False),
        (2, february, 7, 3, 4, 1, False),
        (3, january, 2, 0, 0, 0, False),
        (3, february, 3, 3, 2, 0, False),
    ]
    assert_same_rows(rows_of(products.product_issue_spikes, reviews=reviews), expected)


def test_complaint_term_ranking_breaks_ties_alphabetically(rows_of):
    reviews = make_reviews(
        (1, JANUARY, "poor,bad awful good,bad good,poor good,good,bad")
    )
    expected = [
        (1, 1, "bad", 2, sqrt(2)),
        (1, 2, "poor", 2, sqrt(2)),
        (1, 3, "awful", 1, 1.0),
    ]
    assert_same_rows(
        rows_of(products.product_complaint_terms, reviews=reviews), expected
    )


def test_monthly_drift(rows_of):
    expected = [
        (date(2024, 1, 1), 3, 2 / 3, 2 / 3, 0.5),
        (date(2024, 2, 1), 2, 0.0, 0.75, 0.0),
    ]
    assert_same_rows(rows_of(scoring.monthly_model_drift), expected)


def test_metrics_by_category(rows_of):
    # AUC for tea: positives score 3/4 and 1/2, negatives 1/4 and 3/4, giving two concordant pairs,
    # one tied pair and one discordant pair.
    expected = [("tea", 4, 0.5, 0.5, 2.5 / 4), ("(unknown)", 2, 0.0, 0.0, None)]
    assert_same_rows(rows_of(scoring.metrics_by_category), expected)


def test_compares_baseline_with_always_positive_model(rows_of):
    assert rows_of(scoring.compare_saved_models) == [
        ("baseline", "cheerful", 1, 1, 3, 1)
    ]


def test_error_ranking_breaks_confidence_ties_by_id(rows_of):
    expected = [
        (0, 1, 4, 0.75, "good!"),
        (1, 1, 5, 0.75, "poor"),
        (1, 2, 6, 0.75, "bad"),
        (1, 3, 2, 0.5, "the mug"),
    ]
    assert_same_rows(rows_of(scoring.most_confident_errors), expected)


def test_contribution_ranking_breaks_magnitude_ties_alphabetically(rows_of):
    reviews = make_reviews((1, JANUARY, "poor,good,bad,awful mug"))
    expected = [
        (0, 1, "awful", -log(3)),
        (0, 2, "bad", -log(3) / 2),
        (0, 3, "good", log(3) / 2),
    ]
    assert_same_rows(rows_of(scoring.explain_predictions, reviews=reviews), expected)


def test_score_equal_to_threshold_is_classified_as_negative(rows_of):
    rows = rows_of(run_evaluation.decision_threshold_sweep)
    expected = [
        ("run", 49, 3, 1, 1, 0, 0.75, 1.0, 6 / 7),
        ("run", 50, 2, 1, 1, 1, 2 / 3, 2 / 3, 2 / 3),
        ("run", 89, 1, 1, 1, 2, 0.5, 1 / 3, 0.4),
        ("run", 90, 1, 0, 2, 2, 1.0, 1 / 3, 0.5),
        ("run", 100, 0, 0, 2, 3, 0.0, 0.0, 0.0),
    ]
    assert len(rows) == 101
    assert_same_rows(
        [row for row in rows if row.threshold_pct in (49, 50, 89, 90, 100)], expected
    )


def test_score_of_one_falls_in_top_calibration_bin(rows_of):
    expected = [
        ("run", 2, 1, 0.25, 0.0, 0.0625),
        ("run", 5, 1, 0.5, 1.0, 0.25),
        ("run", 7, 1, 0.75, 1.0, 0.0625),
        ("run", 9, 2, 0.95, 0.5, 0.405),
    ]
    assert_same_rows(rows_of(run_evaluation.probability_calibration), expected)


def test_confidence_band_lower_bound_is_inclusive(rows_of):
    expected = [
        ("run", "Very High", 2, 0.95, 2, 0.5),
        ("run", "High", 2, 0.75, 2, 1.0),
        ("run", "Moderate", 1, 0.6, 0, None),
        ("run", "Low", 1, 0.5, 1, 0.0),
    ]
    assert_same_rows(rows_of(run_evaluation.confidence_band_accuracy), expected)


def test_keeps_term_with_exactly_95_percent_document_frequency(rows_of):
    reviews = make_reviews(
        (1, JANUARY, "always,mostly " * 19 + "always,a,the,the,once,once")
    )
    expected = [
        ("too_short", 1, 1),
        ("stop_word", 1, 2),
        ("too_rare", 1, 2),
        ("too_common", 1, 20),
        ("over_cap", 0, 0),
        ("kept", 1, 19),
    ]
    assert_same_rows(
        rows_of(features.vocabulary_pruning_report, reviews=reviews), expected
    )
