"""Tests for the vectorizer, classifier and model persistence on a small, hand-checkable corpus."""

from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, element_at, lit

from reviewtone import (
    Analyzer,
    Cleaner,
    EmptyVocabularyError,
    LinearClassifier,
    LogisticTrainer,
    SentimentModel,
    SentimentTrainer,
    SingleClassError,
    TfidfModel,
    TfidfVectorizer,
    VocabularyRules,
)
from reviewtone.operators.features import top_terms_by_mean_weight, matrix_stats
from reviewtone.operators.interpretation import coefficient_summary, strongest_terms
from reviewtone.runtime import create_small_df
from reviewtone.sources import model_files
from reviewtone.sources.registry import MissingModelError, ModelRegistry
from tests.support import brute_force
from tests.support.compare import assert_same_rows

DOCUMENTS = [
    (1, "good good coffee item", 1),
    (2, "bad coffee item", 0),
    (3, "good tea coffee item", 1),
    (4, "bad bad bad item rare", 0),
    (5, "the item", 1),
]


@pytest.fixture(scope="module")
def corpus(spark):
    return create_small_df(spark, DOCUMENTS, "doc_id int, text string, label int")


@pytest.fixture(scope="module")
def model(corpus):
    return SentimentTrainer(TfidfVectorizer(Analyzer(("the",)))).fit(corpus)


def scores(spark, model, *texts):
    df = create_small_df(spark, enumerate(texts), "id int, text string")
    return sorted(model.score(df, "id", "text").collect())


def test_vocabulary(spark, model):
    expected = [
        ("bad", 0, 2, 4, 1.693147),
        ("coffee", 1, 3, 3, 1.405465),
        ("good", 2, 2, 3, 1.693147),
    ]
    assert_same_rows(model.vectorizer.term_table(spark).collect(), expected, 1e-6)


def test_feature_vectors_and_summary_stats(corpus, model):
    features_df = model.vectorizer.transform(corpus)
    expected = [
        [0, 0.440207, 0.897896],
        [0.769447, 0.638711, 0],
        [0, 0.638711, 0.769447],
        [1, 0, 0],
        [0, 0, 0],
    ]
    vectors = [
        row.features.toArray() for row in features_df.orderBy("doc_id").collect()
    ]
    np.testing.assert_allclose(vectors, expected, atol=1e-6)
    assert matrix_stats(features_df, 3).first() == pytest.approx(
        (5, 3, 7, 1, 53.333333)
    )
    top_terms = top_terms_by_mean_weight(
        features_df, model.vectorizer, limit=2
    ).collect()
    assert_same_rows(top_terms, [(1, "bad", 0.353889), (2, "coffee", 0.343526)], 1e-6)


def test_weights_and_predictions(spark, corpus, model):
    expected = {
        "bad": -0.810506,
        "coffee": -0.006157,
        "good": 0.465276,
        "(intercept)": 0.562456,
    }
    assert dict(model.weights(with_intercept=True)) == pytest.approx(expected, abs=1e-5)
    summary = coefficient_summary(model.coefficient_table(spark)).first()
    assert (summary.mean_abs, summary.std_signed) == pytest.approx(
        (0.427313, 0.526714), abs=1e-5
    )

    rows = model.predict(corpus).orderBy("doc_id").collect()
    p_positive = [0.726615, 0.483726, 0.714334, 0.438304, 0.637021]
    assert [row.probabilities[1] for row in rows] == pytest.approx(p_positive, abs=1e-5)
    assert [row.prediction for row in rows] == [1, 0, 1, 0, 1]


@pytest.mark.parametrize(
    ("rules", "terms"),
    [
        (VocabularyRules(max_features=2), ["bad", "coffee"]),
        (VocabularyRules(min_df=0.5, max_df=1.0), ["coffee", "item"]),
        (
            VocabularyRules(max_features=None, min_df=1, max_df=1),
            ["rare", "tea", "the"],
        ),
    ],
)
def test_vocabulary_rules(corpus, rules, terms):
    assert TfidfVectorizer(Analyzer(), rules).fit(corpus).terms == terms


@pytest.mark.parametrize(
    "rules", [VocabularyRules(min_df=4), VocabularyRules(min_df=3, max_df=2)]
)
def test_empty_vocabulary_raises(corpus, rules):
    with pytest.raises(EmptyVocabularyError):
        TfidfVectorizer(rules=rules).fit(corpus)


def test_single_class_raises(corpus):
    with pytest.raises(SingleClassError):
        SentimentTrainer().fit(corpus.withColumn("label", lit(1)))


def test_strongest_terms_rejects_limit_below_one(spark, model):
    with pytest.raises(ValueError, match="at least 1"):
        strongest_terms(model.coefficient_table(spark), limit=0)


def test_fit_respects_max_iterations_and_logs_non_convergence(corpus, caplog):
    fitted = SentimentTrainer(classifier=LogisticTrainer(max_iterations=2)).fit(corpus)
    assert len(fitted.classifier.objective_history) == 3
    assert "did not converge" in caplog.text and not fitted.classifier.converged


def test_fit_resumes_when_solver_stops_prematurely(corpus, model, monkeypatch):
    solve = LogisticTrainer.solve

    def solve_with_loose_initial_tolerance(trainer, weighted, n_rows, start):
        return solve(
            trainer if start else replace(trainer, tolerance=0.5),
            weighted,
            n_rows,
            start,
        )

    monkeypatch.setattr(LogisticTrainer, "solve", solve_with_loose_initial_tolerance)
    fitted = SentimentTrainer().fit(corpus).classifier
    assert fitted.converged
    np.testing.assert_allclose(
        fitted.coefficients, model.classifier.coefficients, atol=1e-5
    )


@pytest.mark.parametrize(
    ("c", "labels"), [(0.01, [7, 2, 7, 2, 7]), (20.0, [4, -1, 0, -1, 9])]
)
def test_fit_matches_reference_with_custom_labels_and_regularization(corpus, c, labels):
    relabelled = corpus.withColumn("label", element_at(lit(labels), col("doc_id")))
    documents = [text.split() for _, text, _ in DOCUMENTS]
    reference = brute_force.fit(documents, labels, c)

    fitted = SentimentTrainer(classifier=LogisticTrainer(c)).fit(relabelled).classifier

    assert fitted.classes == tuple(sorted(set(labels)))
    np.testing.assert_allclose(
        fitted.coefficients, reference.weights[:, :-1], atol=1e-4
    )
    assert fitted.objective_history[-1] == pytest.approx(reference.objective, rel=1e-5)


def test_out_of_vocabulary_text_uses_intercept_and_empty_text_returns_error(
    spark, model
):
    unknown, empty, null = scores(spark, model, "the zebra", "<p>123</p>", None)
    assert unknown.p_positive == pytest.approx(0.637021, abs=1e-5)
    assert (unknown.sentiment, unknown.band, unknown.error) == (
        "Positive",
        "Moderate",
        None,
    )
    for row in (empty, null):
        assert row[1:7] == (None,) * 6 and row.error.startswith("Text is empty")


def test_multilingual_model_scores_text_in_any_script(spark):
    examples = [
        ("très bon café", 1),
        ("хороший чай", 1),
        ("плохой чай", 0),
        ("café raté", 0),
    ] * 2
    trainer = SentimentTrainer(
        TfidfVectorizer(Analyzer(ngram_range=(1, 2), multilingual=True))
    )
    model = trainer.fit(create_small_df(spark, examples, "text string, label int"))
    rows = scores(spark, model, "TRES <b>bon</b>", "Плохой", "123")
    assert [row.prediction for row in rows] == [1, 0, None]


def test_score_is_invariant_to_word_order_and_case(spark, model):
    first, second = scores(
        spark, model, "good bad coffee good", "GOOD, Coffee good <i>bad</i>"
    )
    assert first[1:] == second[1:]


def test_save_load_round_trip_preserves_settings_and_scores(
    spark, corpus, model, tmp_path
):
    model_dir = str(tmp_path / "not" / "there" / "yet")
    trainer = SentimentTrainer(
        TfidfVectorizer(Analyzer(("the",), (1, 2))), cleaner=Cleaner(False, ("tea",))
    )
    new_model = trainer.fit(corpus)

    model_files.save_model(spark, model, model_dir)
    model_files.save_model(spark, new_model, model_dir)
    loaded = model_files.load_model(spark, model_dir)

    assert loaded.cleaner == new_model.cleaner
    assert loaded.vectorizer.analyzer == new_model.vectorizer.analyzer
    texts = ("Coffee TEA item", "coffee item", "tea")
    with_stop_word, without_stop_word, only_stop_word = scores(spark, loaded, *texts)
    assert [with_stop_word, without_stop_word, only_stop_word] == scores(
        spark, new_model, *texts
    )
    assert (
        with_stop_word.p_positive == without_stop_word.p_positive
        and only_stop_word.error
    )


def test_load_model_requires_vectorizer_and_classifier(spark, model, tmp_path):
    model_files.save_vectorizer(spark, model.vectorizer, f"{tmp_path}/a")
    model_files.save_classifier(spark, model.classifier, f"{tmp_path}/b")

    assert (
        model_files.load_vectorizer(spark, f"{tmp_path}/a").terms
        == model.vectorizer.terms
    )
    classifier = model_files.load_classifier(spark, f"{tmp_path}/b")
    np.testing.assert_array_equal(
        classifier.coefficients, model.classifier.coefficients
    )
    for folder, missing in (("a", "classifier"), ("b", "vectorizer")):
        with pytest.raises(FileNotFoundError, match=missing):
            model_files.load_model(spark, f"{tmp_path}/{folder}")


def test_load_model_rejects_mismatched_vectorizer(spark, model, tmp_path):
    other_vectorizer = TfidfModel(
        pa.table({"term": ["aa", "bb", "cc"], "idf": [1.0, 1.0, 1.0]})
    )
    model_files.save_model(spark, model, str(tmp_path))
    model_files.save_vectorizer(spark, other_vectorizer, str(tmp_path))
    with pytest.raises(ValueError, match="another vectorizer"):
        model_files.load_model(spark, str(tmp_path))


def test_load_vectorizer_rejects_empty_vocabulary(spark, model, tmp_path):
    model_files.save_vectorizer(
        spark, TfidfModel(model.vectorizer.vocabulary[:0]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="not fitted"):
        model_files.load_vectorizer(spark, str(tmp_path))


def test_publish_skips_already_released_name(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    released_at = datetime(2025, 1, 1, 12, 0, 0, 1, tzinfo=UTC)
    other_model = SentimentModel(
        model.vectorizer, LinearClassifier.binary([0, 0, 0], 0)
    )

    registry.publish("first", model, released_at)
    registry.publish("first", other_model, datetime.now(UTC))

    assert [release.saved_at for release in registry.releases()] == [released_at]
    assert registry.model("first").weights(with_intercept=True) == model.weights(
        0, True
    )


@pytest.mark.parametrize("name", ["absent", "termless", "unreleased"])
def test_registry_raises_for_missing_or_incomplete_model(spark, odd_dir, name):
    with pytest.raises(MissingModelError, match=name):
        ModelRegistry(spark, odd_dir).model(name)


def test_model_lookups_do_not_list_all_releases(spark, odd_dir, monkeypatch):
    registry = ModelRegistry(spark, odd_dir)
    releases = {release.name: release for release in registry.releases()}
    monkeypatch.delattr(ModelRegistry, "releases")

    assert registry.model("careful").classifier.intercepts == [-0.5]
    assert registry.latest() == releases["termless"]
    tied_micros = releases["careful"].saved_micros
    assert registry.in_force(tied_micros, tied_micros + 1) == [releases["Zealous"]]
    registry.publish("careful", registry.model("baseline"), datetime.now(UTC))
