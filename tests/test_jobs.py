"""Tests for batch job outputs, error handling and recovery after an interruption."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, dayofmonth

from reviewtone import (
    LinearClassifier,
    LogisticTrainer,
    SentimentModel,
    TfidfModel,
    load_model,
)
from reviewtone.models import sentiment
from reviewtone.models.candidates import Candidate
from reviewtone.operators.features import matrix_stats
from reviewtone.operators.splitting import side
from reviewtone.plans import raw_corpus
from reviewtone.plans.evaluation import evaluate_on_split
from reviewtone.plans.refit import refit_model
from reviewtone.plans.release import release_if_better
from reviewtone.plans.scored_reviews import ScoredReviews
from reviewtone.plans.scoring import write_feature_table
from reviewtone.plans.segment_models import fit_per_segment
from reviewtone.plans.term_counts import TermCounts
from reviewtone.plans.themes import discover_themes
from reviewtone.plans.training import train_from_exports, train_on_split
from reviewtone.queries import inputs, maintenance_sql, scoring, training
from reviewtone.runtime import StagingArea, create_small_df
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.review_files import ExportFormat
from reviewtone.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    read_parquet_rows,
)
from tests.support.faults import Stop, stop_at_call
from tests.support.odd_tables import (
    generate_edge_case_rows,
    write_edge_case_tables,
    write_table,
)
from tests.support.sessions import session_setting


def write_export(path, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{sentiment}\tp\tu\th\t{text}\n" for sentiment, text in records)
    )


def test_training_job_writes_model_and_all_reports(spark, small_dir, tmp_path):
    exports = inputs.unpack_raw_exports(spark, small_dir)

    result = train_from_exports(
        spark, exports, str(tmp_path), inputs.trainer(spark, small_dir)
    )

    rows = result.predictions.collect()
    test = [row for row in rows if row.split_name == "test"]
    reports = tmp_path / "reports"
    (metrics,) = read_parquet_rows(reports, "metrics")
    assert metrics["accuracy"] == sum(
        row.label == row.prediction for row in test
    ) / len(test)
    labels, scores = zip(*((row.label, row.probabilities[1]) for row in test))
    assert metrics["roc_auc"] == pytest.approx(brute_force.auc(labels, scores))
    assert sum(cell["n"] for cell in read_parquet_rows(reports, "confusion")) == len(
        test
    )
    assert len(read_parquet_rows(reports, "class_report")) == 5
    assert max(point["tpr"] for point in read_parquet_rows(reports, "roc_points")) == 1

    (corpus,) = read_parquet_rows(reports, "corpus")
    assert (corpus["train_rows"], corpus["test_rows"]) == (
        len(rows) - len(test),
        len(test),
    )
    train = result.model.vectorizer.transform(
        side(result.predictions, "train"), "cleaned_text"
    )
    stats = matrix_stats(train, result.model.vectorizer.size).drop("n_zero_rows")
    assert read_parquet_rows(reports, "features") == [
        pytest.approx(stats.first().asDict())
    ]

    weights = load_model(spark, str(tmp_path / "model")).weights()
    assert weights == result.model.weights()
    terms_by_weight = [term for term, _ in sorted(weights, key=lambda pair: pair[1])]
    reported = {
        (row["direction"], row["term"])
        for row in read_parquet_rows(reports, "strongest_terms")
    }
    assert len(reported) == 30
    assert reported >= {
        ("negative", terms_by_weight[0]),
        ("positive", terms_by_weight[-1]),
    }


def test_raw_split_is_independent_of_file_paths_and_partitioning(
    spark, tmp_path, monkeypatch
):
    records = [(1 if n % 3 else -1, "word " * (n % 40 + 1)) for n in range(200)]
    for names in ("abcd", "zyxw"):
        for name, part in zip(
            names, [records[::2], records[1::2], *[[(1, "hot")] * 50] * 2]
        ):
            write_export(tmp_path / names / name / "part.tsv", part)

    def count_examples(folder, export_format=ExportFormat()):
        with raw_corpus.load_raw_corpus(
            spark, str(tmp_path / folder), export_format
        ) as corpus:
            return Counter(corpus.examples.collect())

    expected = count_examples("abcd")
    assert 8 <= expected["hot", 1, "test"] <= 32
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        assert count_examples("zyxw", ExportFormat(multiline=False)) == expected
    monkeypatch.setattr(raw_corpus, "OVERSIZED_BYTES", 5000)
    assert count_examples("zyxw") == expected


def test_export_load_avoids_text_shuffle_and_cleans_up(
    spark, tmp_path, monkeypatch, capsys
):
    write_export(tmp_path / "export.tsv", [(1, "good"), (-1, "bad")] * 10)
    original_store = StagingArea.store
    staging_dirs = []

    def explain_and_store(staging, df, purpose):
        df.explain("formatted")
        staging_dirs.append(staging.folder)
        return original_store(staging, df, purpose)

    monkeypatch.setattr(StagingArea, "store", explain_and_store)
    preview = raw_corpus.preview_corpus(spark, str(tmp_path))
    assert not staging_dirs
    with raw_corpus.load_raw_corpus(spark, str(tmp_path)) as corpus:
        corpus.examples.explain("formatted")
        assert corpus.report == preview

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)
    assert not any(map(os.path.exists, staging_dirs))


@pytest.mark.parametrize(
    ("records", "message"),
    [
        ([], "no record"),
        ([(1, "one\tfield too many")] * 3, "all 3 have more than 5 fields.*--fields"),
        ([(0, "neutral")], "no rows"),
        ([(1, "good")] * 9 + [(-1, "bad")], "single row"),
        ([(1, "mug"), (-1, "mug")] * 5, "vocabulary is empty"),
    ],
)
def test_training_job_rejects_invalid_input(spark, tmp_path, records, message):
    write_export(tmp_path / "in" / "export.tsv", records)
    with pytest.raises(ValueError, match=message):
        train_from_exports(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_jobs_reject_missing_split_or_column(spark, odd_dir, tmp_path):
    split = inputs.processed_reviews(spark, odd_dir)
    model = inputs.live_model(spark, odd_dir)
    with pytest.raises(ValueError, match="no test side"):
        train_on_split(split.filter("split_name = 'train'"), str(tmp_path))
    with pytest.raises(ValueError, match="no train side"):
        train_on_split(split.filter("split_name = 'test'"), str(tmp_path))
    with pytest.raises(ValueError, match="'sentiment'"):
        evaluate_on_split(model, split.drop("sentiment"), str(tmp_path))
    for missing in ("train", "test"):
        with pytest.raises(ValueError, match=f"no {missing} side"):
            evaluate_on_split(
                model, split.filter(col("split_name") != missing), str(tmp_path)
            )


def test_metrics_are_null_when_all_test_rows_are_invalid(spark, tmp_path):
    rows = [(1, "train", "good", 1), (2, "test", None, 1), (3, "test", "good", 5)]
    write_edge_case_tables(tmp_path, processed_reviews=rows)
    assert scoring.evaluate_saved_model(spark, str(tmp_path)).collect() == [
        (0, *[None] * 5)
    ]


def test_evaluation_includes_classes_with_zero_support(spark, tmp_path):
    vectorizer = TfidfModel(pa.table({"term": ["bad", "good"], "idf": [1.0, 1.0]}))
    classifier = LinearClassifier(
        np.array([[1.0, 0], [0, 0], [0, 1.0]]), np.zeros(3), (-1, 0, 1)
    )
    rows = [
        ("train", "", 0),
        ("test", "bad", -1),
        ("test", "good", -1),
        ("test", "good", 1),
    ]
    split = create_small_df(
        spark, rows, "split_name string, cleaned_text string, sentiment int"
    )

    model = SentimentModel(vectorizer, classifier)
    names = {-1: "Con", 1: "Pro"}
    assert (
        evaluate_on_split(model, split, str(tmp_path), class_names=names).first().n == 3
    )

    expected = [
        ("Con", 2, 1.0, 0.5, 2 / 3, 0.75),
        ("0", 0, 0.0, 0.0, 0.0, None),
        ("Pro", 1, 0.5, 1.0, 2 / 3, 0.75),
        ("weighted avg", 3, 5 / 6, 2 / 3, 2 / 3, None),
    ]
    assert_same_rows(
        [row.values() for row in read_parquet_rows(tmp_path, "class_quality")], expected
    )
    confusion = read_parquet_rows(tmp_path, "confusion")
    cells = {
        (cell["label_name"], cell["prediction_name"]): cell["n"] for cell in confusion
    }
    assert len(cells) == 9 and cells["Con", "Pro"] == 1


def test_better_candidate_is_published_once_after_interruption(spark, tmp_path):
    for name in ("reviews", "saved_models", "model_terms"):
        write_table(tmp_path, name, generate_edge_case_rows()[name], "part")
    registry = ModelRegistry(spark, str(tmp_path))

    def release_and_get_live_role():
        paths = (f"{tmp_path}/reviews.parquet", str(tmp_path), f"{tmp_path}/reports")
        return release_if_better(spark, *paths).filter("is_live").first().model_role

    with stop_at_call(ModelRegistry, "_append", 2), pytest.raises(Stop):
        release_and_get_live_role()
    assert registry.latest().name == "termless"
    assert [release_and_get_live_role(), release_and_get_live_role()] == [
        "candidate",
        "incumbent",
    ]
    assert (
        len(registry.releases()) == len(generate_edge_case_rows()["saved_models"]) + 1
    )
    (features,) = read_parquet_rows(tmp_path / "reports", "features")
    assert registry.model(registry.latest().name).vectorizer.size == features["n_terms"]


def test_themes_group_complaints_by_issue_not_product(spark, odd_dir, tmp_path):
    texts = ["leaky seal drips", "stale mouldy smell", "great", "great", "lovely"]
    products = {1: "kettle", 2: "flask", 3: "jar"}
    rows = [
        (key, f"{text} {name}")
        for key, name in products.items()
        for text in texts * 2 * key
    ]
    rows = [
        (review_id, *row)
        for review_id, row in enumerate([*rows, (None, "awful"), (1, None)])
    ]
    reviews = create_small_df(
        spark, rows, "review_id bigint, product_id bigint, review_text string"
    )
    model = inputs.live_model(spark, odd_dir)

    themes = discover_themes(reviews, model, (), str(tmp_path), n_themes=2).collect()

    actual = [
        (sorted(row.terms.split(",")), *row[1:3], row.top_products) for row in themes
    ]
    expected = [(sorted(text.split()), 12, 3, "3,2,1") for text in texts[:2]]
    assert_same_rows(actual, [*expected, ([""], 1, 0, "")])
    assert discover_themes(reviews.limit(0), model, (), str(tmp_path)).collect() == []


def test_three_class_training_fails_without_neutral_reviews(spark, tmp_path):
    write_edge_case_tables(
        tmp_path,
        reviews=[row for row in generate_edge_case_rows()["reviews"] if row[1] != 0],
    )
    with pytest.raises(ValueError, match="class 0"):
        training.three_class_classifier(spark, str(tmp_path))


def test_segment_models_are_independent_of_batch_size(spark, odd_dir):
    corpus = inputs.labelled_reviews(spark, odd_dir).withColumn(
        "shop", col("product_id") % 3
    )
    single_batch = fit_per_segment(corpus, "shop", Candidate()).collect()
    multi_batch = fit_per_segment(
        corpus, "shop", Candidate(), segments_per_wave=2
    ).collect()
    assert {row.shop for row in single_batch} == {"0", "1", "2"}
    assert_same_rows(multi_batch, single_batch, 1e-5)


def test_feature_table_has_one_vector_per_review(spark, odd_dir, tmp_path):
    reviews = inputs.reviews(spark, odd_dir)
    model = inputs.live_model(spark, odd_dir)
    write_feature_table(reviews, model.vectorizer, str(tmp_path))
    vectors = [
        row.features for row in read_table(spark, str(tmp_path), "features").collect()
    ]
    assert len(vectors) == reviews.count()
    assert {vector.size for vector in vectors} == {model.vectorizer.size}
    assert {round(vector.norm(2), 9) for vector in vectors} == {0, 1}


def test_interrupted_refit_resumes_from_checkpoint(spark, small_dir, tmp_path, caplog):
    model = inputs.live_model(spark, small_dir)
    corpus = inputs.labelled_reviews(spark, small_dir)
    with stop_at_call(LogisticTrainer, "solve", 2), pytest.raises(Stop):
        refit_model(model, corpus, str(tmp_path), save_every=5)

    with caplog.at_level("INFO", "reviewtone"):
        refit_model(model, corpus, str(tmp_path), save_every=5)

    assert "after iteration 5" in caplog.text
    saved_model = load_model(spark, str(tmp_path / "model"))
    assert saved_model.vectorizer.fingerprint == model.vectorizer.fingerprint
    idf = dict(zip(*model.vectorizer.vocabulary.to_pydict().values()))
    examples = brute_force.examples(brute_force.labelled_reviews(small_dir))
    expected = brute_force.fit(*examples, idf=idf).coefficients()
    assert dict(saved_model.weights(with_intercept=True)) == pytest.approx(
        expected, abs=1e-4
    )


def out_of_order_change_batches(spark, data_dir):
    """Return three batches: the newer changes, the older changes, then a full replay."""
    changes = read_table(spark, data_dir, "review_changes")
    is_newer = dayofmonth("changed_at") >= 3
    return [changes.filter(is_newer), changes.filter(~is_newer), changes]


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = ScoredReviews(spark, str(tmp_path), inputs.live_model(spark, odd_dir))
    for batch in out_of_order_change_batches(spark, odd_dir):
        table.initialize(inputs.reviews(spark, odd_dir))
        table.merge(batch)

    assert_same_table(
        table.current(), run_sql(odd_dir, maintenance_sql.SCORES_AFTER_CHANGES)
    )
    assert table.revisions(batch, as_of=3).isEmpty()


def test_term_counts_recover_from_interruption_between_writes(spark, odd_dir, tmp_path):
    reviews = inputs.reviews(spark, odd_dir)
    counts = TermCounts(spark, str(tmp_path), inputs.vectorizer(spark, odd_dir))
    counts.initialize(reviews)
    newer_changes, older_changes, all_changes = out_of_order_change_batches(
        spark, odd_dir
    )

    counts.refresh(reviews, older_changes)
    with stop_at_call(counts.applied, "upsert", 1), pytest.raises(Stop):
        counts.refresh(reviews, newer_changes)
    for _ in range(2):
        counts.refresh(reviews, all_changes)

    assert counts.version == 2
    expected = run_sql(odd_dir, maintenance_sql.VOCABULARY_AFTER_CHANGES).drop_columns(
        "is_new"
    )
    assert_same_table(counts.fit().term_table(spark).drop("term_index"), expected)
