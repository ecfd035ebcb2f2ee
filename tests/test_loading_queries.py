"""Tests for raw export and raw text queries against Python's CSV reader and Unicode database."""

import math
from collections import Counter

from reviewtone.queries import cleaning, features, loading
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_parquet_rows


def parsed_files(data_dir):
    files = read_parquet_rows(data_dir, "review_files")
    return {
        file["file_id"]: brute_force.parse_export(file["file_bytes"]) for file in files
    }


def test_export_records_match_reference_parser(spark, data_dir):
    expected = [
        (file_id, *record)
        for file_id, (records, _) in parsed_files(data_dir).items()
        for record in records
    ]
    assert_same_rows(loading.read_review_files(spark, data_dir).collect(), expected)


def test_load_profile_counts_skipped_records_and_missing_values(spark, data_dir):
    expected = []
    for file_id, (records, n_skipped) in parsed_files(data_dir).items():
        n_nulls = [
            sum(record[field] is None for record in records) for field in range(5)
        ]
        expected.append(
            (file_id, len(records), n_skipped, sum(n_nulls), n_nulls[0], n_nulls[4])
        )
    assert_same_rows(loading.raw_load_profile(spark, data_dir).collect(), expected)


def test_corpus_report_row_counts_reconcile(spark, data_dir):
    parsed = parsed_files(data_dir).values()
    n_valid = len(brute_force.export_examples(data_dir))

    report = loading.training_corpus_report(spark, data_dir).first()

    assert report.rows_loaded == sum(len(records) for records, _ in parsed)
    assert report.rows_malformed == sum(n_malformed for _, n_malformed in parsed)
    n_labelled = report.rows_loaded - report.rows_neutral
    assert report.rows_negative + report.rows_positive == n_labelled
    assert n_labelled - report.rows_lost_in_cleaning == n_valid
    assert report.test_rows == math.ceil(n_valid / 5)
    assert report.train_negative + report.train_positive == n_valid - report.test_rows


def test_split_files_are_stratified_by_label(spark, data_dir):
    label_counts = Counter(
        label for _, label, _ in brute_force.export_examples(data_dir)
    )
    n_train = label_counts.total() - math.ceil(label_counts.total() / 5)

    rows = loading.prepare_split_files(spark, data_dir).collect()

    split_counts = {(row.split_name, row.label): row.n_rows for row in rows}
    assert split_counts["train", 0] + split_counts["train", 1] == n_train
    for label, count in label_counts.items():
        assert split_counts["train", label] + split_counts["test", label] == count
        assert (
            abs(split_counts["train", label] - count * n_train / label_counts.total())
            <= 0.5
        )


def test_raw_text_is_tokenized_with_accents_folded(spark, data_dir):
    stop_words = brute_force.stop_list(data_dir, "vectorizer")
    expected = []
    for review in read_parquet_rows(data_dir, "reviews"):
        tokens = brute_force.terms(
            brute_force.unicode_words(review["review_text"]), stop_words
        )
        expected.append((review["review_id"], " ".join(tokens), len(tokens)))
    assert_same_rows(cleaning.tokenize_raw_text(spark, data_dir).collect(), expected)


def test_multilingual_vocabulary(spark, data_dir):
    stop_words = brute_force.stop_list(data_dir, "vectorizer")
    documents = [
        brute_force.terms(brute_force.unicode_words(row["text"]), stop_words)
        for row in read_parquet_rows(data_dir, "documents")
        if row["text"] is not None
    ]
    expected = [
        (term, index, *stats)
        for index, (term, stats) in enumerate(brute_force.vocabulary(documents).items())
    ]
    assert_same_rows(
        features.multilingual_vocabulary(spark, data_dir).collect(), expected
    )
