"""Tests for Stupid Backoff scoring against an in-memory reference implementation."""

import math
import random
from collections import Counter

import pytest
import regex

from reviewtone.llm import blocks, queries, queries_sql
from reviewtone.llm.backoff import StupidBackoff
from tests.llm.corpora import documents, make_edge_case_documents, random_words
from tests.support.compare import assert_same_rows, assert_same_table, run_sql


def words_of(text):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def count_ngrams(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(
                words[pos : pos + size] for pos in range(len(words) - size + 1)
            )
    return counts


def expected_score(text, counts, order):
    words = words_of(text)
    log_score = 0.0
    n_backoffs = 0
    n_unknown = 0
    for end in range(1, len(words) + 1):
        ngram = full_ngram = words[max(end - order, 0) : end]
        while ngram and not counts[ngram]:
            ngram = ngram[1:]
        frequency = (
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
        log_score += math.log10(frequency * 0.4 ** (len(full_ngram) - len(ngram)))
        n_backoffs = n_backoffs + (ngram != full_ngram)
        n_unknown = n_unknown + (not ngram)
    return (
        len(words),
        n_backoffs,
        n_unknown,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def leave_one_out_scores(ids, texts, order):
    counts = count_ngrams(texts, order)
    return [
        (doc_id, *expected_score(text, counts - count_ngrams([text], order), order))
        for doc_id, text in zip(ids, texts)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return [" ".join(random_words(rng, rng.randrange(60), 40)) for _ in range(80)]


def test_aggregates_counts_across_multiple_shuffles(spark, texts, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT_BITS", 2)
    scores = StupidBackoff(order=4).score(documents(spark, texts).repartition(20))
    assert_same_rows(scores.collect(), leave_one_out_scores(range(80), texts, 4))


def test_scores_against_separate_training_corpus(spark, texts):
    scores = StupidBackoff().score(
        documents(spark, texts[:30]), documents(spark, texts[20:])
    )
    counts = count_ngrams(texts[20:], 3)
    expected = [
        (i, *expected_score(text, counts, 3)) for i, text in enumerate(texts[:30])
    ]
    assert_same_rows(scores.collect(), expected)


def test_handles_edge_case_documents(spark):
    docs, ids, texts = make_edge_case_documents(spark)
    assert_same_rows(
        StupidBackoff().score(docs).collect(), leave_one_out_scores(ids, texts, 3)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["all alone"]])
def test_handles_empty_training_data(spark, texts):
    scores = StupidBackoff().score(documents(spark, texts))
    assert_same_rows(
        scores.collect(), leave_one_out_scores(range(len(texts)), texts, 3)
    )


def test_backoff_scores_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.TRIGRAM_BACKOFF_SCORES)
    assert_same_table(queries.backoff_scores(spark, sample_dir), expected)
