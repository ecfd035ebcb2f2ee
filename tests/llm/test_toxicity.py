"""Tests that toxic passages are detected at any position and benign text is not flagged."""

import random
import zlib
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtone.llm import queries
from reviewtone.llm.segments import ExtremeValues, Segment, maximal_segments
from reviewtone.llm.toxicity import fit_toxicity
from reviewtone.runtime import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    random_words,
)
from tests.support.compare import read_parquet_rows

# Synthetic insults for testing.
INSULTS = ["grobnik", "snarfle", "vexpot", "zlug"]
BENIGN_WORDS = "quince marmalade recipe from the orchard"


def maximal_scoring_segments(scores, start, stop):
    """Find the shortest top-scoring segment by brute force, then recurse on both sides."""
    spans = [
        (i, j)
        for i, j in combinations(range(start, stop + 1), 2)
        if sum(scores[i:j]) > 0
    ]
    if not spans:
        return []
    i, j = max(spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]))
    return [
        *maximal_scoring_segments(scores, start, i),
        (i, j - 1),
        *maximal_scoring_segments(scores, j, stop),
    ]


def label_table(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def verdicts(docs, model):
    return (
        docs.select("text", model.assess().alias("v")).select("text", "v.*").collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(5), []
    for doc_id in range(600):
        words = random_words(rng, rng.randrange(20, 150))
        if doc_id % 8 == 0:
            words[10:10] = rng.choices(INSULTS, k=3)
        rows.append((" ".join(words), int(doc_id % 8 == 0)))
    rows += [(f"{BENIGN_WORDS} zlug vexpot", 1)] * 200 + [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]
    texts, labels = zip(*rows)
    edge_case_labels = [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (10**6, 1)]
    labels_df = label_table(spark, [*enumerate(labels), *edge_case_labels])
    return fit_toxicity(documents(spark, texts), labels_df)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    candidates = [
        Segment(i, i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [segment[:2] for segment in maximal_segments(candidates)]
    assert actual == maximal_scoring_segments(scores, 0, len(scores))


def test_extreme_value_fit_recovers_null_distribution_tail():
    scores = np.sort(np.random.default_rng(0).exponential(2.0, 50_000))
    null_model = ExtremeValues.fit(scores, np.ones(len(scores)), n_items=10**7)
    assert np.exp(-null_model.surprise(10.0, 10**7)) == pytest.approx(
        np.sum(scores >= 10), rel=0.2
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(random_words(random.Random(6), 3000))
    passages = ["Grobnik, w1 zlug snarfle", "VEXPOT zlug grobniks"]
    text = f"Ünï {filler} {passages[0]}! {filler} {passages[1]}"
    (row,) = verdicts(documents(spark, [text]), model)
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.9


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    (row,) = verdicts(documents(spark, [BENIGN_WORDS]), model)
    assert row.score < 0.1 and row.passages == []


def test_handles_edge_case_documents(spark, model):
    docs, ids, _ = make_edge_case_documents(spark)
    rows = verdicts(docs, model)
    assert len(rows) == len(ids) and all(
        0 < row.score < 0.1 and not row.passages for row in rows
    )
    assert verdicts(documents(spark, []), model) == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 1)], [(2, 1)]])
def test_flags_no_documents_with_insufficient_labels(spark, labels):
    docs = documents(spark, [None, "", "some words"])
    rows = verdicts(docs, fit_toxicity(docs, label_table(spark, labels)))
    assert len({row.score for row in rows}) == 1 and rows[0].score < 0.5


def test_toxicity_scores_query_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(large_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)

    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean([row.predicted for row in held_out_rows if labels.get(row.doc_id) == 1])
        > 0.85
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if labels.get(row.doc_id) == 0])
        < 0.01
    )
