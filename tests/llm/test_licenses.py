"""Tests that license scanning finds all exact matches and fuzzy matches within max_edits."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtone.llm import queries
from reviewtone.llm.licenses import (
    Notice,
    NoticeFinder,
    find_notices,
    summarize_notices,
)
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, read_parquet_rows

BASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def base_columns(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in BASE.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, previous[j + 1] + 1, previous[j] + (x != y)))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 3),
    st.lists(
        st.tuples(st.integers(0, 26), st.integers(0, 1), st.text("ab ", max_size=1))
    ),
)
def test_scan_finds_word_span_with_minimum_edit_distance(max_edits, edits):
    phrase = "abba bab aab"
    text = "bb a abba bab aab aaa bbbb"
    for pos, n_deleted, inserted in edits:
        text = text[:pos] + inserted + text[pos + n_deleted :]
    words = text.split()
    ngrams = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
    min_distance = min((edit_distance(ngram, phrase) for ngram in ngrams), default=99)

    (spans,) = NoticeFinder([Notice(phrase, "x", max_edits)]).scan(pa.array([text]))[
        "spans"
    ]
    min_edits = min((span["edits"] for span in spans), default=None)
    assert min_edits == (min_distance if min_distance <= max_edits else None)
    for span in spans:
        matched_text = " ".join(text[span["start"] : span["end"]].split())
        assert edit_distance(matched_text, phrase) == span["edits"]


def test_span_offsets_index_original_text(spark):
    # The misspellings are synthetic test data.
    text = (
        "Größe: GNU Genral  Public Licence!\n(All rihts reserved) CC-BY, cc by; acc bye"
    )
    notices_df = find_notices(documents(spark, [text]))
    spans = [
        (span.label, text[span.start : span.end], span.edits)
        for span in notices_df.first().spans
    ]
    assert spans == [
        ("gpl", "Genral  Public Licence", 2),
        ("reserved", "All rihts reserved", 1),
        ("cc-by", "CC-BY", 0),
        ("cc-by", "cc by", 0),
    ]
    assert summarize_notices(notices_df).first() == (
        0,
        *base_columns(text),
        "cc-by,gpl,reserved",
        1.0,
    )


def test_handles_edge_case_documents(spark):
    docs, ids, texts = make_edge_case_documents(spark)
    expected = [
        (doc_id, *base_columns(text), "", 0.0) for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(summarize_notices(find_notices(docs)).collect(), expected)
    assert find_notices(documents(spark, [])).collect() == []


def test_notice_rejects_phrase_too_short_for_max_edits():
    with pytest.raises(ValueError, match="too short"):
        Notice("cc by", "cc-by", max_edits=3)


def test_license_notices_query_matches_reference(spark, sample_dir):
    rows = queries.license_notices(spark, sample_dir).collect()
    source_rows = read_parquet_rows(sample_dir, "documents")
    expected = [(row["doc_id"], *base_columns(row["text"])) for row in source_rows]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"mit", "apache"} <= {row.labels for row in rows}
