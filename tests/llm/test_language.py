"""Tests for language identification: held-out accuracy and low-confidence rejection."""

import random
import zlib

import numpy as np
import pytest
import regex

from reviewtone.llm import queries
from reviewtone.llm.language import LanguageTrainer
from reviewtone.runtime import create_small_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.compare import read_parquet_rows

# Three synthetic languages with partially overlapping syllables.
SYLLABLES = {"aa": "ka lo mi ta ne", "bb": "ka lo zu re vi", "cc": "ta re sho pu en"}
TRAINER = LanguageTrainer(max_texts=300, steps=300)


def generate_sentences(seed, n_per_language):
    rng = random.Random(seed)
    return [
        (
            " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(12)),
            lang,
        )
        for lang, syllables in SYLLABLES.items()
        for _ in range(n_per_language)
    ]


def labelled(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "text string, lang string")
    )


def verdicts(docs, model):
    return (
        docs.select("text", model.identify().alias("v")).select("text", "v.*").collect()
    )


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "aa"), ("", "bb"), ("123", "digits"), ("kalomi", None)]
    return labelled(
        spark, generate_sentences(0, 200) + invalid_rows + generate_sentences(0, 1) * 50
    )


@pytest.fixture(scope="module")
def model(training):
    return TRAINER.fit(training)


def test_identifies_language_of_held_out_texts(spark, model):
    held_out = dict(generate_sentences(1, 50))
    rows = verdicts(documents(spark, list(held_out)), model)
    assert all(row.lang_pred == held_out[row.text] and not row.rejected for row in rows)


def test_rejects_unknown_script(spark, model):
    rows = verdicts(documents(spark, ["совсем другой язык", "日本語のテキスト"]), model)
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in rows)


def test_handles_edge_case_documents(spark, model):
    docs, ids, _ = make_edge_case_documents(spark)
    rows = verdicts(docs, model)
    assert len(rows) == len(ids)
    for row in rows:
        if regex.search(r"\p{L}", row.text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", 0.0, True)
    assert verdicts(documents(spark, [None]), model) == [(None, "und", 0.0, True)]
    assert verdicts(documents(spark, []), model) == []


def test_fit_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        TRAINER.fit(training.repartition(5)).embeddings, model.embeddings
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("ka", "aa")], ("aa", 1.0))]
)
def test_fit_handles_fewer_than_two_languages(spark, rows, expected):
    model = TRAINER.fit(labelled(spark, rows))
    assert verdicts(documents(spark, ["word"]), model) == [("word", *expected, False)]


def test_predicted_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )

    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05
    assert np.mean([row.rejected for row in rows]) < 0.01
