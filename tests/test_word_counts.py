"""Test that word counts aggregated per Arrow batch match per-occurrence counts."""

import pytest
from pyspark.sql.functions import col, substring

from reviewtone import Analyzer, TfidfVectorizer
from reviewtone.operators.vocabulary import count_terms
from reviewtone.runtime import create_small_df
from tests.support.sessions import session_setting

# Synthetic texts. The lowercase forms of the dotted I and the Kelvin sign contain ASCII letters.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "Good, good GOOD!",
    "no\x00good",
    "café x1y",
    "W\u0130N O\u212a",
    "好",
]


@pytest.fixture
def documents(spark):
    rows = [(text, label, [label]) for label in (None, 0, 1, 1) for text in TEXTS]
    df = create_small_df(spark, rows, "text string, label int, tags array<int>")
    return df.withColumn("initial", substring("text", 1, 1)).coalesce(2)


@pytest.mark.parametrize("by", [(), ("label",), ("label", "initial"), ("tags",)])
@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_counts_are_independent_of_arrow_batch_size(spark, documents, by, batch_rows):
    expected_df = count_terms(documents, Analyzer().terms(col("text")), by)
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        counts_df = TfidfVectorizer(Analyzer()).count(documents, by=by)
        assert counts_df.dtypes == expected_df.dtypes
        assert sorted(counts_df.collect(), key=repr) == sorted(
            expected_df.collect(), key=repr
        )


def test_counting_does_not_explode_tokens(documents, capsys):
    TfidfVectorizer().count(documents, by=["label"]).explain()
    assert "Generate" not in capsys.readouterr().out
