"""Test text cleaning and tokenization against known cases and Python reference implementations."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, length, struct, when

from reviewtone import Analyzer, Cleaner
from reviewtone.functions import text
from reviewtone.functions.labels import binary_label, is_neutral, parse_number
from reviewtone.functions.scores import confidence_band
from reviewtone.runtime import create_small_df
from tests.support import brute_force

STOP_WORDS = ("the", "isn't", "ab")
TEXT_FRAGMENTS = [*"<<>>abK  \t\n\x1c\x85\xa0​　$1\\_é́İKﬁΣ👍", "The", "isn't", "<br>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=50
)


def apply(spark, column_fn, values, value_type="string"):
    df = create_small_df(spark, zip(values), f"value {value_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_default_cleaning_of_known_cases(spark):
    cases = {
        "Great<br />taste": "greattaste",
        "I don't like it!!": "i don t like it",
        "5 stars, 100%": "stars",
        "Café crème": "caf cr me",
        "a < b and c > d": "a d",
        "x <> y <b>z": "x y z",
        "I <3 it": "i it",
        "fish &amp; chips": "fish amp chips",
        "<p>123</p>": "",
        None: "",
    }
    assert apply(spark, Cleaner().clean, cases) == list(cases.values())


def test_individual_cleaning_steps_preserve_null(spark):
    def apply_steps(value):
        return array(
            text.strip_tags(value),
            text.replace_non_letters(value),
            text.collapse_whitespace(value),
            text.drop_stop_words(value, STOP_WORDS),
        )

    assert apply(spark, apply_steps, [None]) == [[None] * 4]


def test_strip_tags_handles_unclosed_brackets_in_linear_time(spark):
    # Quadratic regex matching would take minutes on this input.
    adversarial_text = "<b>" + "<" * 2_000_000
    assert apply(
        spark, lambda value: length(text.strip_tags(value)), [adversarial_text]
    ) == [2_000_000]


def test_long_word_or_separator_does_not_overflow_stack(spark):
    def get_lengths(value):
        words = (
            Analyzer(multilingual=setting).words(value)[0] for setting in (False, True)
        )
        return array(*map(length, (Cleaner().clean(value), *words)))

    adversarial_text = "a" * 10**6 + "? " * 10**6 + "b"
    assert apply(spark, get_lengths, [adversarial_text]) == [[10**6 + 2, 10**6, 10**6]]


@settings(max_examples=8, deadline=None, database=None)
@given(TEXTS)
def test_cleaning_matches_python_reference(spark, texts):
    def clean_with_spark(value):
        cleaned = Cleaner().clean(value)
        return struct(
            text.strip_tags(value),
            text.replace_non_letters(value),
            text.replace_non_letters(value, keep_white_space=False),
            text.collapse_whitespace(value),
            text.drop_stop_words(value, STOP_WORDS),
            cleaned,
            Cleaner().clean(cleaned),
            text.has_words(value),
        )

    def clean_with_python(value):
        cleaned = " ".join(brute_force.words(value))
        return (
            re.sub("<[^>]+>", "", value),
            re.sub(r"[^a-zA-Z\s]", " ", value),
            re.sub("[^a-zA-Z]", " ", value),
            " ".join(value.split()),
            " ".join(
                token for token in value.split() if token.lower() not in STOP_WORDS
            ),
            cleaned,
            cleaned,
            cleaned != "",
        )

    assert apply(spark, clean_with_spark, texts) == [
        clean_with_python(value) for value in texts
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_terms_match_python_reference(spark, texts):
    def tokenize_with_spark(value):
        return array(
            Analyzer(STOP_WORDS, (1, 3)).terms(text.strip_tags(value)),
            Analyzer(STOP_WORDS, (2, 2), multilingual=True).terms(value),
        )

    def tokenize_with_python(value):
        return [
            brute_force.terms(brute_force.words(value), STOP_WORDS, longest=3),
            brute_force.terms(
                brute_force.unicode_words(value), STOP_WORDS, 2, shortest=2
            ),
        ]

    assert apply(spark, tokenize_with_spark, texts) == [
        tokenize_with_python(value) for value in texts
    ]


@pytest.mark.parametrize("ngram_range", [(0, 1), (3, 2)])
def test_rejects_invalid_ngram_range(ngram_range):
    with pytest.raises(ValueError, match="ngram_range"):
        Analyzer(ngram_range=ngram_range)


def test_only_numeric_one_is_positive_and_only_numeric_zero_is_neutral(spark):
    def parse_label(field):
        sentiment = parse_number(field)
        return when(~is_neutral(sentiment), binary_label(sentiment))

    cases = {"1": 1, "1.0": 1, " +1e0 ": 1, "0": None, "-0.0": None, "-1": 0, "2": 0}
    cases |= {"1f": 0, "0d": 0, "NaN": 0, "label": 0, None: 0}
    assert apply(spark, parse_label, cases) == list(cases.values())


def test_confidence_band_lower_bounds_are_inclusive(spark):
    cases = {
        0.9: "Very High",
        0.89: "High",
        0.75: "High",
        0.6: "Moderate",
        0.59: "Low",
        None: None,
    }
    assert apply(spark, confidence_band, cases, "double") == list(cases.values())
