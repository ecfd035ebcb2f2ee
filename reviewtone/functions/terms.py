"""Text tokenization and n-gram extraction for vectorizers."""

import sys
import unicodedata
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from reviewtone.functions import kernels
from reviewtone.functions.text import extract_alpha_tokens

# Spark MLlib's English stop words, minus those with an apostrophe, which tokens never contain.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now cannot could ought would
    """.split())

_UNICODE_WORD = r"[\p{L}\p{N}_]{2,}"


def fold_accents(text: Column) -> Column:
    """Normalize to NFKD and remove combining marks, so that ``café`` becomes ``cafe``."""
    marks = _combining_marks()

    def strip_accents(texts: pa.Array) -> pa.Array:
        return kernels.strip_accents(texts, marks)

    return arrow_udf(strip_accents, StringType())(text)


def unknown_words(text: Column, known_words: Collection[str]) -> Column:
    """Return the distinct words not in ``known_words``, tokenized as by ``Analyzer()``."""
    vocabulary = pa.array(list(known_words), pa.string())

    def find_unknown_words(texts: pa.Array) -> pa.Array:
        return kernels.find_unknown_words(texts, vocabulary)

    lowercased = lower(coalesce(text, lit("")))
    return array_distinct(
        arrow_udf(find_unknown_words, ArrayType(StringType()))(lowercased)
    )


def word_ngrams(words: Column, min_n: int, max_n: int) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` words as space-separated strings."""

    def append_word(prefix: Column, word: Column) -> Column:
        return concat(prefix, lit(" "), word)

    def build_ngrams(tokens: Column) -> Column:
        ngrams_by_length = [tokens]
        for length in range(2, max_n + 1):
            last_words = F.slice(tokens, length, size(tokens))
            prefixes = F.slice(ngrams_by_length[-1], 1, size(last_words))
            ngrams_by_length.append(zip_with(prefixes, last_words, append_word))
        return concat(*ngrams_by_length[min_n - 1 :])

    if max_n == 1:
        return words
    # Bind the words to a lambda variable so the expression is evaluated once, not per reference.
    return transform(array(words), build_ngrams)[0]


@dataclass(frozen=True)
class Analyzer:
    """Extracts terms from text: lowercase words of two or more characters, minus stop words.

    By default a word is a sequence of a-z, the only letters in cleaned text. With ``multilingual``,
    accents are stripped first and a word is a sequence of Unicode letters, numbers and underscores.
    ``ngram_range`` sets the minimum and maximum number of words per term.
    """

    stop_words: tuple[str, ...] = ()
    ngram_range: tuple[int, int] = (1, 1)
    multilingual: bool = False

    def __post_init__(self) -> None:
        min_n, max_n = self.ngram_range
        if not 1 <= min_n <= max_n:
            raise ValueError(
                f"ngram_range must ascend from 1 or more, not {self.ngram_range}"
            )

    def words(self, text: Column) -> Column:
        """Tokenize text and remove stop words, preserving order. Null yields an empty array."""
        if self.multilingual:
            normalized = fold_accents(lower(coalesce(text, lit(""))))
            words = regexp_extract_all(normalized, lit(_UNICODE_WORD), 0)
        else:
            words = extract_alpha_tokens(lower(text), min_length=2)
        if self.stop_words:
            words = F.filter(words, lambda word: ~word.isin(*self.stop_words))
        return words

    def terms(self, text: Column) -> Column:
        """Return all terms, including duplicates. N-grams are built after words are filtered."""
        return word_ngrams(self.words(text), *self.ngram_range)

    def lookup_input(self, text: Column) -> Column:
        """Return the cheapest representation of the text that supports vocabulary lookup.

        Vocabularies never contain short words or stop words, so for ASCII unigrams the lowercased
        text is sufficient and regex tokenization can be skipped.
        """
        if self.ngram_range[1] == 1 and not self.multilingual:
            return lower(coalesce(text, lit("")))
        return self.terms(text)


@cache
def _combining_marks() -> str:
    """Return characters with a nonzero combining class. Excludes many marks, e.g. vowel signs."""
    return "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))
