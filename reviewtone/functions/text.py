"""Text cleaning. Individual steps preserve nulls; full cleaning converts them to ``""``."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# ASCII letters. In a larger character class, Java can match this ten times as fast as a-zA-Z.
_LETTERS = r"\p{Alpha}"

# Unicode whitespace plus the separators U+001C to U+001F.
_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# A tag is <[^>]+>. The second branch captures an unclosed "<" and the remaining text in one match
# so it can be restored unchanged; without it, text with many "<" would take quadratic time.
_TAG_OR_UNCLOSED_TAIL = r"<(?:[^>]++>|(?=[^>]*+\z)(?<=(<))([^>]*+))"

# Consecutive non-letters, except a single space, which is the common case and needs no replacement.
_IRREGULAR_SEPARATOR = rf"[^{_LETTERS}](?:[^{_LETTERS}]++|(?<! ))"

_LETTER_BEFORE_ANY_TAG = rf"\A[^{_LETTERS}<]*+{_LETTERS}"


def strip_tags(text: Column) -> Column:
    """Remove tags (``<`` to the next ``>``) without inserting a space. HTML entities are kept."""
    stripped = regexp_replace(text, _TAG_OR_UNCLOSED_TAIL, "$1$2")
    return when(text.contains(">"), stripped).otherwise(text)


def replace_non_letters(text: Column, keep_white_space: bool = True) -> Column:
    """Replace each character that is not an ASCII letter with a space."""
    preserved_chars = _WHITESPACE if keep_white_space else " "
    return regexp_replace(text, f"[^{_LETTERS}{preserved_chars}]", " ")


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{_WHITESPACE}]++", " "))


def drop_stop_words(text: Column, stop_words: Collection[str]) -> Column:
    """Remove whitespace-delimited tokens whose lowercase form is a stop word."""
    tokens = regexp_extract_all(text, lit(f"[^{_WHITESPACE}]++"), 0)
    return _join_without_stop_words(tokens, stop_words)


def extract_alpha_tokens(text: Column, min_length: int = 1) -> Column:
    """Extract sequences of ASCII letters in order. Null yields an empty array."""
    pattern = f"{_LETTERS}{{{min_length},}}"
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def has_words(text: Column) -> Column:
    """Return whether the text is non-empty after default cleaning.

    The check almost always short-circuits on the first few characters, so filtering on it is far
    cheaper than cleaning and then comparing with ``""``.
    """
    has_letter = lower(strip_tags(text)).rlike("[a-z]")
    return text.isNotNull() & (text.rlike(_LETTER_BEFORE_ANY_TAG) | has_letter)


@dataclass(frozen=True)
class Cleaner:
    """Strips tags, keeps only ASCII letters and single spaces, and optionally drops stop words."""

    lowercase: bool = True
    stop_words: tuple[str, ...] = ()

    @property
    def is_default(self) -> bool:
        return self.lowercase and not self.stop_words

    def clean(self, text: Column) -> Column:
        """Return the cleaned text, or ``""`` if the input is null or nothing remains."""
        stripped = strip_tags(text)
        cased = lower(stripped) if self.lowercase else stripped
        if self.stop_words:
            return _join_without_stop_words(
                extract_alpha_tokens(cased), self.stop_words
            )
        return coalesce(trim(regexp_replace(cased, _IRREGULAR_SEPARATOR, " ")), lit(""))

    def for_letter_runs(self, text: Column) -> Column:
        """Apply the minimal cleaning that gives the same a-z tokens as ``clean`` once lowercased."""
        return strip_tags(text) if self.is_default else self.clean(text)

    def leaves_words(self, text: Column) -> Column:
        """Return whether the text is non-empty after ``clean``."""
        return has_words(text) if self.is_default else self.clean(text) != ""


def _join_without_stop_words(words: Column, stop_words: Collection[str]) -> Column:
    if stop_words:
        words = F.filter(words, lambda word: ~lower(word).isin(*stop_words))
    return array_join(words, " ")
