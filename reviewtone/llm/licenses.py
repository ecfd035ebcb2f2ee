"""Detect short licence notices with fuzzy matching that tolerates misspellings.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly.
One Aho-Corasick pass finds all seeds, and bounded-error matching verifies only the windows around
them. Texts and notices are normalized to words, so case and punctuation never count as edits.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from reviewtone.llm.batches import Columns, apply_text_udf

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_MATCHES_SCHEMA = """
    n_words bigint,
    spans array<struct<label: string, is_base: boolean, word: bigint, start: bigint, end: bigint,
                       edits: int, likeness: double>>
"""


def _normalize(text: str) -> str:
    """Lowercase ASCII letters and join the words of the text with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


@dataclass(frozen=True)
class Notice:
    """A licence phrase, its label and the maximum Levenshtein distance allowed for a match.

    Exact matches of notices with ``is_base`` set are also reported separately.
    """

    phrase: str
    label: str
    max_edits: int = 0
    is_base: bool = False

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < len(_normalize(self.phrase)):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")


# Common licence notices. Phrases that are short or very similar to another must match exactly.
NOTICES = (
    Notice("cc by", "cc-by", is_base=True),
    Notice("general public license", "gpl", 2, is_base=True),
    Notice("all rights reserved", "reserved", 2, is_base=True),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("cc by nc", "cc-by-nc"),
    Notice("attribution noncommercial", "cc-by-nc", 2),
    Notice("cc by nd", "cc-by-nd"),
    Notice("attribution noderivatives", "cc-by-nd", 2),
    Notice("cc by sa", "cc-by-sa"),
    Notice("attribution sharealike", "cc-by-sa", 2),
    Notice("cc0 1.0", "cc0"),
    Notice("affero general public license", "agpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("free documentation license", "gfdl", 2),
    Notice("apache license", "apache", 1),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mit license", "mit", 1),
    Notice("permission is hereby granted, free of charge", "mit", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("into the public domain", "public-domain", 2),
    Notice("alle rechte vorbehalten", "reserved", 2),
    Notice("tous droits réservés", "reserved", 2),
    Notice("todos los derechos reservados", "reserved", 3),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``spans`` of each row, in text order.

    A span covers whole words. It holds the ``label``, the zero-based index of its first ``word``,
    its ``start`` and ``end`` in code points of the original text, the number of ``edits``, and
    ``likeness``, defined as 1 - edits / phrase length. ``is_base`` marks exact matches of base
    notices. All exact matches are reported. A fuzzy match is dropped if it overlaps a better, or an
    equally good earlier, match of the same notice. A null or empty text has no words and no spans.
    """
    matches = apply_text_udf(NoticeFinder(notices).scan, _MATCHES_SCHEMA, "text")
    return docs.select("doc_id", matches.alias("findings")).select(
        "doc_id", "findings.*"
    )


def summarize_notices(matches: DataFrame) -> DataFrame:
    """Summarize each row of ``find_notices`` into base matches, labels and best similarity score.

    Rows without spans get a null first and last word, empty label lists and a score of 0.
    """
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["is_base"])

    def format_labels(span_array: Column) -> Column:
        return array_join(sort_array(array_distinct(span_array["label"])), ",")

    return matches.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["word"]).alias("first_word"),
        array_max(base_spans["word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["likeness"]), lit(0.0)).alias("score"),
    )


class NoticeFinder:
    """Matches notices using one automaton for all seeds and a fuzzy regex per edit distance."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("There must be at least one notice to look for")
        self._notices = tuple(notices)
        self._phrases = [_normalize(notice.phrase) for notice in notices]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_id, (notice, phrase) in enumerate(
            zip(notices, self._phrases, strict=True)
        ):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice_id, end - 1))
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                    for k in range(n_seeds)
                ]
            )
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seeds.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and matched spans of each text."""
        n_words, spans = [], []
        for text in texts.to_pylist():
            normalized = _normalize(text)
            matches = self._places(f" {normalized} ")
            n_words.append(normalized.count(" ") + bool(normalized))
            spans.append(self._spans(text, matches) if matches else [])
        return {"n_words": n_words, "spans": spans}

    def _places(self, padded: str) -> list[tuple[int, int, int, int]]:
        """Return (start, end, notice id, edits) for each match in space-padded normalized text."""
        candidates = {
            (notice_id, seed_end - phrase_offset)
            for seed_end, postings in self._seeds.iter(padded)
            for notice_id, phrase_offset in postings
        }
        matches = {
            match
            for candidate in candidates
            for match in self._verify(padded, *candidate)
        }
        accepted, covered = [], defaultdict(set)
        for edits, start, end, notice_id in sorted(matches):
            if edits == 0 or covered[notice_id].isdisjoint(range(start, end)):
                covered[notice_id].update(range(start, end))
                accepted.append((start, end, notice_id, edits))
        return sorted(accepted)

    def _verify(
        self, padded: str, notice_id: int, expected_start: int
    ) -> list[tuple[int, int, int, int]]:
        """Return whole-word matches near ``expected_start`` within the notice's edit limit."""
        patterns = self._patterns[notice_id]
        length = len(self._phrases[notice_id])
        max_edits = len(patterns) - 1

        def find_spaces_near(position: int) -> list[int]:
            window = range(
                max(position - max_edits, 0), min(position + max_edits + 1, len(padded))
            )
            return [index for index in window if padded[index] == " "]

        matches = []
        for leading_space in find_spaces_near(expected_start - 1):
            for end in find_spaces_near(expected_start + length):
                candidate = padded[leading_space + 1 : end]
                if patterns[max_edits].fullmatch(candidate):
                    edits = next(
                        k
                        for k, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    matches.append((edits, leading_space + 1, end, notice_id))
        return matches

    def _spans(self, text: str, matches: list[tuple[int, int, int, int]]) -> list[dict]:
        """Map match offsets in the padded normalized text to spans in the original text."""
        word_spans = [word.span() for word in _WORD.finditer(text)]
        word_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )
        spans = []
        for start, end, notice_id, edits in matches:
            first = bisect_left(word_starts, start)
            last = bisect_left(word_starts, end) - 1
            spans.append(
                {
                    "label": self._notices[notice_id].label,
                    "is_base": self._notices[notice_id].is_base and edits == 0,
                    "word": first,
                    "start": word_spans[first][0],
                    "end": word_spans[last][1],
                    "edits": edits,
                    "likeness": 1 - edits / len(self._phrases[notice_id]),
                }
            )
        return spans
