"""Dictionary-encoded tokens for a batch of texts, so each distinct token is processed only once."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens stored as flat arrays.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[offsets[i]:offsets[i + 1]]``.
    """

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Tokens":
        """Build tokens from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
        if not non_empty.all():
            strings = strings.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = strings.dictionary_encode()
        return cls(offsets, encoded.indices.to_numpy(), encoded.dictionary)

    def expand(self, replacements: pa.ListArray) -> pa.ListArray:
        """Flat-map each text's tokens to ``replacements``, which has one list per distinct token."""
        expanded = replacements.take(self.codes)
        return to_list_array(expanded.offsets.to_numpy()[self.offsets], expanded.values)

    def split(self, parts: pa.ListArray) -> "Tokens":
        """Replace each distinct token with its list of ``parts``."""
        subtokens = Tokens.of_lists(parts)
        codes = self.expand(to_list_array(subtokens.offsets, subtokens.codes))
        offsets = codes.offsets.to_numpy().astype(np.int64)
        return Tokens(offsets, codes.values.to_numpy(), subtokens.distinct)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        strings = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings)
        )


def spaced_words(texts: pa.Array) -> Tokens:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return Tokens.of_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def plain_words(texts: pa.Array, char_class: str = WORD_CHARACTERS) -> Tokens:
    """Tokenize into lowercase runs of ``char_class``, by default Unicode letters and digits."""
    tokens = spaced_words(texts)
    return tokens.split(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), f"[^{char_class}]+")
    )


def ngram_hashes(items: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``max_n``, hash the n-gram of 64-bit ``items`` ending at each position.

    Callers must discard the hashes of n-grams that extend past the start of their text.
    """
    hashes = np.zeros(len(items), np.uint64)
    for _ in range(max_n):
        hashes = mix_hash(np.roll(hashes, 1) + items)
        yield hashes


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield each text's ``size``-word shingle hashes. A shorter non-empty text is one shingle."""
    hashes_by_size = list(ngram_hashes(words, size))
    for start, stop in pairwise(offsets.tolist()):
        n_skipped = max(min(stop - start, size) - 1, 0)
        yield hashes_by_size[n_skipped][start + n_skipped : stop]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIER
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_lists(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its list."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data bytes of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
