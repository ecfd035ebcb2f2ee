"""Byte-level BPE encoding and decoding of a corpus using forced-boundary splitting.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so a word can be split
between them. The fragments are encoded independently and their ids concatenated. Chunks, words and
fragments are deduplicated within each slice of texts, and merges are vectorized across fragments.
"""

import json
import os
import string
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract_all,
    substring,
    transform,
)
from tokenizers import Tokenizer

from reviewtone.llm.batches import Columns, select_id_and_text, map_slices
from reviewtone.llm.tokens import (
    Tokens,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    string_buffers,
)

ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids binary"

# Pre-tokenization pattern of the supported tokenizers that lowercase text and drop whitespace.
_NO_WHITESPACE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

# A plain chunk contains only Latin letters and visible ASCII other than the apostrophe. It is
# already Unicode-normalized, and its word boundaries are exactly where the byte class changes.
_PLAIN_CHUNK = r"^[ \n]?[!-&(-~À-ÖØ-öø-įı-ſ]*$"
_LETTER, _DIGIT, _SPACE, _SIGN = range(4)
_BYTE_KINDS = np.full(256, _SIGN, np.uint8)
_BYTE_KINDS[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_KINDS[[*string.digits.encode()]] = _DIGIT
_BYTE_KINDS[[*string.whitespace.encode()]] = _SPACE

# Number of fragments merged per batch, chosen so their arrays fit in the CPU cache.
_FRAGMENT_BATCH_SIZE = 8192

# In a vocabulary, printable bytes represent themselves and the rest use code points above 255.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from words.
_SPECIAL_TOKEN_MARKER = b"\xff"


def load_tokenizer(name: str, directory: str | None = None) -> "BpeTokenizer":
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(os.path.join(directory or os.environ["TOKENIZER_DIR"], name))


def encode(docs: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Encode each row to ``doc_id``, ``n_tokens`` and ``ids``. Null or empty text yields no ids.

    ``ids`` is a byte string of little-endian 32-bit integers, the format training loaders expect.
    No special tokens are added, but any that appear in the text are encoded with their own ids.
    """
    return map_slices(
        select_id_and_text(docs), partial(_encode_slice, tokenizer), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    df = encoded.drop("decoded")
    schema = f"{df.schema.toDDL()}, decoded string"
    return map_slices(df, partial(_decode_slice, tokenizer), schema, by="ids")


def round_trip(docs: DataFrame, tokenizer: "BpeTokenizer") -> DataFrame:
    """Run ``encode`` and then ``decode`` using one Python worker per task instead of two."""

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        return _decode_slice(
            tokenizer, pa.record_batch(_encode_slice(tokenizer, batch))
        )

    return map_slices(
        select_id_and_text(docs),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded string",
    )


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert a byte string of token ids to an array of integers."""

    def parse_id(hex_digits: Column) -> Column:
        big_endian = concat(
            *(substring(hex_digits, start, 2) for start in (7, 5, 3, 1))
        )
        return conv(big_endian, 16, 10).cast("bigint")

    return transform(regexp_extract_all(F.hex(ids), lit(".{8}"), 0), parse_id)


class BpeTokenizer:
    """Byte-level BPE tokenizer that loads a ``tokenizers`` file and matches that library's output.

    The file is read on the driver. Its lookup tables (a few MB) are serialized in the task closure.
    """

    def __init__(self, path: str) -> None:
        hf_tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        config = json.loads(hf_tokenizer.to_str())
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""

        self._bare_words = _lowercases_and_drops_whitespace(config)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], ID_TYPE)
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], ID_TYPE
        )
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in model["merges"]]
        )
        self._merged_ids = np.array([vocabulary[a + b] for a, b in model["merges"]])

        token_bytes = [
            _token_to_bytes(token.removesuffix(suffix)) for token in vocabulary
        ]
        offsets, data = string_buffers(pa.array(token_bytes, pa.binary()))
        same_token = np.diff(parent_indices(offsets)) == 0
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[:-1][same_token], data[1:][same_token]] = True

        # Without a decoder, the tokenizers library joins the raw vocabulary tokens with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in hf_tokenizer.get_vocab().items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = _split_into_chunks(texts)
        words = Tokens.of_lists(self._words(chunks.distinct.cast(pa.large_string())))
        return chunks.expand(words.expand(self._word_ids(words.distinct)))

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> list[str]:
        """Decode each sequence of token ids, delimited by ``offsets``, to text."""
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, token_bytes.drop_null()), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize chunks. Only non-plain chunks fall back to ``tokenizers``."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK)
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, special_token))
        words = self._plain_words(chunks)
        fallback_indices = np.flatnonzero(~is_plain.to_numpy(zero_copy_only=False))
        fallback_words = [
            self._unusual_words(chunk)
            for chunk in chunks.take(fallback_indices).to_pylist()
        ]
        return _replace(words, fallback_indices, fallback_words)

    def _plain_words(self, chunks: pa.Array) -> pa.ListArray:
        if self._bare_words:
            chunks = pc.utf8_lower(pc.ascii_ltrim_whitespace(chunks))
        offsets, data = string_buffers(chunks)
        byte_classes = _BYTE_KINDS[data]
        class_changes = byte_classes[:-1] != byte_classes[1:]
        if self._bare_words:
            return _split_at_boundaries(
                offsets, data, class_changes | (byte_classes[1:] == _DIGIT)
            )
        return _split_at_boundaries(
            offsets, data, class_changes & (data[:-1] != ord(" "))
        )

    def _unusual_words(self, chunk: str) -> list[bytes]:
        parts = (
            regex.split(r"(\L<any>)", chunk, any=self._specials)
            if self._specials
            else [chunk]
        )
        words = []
        for index, part in enumerate(parts):
            if index % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    _token_to_bytes(w)
                    for w, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Split words at forced boundaries, encode the fragments and concatenate their ids."""
        offsets, data = string_buffers(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]

        fragments = Tokens.of_lists(
            _split_at_boundaries(offsets, symbols, ~self.joinable[data[:-1], data[1:]])
        )
        starts = range(0, len(fragments.distinct) + 1, _FRAGMENT_BATCH_SIZE)
        merged = [
            self._merge(fragments.distinct.slice(start, _FRAGMENT_BATCH_SIZE))
            for start in starts
        ]
        ids = fragments.expand(pa.concat_arrays(merged))

        special_indices = np.flatnonzero(
            data[offsets[:-1]] == ord(_SPECIAL_TOKEN_MARKER)
        )
        special_ids = [
            [self._specials[word[1:].decode()]]
            for word in words.take(special_indices).to_pylist()
        ]
        return _replace(ids, special_indices, special_ids)

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Repeatedly merge the lowest-ranked pair in every fragment until no merges remain."""
        offsets, data = string_buffers(fragments)
        symbols = data.view(ID_TYPE).astype(np.int64)
        fragment_indices = parent_indices(offsets // ID_TYPE.itemsize)
        no_rank = len(self._pairs)
        final_symbols = [symbols[:0]]
        final_fragment_indices = [fragment_indices[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(fragment_indices, prepend=-1))
            ranks = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[ranks < 0] = no_rank
            ranks[starts - 1] = no_rank
            lengths = np.diff(starts, append=len(ranks))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks < no_rank
            final_symbols.append(symbols[~is_active])
            final_fragment_indices.append(fragment_indices[~is_active])

            # When pairs overlap, as in "aaaa", merge every other one, starting from the left.
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            symbols[positions] = self._merged_ids[ranks[positions]]
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            fragment_indices = fragment_indices[is_active]

        fragment_indices = np.concatenate(final_fragment_indices)
        ids = np.concatenate(final_symbols)[
            np.argsort(fragment_indices, kind="stable")
        ].astype(np.uint32)
        return to_list_array(
            lengths_to_offsets(np.bincount(fragment_indices, minlength=len(fragments))),
            ids,
        )


def _encode_slice(tokenizer: BpeTokenizer, batch: pa.RecordBatch) -> Columns:
    ids = tokenizer.encode(batch["text"])
    offsets = ids.offsets.to_numpy()
    packed = to_binary_array(offsets, ids.values.to_numpy().astype(ID_TYPE))
    return {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": packed}


def _decode_slice(tokenizer: BpeTokenizer, batch: pa.RecordBatch) -> Columns:
    offsets, data = string_buffers(batch["ids"].fill_null(b""))
    texts = tokenizer.decode(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))
    return dict(zip(batch.column_names, batch.columns, strict=True), decoded=texts)


def _split_into_chunks(texts: pa.Array) -> Tokens:
    """Split before each space or newline that follows a visible character; never splits a word."""
    offsets, data = string_buffers(texts)
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # No two-byte character at or above U+00C0 is whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_separator = (data == ord(" ")) | (data == ord("\n"))
    return Tokens.of_lists(
        _split_at_boundaries(offsets, data, ends_visible_char[:-1] & is_separator[1:])
    )


def _split_at_boundaries(
    offsets: np.ndarray, data: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Split each sequence between elements ``i`` and ``i + 1`` where ``split_mask[i]`` is true."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets), to_binary_array(boundaries, data)
    )


def _replace(
    lists: pa.ListArray, indices: np.ndarray, replacements: list[list]
) -> pa.ListArray:
    if not replacements:
        return lists
    take_indices = np.arange(len(lists))
    take_indices[indices] = len(lists) + np.arange(len(indices))
    return pa.concat_arrays([lists, pa.array(replacements, lists.type)]).take(
        take_indices
    )


def _token_to_bytes(token: str) -> bytes:
    """Convert a token to its raw bytes. Added tokens may be plain text and fall back to UTF-8."""
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _lowercases_and_drops_whitespace(config: dict) -> bool:
    """Return True if a tokenizer drops case and whitespace, False if it keeps both; else raise."""
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported.append(regex.search(r"\s", token["content"]))
    if (
        model["type"] == "BPE"
        and decoder["type"] == "ByteLevel"
        and not any(unsupported)
    ):
        match config["normalizer"], config["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return False
            case {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            }, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                pattern == _NO_WHITESPACE_SPLIT_PATTERN
            ):
                return True
    raise ValueError(
        "Only byte-level BPE is supported: plain, or lower-casing with word ends"
    )
