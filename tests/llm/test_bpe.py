"""Tests for BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewtone.llm import bpe, queries
from reviewtone.runtime import create_small_df
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, read_parquet_rows

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    " ",
    "aaa",
    "Σ",
]


@cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.load_tokenizer(name), Tokenizer.from_file(path)


def round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_matches_reference_tokenizer(name, texts):
    tokenizer, reference = both(name)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    decoded = tokenizer.decode(ids.offsets.to_numpy(), ids.values.to_numpy())
    assert list(zip(ids.to_pylist(), decoded)) == [
        round_trip(reference, text) for text in texts
    ]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS)
            | st.text()
            | st.text(st.characters(max_codepoint=0x200))
        )
    )
)
def test_matches_reference_on_arbitrary_text(name, fragment_lists):
    assert_matches_reference_tokenizer(
        name, ["".join(fragments) for fragments in fragment_lists]
    )


@pytest.mark.parametrize("name", FILES)
def test_low_code_points_adjacent_to_letters_digits_and_whitespace(name):
    assert_matches_reference_tokenizer(
        name, [f"a{c}1{c} {c}{c}  x{c}\n.{c}" for c in map(chr, range(0x900))]
    )


@pytest.mark.parametrize("name", FILES)
def test_splits_words_at_unmergeable_byte_pairs(name):
    joinable = both(name)[0].joinable
    assert joinable[ord("t"), ord("h")] and not joinable[ord("q"), ord("z")]
    assert_matches_reference_tokenizer(name, ["theqzthe", "qzqzqz"])


@pytest.mark.parametrize("name", FILES)
def test_handles_edge_case_documents(spark, name):
    tokenizer, reference = both(name)
    docs, ids, texts = make_edge_case_documents(spark)
    result = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    expected = [
        (doc_id, *round_trip(reference, text)) for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(
        result.select("doc_id", bpe.unpack_token_ids("ids"), "decoded").collect(),
        expected,
    )


def test_decode_skips_null_and_unknown_ids(spark):
    packed_ids = np.array([518, 70_000, 518], bpe.ID_TYPE).tobytes()
    df = create_small_df(
        spark, [(None, "old"), (packed_ids, "old")], "ids binary, decoded string"
    )
    decoded = bpe.decode(df, both(FILES[0])[0]).select("decoded")
    assert_same_rows(decoded.collect(), [("",), ("the</w> the</w>",)])


def test_handles_empty_input(spark):
    tokenizer = both(FILES[0])[0]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(both(FILES[1])[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="Only byte-level BPE"):
        bpe.load_tokenizer("other.json", str(tmp_path))


def test_token_round_trip_query_matches_reference(spark, sample_dir):
    expected = []
    for row in read_parquet_rows(sample_dir, "documents"):
        ids, decoded = round_trip(both(FILES[0])[1], row["text"])
        outputs = (np.array(ids, "<u4"), decoded.encode())
        digests = (hashlib.sha256(data).hexdigest() for data in outputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir).collect(), expected)
