"""Tests that sequence packing includes every token exactly once with little padding."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from reviewtone.llm import packing, queries
from tests.llm.corpora import documents, make_edge_case_documents
from tests.llm.test_bpe import both, round_trip
from tests.support.compare import assert_same_rows, read_parquet_rows


def expected_chunks(doc_id, text, capacity):
    token_ids = np.array(
        [*round_trip(both(queries.TOKENIZER_FILE)[1], text)[0], 1], "<u4"
    )
    for start in range(0, len(token_ids), capacity):
        chunk = token_ids[start : start + capacity]
        yield doc_id, start, len(chunk), len(token_ids), chunk.tobytes()


def sequence_lengths(chunks, capacity):
    """Return each sequence's unpadded length, asserting chunks are contiguous and fit."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda row: row.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return lengths


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    open_sequences = packing.OpenSequences(capacity)
    free_space = []
    for length in lengths:
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = open_sequences.place(length)
        if sequence_id == len(free_space):
            free_space.append(capacity)
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length


def test_packs_edge_case_documents_across_shards(spark):
    docs, ids, texts = make_edge_case_documents(spark)
    chunks_df = packing.tokenize_and_chunk(
        docs, both(queries.TOKENIZER_FILE)[0], end_id=1, capacity=48
    )
    packed_df = packing.pack_chunks(chunks_df, n_shards=3, capacity=48)
    rows = packed_df.collect()

    expected = [chunk for row in zip(ids, texts) for chunk in expected_chunks(*row, 48)]
    assert_same_rows([row[:5] for row in rows], expected)
    assert_same_rows(
        packing.pack_chunks(chunks_df.repartition(5), 3, 48).collect(), rows
    )

    lengths = sequence_lengths(rows, 48)
    assembled = packing.assemble_sequences(packed_df, pad_id=7, capacity=48).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    for row in rows:
        assert (
            sequences[row.sequence_id][row.offset :][: row.length].tobytes() == row.ids
        )
    for sequence_id, length in lengths.items():
        assert sequences[sequence_id][length:].tolist() == [7] * (48 - length) * (
            length.bit_count() > 1
        )


def test_pack_handles_empty_input(spark):
    assert (
        packing.pack(documents(spark, []), both(queries.TOKENIZER_FILE)[0], 1).collect()
        == []
    )


def test_packed_chunks_query_matches_reference(spark, sample_dir):
    rows = queries.packed_chunks(spark, sample_dir).collect()
    source_rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, start, length, zlib.crc32(token_bytes), doc_tokens)
        for row in source_rows
        for doc_id, start, length, doc_tokens, token_bytes in expected_chunks(
            *row, 2048
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    lengths = sequence_lengths(rows, 2048)
    assert sum(lengths.values()) > 0.995 * 2048 * len(lengths)
