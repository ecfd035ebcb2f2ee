"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, into full chunks and one remainder.
Spark hash-partitions the chunks into shards and sorts each shard by descending length. One pass
over a shard then assigns each chunk to the open sequence with the least free space that fits it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reviewtone.llm import bpe
from reviewtone.llm.batches import Columns, select_id_and_text, map_slices
from reviewtone.llm.tokens import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    positions_within_lists,
)

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_SHARD = 8192

_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer: bpe.BpeTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Run ``tokenize_and_chunk`` and then ``pack_chunks``, returning the columns of both."""
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer, end_id, capacity),
        shard_count(docs),
        capacity,
    )


def shard_count(docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD) -> int:
    """Return the number of shards for a corpus. Each leaves about one sequence partly filled."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: bpe.BpeTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into full chunks and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each chunk. A null or
    empty text yields one chunk containing only ``end_id``. Duplicate rows are chunked separately.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = tokenizer.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            bpe.ID_TYPE
        )
        doc_tokens = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_indices = parent_indices(chunk_offsets)
        starts = positions_within_lists(chunk_offsets) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(lengths_to_offsets(lengths), ids),
        }

    return map_slices(select_id_and_text(docs), chunk_batch, _CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame, n_shards: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, passing other columns through.

    The chunks of a sequence are contiguous from offset 0. Ties on ``length`` are broken by
    ``doc_id`` and ``start``, so the layout does not depend on the cluster. Sequence ids are unique
    but not necessarily consecutive. A task keeps only the ids of open sequences, not their tokens.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    # sequence_id temporarily holds the shard id, which equals the final id modulo n_shards.
    shard = pmod(xxhash64("doc_id", "start", "length"), lit(n_shards))
    sorted_chunks = (
        unassigned.withColumn("sequence_id", shard)
        .repartition("sequence_id")
        .sortWithinPartitions("sequence_id", desc("length"), "doc_id", "start")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, open_sequences = None, None
        for batch in batches:
            shard_ids = batch["sequence_id"].to_numpy()
            assignments = []
            for shard_id, length in zip(
                shard_ids.tolist(), batch["length"].to_pylist(), strict=True
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    open_sequences = OpenSequences(capacity)
                assignments.append(open_sequences.place(length))
            local_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            yield (
                batch.drop_columns("sequence_id")
                .append_column(
                    "sequence_id", pa.array(local_ids * n_shards + shard_ids)
                )
                .append_column("offset", pa.array(offsets))
            )

    return sorted_chunks.mapInArrow(
        pack_partition,
        f"{unassigned.schema.toDDL()}, sequence_id bigint, offset bigint",
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids`` per sequence.

    The ids are padded to ``capacity`` unless their count is a power of two, which a trainer can
    batch without padding. ``offsets`` gives the start of each document, for attention masking.
    """
    n_tokens = col("n_tokens")
    chunks = col("pieces")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    pad_hex = lit(np.array(pad_id, bpe.ID_TYPE).tobytes().hex())
    ids_hex = array_join(transform(chunks["ids"], F.hex), "")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            chunks["doc_id"].alias("doc_ids"),
            chunks["offset"].alias("offsets"),
            unhex(concat(ids_hex, repeat(pad_hex, pad_length))).alias("ids"),
        )
    )


class OpenSequences:
    """Tracks the open sequences of one shard in a segment tree indexed by remaining capacity.

    Leaf ``c`` holds ``c`` if some sequence has exactly that capacity remaining, and 0 otherwise.
    Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk by best fit and return its shard-local sequence id and offset."""
        if not 1 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit {self._capacity}"
            )
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            local_id = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, local_id = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(local_id)
            self._refresh(remaining - length)
        return local_id, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        value = remaining if self._by_room[remaining] else 0
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])
