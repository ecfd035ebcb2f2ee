"""Store a corpus as blocks of hashed words and join their n-grams with corpus-wide counts.

One row per n-gram would shuffle many times the corpus size. Instead, each block (a few megabytes
of text) explodes and pre-aggregates its n-grams, then emits one compressed row per hash range of
the count table. Each range is summed and joined to its input rows, and the totals are shuffled back
to the source blocks. Frequent n-grams do not become hot keys, since a block emits each only once.

A block emits at most ``2 ** FAN_OUT_BITS`` rows. With more blocks than that, aggregation takes
several shuffles over progressively finer ranges, so no group is much larger than a block at any scale.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from reviewtone.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    select_id_and_text,
    map_slices,
)
from reviewtone.llm.tokens import Tokens, lengths_to_offsets
from reviewtone.runtime import StagingArea

FAN_OUT_BITS = 9

# Maps a block's complete array of exploded hashes to their corpus-wide counts.
Lookup = Callable[[np.ndarray], np.ndarray]

_WORD_BLOCK_SCHEMA = """
    doc_ids array<bigint>, text_keys array<bigint>, n_words bigint, lengths binary, codes binary,
    hashes binary
"""
_COUNTS_SCHEMA = "hash_range bigint, sender bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "hash_range bigint, sender bigint, totals binary"


@dataclass(frozen=True)
class Block:
    """A batch of documents. Document ``i`` has word hashes ``words[offsets[i]:offsets[i + 1]]``.

    ``text_keys`` holds the ``xxhash64`` of each text. ``counted`` indicates whether the block's
    n-grams contribute to the corpus totals.
    """

    doc_ids: pa.Array
    text_keys: pa.Array
    offsets: np.ndarray
    words: np.ndarray
    counted: bool

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize one row produced by ``build_word_blocks``."""
        hashes = np.frombuffer(row["hashes"][0].as_py(), "<u8")
        return cls(
            doc_ids=row["doc_ids"][0].values,
            text_keys=row["text_keys"][0].values,
            offsets=lengths_to_offsets(_unpack(row["lengths"][0].as_py())),
            words=hashes[_unpack(row["codes"][0].as_py())],
            counted=row["counted"][0].as_py(),
        )


def build_word_blocks(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Tokens],
    counted: bool = True,
    wanted: bool = True,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Build one row per block. ``counted`` blocks add to the totals; ``wanted`` ones receive them."""

    def encode_block(batch: pa.RecordBatch) -> Columns:
        words = tokenize(batch["text"])
        # Assign small codes to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(words.codes))
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "text_keys": [batch["text_key"].to_pylist()],
            "n_words": [len(words.codes)],
            "lengths": [_pack(np.diff(words.offsets))],
            "codes": [_pack(np.argsort(frequency_order)[words.codes])],
            "hashes": [
                words.distinct_hashes()[frequency_order].astype("<u8").tobytes()
            ],
        }

    keyed_docs = select_id_and_text(docs).withColumn("text_key", xxhash64("text"))
    blocks = map_slices(keyed_docs, encode_block, _WORD_BLOCK_SCHEMA, limit=block_bytes)
    return blocks.withColumns({"counted": lit(counted), "wanted": lit(wanted)})


class BlockCorpus:
    """A corpus of blocks, materialized so their ids and contents are stable after executor loss."""

    def __init__(self, blocks: DataFrame, staging: StagingArea) -> None:
        blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
        self._rows = staging.store(blocks_with_ids, "words")
        counted_words = F.sum(when(col("counted"), col("n_words")))
        stats = self._rows.agg(count("*"), F.sum("n_words"), counted_words).first()
        self.n_blocks, self.n_words, self.n_counted_words = (
            value or 0 for value in stats
        )

    def join_counts(
        self,
        extract_hashes: Callable[[Block], np.ndarray],
        finalize: Callable[[Block, Lookup], Columns],
        schema: str,
        key_bits: int,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``extract_hashes``, then build each block's output rows.

        ``finalize`` is called with each ``wanted`` block and a lookup of its totals. The join key
        is the top ``key_bits`` bits (at most 63), so hashes sharing them are counted together.
        """
        range_bits = max(1, (self.n_blocks - 1).bit_length())
        n_shuffles = math.ceil(range_bits / FAN_OUT_BITS)
        step_bits = math.ceil(range_bits / n_shuffles)
        key_bits = min(max(key_bits, step_bits * n_shuffles), 63)
        counts_schema = arrow_schema(_COUNTS_SCHEMA)
        output_schema = arrow_schema(schema)

        def to_join_keys(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> np.uint64(64 - key_bits)).view(np.int64)

        def pre_aggregate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, block_id in enumerate(batch["block"].to_pylist()):
                    block = Block.from_row(batch.slice(index, 1))
                    keys, counts = np.unique(
                        to_join_keys(extract_hashes(block)), return_counts=True
                    )
                    rows = _partition_by_hash_range(
                        block_id, keys, counts * block.counted, key_bits - step_bits
                    )
                    yield pa.RecordBatch.from_pydict(rows, counts_schema)

        def finalize_block(row: pa.Table, block_totals: pa.Table) -> pa.Table:
            def lookup_totals(hashes: np.ndarray) -> np.ndarray:
                return _concat_in_key_order(block_totals)[
                    np.unique(to_join_keys(hashes), return_inverse=True)[1]
                ]

            if not row.num_rows:
                return output_schema.empty_table()
            return pa.Table.from_pydict(
                finalize(Block.from_row(row), lookup_totals), output_schema
            )

        partial_counts = self._rows.mapInArrow(pre_aggregate, _COUNTS_SCHEMA)
        totals = _aggregate_totals(
            partial_counts, self.n_blocks, key_bits - step_bits, step_bits
        )
        output_blocks = self._rows.filter("wanted").groupBy("block")
        return output_blocks.cogroup(totals.groupBy("sender")).applyInArrow(
            finalize_block, schema
        )


def _aggregate_totals(
    counts: DataFrame, n_senders: int, shift: int, step_bits: int
) -> DataFrame:
    """Return one row of totals per row of partial ``counts``, whose range is ``key >> shift``."""
    counts_schema = arrow_schema(_COUNTS_SCHEMA)
    totals_schema = arrow_schema(_TOTALS_SCHEMA)

    def distribute_totals(rows: pa.Table, global_totals: pa.Table | None) -> pa.Table:
        _, sums, indices_by_row = _sum_by_key(rows)
        totals = sums if global_totals is None else _concat_in_key_order(global_totals)
        columns = [
            rows["hash_range"],
            rows["sender"],
            [_pack(totals[indices]) for indices in indices_by_row],
        ]
        return pa.table(columns, schema=totals_schema)

    def combine_and_partition(rows: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_by_key(rows)
        subrange_counts = _partition_by_hash_range(
            rows["relay"][0].as_py(), keys, sums, shift - step_bits
        )
        return pa.Table.from_pydict(subrange_counts, counts_schema)

    n_relays = math.ceil(n_senders / 2**step_bits)
    if n_relays <= 1:
        return counts.groupBy("hash_range").applyInArrow(
            lambda rows: distribute_totals(rows, None), _TOTALS_SCHEMA
        )

    relay_id = pmod(xxhash64("sender"), lit(n_relays))
    grouped = counts.withColumn("relay", relay_id).groupBy("hash_range", "relay")
    subrange_totals = _aggregate_totals(
        grouped.applyInArrow(combine_and_partition, _COUNTS_SCHEMA),
        n_relays,
        shift - step_bits,
        step_bits,
    )
    keyed_totals = subrange_totals.withColumn(
        "coarse", shiftright("hash_range", step_bits)
    )
    return grouped.cogroup(keyed_totals.groupBy("coarse", "sender")).applyInArrow(
        distribute_totals, _TOTALS_SCHEMA
    )


def _partition_by_hash_range(
    sender: int, keys: np.ndarray, counts: np.ndarray, shift: int
) -> Columns:
    """Partition sorted keys and their counts into one row per hash range, delta-encoding keys."""
    starts = np.flatnonzero(np.diff(keys >> shift, prepend=-1))
    partitions = [slice(start, stop) for start, stop in pairwise([*starts, len(keys)])]
    low_bits = keys & ((1 << shift) - 1)
    range_ids = keys[starts] >> shift
    return {
        "hash_range": range_ids,
        "sender": [sender] * len(partitions),
        "keys": [
            int(range_id << shift).to_bytes(8)
            + _pack(np.diff(low_bits[partition], prepend=0))
            for range_id, partition in zip(range_ids, partitions, strict=True)
        ],
        "counts": [_pack(counts[partition]) for partition in partitions],
    }


def _sum_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each row's indices into them."""
    keys_by_row = [
        int.from_bytes(packed[:8]) + np.cumsum(_unpack(packed[8:]))
        for packed in rows["keys"].to_pylist()
    ]
    keys, inverse = np.unique(np.concatenate(keys_by_row), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(
        sums, inverse, np.concatenate(list(map(_unpack, rows["counts"].to_pylist())))
    )
    return (
        keys,
        sums,
        np.split(inverse, np.cumsum([len(row_keys) for row_keys in keys_by_row])[:-1]),
    )


def _concat_in_key_order(totals: pa.Table) -> np.ndarray:
    packed_totals = totals.sort_by("hash_range")["totals"].to_pylist()
    return np.concatenate([np.zeros(0, np.int64), *map(_unpack, packed_totals)])


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, since only the low bytes vary."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    compressed_planes = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *compressed_planes, compressor.flush()])


def _unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    values = np.zeros((len(planes) // width, 8), np.uint8)
    values[:, :width] = planes.reshape(width, -1).T
    return values.view("<i8").ravel()
