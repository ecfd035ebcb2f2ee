"""Skew-resistant joins that stay balanced when one key holds a large share of the rows."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reviewtone.runtime import get_parallelism

MAX_BROADCAST_BYTES = 256 * 1024**2
MAX_BROADCAST_KEYS = 1_000_000

_ROW_OVERHEAD_BYTES = 64
_HOT_KEY_SHARE = 0.0005
_BLOOM_BITS_PER_KEY = 3


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table that has one row per key.

    Broadcast the lookup table if its estimated size is at most ``max_broadcast_bytes``. Otherwise,
    use a shuffle join, salting hot keys and null keys across all tasks. Detecting hot keys takes
    an extra scan of the key column, so ``df`` should be materialized or cheap to recompute.
    """
    row_bytes = octet_length(concat_ws("", *lookup_df.columns)) + _ROW_OVERHEAD_BYTES
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), key, "left")

    # freqItems returns at most 1 / _HOT_KEY_SHARE keys, including all with that share of the rows.
    hot_keys = df.select(key).dropna().freqItems([key], _HOT_KEY_SHARE).first()[0]
    is_hot = col(key).isNull() | col(key).isin(hot_keys)
    n_salts = when(is_hot, get_parallelism(df.sparkSession)).otherwise(1).cast("bigint")
    salted_df = df.withColumn("salt", pmod(xxhash64(*df.columns), n_salts))
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "salt"], "left").drop("salt")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows.

    Triggers a count and expects a materialized table with a few numeric columns. A larger table is
    returned unchanged, so joins with it use a shuffle.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def join_narrow_table(
    df: DataFrame,
    left_key: Column,
    narrow_df: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join a wide DataFrame to a materialized table of a few numeric columns, minimizing shuffle.

    Rows match if ``left_key`` equals the integer column ``key`` and the optional predicate ``also``
    holds. The narrow table's ``key`` column is dropped from the result.

    A small table is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead,
    and only the rows that pass it are shuffled. The false positive rate is about 2% at six million
    keys and 25% at twenty million. ``df`` may be scanned twice.
    """
    temp_key_col = f"key_{uuid.uuid4().hex}"
    narrow_df = narrow_df.withColumnRenamed(key, temp_key_col)
    right_key = col(temp_key_col)
    join_condition = (
        left_key == right_key if also is None else (left_key == right_key) & also
    )
    if narrow_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(narrow_df), join_condition, how).drop(temp_key_col)

    word_index, mask = _bloom_word_and_mask(right_key)
    bloom_df = narrow_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_index, mask = _bloom_word_and_mask(left_key)
    is_hit = (word_index == bloom_df["word"]) & (
        mask.bitwiseAND(bloom_df["bits"]) == mask
    )
    hits_df, misses_df = (
        df.join(broadcast(bloom_df), is_hit, kind) for kind in ("semi", "anti")
    )
    joined_df = hits_df.join(narrow_df, join_condition, how).drop(temp_key_col)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(misses_df, allowMissingColumns=True)


def join_summaries(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the columns of two summaries with at most one row per group. ``by`` may be empty."""
    union_df = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = [F.max(name).alias(name) for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(*agg_exprs)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit word in a blocked Bloom filter, and the key's bitmask."""
    word_hash, *bit_hashes = (
        xxhash64(key.cast("bigint"), lit(seed))
        for seed in range(1 + _BLOOM_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, pmod(h, 64).cast("int")) for h in bit_hashes
    )
    return pmod(word_hash, MAX_BROADCAST_KEYS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
