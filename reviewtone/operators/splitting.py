"""Reproducible random splits, folds and subsets.

A seeded hash of each row's ID defines a random order that is independent of partitioning. To get
exact split sizes, the hash value at each cut point is located using a few small histograms. Rows
are then assigned by comparing against those values, without being sorted or shuffled.

Exact operators scan their input two or three times, so it should be materialized or cheap to compute.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftright, when, xxhash64

from reviewtone.operators.preparation import require_columns
from reviewtone.runtime import collect_bounded

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 42
DEFAULT_TEST_SIZE = 0.2

_HASH_BITS = 64
_BITS_PER_PASS = 10
_ROWS_IN_LAST_PASS = 4096
_MAX_HISTOGRAM_ROWS = 1_000_000

ClassSizes = Mapping[Hashable, int]


def side(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``split_name`` is ``name``."""
    return df.filter(col("split_name") == name)


def require_train_and_test(df: DataFrame) -> None:
    """Raise ``ValueError`` unless a split has both train and test rows."""
    require_columns(df, "split_name")
    sizes = df.agg(
        *(count_if(col("split_name") == name) for name in (TRAIN, TEST))
    ).first()
    for name, size in zip((TRAIN, TEST), sizes):
        if size == 0:
            raise ValueError(f"The split has no {name} side")


def training_quotas(sizes: ClassSizes, test_size: float) -> dict[Hashable, int]:
    """Allocate training row counts to classes proportionally, using the largest remainder method."""
    _validate_test_size(test_size)
    if not sizes:
        raise ValueError("There are no rows to split")
    for label, size in sizes.items():
        if size < 2:
            raise ValueError(
                f"The label {label!r} has a single row, which cannot be split"
            )
    total = sum(sizes.values())
    n_train = total - math.ceil(Fraction(str(test_size)) * total)
    if min(n_train, total - n_train) < len(sizes):
        raise ValueError(
            f"{total} rows are too few for both sides to hold {len(sizes)} labels"
        )

    quotas = {label: size * n_train // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    ids: Sequence[str],
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name``, stratified by ``label`` with exact sizes. ``ids`` must be a unique key."""

    def get_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            label: [quota] for label, quota in training_quotas(sizes, test_size).items()
        }

    bucket = _assign_exact_buckets(
        df, col("label"), _random_order(ids, seed), get_cut_ranks
    )
    return df.withColumn("split_name", when(bucket == 0, TRAIN).otherwise(TEST))


def hash_split(
    df: DataFrame,
    ids: Sequence[str],
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split_name`` by hashing ``ids``. Sizes are approximate, but assignments are stable."""
    _validate_test_size(test_size)
    test_threshold = int((Fraction(1, 2) - Fraction(test_size)) * 2**_HASH_BITS)
    is_test = _random_order(ids, seed) >= test_threshold
    return df.withColumn("split_name", when(is_test, TEST).otherwise(TRAIN))


def chronological_split(
    df: DataFrame, order: Sequence[Column], test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Add ``split_name``, assigning the last rows by ``order`` to the test set.

    The ``order`` columns must be integers that form a unique key. Histograms locate the first test
    row's value one column at a time, so no sort is needed, even to break ties.
    """
    _validate_test_size(test_size)
    size = df.count()
    rank = size - math.ceil(Fraction(str(test_size)) * size)
    is_later, is_tied = lit(False), lit(True)
    for column in order:
        if rank:
            tied_df = df.filter(is_tied).select(
                lit(0).alias("stratum"), column.alias("hash")
            )
            search = _CutPointSearch(0, rank, size)
            shift = _HASH_BITS
            while shift:
                shift = (
                    0
                    if search.size <= _ROWS_IN_LAST_PASS
                    else max(shift - _BITS_PER_PASS, 0)
                )
                in_range_df = tied_df.filter(
                    col("hash").between(search.low, search.high)
                )
                search.narrow(_histograms(in_range_df, shift)[0], shift)
            is_later |= is_tied & (column > search.low)
            is_tied &= column == search.low
            rank, size = search.rank, search.size
    return df.withColumn("split_name", when(is_later | is_tied, TEST).otherwise(TRAIN))


def stratified_folds(
    df: DataFrame, ids: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Within each ``label``, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"There must be at least two folds, not {n_folds}")

    def get_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            label: [size * fold // n_folds for fold in range(1, n_folds)]
            for label, size in sizes.items()
        }

    fold = _assign_exact_buckets(
        df, col("label"), _random_order(ids, seed), get_cut_ranks
    )
    return df.withColumn("fold", fold)


def nested_subsets(
    df: DataFrame, ids: Sequence[str], percents: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``tier`` so that ``tier <= i`` selects ``percents[i]`` percent of rows, rounded up."""
    if list(percents) != sorted(percents) or not 0 < percents[0] <= percents[-1] <= 100:
        raise ValueError(f"Percentages must ascend within 1 to 100, not {percents}")

    def get_cut_ranks(sizes: ClassSizes) -> dict[Hashable, list[int]]:
        return {
            stratum: [math.ceil(Fraction(size * percent, 100)) for percent in percents]
            for stratum, size in sizes.items()
        }

    return df.withColumn(
        "tier",
        _assign_exact_buckets(df, lit(0), _random_order(ids, seed), get_cut_ranks),
    )


def _validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")


def _random_order(ids: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *ids)


@dataclass
class _CutPointSearch:
    """Search state for a cut point at offset ``rank`` among ``size`` hashes in ``[low, high]``."""

    stratum: Hashable
    rank: int
    size: int
    low: int = -(2 ** (_HASH_BITS - 1))
    high: int = 2 ** (_HASH_BITS - 1) - 1

    def narrow(self, histogram: list[tuple[int, int]], shift: int) -> None:
        """Narrow the range to the bucket of ``2 ** shift`` hash values containing the cut point."""
        for bucket, size in histogram:
            start = bucket << shift
            if not self.low <= start <= self.high:
                continue
            if self.rank < size:
                self.low, self.high, self.size = start, start + 2**shift - 1, size
                return
            self.rank -= size
        raise ValueError("The rows changed while they were being split")


def _assign_exact_buckets(
    df: DataFrame,
    stratum: Column,
    order: Column,
    get_cut_ranks: Callable[[ClassSizes], Mapping[Hashable, list[int]]],
) -> Column:
    """Return each row's bucket index, splitting each stratum at the ranks from ``get_cut_ranks``."""
    hashed_df = df.select(stratum.alias("stratum"), order.alias("hash"))
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _histograms(hashed_df, shift)
    if None in histograms:
        raise ValueError("Rows without a label cannot be stratified")
    sizes = {
        value: sum(size for _, size in buckets) for value, buckets in histograms.items()
    }
    searches = active_searches = [
        _CutPointSearch(value, rank, sizes[value])
        for value, ranks in get_cut_ranks(sizes).items()
        for rank in ranks
        if rank < sizes[value]
    ]
    while True:
        for search in active_searches:
            search.narrow(histograms[search.stratum], shift)
        active_searches = [search for search in active_searches if search.rank > 0]
        if not active_searches:
            break
        if shift == 0:
            raise ValueError(
                "The id columns must identify a row, but some ids are repeated"
            )
        is_last_pass = (
            max(search.size for search in active_searches) <= _ROWS_IN_LAST_PASS
        )
        shift = 0 if is_last_pass else max(shift - _BITS_PER_PASS, 0)
        range_filters = (
            (col("stratum") == search.stratum)
            & col("hash").between(search.low, search.high)
            for search in active_searches
        )
        histograms = _histograms(hashed_df.filter(reduce(or_, range_filters)), shift)

    cut_indicators = (
        ((stratum == search.stratum) & (order >= search.low)).cast("int")
        for search in searches
    )
    return reduce(add, cut_indicators, lit(0))


def _histograms(
    hashed_df: DataFrame, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    counts = hashed_df.groupBy(
        "stratum", shiftright("hash", shift).alias("bucket")
    ).count()
    rows = collect_bounded(
        counts, _MAX_HISTOGRAM_ROWS, "histogram buckets over all labels"
    )
    histograms = defaultdict(list)
    for stratum, bucket, size in sorted(rows, key=lambda row: row.bucket):
        histograms[stratum].append((bucket, size))
    return histograms
