"""Exact top-k inner-product search using distributed histogram selection.

Query blocks are scored against candidate blocks, and the score matrices are never shuffled. Each
pass aggregates a score histogram per query and narrows the query's search interval to the bin
containing its k-th highest score. Once the interval is a single value, a final pass selects the
rows at or above that threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from reviewtone.functions.scores import all_finite
from reviewtone.llm.batches import Columns, arrow_schema
from reviewtone.llm.tokens import (
    lengths_to_offsets,
    parent_indices,
    positions_within_lists,
)
from reviewtone.runtime import StagingArea, store, work_area

_MAX_SCORES_PER_BATCH = 2**20
_MAX_SCORE = 2**61
_MAX_EXACT_DOUBLE = 2**53
_SELF_MATCH_SCORE = np.iinfo(np.int64).min

_HISTOGRAMS_SCHEMA = "row bigint, bin bigint, n bigint"
_HITS_SCHEMA = "row bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(
    vectors: DataFrame, scale: int = 256, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x to ``floor(scale * x)``.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    quantized = transform(column, lambda x: floor(x.cast("double") * scale))
    return vectors.filter(all_finite(col(column))).select(
        "vec_id", quantized.alias("vector")
    )


@dataclass(frozen=True)
class TopK:
    """Exact top-k search by inner product.

    Each task scores about ``block_rows`` queries against the same number of candidates and builds
    histograms with ``bins`` bins.
    """

    k: int = 5
    bins: int = 1024
    block_rows: int = 4096

    def __post_init__(self) -> None:
        if self.k < 1 or self.bins < 2 or self.block_rows < 1:
            raise ValueError("k and block_rows must be at least 1, and bins at least 2")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each query's top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Both inputs need ``vec_id`` and an integer ``vector``; rows where either is null are
        dropped. Shorter vectors are treated as zero-padded. Candidates with the query's own id are
        excluded, and ties are broken by ascending ``vec_id``. If there are fewer than k candidates,
        all are returned. Inputs are not deduplicated: a duplicate candidate can occupy several
        ranks, and each duplicate query gets its own results. Raises ``OverflowError`` if the vector
        norms are large enough that a score could overflow.
        """
        with work_area(queries.sparkSession, "top-k") as staging:
            query_side = _Side.of(queries, self.block_rows, staging)
            candidate_side = _Side.of(candidates, self.block_rows, staging)
            score_bound = math.ceil(
                query_side.max_norm * candidate_side.max_norm * (1 + 1e-9)
            )
            if score_bound >= _MAX_SCORE:
                raise OverflowError(
                    "Inner products of these vectors may not fit 64 bits"
                )
            dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE else np.int64

            def scan(
                state: DataFrame, reducer: Callable[..., Columns], schema: str
            ) -> DataFrame:
                return _scan_blocks(
                    state, query_side.n_blocks, candidate_side, dtype, reducer, schema
                )

            # Each query still needs `wanted` rows, with scores in the interval [low, low + width).
            initial_columns = {
                "low": lit(-score_bound).cast("bigint"),
                "wanted": lit(self.k).cast("bigint"),
            }
            state, width = query_side.rows.withColumns(initial_columns), 1
            while width <= 2 * score_bound:
                width *= self.bins
            while width > 1:
                width //= self.bins
                histograms = scan(
                    state, partial(_histogram, self.bins, width), _HISTOGRAMS_SCHEMA
                )
                state = staging.store(
                    _narrow_intervals(state, histograms, width), "intervals"
                )

            rank_window = Window.partitionBy("row").orderBy(desc("score"), "vec_id")
            ranked = scan(state, _select_hits, _HITS_SCHEMA).withColumn(
                "rank", row_number().over(rank_window)
            )
            top_k = ranked.filter(col("rank") <= self.k)
            return store(
                top_k.select("query_id", "rank", "vec_id", "score"), "neighbours"
            )


@dataclass(frozen=True)
class _Side:
    """Materialized query or candidate vectors, each with a unique ``row`` id."""

    rows: DataFrame
    n_blocks: int
    max_norm: float

    @classmethod
    def of(cls, vectors: DataFrame, block_rows: int, staging: StagingArea) -> "_Side":
        valid_vectors = vectors.select(col("vec_id").cast("bigint"), "vector").dropna()
        staged = staging.store(
            valid_vectors.withColumn("row", monotonically_increasing_id()), "vectors"
        )
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        n_rows, max_squared_norm = staged.agg(count("*"), F.max(squared_norm)).first()
        return cls(
            staged,
            max(1, math.ceil(n_rows / block_rows)),
            math.sqrt(max_squared_norm or 0),
        )


def _scan_blocks(
    queries: DataFrame,
    n_query_blocks: int,
    candidates: _Side,
    dtype: type,
    reducer: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Score every query block against every candidate block and apply ``reducer`` to the scores."""
    output_schema = arrow_schema(schema)

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("row"), lit(n_blocks)).cast("int")

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def score_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        batches = (
            _score_batches(query_block, candidate_block, dtype)
            if len(query_block) and len(candidate_block)
            else []
        )
        tables = [
            pa.Table.from_pydict(reducer(*batch), output_schema) for batch in batches
        ]
        return pa.concat_tables([output_schema.empty_table(), *tables])

    left = queries.withColumn("i", hash_to_block(n_query_blocks))
    left = left.withColumn("j", explode_block_ids(candidates.n_blocks))
    right = candidates.rows.withColumn("i", explode_block_ids(n_query_blocks))
    right = right.withColumn("j", hash_to_block(candidates.n_blocks))
    return (
        left.groupBy("i", "j")
        .cogroup(right.groupBy("i", "j"))
        .applyInArrow(score_blocks, schema)
    )


def _score_batches(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each batch of queries with the sorted candidate ids and the score matrix."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"], dtype)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), 1024))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_matrix = _to_matrix(batch["vector"], dtype)
        n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
        scores = (query_matrix[:, :n_dims] @ candidate_matrix[:, :n_dims].T).astype(
            np.int64
        )
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = _SELF_MATCH_SCORE
        yield batch, ids, scores


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = lengths_to_offsets(lengths)
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[parent_indices(offsets), positions_within_lists(offsets)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _histogram(
    n_bins: int, width: int, queries: pa.Table, _ids: np.ndarray, scores: np.ndarray
) -> Columns:
    """Count the scores in each bin of each query's search interval."""
    low = queries["low"].to_numpy()
    n_needed = queries["wanted"].to_numpy()
    rows, columns = np.nonzero(scores >= low[:, None])
    bins = np.minimum((scores[rows, columns] - low[rows]) // width, n_bins)
    counts = np.bincount(rows * (n_bins + 1) + bins, minlength=len(low) * (n_bins + 1))
    counts = counts.reshape(len(low), -1)[:, :n_bins]
    # Prune a bin if this block's higher bins already supply enough rows to fill the top k.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < n_needed[:, None]))
    return {"row": queries["row"].take(rows), "bin": bins, "n": counts[rows, bins]}


def _narrow_intervals(state: DataFrame, histograms: DataFrame, width: int) -> DataFrame:
    """Narrow each query's search interval to the lowest bin that contributes to its top k."""
    bin_window = Window.partitionBy("row").orderBy(desc("bin"))
    counts = histograms.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    cutoff_bins = (
        counts.withColumn("higher", F.sum("n").over(bin_window) - col("n"))
        .join(state.select("row", "wanted"), "row")
        .filter(col("higher") < col("wanted"))
        .groupBy("row")
        .agg(F.min("bin").alias("bin"), F.max("higher").alias("higher"))
    )
    updates = {
        "low": col("low") + col("bin") * width,
        "wanted": col("wanted") - col("higher"),
    }
    return state.join(cutoff_bins, "row").withColumns(updates).select(*state.columns)


def _select_hits(queries: pa.Table, ids: np.ndarray, scores: np.ndarray) -> Columns:
    """Select hits above each query's k-th score, plus up to ``wanted`` ties by ascending id."""
    low, n_needed = (queries[name].to_numpy()[:, None] for name in ("low", "wanted"))
    is_tied = scores == low
    rows, columns = np.nonzero(
        (scores > low) | (is_tied & (is_tied.cumsum(axis=1) <= n_needed))
    )
    return {
        "row": queries["row"].take(rows),
        "query_id": queries["vec_id"].take(rows),
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }
