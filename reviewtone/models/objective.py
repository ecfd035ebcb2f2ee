"""The logistic regression objective and its derivatives, aggregated over all rows with Spark.

The examples are packed into blocks once and cached. Each pass sends the weights to the tasks,
which return partial sums whose size depends only on the model.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, unwrap_udt

from reviewtone.functions import kernels

# Every pass runs one task per partition and sums a dense gradient from each, so overhead
# dominates when partitions are small.
_ROWS_PER_TASK = 10_000
_ROWS_PER_BLOCK = 2_500

# A dense Hessian block is computed for this many features, or fewer if there are many classes.
_N_COMMON_FEATURES = 512
_MAX_PAIRS = 2**21

# If the partial sums exceed this many values in total, they are merged on the executors first.
_MAX_COLLECTED_VALUES = 2**21


@dataclass(frozen=True, eq=False)
class ObjectivePoint:
    """The objective value and gradient (``slopes``) at a given set of weights.

    ``bends`` is the Hessian diagonal for binary models, and is empty otherwise.
    """

    weights: np.ndarray
    value: float
    slopes: np.ndarray
    bends: np.ndarray


@dataclass(frozen=True, eq=False)
class Curvature:
    """An approximation of the objective's Hessian for each row of weights.

    ``bends`` is the Hessian diagonal and ``pairs`` is the dense block for the most frequent
    features. Multinomial models share one block, scaled per class. ``centres`` is the decrease in
    the intercept that offsets a unit increase in each of the other weights.
    """

    bends: np.ndarray
    pairs: np.ndarray
    centres: np.ndarray


class Objective:
    """The objective ``c * (summed log loss) + |coefficients|^2 / 2`` over blocks of examples.

    Weights have one row per class, or a single row for binary models, with the intercept in the
    last column. ``common`` indexes the most frequent features, treating the intercept as a feature.
    """

    def __init__(
        self, blocks: RDD, n_features: int, class_counts: Mapping[int, int], c: float
    ) -> None:
        self._blocks, self._c = blocks, c
        self._sizes = [count for _, count in sorted(class_counts.items())]
        self._penalized = np.append(np.ones(n_features), 0)
        # The intercept is unpenalized, so an epsilon keeps its second derivative positive.
        self._least_bends = np.append(np.ones(n_features), 1e-9 * c)
        feature_counts = self._sum(
            partial(kernels.feature_counts, n_features + 1), n_features + 1
        )
        n_common = min(_N_COMMON_FEATURES, math.isqrt(_MAX_PAIRS // len(class_counts)))
        self.common = np.argsort(feature_counts, kind="stable")[-n_common:]

    def prior_weights(self) -> np.ndarray:
        """Return the optimal weights of an intercept-only model."""
        log_counts = np.log(self._sizes)
        intercepts = (
            np.diff(log_counts)
            if len(log_counts) == 2
            else log_counts - log_counts.mean()
        )
        return np.column_stack(
            [np.zeros((len(intercepts), len(self._penalized) - 1)), intercepts]
        )

    def at(self, weights: np.ndarray) -> ObjectivePoint:
        """Evaluate the objective and its derivatives at ``weights`` in one pass."""
        sums = self._c * self._sum(
            partial(kernels.loss_sums, weights), 1 + 2 * weights.size
        )
        gradient, hessian_diag = np.split(
            sums[1:].reshape(-1, weights.shape[1]), [len(weights)]
        )
        coefficients = self._penalized * weights
        value = float(sums[0] + (coefficients**2).sum() / 2)
        if not math.isfinite(value):
            raise ValueError("The features must not hold NaN or infinite values")
        return ObjectivePoint(
            weights, value, gradient + coefficients, hessian_diag + self._least_bends
        )

    def curvature(self, weights: np.ndarray) -> Curvature:
        """Compute the approximate Hessian at ``weights`` in one pass."""
        n_common = len(self.common)
        n_weight_sums = 2 * weights.size
        sums = self._sum(
            partial(kernels.bend_sums, weights, self.common),
            n_weight_sums + n_common**2,
        )
        weight_sums, shared_block = np.split(self._c * sums, [n_weight_sums])
        loss_diag, intercept_cross_terms = weight_sums.reshape(2, *weights.shape)
        hessian_diag = loss_diag + self._least_bends
        hessian_blocks = np.multiply.outer(
            hessian_diag[:, -1] / hessian_diag[:, -1].mean(),
            shared_block.reshape(n_common, n_common),
        )
        centres = intercept_cross_terms / hessian_diag[:, -1:]
        centres[:, self.common] = 0
        return Curvature(
            hessian_diag,
            hessian_blocks + np.diag(self._least_bends[self.common]),
            centres,
        )

    def _sum(self, kernel: Callable[..., np.ndarray], n_values: int) -> np.ndarray:
        depth = (
            1
            if self._blocks.getNumPartitions() * n_values <= _MAX_COLLECTED_VALUES
            else 2
        )
        return self._blocks.mapPartitions(lambda blocks: [kernel(blocks)]).treeReduce(
            add, depth
        )


@contextmanager
def cached_objective(
    examples: DataFrame, n_features: int, class_counts: Mapping[int, int], c: float
) -> Iterator[Objective]:
    """Yield the objective over materialized ``features`` and ``label``, cached for all passes."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BLOCK):
                vectors, labels = batch.slice(start, _ROWS_PER_BLOCK).columns
                block = kernels.build_example_block(vectors, labels, n_features)
                yield pa.record_batch([[pickle.dumps(block)]], ["block"])

    label_index = array_position(lit(sorted(class_counts)), col("label")) - 1
    blocks = (
        examples.coalesce(math.ceil(sum(class_counts.values()) / _ROWS_PER_TASK))
        .select(
            unwrap_udt("features").alias("features"),
            label_index.cast("int").alias("label"),
        )
        .mapInArrow(pack_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
        # A serialized cache would be decompressed again in every pass.
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    try:
        yield Objective(blocks, n_features, class_counts, c)
    finally:
        blocks.unpersist()
