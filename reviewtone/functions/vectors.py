"""Sparse TF-IDF vectors and linear scores, computed per row without a shuffle.

The vocabulary and coefficients are serialized in the task closure. A score computed directly from
``tfidf_vector`` is chained in the same Python worker, so the vector is never sent to the JVM.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    from_json,
    lit,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType, DoubleType

from reviewtone.functions import kernels


def tfidf_vector(
    document: Column, vocabularies: Sequence[pa.Table], vocab_index: Column
) -> Column:
    """Return the L2-normalized ``(1 + ln tf) * idf`` weights of a document's in-vocabulary terms.

    ``vocab_index`` selects which of the ``vocabularies`` to use for each row.
    """
    lookup = kernels.Vocabularies(vocabularies)

    def tfidf(documents: pa.Array, vocab_indices: pa.Array) -> pa.Array:
        return lookup.vectors(documents, vocab_indices.to_numpy())

    return arrow_udf(tfidf, VectorUDT())(document, vocab_index)


def tfidf_vectors(
    document: Column, vocabularies: Sequence[pa.Table], vocab_indices: Column
) -> Column:
    """Return one ``tfidf_vector`` per element of ``vocab_indices``, counting terms only once."""
    lookup = kernels.Vocabularies(vocabularies)

    def tfidf(documents: pa.Array, index_lists: pa.Array) -> pa.Array:
        doc_indices = index_lists.value_parent_indices().to_numpy()
        vectors = lookup.vectors(
            documents, index_lists.flatten().to_numpy(), doc_indices
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, range(len(index_lists) + 1)), vectors
        )

    return arrow_udf(tfidf, ArrayType(VectorUDT()))(document, vocab_indices)


def tfidf_dot(
    document: Column,
    vocabularies: Sequence[pa.Table],
    coefficients: Sequence[np.ndarray],
    vocab_index: Column,
) -> Column:
    """Return the dot product of ``tfidf_vector`` and the ``coefficients`` at ``vocab_index``."""
    lookup = kernels.Vocabularies(vocabularies)
    flat_coefs = np.concatenate(coefficients)

    def dot_product(documents: pa.Array, vocab_indices: pa.Array) -> pa.Array:
        rows, slots, weights = lookup.weigh(documents, vocab_indices.to_numpy())
        return pa.array(
            np.bincount(rows, weights * flat_coefs[slots], len(documents)), pa.float64()
        )

    return arrow_udf(dot_product, DoubleType())(document, vocab_index)


def linear_margins(
    vector: Column, coefficients: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Return an array of linear scores for a sparse vector, one per row of ``coefficients``."""

    def compute_margins(vectors: pa.Array) -> pa.Array:
        return kernels.matrix_to_list_array(
            kernels.compute_margins(vectors, coefficients, intercepts)
        )

    return arrow_udf(compute_margins, ArrayType(DoubleType()))(vector)


def class_probabilities(
    vector: Column, coefficients: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Return an array of class probabilities. A single coefficient row means a binary model."""

    def compute_probabilities(vectors: pa.Array) -> pa.Array:
        margins = kernels.compute_margins(vectors, coefficients, intercepts)
        return kernels.matrix_to_list_array(kernels.class_probabilities(margins))

    return arrow_udf(compute_probabilities, ArrayType(DoubleType()))(vector)


def sparse_entries(vector: Column) -> Column:
    """Return the stored entries of a sparse vector as an array of ``(term_index, weight)``."""
    vector_struct = unwrap_udt(vector)
    zipped = arrays_zip(vector_struct["indices"], vector_struct["values"])
    return zipped.cast("array<struct<term_index: int, weight: double>>")


def dot(vector: Column, coefficients: np.ndarray) -> Column:
    """Return the dot product of ``coefficients`` and a vector that is already in the JVM."""
    weights = constant_array(coefficients.tolist(), "double")

    def accumulate(acc: Column, entry: Column) -> Column:
        return acc + entry["weight"] * weights[entry["term_index"]]

    return aggregate(sparse_entries(vector), lit(0.0), accumulate)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a JSON string, avoiding the per-element JVM call of ``F.lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
