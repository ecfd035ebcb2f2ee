"""Vectorized kernels that run in Python workers for operations with no Spark SQL built-in.

Spark SQL cannot normalize Unicode or build an ML vector, and its linear scan of map literals is
too slow for vocabulary lookups. This module imports nothing else from the package and is pickled
by value, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEEP_A_TO_Z = bytes(
    byte if ord("a") <= byte <= ord("z") else ord(" ") for byte in range(256)
)

# A batch of labelled sparse rows: (entries per row, flattened indices, flattened values, labels).
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Sized so that a tile roughly fits in the CPU cache.
_ENTRIES_PER_TILE = 2**16


def strip_accents(texts: pa.Array, marks: str) -> pa.Array:
    """Normalize to NFKD and remove the characters in ``marks``."""
    return pc.replace_substring_regex(
        pc.utf8_normalize(texts, form="NFKD"), f"[{marks}]", ""
    )


def find_unknown_words(texts: pa.Array, known_words: pa.Array) -> pa.Array:
    """Return each lowercase text's tokens (two or more a-z letters) not in ``known_words``."""
    tokens = _split_into_letter_runs(texts)
    words = tokens.flatten()
    is_unknown = pc.and_not(
        pc.greater(pc.binary_length(words), 1), pc.is_in(words, value_set=known_words)
    )
    rows = pc.list_parent_indices(tokens).filter(is_unknown).to_numpy()
    offsets = np.searchsorted(rows, range(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, words.filter(is_unknown))


def word_counts(texts: pa.Array, keys: Sequence[pa.Array]) -> list[pa.Array]:
    """Count tokens (two or more a-z letters) in lowercase texts, grouped by ``keys``.

    Return the key columns, word, document frequency and total term frequency. The empty string
    is counted once per text, which gives the document count for each group.
    """
    tokens = _split_into_letter_runs(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    all_rows = np.arange(len(texts))
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 1)[codes]
    words = pa.concat_arrays([encoded.dictionary, pa.array([""], texts.type)])
    codes = np.append(codes[is_word], np.full(len(texts), len(words) - 1, np.int64))
    rows = np.append(pc.list_parent_indices(tokens).to_numpy()[is_word], all_rows)

    pair_keys, term_freqs = np.unique(codes * len(texts) + rows, return_counts=True)
    codes, rows = np.divmod(pair_keys, len(texts))
    key_columns = {f"key_{i}": key.take(rows) for i, key in enumerate(keys)}
    table = pa.table({**key_columns, "code": codes, "n": term_freqs})
    grouped = table.group_by([*key_columns, "code"], use_threads=False)
    counts = grouped.aggregate([("n", "count"), ("n", "sum")])
    group_columns = [
        *(counts[name] for name in key_columns),
        words.take(counts["code"]),
    ]
    return [
        column.combine_chunks()
        for column in (*group_columns, counts["n_count"], counts["n_sum"])
    ]


class Vocabularies:
    """One or more vocabularies, each a table of ``term`` and ``idf`` sorted by term.

    The tables are concatenated: vocabulary ``v`` occupies slots ``starts[v]:starts[v + 1]``.
    """

    def __init__(self, tables: Sequence[pa.Table]) -> None:
        all_terms = pa.concat_arrays(
            [table["term"].combine_chunks() for table in tables]
        )
        self.sizes = np.array([len(table) for table in tables])
        self.starts = np.cumsum([0, *self.sizes])
        self.idf = np.concatenate([table["idf"].to_numpy() for table in tables])
        self.terms = all_terms.unique().sort()
        vocab_ids = np.repeat(np.arange(len(tables)), self.sizes)
        self.slot_keys = self._key(
            vocab_ids, pc.index_in(all_terms, value_set=self.terms).to_numpy()
        )

    def weigh(
        self,
        documents: pa.Array,
        vocab_ids: np.ndarray,
        doc_indices: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, slot and L2-normalized TF-IDF weight of each in-vocabulary term.

        Row ``i`` uses vocabulary ``vocab_ids[i]``. A document is a list of terms or a lowercase
        text, which is split into a-z tokens. The result is sorted by row and slot, so downstream
        sums do not depend on word order. If ``doc_indices`` is given, row ``i`` refers to document
        ``doc_indices[i]``, and term counts are still computed only once per document.
        """
        if not pa.types.is_list(documents.type):
            documents = _split_into_letter_runs(documents)
        term_ids = (
            pc.index_in(documents.flatten(), value_set=self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        in_any_vocab = term_ids >= 0
        rows = pc.list_parent_indices(documents).to_numpy()[in_any_vocab]
        pair_keys, counts = np.unique(
            self._key(rows, term_ids[in_any_vocab]), return_counts=True
        )
        rows, term_ids = np.divmod(pair_keys, len(self.terms))
        if doc_indices is not None:
            offsets = np.searchsorted(rows, np.arange(len(documents) + 1))
            entries = pa.LargeListArray.from_arrays(offsets, np.arange(len(rows))).take(
                doc_indices
            )
            rows = pc.list_parent_indices(entries).to_numpy()
            entry_indices = entries.flatten().to_numpy()
            term_ids = term_ids[entry_indices]
            counts = counts[entry_indices]

        lookup_keys = self._key(vocab_ids[rows], term_ids)
        slots = np.minimum(
            np.searchsorted(self.slot_keys, lookup_keys), len(self.slot_keys) - 1
        )
        in_row_vocab = self.slot_keys[slots] == lookup_keys
        rows = rows[in_row_vocab]
        slots = slots[in_row_vocab]

        weights = (1 + np.log(counts[in_row_vocab])) * self.idf[slots]
        norms = np.sqrt(np.bincount(rows, weights * weights))
        return rows, slots, weights / np.where(norms > 0, norms, 1.0)[rows]

    def vectors(
        self,
        documents: pa.Array,
        vocab_ids: np.ndarray,
        doc_indices: np.ndarray | None = None,
    ) -> pa.Array:
        """Return the TF-IDF weights from ``weigh`` as one sparse vector per row."""
        rows, slots, weights = self.weigh(documents, vocab_ids, doc_indices)
        offsets = np.searchsorted(rows, np.arange(len(vocab_ids) + 1))
        indices = slots - self.starts[vocab_ids[rows]]
        return build_sparse_vectors(offsets, indices, weights, self.sizes[vocab_ids])

    def _key(self, group_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Build int64 composite keys that sort by group (row or vocabulary), then by term ID."""
        return group_ids.astype(np.int64) * len(self.terms) + term_ids


def build_sparse_vectors(
    offsets: np.ndarray, indices: np.ndarray, values: np.ndarray, size: int | np.ndarray
) -> pa.Array:
    """Convert CSR arrays to the Arrow layout of ``pyspark.ml.linalg.VectorUDT``."""
    n_rows = len(offsets) - 1
    list_offsets = pa.array(offsets, pa.int32())
    fields = {
        "type": pa.array(np.zeros(n_rows, np.int8)),
        "size": pa.array(np.full(n_rows, size, np.int32)),
        "indices": pa.ListArray.from_arrays(
            list_offsets, pa.array(indices, pa.int32())
        ),
        "values": pa.ListArray.from_arrays(
            list_offsets, pa.array(values, pa.float64())
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compute_margins(
    vectors: pa.Array, coefficients: np.ndarray, intercepts: np.ndarray
) -> np.ndarray:
    """Compute margins, with one row per sparse vector and one column per coefficient row."""
    rows = pc.list_parent_indices(vectors.field("indices")).to_numpy()
    indices = vectors.field("indices").flatten().to_numpy()
    values = vectors.field("values").flatten().to_numpy()
    sums = [
        np.bincount(rows, values * weights[indices], len(vectors))
        for weights in coefficients
    ]
    return np.column_stack(sums) + intercepts


def class_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid to a single margin, returning two columns, or softmax to several."""
    if margins.shape[1] == 1:
        with np.errstate(over="ignore"):
            p_positive = 1 / (1 + np.exp(-margins))
        return np.hstack([1 - p_positive, p_positive])
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def build_example_block(vectors: pa.Array, labels: pa.Array, n_features: int) -> Block:
    """Build a block from sparse vectors and zero-based labels, appending a 1 for the intercept."""
    lengths = vectors.field("indices").value_lengths().to_numpy()
    ends = np.cumsum(lengths)
    indices = np.insert(vectors.field("indices").flatten().to_numpy(), ends, n_features)
    values = np.insert(vectors.field("values").flatten().to_numpy(), ends, 1.0)
    return (
        lengths + 1,
        indices.astype(np.min_scalar_type(n_features)),
        values,
        labels.to_numpy(),
    )


def feature_counts(width: int, blocks: Iterable[Block]) -> np.ndarray:
    """Count the rows that contain each feature."""
    counts = np.zeros(width, np.int64)
    for _, indices, _, _ in blocks:
        np.add.at(counts, indices, 1)
    return counts


def loss_sums(weights: np.ndarray, blocks: Iterable[Block]) -> np.ndarray:
    """Return the total log loss, its gradient and, for binary models, the Hessian diagonal."""
    loss, gradient = 0.0, np.zeros(weights.shape)
    hessian_diag = np.zeros(weights.size if len(weights) == 1 else 0)
    for lengths, compact_indices, values, labels in blocks:
        indices = compact_indices.astype(np.intp)
        log_probs = _log_probabilities(weights, lengths, indices, values)
        loss -= log_probs[labels, np.arange(len(labels))].sum()
        for label, p in enumerate(np.exp(log_probs[1:]), start=1):
            gradient_terms = _scale_rows(values, p - (labels == label), lengths)
            _scatter_add(gradient[label - len(log_probs)], indices, gradient_terms)
            if len(hessian_diag):
                _scatter_add(
                    hessian_diag,
                    indices,
                    _scale_rows(values * values, p * (1 - p), lengths),
                )
    if len(weights) > 1:
        # Each row's residuals sum to zero across classes.
        gradient[0] = -gradient[1:].sum(axis=0)
    return np.concatenate([[loss], gradient.ravel(), hessian_diag])


def bend_sums(
    weights: np.ndarray, features: np.ndarray, blocks: Iterable[Block]
) -> np.ndarray:
    """Compute three parts of the Hessian of the total log loss.

    These are the diagonal, the cross terms between each weight and its class's intercept, and the
    submatrix for ``features``. The submatrix is averaged over the rows of ``weights``.
    """
    n_selected = len(features)
    feature_to_slot = np.full(weights.shape[1], -1)
    feature_to_slot[features] = np.arange(n_selected)
    per_weight_sums = np.zeros((2, *weights.shape))
    pair_sums = np.zeros((n_selected, n_selected))
    for lengths, compact_indices, values, _ in blocks:
        indices = compact_indices.astype(np.intp)
        probs = np.exp(
            _log_probabilities(weights, lengths, indices, values)[-len(weights) :]
        )
        variances = probs * (1 - probs)
        for hessian_diag, intercept_cross_terms, variance in zip(
            *per_weight_sums, variances
        ):
            terms = _scale_rows(values, variance, lengths)
            _scatter_add(intercept_cross_terms, indices, terms)
            _scatter_add(hessian_diag, indices, terms * values)
        slots = feature_to_slot.take(indices)
        selected = np.flatnonzero(slots >= 0)
        offsets = np.searchsorted(selected, np.append(0, np.cumsum(lengths)))
        _accumulate_pair_products(
            pair_sums,
            offsets,
            slots.take(selected),
            values.take(selected),
            variances.mean(axis=0),
        )
    return np.append(
        per_weight_sums, pair_sums + pair_sums.T * (1 - np.eye(n_selected))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _scatter_add(sums: np.ndarray, indices: np.ndarray, values: np.ndarray) -> None:
    indices, values = indices.ravel(), values.ravel()
    if len(sums) <= len(indices):
        sums += np.bincount(indices, values, len(sums))
    else:
        # An unpickled array has its own dtype instance, which disables the ``add.at`` fast path.
        np.add.at(sums, indices, values.view(sums.dtype))


def _scale_rows(
    values: np.ndarray, factors: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    scaled = np.repeat(factors, lengths)
    scaled *= values
    return scaled


def _log_probabilities(
    weights: np.ndarray, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute a block's log probabilities, with shape ``(n_classes, n_rows)``."""
    starts = np.cumsum(lengths) - lengths
    # Only score differences matter, so the first class is the reference with a score of zero.
    relative_weights = weights if len(weights) == 1 else weights[1:] - weights[0]
    scores = np.zeros((1 + len(relative_weights), len(lengths)))
    for coefficients, score in zip(relative_weights, scores[1:]):
        terms = coefficients.take(indices)
        terms *= values
        np.add.reduceat(terms, starts, out=score)
    scores -= scores.max(axis=0)
    return scores - np.log(np.exp(scores).sum(axis=0))


def _accumulate_pair_products(
    sums: np.ndarray,
    offsets: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    factors: np.ndarray,
) -> None:
    """Add one triangle of each row's outer product, scaled by the row's factor, to ``sums``.

    Each entry is multiplied by itself and by every earlier entry in its row. Rows are tiled as
    columns in descending length order, so those with an n-th entry form a contiguous slice.
    """
    lengths = np.diff(offsets)
    pending_rows = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending_rows):
        positions = np.arange(lengths[pending_rows[0]])
        rows, pending_rows = np.split(
            pending_rows, [1 + _ENTRIES_PER_TILE // len(positions)]
        )
        indices = offsets[rows] + positions[:, None]
        tile_slots = slots.take(indices, mode="clip")
        tile_values = values.take(indices, mode="clip")
        scaled = tile_values * factors[rows]
        for pos, width in enumerate(
            np.searchsorted(-lengths[rows], -positions).tolist()
        ):
            pair_indices = (
                tile_slots[pos, :width] * len(sums) + tile_slots[: pos + 1, :width]
            )
            _scatter_add(
                sums.ravel(),
                pair_indices,
                scaled[pos, :width] * tile_values[: pos + 1, :width],
            )


def _split_into_letter_runs(texts: pa.Array) -> pa.Array:
    # Every byte of a multi-byte character is outside a-z, so a single byte-level translation can
    # replace everything but a-z with spaces across the batch without changing its offsets.
    validity, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(bytes(data or b"").translate(_KEEP_A_TO_Z))
    buffers = [validity, offsets, cleaned_data]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )
