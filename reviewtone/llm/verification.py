"""Jaccard verification of candidate pairs within a bounded group of shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtone.llm.batches import Columns
from reviewtone.llm.tokens import parent_indices, string_buffers


class Tile:
    """A group of shingle sets that are compared in memory.

    Each row has ``node``, ``shingles``, ``signatures``, ``rarity`` and its current component
    ``root``.
    """

    def __init__(self, table: pa.Table, percent: int) -> None:
        # Sort the most typical set first, since it is the most likely to match all others at once.
        table = table.sort_by([("rarity", "ascending"), ("node", "ascending")])
        offsets, data = string_buffers(table["shingles"].combine_chunks())
        signatures = table["signatures"].combine_chunks()
        row_indices = pc.list_parent_indices(signatures).to_numpy()
        self._percent = percent
        self._nodes = table["node"].to_numpy()
        self._roots = table["root"].to_numpy()
        self._sizes = np.diff(offsets // 8)
        self._shingles = _bit_sets(
            parent_indices(offsets // 8), data.view("<u8"), len(table)
        )
        self._signatures = _bit_sets(
            row_indices, signatures.flatten().to_numpy(), len(table)
        )

    def merges(self) -> Columns:
        """Return an edge from each merged root to the smallest root in its connected component.

        Sets already in the same component are not compared, so a cluster of near-duplicates costs
        about one comparison per member.
        """
        roots = self._roots.copy()
        for index in range(len(roots) - 1):
            unconnected = index + np.flatnonzero(roots[index:] != roots[index])
            if not len(unconnected):
                break
            matched_roots = roots[[index, *self._similar(index, unconnected)[0]]]
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
        edges = np.unique(
            np.stack([self._roots, roots])[:, roots != self._roots], axis=1
        )
        return {"node": edges[0], "other": edges[1]}

    def links(self) -> Columns:
        """Return every candidate pair that meets the threshold, with its Jaccard similarity."""
        matches = [
            self._similar(index, np.arange(index + 1, len(self._nodes)))
            for index in range(len(self._nodes))
        ]
        match_indices, similarities = zip(*matches, strict=True)
        left_nodes = np.repeat(self._nodes, [len(indices) for indices in match_indices])
        right_nodes = self._nodes[np.concatenate(match_indices)]
        return {
            "node": np.maximum(left_nodes, right_nodes),
            "other": np.minimum(left_nodes, right_nodes),
            "similarity": np.concatenate(similarities),
        }

    def _similar(self, index: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = others[
            (self._signatures[others] & self._signatures[index]).any(axis=1)
        ]
        intersections = self._shingles[candidates] & self._shingles[index]
        intersection_sizes = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        union_sizes = self._sizes[index] + self._sizes[candidates] - intersection_sizes
        is_similar = 100 * intersection_sizes >= self._percent * union_sizes
        return (
            candidates[is_similar],
            intersection_sizes[is_similar] / union_sizes[is_similar],
        )


def _bit_sets(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Build one bitset per row, with a bit for each value that occurs more than once."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_repeated = counts > 1
    mask = is_repeated[codes]
    word_indices, bit_offsets = np.divmod((np.cumsum(is_repeated) - 1)[codes[mask]], 64)
    bitsets = np.zeros((n_rows, np.count_nonzero(is_repeated) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_indices[mask], word_indices),
        np.uint64(1) << bit_offsets.astype(np.uint64),
    )
    return bitsets
