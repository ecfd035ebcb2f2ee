"""Prefix filtering on token combinations: two similar sets are guaranteed to share a signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). All sets sort their
tokens in one global order, rarest first. A rare token is a signature by itself. Frequent tokens are
hashed into classes, and a signature is any pair within a class, or any triple for the most frequent
tokens. These combinations are far more selective than single tokens.

A candidate set that shares none of the signatures so far has at most k - 1 tokens from each class
of k-combinations, so it misses one token for each token that completed a signature. The prefix is
extended until the number of misses exceeds what the similarity threshold allows.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from reviewtone.llm.tokens import mix_hash


@dataclass(frozen=True)
class PrefixFilterScheme:
    """Builds signatures of one, two or three tokens, depending on token frequency.

    Tokens in up to ``rare`` sets are used alone, those in up to ``common`` sets in pairs, and the
    rest in triples. Any cutoffs find all pairs whose Jaccard similarity is at least ``percent``.
    """

    percent: int
    rare: int = 32
    common: int = 4096

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the maximum candidate set size that each applies to.

        ``tokens`` are sorted hashes. ``counts`` are upper bounds on how many sets contain each.
        """
        size = len(tokens)
        min_candidate_size = self._least_overlap(size)
        max_misses = size - min_candidate_size
        n_singletons = np.count_nonzero(counts == 1)
        if n_singletons > max_misses or not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        order = np.argsort(counts, kind="stable")[n_singletons:]
        arities = 1 + np.digitize(counts[order], [self.rare, self.common], right=True)
        shared_tokens = list(zip(tokens[order].tolist(), arities.tolist(), strict=True))
        # Larger sets use more classes, so a pair is matched at the scale of the smaller set.
        scales = range(min_candidate_size.bit_length() - 1, size.bit_length())
        signatures = [
            row
            for scale in scales
            for row in self._prefix(shared_tokens, scale, n_singletons, max_misses)
        ]
        hash_sums, misses = np.array(signatures, np.uint64).T
        max_overlaps = size - misses.astype(np.int64)
        return (
            mix_hash(hash_sums).view(np.int64),
            max_overlaps * (100 + self.percent) // self.percent - size,
        )

    def _prefix(
        self, tokens: list[tuple[int, int]], scale: int, misses: int, max_misses: int
    ) -> list[tuple[int, int]]:
        """Return each signature with the miss count of a candidate that shares no earlier one."""
        min_overlap = self._least_overlap(2**scale)
        base_prefix_length = 2**scale - min_overlap + 1
        # Cap the class count so that a similar set must share a combination in at least one class.
        n_classes = min(base_prefix_length, (min_overlap - 1) // 3)
        # Below about 60% similarity, classes get large and would yield far too many combinations.
        use_combinations = 2 * n_classes >= base_prefix_length
        tokens_by_class = defaultdict(list)
        signatures = []
        for token, arity in tokens:
            if not use_combinations:
                arity = 1
            class_tokens = (
                tokens_by_class[arity, (token >> 32) % n_classes] if arity > 1 else []
            )
            for others in combinations(class_tokens, arity - 1):
                signatures.append((sum(others, token + scale) % 2**64, misses))
            misses += len(class_tokens) >= arity - 1
            if misses > max_misses:
                break
            class_tokens.append(token)
        return signatures

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.percent // 100)
