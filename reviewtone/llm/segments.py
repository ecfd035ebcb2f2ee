"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Pseudo-count for the prior that the tail of log-odds scores decays at the theoretical rate of 1.
_PRIOR_WEIGHT = 20


class Segment(NamedTuple):
    """Items ``first`` to ``last``, with the cumulative scores ``before`` and ``after`` them."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(positive_items: Iterable[Segment]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_items`` are the items with a positive score, in order. All other items contribute
    only through the cumulative scores.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative score.
    # The search follows these pointers to skip the segments in between.
    prev_lower: list[int] = []
    for current in positive_items:
        index = len(segments) - 1
        while True:
            while index >= 0 and segments[index].before >= current.before:
                index = prev_lower[index]
            if index < 0 or segments[index].after >= current.after:
                break
            current = current._replace(
                first=segments[index].first, before=segments[index].before
            )
            merge_start, index = index, prev_lower[index]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(current)
        prev_lower.append(index)
    return segments


@dataclass(frozen=True)
class ExtremeValues:
    """Karlin-Altschul model: score s over n items has E-value ``scale * n * exp(-decay * s)``."""

    decay: float = 1.0
    scale: float = 1.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, counts: np.ndarray, n_items: float
    ) -> "ExtremeValues":
        """Fit to the upper half of an ascending segment score histogram over ``n_items`` items."""
        if not len(scores):
            return cls(scale=1 / math.sqrt(n_items + 1))
        median_bin = np.searchsorted(np.cumsum(counts), counts.sum() / 2)
        n_tail = counts[median_bin:].sum()
        excess = counts[median_bin:] @ (scores[median_bin:] - scores[median_bin])
        decay = (n_tail + _PRIOR_WEIGHT) / (excess + _PRIOR_WEIGHT)
        log_scale = math.log((n_tail + 1) / (n_items + 1)) + decay * scores[median_bin]
        return cls(float(decay), math.exp(min(log_scale, 0)))

    def surprise(self, score: float, n_items: int) -> float:
        """Return -log(E), where E is the expected count of segments reaching ``score`` by chance."""
        return self.decay * score - math.log(self.scale * n_items)
