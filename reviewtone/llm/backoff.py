"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

N-grams of all orders are exploded, counted in a hash-partitioned table, joined to their counts
and aggregated per document. The model is never pruned, collected or broadcast.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from reviewtone.llm.batches import Columns
from reviewtone.llm.blocks import Block, BlockCorpus, Lookup, build_word_blocks
from reviewtone.llm.tokens import (
    mix_hash,
    ngram_hashes,
    parent_indices,
    plain_words,
    positions_within_lists,
)
from reviewtone.runtime import store, work_area

# Key width scales with corpus size to keep hash collisions to about one n-gram in a million.
_SPARE_KEY_BITS = 20
_MIN_KEY_BITS = 47

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, n_unknown bigint, log10_score double"


@dataclass(frozen=True)
class StupidBackoff:
    """Scores each word by the relative frequency of the longest known n-gram ending in it.

    The frequency is multiplied by ``discount`` for each context word dropped during backoff.
    An out-of-vocabulary word backs off once more, to ``1 / (counted words + 1)``.
    """

    order: int = 3
    discount: float = 0.4

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 < self.discount <= 1:
            raise ValueError(
                "order must be at least 1, and discount above 0 and at most 1"
            )

    def score(self, docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
        """Score each row using n-gram counts from ``training``, or leave-one-out if it is omitted.

        Leave-one-out scoring subtracts a row's own n-grams, which would otherwise always match;
        n-grams from its duplicates still count. Words are lowercased sequences of letters and
        digits, and n-grams never cross document boundaries.

        Returns ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unknown``, the summed ``log10_score``
        and ``perplexity``. Text with no words gets a score of 0 and a null perplexity.
        """
        blocks = build_word_blocks(docs, plain_words, counted=training is None)
        if training is not None:
            blocks = blocks.unionByName(
                build_word_blocks(training, plain_words, wanted=False)
            )
        with work_area(docs.sparkSession, "backoff") as staging:
            corpus = BlockCorpus(blocks, staging)
            scores = corpus.join_counts(
                partial(_ngram_keys, order=self.order),
                partial(_sum_scores, n_counted=corpus.n_counted_words, **asdict(self)),
                _SCORES_SCHEMA,
                max(corpus.n_words.bit_length() + _SPARE_KEY_BITS, _MIN_KEY_BITS),
            )
            perplexity = F.pow(10, -try_divide("log10_score", "n_words"))
            return store(scores.withColumn("perplexity", perplexity), "backoff-scores")


def _ngram_keys(block: Block, order: int) -> np.ndarray:
    """Return the block's n-gram hashes: unigrams first, then bigrams, up to ``order``."""
    positions = positions_within_lists(block.offsets)
    hashes = ngram_hashes(block.words, order)
    return np.concatenate(
        [ngrams[positions >= context_len] for context_len, ngrams in enumerate(hashes)]
    )


def _sum_scores(
    block: Block, lookup_totals: Lookup, order: int, discount: float, n_counted: int
) -> Columns:
    lengths = np.diff(block.offsets)
    doc_indices = parent_indices(block.offsets)
    max_order = np.minimum(positions_within_lists(block.offsets) + 1, order)
    ngrams = _ngram_keys(block, order)
    totals = lookup_totals(ngrams)

    context_counts = (n_counted - lengths * block.counted)[doc_indices]
    frequencies = 1 / (context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        ends = np.flatnonzero(max_order >= n)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends] = totals[: len(ends)]
        if block.counted:
            counts[ends] -= _occurrence_counts(
                ngrams[: len(ends)] + mix_hash(doc_indices[ends].view(np.uint64))
            )
        is_known = (counts > 0) & (context_counts >= counts) & (matched_order == n - 1)
        frequencies[is_known], matched_order[is_known] = (
            counts[is_known] / context_counts[is_known],
            n,
        )
        ngrams = ngrams[len(ends) :]
        totals = totals[len(ends) :]
        context_counts = np.roll(counts, 1)

    scores = np.log10(frequencies) + (max_order - matched_order) * math.log10(discount)
    return {
        "doc_id": block.doc_ids,
        "n_words": lengths,
        "n_backed_off": np.bincount(
            doc_indices[matched_order < max_order], minlength=len(lengths)
        ),
        "n_unknown": np.bincount(
            doc_indices[matched_order == 0], minlength=len(lengths)
        ),
        "log10_score": np.bincount(doc_indices, scores, len(lengths)),
    }


def _occurrence_counts(keys: np.ndarray) -> np.ndarray:
    """Return the occurrence count of each key, aligned with ``keys``."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]
