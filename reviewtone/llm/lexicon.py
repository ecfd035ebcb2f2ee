"""Train a lexicon of terms that separate toxic from clean documents, with their log-odds."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from reviewtone.llm.batches import Columns, select_id_and_text, map_slices
from reviewtone.llm.tokens import (
    Tokens,
    to_list_array,
    mix_hash,
    parent_indices,
    plain_words,
    shingles,
)
from reviewtone.operators.joins import join_narrow_table
from reviewtone.runtime import StagingArea

N_FOLDS = 5

_MIN_LIKELIHOOD_RATIO = 100
_N_MINHASHES = 4
_MINHASH_SHINGLE_SIZE = 5

# Weights are multiples of this value, so floating-point sums are exact in any order.
_WEIGHT_UNIT = 2.0**-20

# Sentinel term that holds the totals over all words. It cannot collide with a real word.
_ALL_WORDS_KEY = ""
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for fold in range(N_FOLDS) for kind in ("clean", "toxic")
]


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Discriminative ``terms`` and their ``log_odds``; ``other`` scores out-of-vocabulary words.

    A term ending in ``*`` is a stem. It matches words with that prefix that have no entry of their
    own, such as rare inflections and misspellings.
    """

    terms: pa.Array
    log_odds: np.ndarray
    other: float
    stem_length: int

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of each word."""
        lookup_keys = (words.cast(pa.string()), _stems(words, self.stem_length))
        indices = pc.coalesce(
            *(pc.index_in(keys, value_set=self.terms) for keys in lookup_keys)
        )
        return np.append(self.log_odds, self.other)[indices.fill_null(-1).to_numpy()]


@dataclass(frozen=True)
class LexiconTrainer:
    """Fits a lexicon from document frequencies, smoothed with ``prior`` pseudo-counts.

    The smoothing is a symmetric Dirichlet prior on the word distributions of both labels. A term is
    selected if its log-odds reach ``min_log_odds`` and its likelihood ratio is high enough that at
    most ``false_terms`` false positives are expected. The model keeps the ``max_terms`` terms with
    the highest likelihood ratio. Counts use all rows, without sampling.
    """

    prior: float = 1.0
    min_log_odds: float = 2.0
    false_terms: float = 10.0
    stem_length: int = 5
    max_terms: int = 200_000

    def fit(
        self, examples: DataFrame, staging: StagingArea
    ) -> tuple[Lexicon, list[Lexicon]]:
        """Fit one lexicon on all folds and one with each fold held out.

        ``examples`` is the output of ``build_weighted_examples``.
        """
        schema = ", ".join(
            f"{name} double" for name in ("in_toxic", "in_clean", *_COUNT_COLUMNS)
        )
        partial_counts = map_slices(
            examples, partial(_count_terms, self.stem_length), f"term string, {schema}"
        )
        term_counts = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
        )
        is_total = col("term") == _ALL_WORDS_KEY
        counts = staging.store(
            term_counts.filter(is_total | (sum(map(col, _COUNT_COLUMNS)) > 2)), "counts"
        )
        n_terms, totals = counts.agg(
            count("*"), F.max(when(is_total, struct("*")))
        ).first()
        if totals is None:
            empty = Lexicon(
                pa.array([], pa.string()), np.zeros(0), 0.0, self.stem_length
            )
            return empty, [empty] * N_FOLDS

        splits = [
            set(range(N_FOLDS)) - {held_out} for held_out in (None, *range(N_FOLDS))
        ]
        split_stats = [self._test(folds, totals) for folds in splits]
        min_log_ratio = math.log(max(n_terms / self.false_terms, _MIN_LIKELIHOOD_RATIO))
        significant_log_odds = [
            when(
                (log_odds >= self.min_log_odds) & (log_ratio >= min_log_ratio), log_odds
            )
            for log_odds, log_ratio in split_stats
        ]
        selected = (
            counts.filter(coalesce(*significant_log_odds).isNotNull())
            .orderBy(split_stats[0][1].desc(), "term")
            .limit(self.max_terms)
            .select(
                "term",
                "in_toxic",
                "in_clean",
                array(*significant_log_odds).alias("log_odds"),
            )
            .toArrow()
        )
        lexicon, *fold_lexicons = (
            self._lexicon(selected, i, totals) for i in range(len(splits))
        )
        return lexicon, fold_lexicons

    def _test(self, folds: set[int], totals: Row) -> tuple[Column, Column]:
        """Return each term's log-odds in ``folds`` and log-likelihood ratio vs. the base rate."""
        label_columns = [
            [f"{label}_{fold}" for fold in folds] for label in ("toxic", "clean")
        ]
        toxic, clean = (sum(map(col, names)) for names in label_columns)
        n_toxic, n_clean = (
            sum(totals[name] for name in names) for names in label_columns
        )
        base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
        toxic_rate = (toxic + self.prior * base_rate) / (toxic + clean + self.prior)
        toxic_llr = log(toxic_rate / base_rate)
        clean_llr = log((1 - toxic_rate) / (1 - base_rate))
        return toxic_llr - clean_llr, toxic * toxic_llr + clean * clean_llr

    def _lexicon(self, selected: pa.Table, split_index: int, totals: Row) -> Lexicon:
        log_odds = pc.list_element(selected["log_odds"], split_index)
        rows = selected.filter(log_odds.is_valid())
        # Fraction of each label's word occurrences covered by the lexicon. Stems overlap with
        # listed words, so take the larger of the two totals rather than their sum.
        is_stem = pc.ends_with(rows["term"], "*").to_numpy()
        toxic_coverage, clean_coverage = (
            np.bincount(is_stem, rows[name].to_numpy(), 2).max() / (totals[name] + 1)
            for name in ("in_toxic", "in_clean")
        )
        oov_log_odds = min(math.log((1 - toxic_coverage) / (1 - clean_coverage)), 0.0)
        terms = rows["term"].combine_chunks().cast(pa.string())
        return Lexicon(
            terms, log_odds.drop_null().to_numpy(), oov_log_odds, self.stem_length
        )


def build_weighted_examples(
    docs: DataFrame, labels: DataFrame, staging: StagingArea
) -> DataFrame:
    """Return the labelled rows with columns ``text``, ``toxic``, ``fold`` and ``weight``.

    Near-duplicates, which match on any of a few shingle MinHashes, share one unit of weight and
    usually a fold. Otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    doc_labels = staging.store(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    texts = select_id_and_text(docs)
    labelled = join_narrow_table(texts, texts["doc_id"], doc_labels, "doc_id")
    keyed = map_slices(
        labelled, _with_minhash_keys, "text string, toxic int, families array<bigint>"
    )
    rows = staging.store(
        keyed.withColumn("row", monotonically_increasing_id()), "labelled"
    )

    row_buckets = rows.select("row", explode("families").alias("family"))
    bucket_sizes = staging.store(
        row_buckets.groupBy("family").count().filter(col("count") > 1), "families"
    )
    weight = ceil(1 / _WEIGHT_UNIT / F.max("count")) * _WEIGHT_UNIT
    weights = (
        row_buckets.join(bucket_sizes, "family")
        .groupBy("row")
        .agg(weight.alias("weight"))
    )
    return join_narrow_table(
        rows, rows["row"], staging.store(weights, "weights"), "row", "left"
    ).select(
        "text",
        "toxic",
        pmod(xxhash64(get("families", 0)), lit(N_FOLDS)).alias("fold"),
        coalesce("weight", lit(1.0)).alias("weight"),
    )


def _with_minhash_keys(batch: pa.RecordBatch) -> Columns:
    words = plain_words(batch["text"])
    salts = np.arange(_N_MINHASHES, dtype=np.uint64)[:, None]
    minhashes = [
        mix_hash(hashes + salts).min(axis=1).view(np.int64) if len(hashes) else []
        for hashes in shingles(
            words.distinct_hashes()[words.codes], words.offsets, _MINHASH_SHINGLE_SIZE
        )
    ]
    return {"text": batch["text"], "toxic": batch["toxic"], "families": minhashes}


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix plus ``*``, or an empty string if it is shorter than ``length``."""
    stems = pc.utf8_replace_slice(words.cast(pa.string()), length, 2**31, "*")
    return pc.if_else(pc.less(pc.utf8_length(words), length), "", stems)


def _count_terms(stem_length: int, batch: pa.RecordBatch) -> Columns:
    """Compute weighted term and per-fold document frequencies for words, stems and the total."""
    words = plain_words(batch["text"])
    stems = _stems(words.distinct, stem_length)
    stemmed = words.split(to_list_array(np.arange(len(stems) + 1), stems))
    word_counts = _count_tokens(words, batch)
    stem_counts = _count_tokens(stemmed, batch)
    counts = np.vstack([word_counts, stem_counts, word_counts.sum(axis=0)]).astype(
        float
    )
    terms = [
        words.distinct.cast(pa.string()),
        stemmed.distinct,
        pa.array([_ALL_WORDS_KEY]),
    ]
    columns = dict(
        zip(("in_clean", "in_toxic", *_COUNT_COLUMNS), counts.T, strict=True)
    )
    return {"term": pa.concat_arrays(terms), **columns}


def _count_tokens(tokens: Tokens, batch: pa.RecordBatch) -> np.ndarray:
    toxic, folds, weights = (
        batch[name].to_numpy() for name in ("toxic", "fold", "weight")
    )

    def crosstab(
        codes: np.ndarray, doc_indices: np.ndarray, columns: np.ndarray, width: int
    ) -> np.ndarray:
        cells = codes * width + columns[doc_indices]
        return np.bincount(
            cells, weights[doc_indices], len(tokens.distinct) * width
        ).reshape(-1, width)

    codes = tokens.codes.astype(np.int64)
    doc_indices = parent_indices(tokens.offsets)
    pairs = np.sort(codes * len(batch) + doc_indices)
    distinct_pairs = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(batch))
    doc_frequencies = crosstab(*distinct_pairs, 2 * folds + toxic, len(_COUNT_COLUMNS))
    return np.hstack([crosstab(codes, doc_indices, toxic, 2), doc_frequencies])
