"""Tests that approximate results are within their stated error bounds of the exact values."""

import math
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, randn, when

from reviewtone.operators.estimates import (
    accuracy_interval,
    estimate_auc,
    frequent_pairs,
)
from reviewtone.operators.roc import binary_auc
from reviewtone.queries import estimates
from reviewtone.runtime import create_small_df
from tests.support import brute_force
from tests.support.compare import read_parquet_rows
from tests.support.odd_tables import write_edge_case_tables


def is_finite_list(values):
    return bool(values) and all(
        value is not None and math.isfinite(value) for value in values
    )


def binary_runs(data_dir):
    """Return the label and score arrays of each binary run, keyed by run name."""
    runs = defaultdict(list)
    for row in read_parquet_rows(data_dir, "prediction_log"):
        label = row["true_label"]
        probabilities = row["probabilities"]
        if (
            label in (0, 1)
            and is_finite_list(probabilities)
            and len(probabilities) == 2
        ):
            runs[row["run_name"]].append((label, probabilities[1]))
    return {name: np.array(pairs).T for name, pairs in runs.items()}


def review_ngrams(data_dir, length):
    stop_words = brute_force.stop_list(data_dir, "vectorizer")
    for row in read_parquet_rows(data_dir, "reviews"):
        words = brute_force.words(row["review_text"])
        yield row, brute_force.terms(words, stop_words, length, shortest=length)


def binomial_quantile(n, correct, quantile):
    pmf = (
        math.comb(n, k) * correct**k * (n - correct) ** (n - k) / n**n
        for k in range(n + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= quantile) / n


def assert_is_bootstrap_interval(row, n, correct):
    assert (row.n, row.accuracy) == (n, correct / n)
    assert 0 <= row.ci_low <= row.accuracy <= row.ci_high <= 1
    assert row.ci_low == pytest.approx(
        binomial_quantile(n, correct, 0.025), abs=1 / n + 1e-12
    )
    assert row.ci_high == pytest.approx(
        binomial_quantile(n, correct, 0.975), abs=1 / n + 1e-12
    )


def test_auc_estimate(spark, data_dir):
    runs = binary_runs(data_dir)
    rows = estimates.approx_auc(spark, data_dir).collect()
    assert {row.run_name for row in rows} == set(runs)
    for row in rows:
        labels, scores = runs[row.run_name]
        assert (row.n_positive, row.n_negative) == (
            (labels == 1).sum(),
            (labels == 0).sum(),
        )
        assert row.auc_estimate == pytest.approx(
            brute_force.auc(labels, scores), abs=0.002
        )


def test_auc_estimate_with_sketch_compaction(spark):
    label = (col("id") % 3 == 0).cast("int")
    clustered_score = 0.5 + 1e-9 * (randn(seed=1) + label)
    scored = spark.range(400_000).select(
        label.alias("label"), clustered_score.alias("score")
    )
    exact = binary_auc(scored).first().roc_auc
    assert estimate_auc(scored).first().auc_estimate == pytest.approx(exact, abs=0.002)


def test_auc_estimate_with_tied_scores_across_partitions(spark):
    label = (col("id") % 3 == 0).cast("int")
    score = when(col("id") % 2 == 0, 0.5).otherwise(F.round(randn(seed=2) + label, 1))
    scored = spark.range(300_000, numPartitions=60).withColumns(
        {"label": label, "score": score}
    )
    exact = binary_auc(scored).first().roc_auc
    assert estimate_auc(scored).first().auc_estimate == pytest.approx(exact, abs=0.002)


@pytest.mark.parametrize("data_dir", ["sample", "odd", "large"], indirect=True)
def test_roc_grid(spark, data_dir):
    runs = {
        name: run
        for name, run in binary_runs(data_dir).items()
        if len(set(run[0])) == 2
    }
    rows = sorted(estimates.approx_roc_grid(spark, data_dir).collect())
    assert {row.run_name for row in rows} == set(runs)
    for name, (labels, scores) in runs.items():
        predicted_positive = scores >= np.append(scores, np.inf)[:, None]
        fpr, tpr = (
            predicted_positive[:, labels == label].mean(axis=1) for label in (0, 1)
        )
        curve = [row.tpr_estimate for row in rows if row.run_name == name]
        assert len(curve) == 101 and curve == sorted(curve) and curve[-1] == 1
        for percent, estimate in enumerate(curve):
            low, high = (
                tpr[fpr <= percent / 100 + eps].max(initial=0) for eps in (-1e-3, 1e-3)
            )
            assert low - 1e-3 <= estimate <= high + 1e-3


def test_confidence_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_parquet_rows(data_dir, "prediction_log"):
        if row["prediction"] is not None and is_finite_list(row["probabilities"]):
            groups[row["run_name"], row["prediction"]].append(max(row["probabilities"]))
    rows = estimates.approx_confidence_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(groups)
    for row in rows:
        values = sorted(groups[row.run_name, row.prediction])
        min_rank = max(math.floor((row.quantile_pct - 1) / 100 * row.n), 1)
        max_rank = min(math.ceil((row.quantile_pct + 1) / 100 * row.n) + 1, row.n)
        assert row.n == len(values)
        assert values[min_rank - 1] <= row.confidence_estimate <= values[max_rank - 1]


def test_accuracy_interval_per_run(spark, data_dir):
    outcomes = defaultdict(list)
    for row in read_parquet_rows(data_dir, "prediction_log"):
        if row["true_label"] is not None and row["prediction"] is not None:
            outcomes[row["run_name"]].append(row["true_label"] == row["prediction"])
    rows = estimates.bootstrap_accuracy_interval(spark, data_dir).collect()
    assert {row.run_name for row in rows} == set(outcomes)
    for row in rows:
        assert_is_bootstrap_interval(
            row, len(outcomes[row.run_name]), sum(outcomes[row.run_name])
        )


def test_accuracy_interval_for_small_samples(spark):
    cases = [(n, correct) for n in (*range(1, 25), 60, 200) for correct in range(n + 1)]
    cells = [
        (n, correct, 1, prediction, count)
        for n, correct in cases
        for prediction, count in ((1, correct), (0, n - correct))
    ]
    df = create_small_df(
        spark, cells, "size int, hits int, label int, prediction int, n bigint"
    )
    for row in accuracy_interval(df, ["size", "hits"]).collect():
        assert_is_bootstrap_interval(row, row.size, row.hits)


def test_distinct_terms_by_month(spark, data_dir):
    expected = {}
    for length in (1, 2, 3):
        by_month = defaultdict(list)
        for row, ngrams in review_ngrams(data_dir, length):
            if row["posted_at"]:
                by_month[row["posted_at"].date().replace(day=1)] += ngrams
        cumulative_counts = Counter()
        for month in sorted(by_month):
            cumulative_counts.update(by_month[month])
            expected[month, length] = (
                cumulative_counts.total(),
                len(cumulative_counts),
            )

    rows = estimates.approx_distinct_terms(spark, data_dir).collect()

    assert {(row.month_start, row.n_words) for row in rows} == set(expected)
    for row in rows:
        occurrences, distinct = expected[row.month_start, row.n_words]
        assert row.occurrences == occurrences
        assert row.distinct_estimate == pytest.approx(distinct, rel=0.04, abs=1)


def test_frequent_bigrams(spark, data_dir):
    counts = Counter(pair for _, pairs in review_ngrams(data_dir, 2) for pair in pairs)
    total = counts.total()

    rows = estimates.approx_frequent_ngrams(spark, data_dir).collect()

    assert {row.ngram for row in rows} >= {
        pair for pair in counts if counts[pair] >= total / 2000
    }
    for row in rows:
        assert row.total_occurrences == total
        assert counts[row.ngram] >= total / 4000
        assert abs(row.count_estimate - counts[row.ngram]) <= total / 4000


def test_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    remainder = col("id") % 100
    word = (
        when(remainder < 33, "hot").when(remainder < 35, "warm").otherwise(F.hex("id"))
    )

    rows = frequent_pairs(
        spark.range(200_000), array(word, lit("x")), one_in=50
    ).collect()

    actual = {row.ngram: row.count_estimate for row in rows}
    assert actual == pytest.approx({"hot x": 66_000, "warm x": 4000}, abs=1000)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_auc,
        estimates.approx_roc_grid,
        estimates.approx_confidence_quantiles,
        estimates.bootstrap_accuracy_interval,
        estimates.approx_distinct_terms,
    ],
)
def test_empty_tables_return_no_estimates(spark, tmp_path, query):
    write_edge_case_tables(tmp_path, reviews=[], prediction_log=[])
    assert query(spark, str(tmp_path)).collect() == []


def test_frequent_pairs_is_empty_for_single_token_rows(spark):
    assert frequent_pairs(spark.range(10), array(lit("alone"))).collect() == []
