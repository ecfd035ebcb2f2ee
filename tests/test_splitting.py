"""Test dataset splits for exact sizes, randomness and independence from input partitioning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lit, row_number, when, xxhash64

from reviewtone.operators import splitting
from reviewtone.queries import labelling
from tests.support import brute_force


def labelled(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (col("id") >= n_negative).cast("int")
    )


def held_out(split_df):
    return {row.id for row in splitting.side(split_df, "test").collect()}


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 58, 1: 341}, {0: 46, 1: 273}),
        ({0: 7, 1: 7}, {0: 6, 1: 5}),
        ({0: 5, 1: 10}, {0: 4, 1: 8}),
        ({-1: 4, 0: 4, 1: 9}, {-1: 3, 0: 3, 1: 7}),
    ],
)
def test_quotas_use_largest_remainder_and_break_ties_by_lowest_label(sizes, quotas):
    assert splitting.training_quotas(sizes, 0.2) == quotas


@pytest.mark.parametrize(
    ("sizes", "test_size", "message"),
    [
        ({}, 0.2, "no rows"),
        ({0: 1, 1: 20}, 0.2, "single row"),
        ({0: 2, 1: 2}, 0.2, "too few"),
        ({0: 9, 1: 9}, 1.0, "test_size"),
    ],
)
def test_rejects_infeasible_splits(sizes, test_size, message):
    with pytest.raises(ValueError, match=message):
        splitting.training_quotas(sizes, test_size)


def test_stratified_split_has_exact_class_sizes(spark, data_dir):
    labels = {
        row["review_id"]: row["label"] for row in brute_force.labelled_reviews(data_dir)
    }

    rows = labelling.stratified_split(spark, data_dir).collect()

    assert sorted((row.review_id, row.label) for row in rows) == sorted(labels.items())
    train_counts = Counter(row.label for row in rows if row.split_name == "train")
    assert train_counts == splitting.training_quotas(Counter(labels.values()), 0.2)


def test_approx_stratified_split_sizes_are_within_tolerance(spark, data_dir):
    sizes = Counter(row["label"] for row in brute_force.labelled_reviews(data_dir))

    rows = labelling.approx_stratified_split(spark, data_dir).collect()

    assert Counter(row.label for row in rows) == sizes
    test_counts = Counter(row.label for row in rows if row.split_name == "test")
    assert all(
        abs(test_counts[label] - size / 5) <= 2 * size**0.5
        for label, size in sizes.items()
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labelled(spark, 300, 700)
    baseline_ids = held_out(splitting.stratified_split(df, ["id"]))
    assert baseline_ids == held_out(
        splitting.stratified_split(df.repartition(13), ["id"])
    )
    assert baseline_ids != held_out(splitting.stratified_split(df, ["id"], seed=1))


def test_split_is_uniform_across_ids(spark):
    test_ids = held_out(
        splitting.stratified_split(labelled(spark, 5000, 15_000), ["id"])
    )
    for buckets in (np.array(list(test_ids)) // 2000, np.array(list(test_ids)) % 10):
        assert np.bincount(buckets) == pytest.approx(400, abs=80)


def test_multi_pass_fold_boundaries_match_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "_ROWS_IN_LAST_PASS", 4)
    position = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64(lit(42), "id"))
    )
    expected = floor((position - 1) / when(col("label") == 0, 1000).otherwise(2000))

    folds_df = splitting.stratified_folds(
        labelled(spark, 3000, 6000), ["id"], n_folds=3
    )

    assert (
        folds_df.withColumn("expected", expected).filter("fold <> expected").isEmpty()
    )


def test_class_smaller_than_fold_count_has_at_most_one_row_per_fold(spark):
    rows = splitting.stratified_folds(
        labelled(spark, 3, 10), ["id"], n_folds=5
    ).collect()
    assert len({row.fold for row in rows if row.label == 0}) == 3


def test_rejects_duplicate_ids(spark):
    with pytest.raises(ValueError, match="repeated"):
        splitting.stratified_split(
            labelled(spark, 10, 10).withColumn("id", lit(1)), ["id"]
        )


def test_hash_split_is_stable_as_corpus_grows(spark):
    before = held_out(splitting.hash_split(spark.range(1000), ["id"]))
    after = held_out(splitting.hash_split(spark.range(5000), ["id"]))
    assert before == {row_id for row_id in after if row_id < 1000}


@pytest.mark.parametrize(
    ("size", "n_times"), [(0, 1), (1, 1), (23, 23), (30_000, 3), (30_000, 9000)]
)
def test_chronological_split_holds_out_latest_rows_despite_ties(spark, size, n_times):
    def get_timestamp(row_id):
        return (row_id * 7 % n_times - 2) * 10**9

    split_df = splitting.chronological_split(
        spark.range(size), [get_timestamp(col("id")), col("id")]
    )
    latest_ids = sorted(
        range(size), key=lambda row_id: (get_timestamp(row_id), row_id)
    )[size * 4 // 5 :]
    assert sorted(
        row.id for row in splitting.side(split_df, "test").collect()
    ) == sorted(latest_ids)
