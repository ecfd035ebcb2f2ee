"""Scalability tests for physical plans, size limits and shared storage."""

import os
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, spark_partition_id, when

from reviewtone import runtime
from reviewtone.operators import joins
from reviewtone.operators.joins import join_lookup, join_narrow_table
from reviewtone.operators.ranking import top_per_group
from reviewtone.queries import (
    cleaning,
    estimates,
    features,
    inputs,
    labelling,
    products,
    run_evaluation,
    scoring,
)
from reviewtone.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.sessions import rows_shuffled, session_setting


@pytest.fixture
def plan_of(spark, odd_dir, capsys, monkeypatch):
    """Return a function that captures a query's physical plan without input repartitioning."""
    monkeypatch.setattr(tables, "spread", lambda df: df)

    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def score_without_writing(spark, data_dir):
    model = inputs.live_model(spark, data_dir)
    return model.score(inputs.reviews(spark, data_dir), "review_id", "review_text")


@pytest.mark.parametrize(
    ("query", "shuffles", "python_steps"),
    [
        (cleaning.clean_reviews, 0, 0),
        (labelling.approx_stratified_split, 0, 0),
        (labelling.stratified_split, 0, 0),
        (features.ngram_counts, 1, 0),
        (features.tfidf_weights, 0, 1),
        (score_without_writing, 0, 1),
        (scoring.explain_predictions, 0, 1),
        (scoring.monthly_model_drift, 1, 1),
        (scoring.compare_saved_models, 2, 1),
        (products.product_sentiment_summary, 1, 1),
        (scoring.most_confident_errors, 1, 1),
        (products.product_complaint_terms, 2, 1),
        (products.product_issue_spikes, 2, 1),
        (run_evaluation.probability_calibration, 1, 0),
    ],
)
def test_shuffle_and_python_udf_counts(plan_of, query, shuffles, python_steps):
    plan = plan_of(query)
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (shuffles, python_steps)
    assert count_plan_nodes(plan, "BatchEvalPython") == 0


def test_empty_text_filter_does_not_repeat_cleaning(plan_of):
    assert plan_of(cleaning.clean_reviews).count("trim(regexp_replace") == 1


@pytest.mark.parametrize(
    "query", [features.ngram_counts, estimates.approx_distinct_terms]
)
def test_text_is_tokenized_once(plan_of, query):
    assert plan_of(query).count("regexp_extract_all") == 1


def test_scans_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of(score_without_writing)
    assert "ReadSchema: struct<review_id:bigint,review_text:string>" in plan
    plan = plan_of(labelling.class_distribution)
    assert "ReadSchema: struct<sentiment:int>" in plan
    assert "PushedFilters: [Not(EqualNullSafe(sentiment,0))]" in plan


@pytest.mark.parametrize(
    "query",
    [
        run_evaluation.roc_points,
        run_evaluation.one_vs_rest_auc,
        run_evaluation.run_metrics,
    ],
)
def test_score_windows_are_partitioned_by_range(plan_of, query):
    plan = plan_of(query)
    partitionings = re.findall(r"windowspecdefinition\(([^(]*), score#", plan)
    assert partitionings and all(
        re.search("range#|place#", keys) for keys in partitionings
    )
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_auc,
        estimates.approx_roc_grid,
        estimates.approx_confidence_quantiles,
    ],
)
def test_quantile_sketches_use_salted_pre_aggregation(plan_of, query):
    assert re.search(r"Keys \[3\]: .*\n.*partial_kll_sketch_agg_double", plan_of(query))


def test_work_area_is_removed_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), runtime.work_area(spark, "job") as work_area:
        assert work_area.store(spark.range(3), "numbers").count() / 0
    assert not os.path.exists(work_area.folder)


def test_lookup_above_broadcast_limit_matches_left_join(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 10 > 0, col("id"))
    df = spark.range(20_000).select("id", join_key.alias("key"))
    lookup_df = spark.range(15_000).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = join_lookup(df, lookup_df, "key", max_broadcast_bytes=0)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())


def test_salted_top_per_group_is_exact_for_large_limit(spark):
    df = spark.range(9000).withColumn("is_hot", col("id") % 9 > 0)
    top_df = top_per_group(df, ["is_hot"], ["id"], 1500, "place")
    groups = {
        is_hot: [n for n in range(9000) if (n % 9 > 0) == is_hot]
        for is_hot in (True, False)
    }
    expected = [
        (row_id, is_hot, rank)
        for is_hot, ids in groups.items()
        for rank, row_id in enumerate(ids[:1500], start=1)
    ]
    assert_same_rows(top_df.collect(), expected)


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    partitioned_df = spark.range(
        100, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert runtime.spread(partitioned_df) is partitioned_df


def test_scan_with_all_rows_in_one_partition_is_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(1000 * cores, numPartitions=cores).filter("id < 1000")
    assert (
        runtime.spread(skewed_df).select(spark_partition_id()).distinct().count()
        == cores
    )


def test_collect_bounded_raises_above_limit(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="Too many things"):
        runtime.collect_bounded(spark.range(6), 5, "things")


def test_work_folders_are_under_checkpoint_dir(spark):
    assert runtime.unique_folder_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [2, 1000])
def test_narrow_table_join_matches_standard_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    wide_rows = [(key, "text", 0) for key in [*range(-20, 200), 3, 3, 4, None, None]]
    wide_df = runtime.create_small_df(spark, wide_rows, "id int, word string, bits int")
    narrow_rows = [(key, key % 5) for key in range(-30, 150, 3)] + [(3, 4), (None, 1)]
    narrow_df = runtime.create_small_df(spark, narrow_rows, "id bigint, mark int")
    joined_df = join_narrow_table(
        wide_df, wide_df["id"], narrow_df, "id", how, also=narrow_df["mark"] > 0
    )
    expected_df = wide_df.join(narrow_df.filter("mark > 0"), "id", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_large_narrow_table_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 500)
    wide_df = spark.range(60_000).select(
        "id", sha1(col("id").cast("string")).alias("text")
    )
    narrow_df = spark.range(0, 60_000, 20)
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        unmatched_df = join_narrow_table(
            wide_df, wide_df["id"], narrow_df, "id", "left_anti"
        )
        assert len(unmatched_df.collect()) == 57_000
    assert 3000 <= rows_shuffled(unmatched_df, "text") < 3000 + 0.03 * 57_000
