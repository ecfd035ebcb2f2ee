"""Tests for metrics and reports on inputs small enough to verify by hand."""

import math

import pytest
from pyspark.sql.functions import col, lit

from reviewtone.operators import roc
from reviewtone.plans.evaluation import write_reports
from reviewtone.runtime import create_small_df
from tests.support.compare import assert_same_rows, read_parquet_rows

SCHEMA = "label int, prediction int, probabilities array<double>"
BINARY = [
    (1, 0.9),
    (1, 0.75),
    (0, 0.75),
    (1, 0.6),
    (1, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.1),
]
MULTICLASS = [
    (0, [0.7, 0.2, 0.1]),
    (0, [0.4, 0.4, 0.2]),
    (0, [0.2, 0.3, 0.5]),
    (1, [0.3, 0.6, 0.1]),
    (1, [0.4, 0.3, 0.3]),
    (2, [0.1, 0.4, 0.5]),
]


def binary_predictions(spark, pairs):
    return create_small_df(
        spark, [(label, int(p > 0.5), [1 - p, p]) for label, p in pairs], SCHEMA
    )


def assert_report(folder, name, expected):
    assert_same_rows(
        [row.values() for row in read_parquet_rows(folder, name)], expected, 1e-6
    )


def test_binary_reports(spark, tmp_path):
    write_reports(binary_predictions(spark, BINARY), str(tmp_path))

    assert_report(tmp_path, "metrics", [(8, 0.625, 0.65625, 0.625, 0.630952, 0.7)])
    cells = [(0, 0, 2), (0, 1, 1), (1, 0, 2), (1, 1, 3)]
    names = ("Negative", "Positive")
    assert_report(
        tmp_path, "confusion", [(i, j, n, names[i], names[j]) for i, j, n in cells]
    )
    report = [
        ("Negative", 0.5, 0.666667, 0.571429, 3),
        ("Positive", 0.75, 0.6, 0.666667, 5),
        ("accuracy", 0.625, 0.625, 0.625, 8),
        ("macro avg", 0.625, 0.633333, 0.619048, 8),
        ("weighted avg", 0.65625, 0.625, 0.630952, 8),
    ]
    assert_report(tmp_path, "class_report", report)
    thresholds = [math.inf, 0.9, 0.75, 0.5, 0.4, 0.3, 0.1]
    counts = zip(thresholds, [0, 0, 1, 1, 2, 2, 3], [0, 1, 2, 4, 4, 5, 5])
    curve = [
        (index, score, fp / 3, tp / 5) for index, (score, fp, tp) in enumerate(counts)
    ]
    assert_report(tmp_path, "roc_points", curve)


def test_single_class_has_null_auc_and_clears_stale_roc_curve(spark, tmp_path):
    write_reports(binary_predictions(spark, BINARY), str(tmp_path))
    metrics = write_reports(binary_predictions(spark, BINARY[:2]), str(tmp_path))
    assert metrics.first() == (2, 1.0, 1.0, 1.0, 1.0, None)
    assert_report(tmp_path, "roc_points", [])


def test_empty_input_returns_null_metrics(spark, tmp_path):
    metrics = write_reports(binary_predictions(spark, []), str(tmp_path))
    assert metrics.collect() == [(0, None, None, None, None, None)]


def test_multiclass_reports_with_custom_labels_and_names(spark, tmp_path):
    rows = [(label - 1, p.index(max(p)) - 1, p) for label, p in MULTICLASS]
    names = {-1: "bad", 0: "so-so", 1: "good"}

    metrics = write_reports(
        create_small_df(spark, rows, SCHEMA), str(tmp_path), list(names), names
    )

    assert metrics.first().roc_auc == pytest.approx(0.740278, abs=1e-6)
    assert {
        row["row_name"] for row in read_parquet_rows(tmp_path, "class_report")
    } > set(names.values())
    assert_report(tmp_path, "roc_points", [])


def test_per_class_auc(spark):
    predictions = create_small_df(
        spark, [(label, None, p) for label, p in MULTICLASS], SCHEMA
    )
    expected = [(0, 3, 3, 0.722222), (1, 2, 4, 0.6875), (2, 1, 5, 0.9)]
    assert_same_rows(roc.class_auc(predictions).collect(), expected, 1e-6)


def test_roc_curve_drops_collinear_points_across_score_ranges(spark):
    scored = spark.range(5000).select(
        lit(None).cast("string").alias("run"),
        (col("id") >= 2000).cast("int").alias("label"),
        col("id").cast("double").alias("score"),
    )
    vertices = [
        (math.inf, 0.0, 0.0),
        (4999.0, 0.0, 1 / 3000),
        (2000.0, 0.0, 1.0),
        (0.0, 1.0, 1.0),
    ]
    expected = [(None, index, *vertex) for index, vertex in enumerate(vertices)]
    assert_same_rows(roc.roc_curve(scored, ["run"]).collect(), expected)
