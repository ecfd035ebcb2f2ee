"""Exact ROC curves and AUC.

Both need cumulative counts over a group's sorted scores, and nearly every score may be distinct.
Scores are therefore bucketed by quantile into ranges of roughly equal size. One window runs within
each range and a second over the per-range totals, so no task holds an entire group.

Computing the quantiles takes an extra scan, so the input should be materialized or cheap to compute.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from reviewtone.functions.scores import all_finite, is_finite
from reviewtone.runtime import get_parallelism

_RANGES_PER_TASK = 4

# Counts accumulated along a ROC curve: rows per label, and corner points ("bends").
_CUMULATIVE_COLUMNS = ("negatives", "positives", "bends")


def binary_scores(predictions: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 ``label`` and two finite ``probabilities``; add the second as ``score``."""
    probabilities = col("probabilities")
    p_negative = get(probabilities, 0)
    p_positive = get(probabilities, 1)
    is_binary = col("label").isin(0, 1) & (size(probabilities) == 2)
    valid_df = predictions.filter(
        is_binary & is_finite(p_negative) & is_finite(p_positive)
    )
    return valid_df.withColumn("score", p_positive)


def binary_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``roc_auc`` per group from ``label`` and ``score``.

    The AUC is the probability that a row with label 1 scores higher than a row with label 0, with
    ties counted as half. It is null unless both labels are present.
    """
    positives = col("positives")
    negatives = col("negatives")
    range_window = Window.partitionBy(*by, "range").orderBy("score")
    range_totals = (
        _score_counts(scored_df, by)
        .withColumn(
            "wins", positives * (_sum_before("negatives", range_window) + negatives / 2)
        )
        .groupBy(*by, "range")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
    lower_negatives = _sum_before("negatives", Window.partitionBy(*by).orderBy("range"))
    n_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        range_totals.withColumn(
            "wins", col("wins") + positives * lower_negatives.cast("double")
        )
        .groupBy(*by)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(F.sum("wins"), n_pairs).alias("roc_auc"),
        )
    )


def class_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the one-vs-rest AUC of each class from its entry in ``probabilities``.

    A row is included for a class if its ``label`` is non-null and that entry is finite.
    """
    class_scores = predictions.filter(col("label").isNotNull()).select(
        *by, "label", posexplode("probabilities").alias("class_id", "score")
    )
    return _one_vs_rest_auc(class_scores.filter(is_finite(col("score"))), by)


def overall_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``roc_auc`` per group: the class 1 AUC if binary, else the support-weighted mean.

    Only rows with a non-null ``label`` and finite ``probabilities`` are included. The result is
    null unless their arrays all have the same length k >= 2 and their labels are exactly 0 to k - 1.
    """
    probabilities = col("probabilities")
    valid_df = predictions.filter(col("label").isNotNull() & all_finite(probabilities))
    # In the binary case class 0 only needs counts; a constant score aggregates before the shuffle.
    # Pad empty arrays to one element so that they are also detected as a length mismatch.
    scores = (
        when(size(probabilities) == 2, array(lit(0.0), probabilities[1]))
        .when(size(probabilities) == 0, array(lit(0.0)))
        .otherwise(probabilities)
    )
    class_scores = valid_df.select(
        *by, "label", posexplode(scores).alias("class_id", "score")
    )

    n_classes = count("*")
    support = col("n_class")
    n_rows = support + col("n_rest")
    lengths_match = F.min(n_rows) == F.max(n_rows)
    labels_match = (F.min(support) > 0) & (F.sum(support) == F.max(n_rows))
    positive_class_auc = F.max(when(col("class_id") == 1, col("auc")))
    weighted_auc = try_divide(F.sum(col("auc") * support), F.sum(support))
    auc = when(n_classes == 2, positive_class_auc).when(n_classes > 2, weighted_auc)
    return (
        _one_vs_rest_auc(class_scores, by)
        .groupBy(*by)
        .agg(when(lengths_match & labels_match, auc).alias("roc_auc"))
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the corner points of each group's ROC curve from ``label`` and ``score``.

    Every distinct score is a threshold. Intermediate points with equal incoming and outgoing steps
    are dropped. Curves start at (0, 0) with an infinite threshold. Single-label groups are omitted.
    """
    step = struct("negatives", "positives")
    range_window = Window.partitionBy("place").orderBy(desc("score"))
    points = (
        _score_counts(scored_df, by)
        .select(struct(*by, "range").alias("place"), "score", "negatives", "positives")
        .withColumn("next_step", lead(step).over(range_window))
    )
    is_corner = ~step.eqNullSafe(coalesce("next_step", "step_after"))
    is_first = col("score") == col("top_score")

    def cumulative_sum(name: str) -> Column:
        return col(f"{name}_before") + _sum_before(name, range_window) + col(name)

    corners = (
        points.join(_range_offsets(points, by), "place")
        .withColumn("bends", is_corner.cast("bigint"))
        .withColumns(
            {f"{name}_so_far": cumulative_sum(name) for name in _CUMULATIVE_COLUMNS}
        )
        .filter(is_corner | is_first)
    )

    # The origin and the first point always get indices 0 and 1, even if the latter is not a corner.
    corner_index = col("bends_so_far") - col("first_bends") + 1
    point = struct(
        when(is_first, 1).otherwise(corner_index).alias("point_index"),
        col("score").alias("threshold"),
        (col("negatives_so_far") / col("all_negatives")).alias("fpr"),
        (col("positives_so_far") / col("all_positives")).alias("tpr"),
    )
    origin = struct(
        lit(0).cast("bigint").alias("point_index"),
        lit(float("inf")).alias("threshold"),
        lit(0.0).alias("fpr"),
        lit(0.0).alias("tpr"),
    )
    output_points = when(is_first, array(origin, point)).otherwise(array(point))
    return corners.select(
        *(col("place")[name].alias(name) for name in by), inline(output_points)
    )


def _range_offsets(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative offsets, boundary values and curve totals for each score range."""
    step = struct("negatives", "positives")
    ranges = points.groupBy("place").agg(
        F.sum("negatives").alias("negatives"),
        F.sum("positives").alias("positives"),
        count_if(step != col("next_step")).alias("inner_bends"),
        F.max("score").alias("first_score"),
        max_by(step, "score").alias("first_step"),
        max_by("next_step", "score").alias("second_step"),
        min_by(step, "score").alias("last_step"),
    )
    curve_window = Window.partitionBy(*(col("place")[name] for name in by))
    ordered_window = curve_window.orderBy(desc("first_score"))
    ranges = ranges.withColumn("step_after", lead("first_step").over(ordered_window))
    last_is_corner = ~col("last_step").eqNullSafe(col("step_after"))
    first_is_corner = ~col("first_step").eqNullSafe(
        coalesce("second_step", "step_after")
    )
    ranges = ranges.withColumn(
        "bends", col("inner_bends") + last_is_corner.cast("bigint")
    )
    offsets = ranges.select(
        "place",
        "step_after",
        *(
            _sum_before(name, ordered_window).alias(f"{name}_before")
            for name in _CUMULATIVE_COLUMNS
        ),
        first("first_score").over(ordered_window).alias("top_score"),
        first(first_is_corner.cast("bigint")).over(ordered_window).alias("first_bends"),
        F.sum("negatives").over(curve_window).alias("all_negatives"),
        F.sum("positives").over(curve_window).alias("all_positives"),
    )
    return offsets.filter((col("all_negatives") > 0) & (col("all_positives") > 0))


def _one_vs_rest_auc(class_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    one_vs_rest = class_scores.withColumn(
        "label", (col("label") == col("class_id")).cast("int")
    )
    return binary_auc(one_vs_rest, [*by, "class_id"]).withColumnsRenamed(
        {"n_positive": "n_class", "n_negative": "n_rest", "roc_auc": "auc"}
    )


def _score_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score and assign its quantile ``range``."""
    n_ranges = _RANGES_PER_TASK * get_parallelism(scored_df.sparkSession)
    quantile_levels = [index / n_ranges for index in range(1, n_ranges)]
    quantiles = scored_df.approxQuantile("score", quantile_levels, 0.25 / n_ranges)
    splits = sorted({float("-inf"), 0.0, *quantiles, float("inf")})
    counts = scored_df.groupBy(*by, "score").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    bucketed_df = Bucketizer(
        splits=splits, inputCol="score", outputCol="range"
    ).transform(counts)
    return bucketed_df.withColumn("range", col("range").cast("int"))


def _sum_before(column: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))
