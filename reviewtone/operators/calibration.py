"""Probability calibration metrics and decision threshold analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    size,
    struct,
    when,
)

from reviewtone.functions.scores import all_finite, confidence_band
from reviewtone.operators.metrics import precision_recall_f1


def with_confidence(predictions_df: DataFrame) -> DataFrame:
    """Add ``confidence``, the highest class probability.

    Only rows with a ``prediction`` and non-empty, finite ``probabilities`` are kept.
    """
    probabilities = col("probabilities")
    has_prediction = col("prediction").isNotNull() & (size(probabilities) > 0)
    valid_df = predictions_df.filter(has_prediction & all_finite(probabilities))
    return valid_df.withColumn("confidence", array_max(probabilities))


def band_accuracy(confidence_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each confidence band's mean ``confidence`` and its accuracy on labelled rows."""
    band = confidence_band(col("confidence")).alias("band")
    return confidence_df.groupBy(*by, band).agg(
        count("*").alias("n"),
        avg("confidence").alias("mean_confidence"),
        count("label").alias("n_labelled"),
        avg((col("prediction") == col("label")).cast("double")).alias("accuracy"),
    )


def calibration_bins(
    scored_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean score, positive rate and Brier score per equal-width ``score`` bin in [0, 1]."""
    score = col("score")
    score_bin = (
        least(floor(score * n_bins), lit(n_bins - 1)).cast("int").alias("score_bin")
    )
    return (
        scored_df.filter(score.between(0, 1))
        .groupBy(*by, score_bin)
        .agg(
            count("*").alias("n"),
            avg(score).alias("mean_score"),
            avg("label").alias("positive_share"),
            avg((score - col("label")) ** 2).alias("brier_score"),
        )
    )


def threshold_sweep(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each whole-percent threshold.

    A row is predicted positive when its ``score`` is strictly above the threshold. Each row is
    aggregated once, under the highest threshold it exceeds, rather than once per threshold.
    """
    score = col("score")
    nearest_pct = rint(least(greatest(score, lit(0.0)), lit(1.0)) * 100).cast("int")
    max_exceeded_pct = when(score > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    bins_df = scored_df.groupBy(*by, max_exceeded_pct.alias("passed")).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    entry = struct("passed", struct("positives", "negatives"))
    histograms_df = bins_df.groupBy(*by).agg(
        map_from_entries(collect_list(entry)).alias("bins"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )
    thresholds_df = histograms_df.filter(size("bins") > 0).withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(100)))
    )

    current_bin = col("bins")[col("threshold_pct")]
    cumulative_window = Window.partitionBy(*by).orderBy(desc("threshold_pct"))
    tp, fp = (
        F.sum(coalesce(current_bin[name], lit(0))).over(cumulative_window)
        for name in ("positives", "negatives")
    )
    confusion_df = thresholds_df.select(
        *by,
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        (col("negatives") - fp).alias("tn"),
        (col("positives") - tp).alias("fn"),
    )
    tp_col = col("tp")
    return confusion_df.withColumns(
        precision_recall_f1(tp_col, tp_col + col("fp"), tp_col + col("fn"))
    )
