"""Approximate aggregates with stated errors. Each scans once and shuffles only fixed-size sketches."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reviewtone.functions.vectors import constant_array
from reviewtone.runtime import merge_salt

# Each label's scores are summarized by this many evenly spaced quantiles from a KLL sketch with a
# rank error of 0.0002. The fraction of rows beyond any score then has an error below 0.001.
_N_QUANTILE_POINTS = 1000
_SKETCH_SIZE = 16_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14


def estimate_auc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact label counts and ``auc_estimate`` (within 0.002) from ``label`` and ``score``."""
    cumulative_window = Window.partitionBy(*by).orderBy("score")
    negatives_below = F.sum("negatives").over(cumulative_window) - col("negatives") / 2
    totals_df = (
        _quantile_point_counts(scored_df, by)
        .withColumn("wins", col("positives") * negatives_below)
        .groupBy(*by)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            (F.sum("wins") / _N_QUANTILE_POINTS**2).alias("auc_estimate"),
        )
    )
    has_both_classes = (col("n_positive") > 0) & (col("n_negative") > 0)
    return totals_df.withColumn(
        "auc_estimate", when(has_both_classes, col("auc_estimate"))
    )


def estimate_roc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the maximum true positive rate at each whole-percent false positive rate.

    Both rates are accurate to within 0.001. Groups with only one class produce no rows.
    """
    cumulative_window = Window.partitionBy(*by).orderBy(desc("score"))
    roc_point = struct(
        F.sum("negatives").over(cumulative_window).alias("fp"),
        F.sum("positives").over(cumulative_window).alias("tp"),
    )
    curves_df = (
        _quantile_point_counts(scored_df, by)
        .withColumn("point", roc_point)
        .groupBy(*by)
        .agg(
            collect_list("point").alias("points"),
            least(F.max("n_positive"), F.max("n_negative")).alias("smaller_class"),
        )
        .filter(col("smaller_class") > 0)
        .withColumn("fpr_pct", explode(sequence(lit(0), lit(100))))
    )
    eligible_points = F.filter(
        "points", lambda point: point["fp"] * 100 <= col("fpr_pct") * _N_QUANTILE_POINTS
    )
    max_tpr = coalesce(array_max(eligible_points["tp"]), lit(0)) / _N_QUANTILE_POINTS
    return curves_df.select(*by, "fpr_pct", max_tpr.alias("tpr_estimate"))


def estimate_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact row count and a quantile ``estimate`` per group and ``quantile_pct``."""
    quantiles_df = _approx_quantiles(
        df, column, [percentile / 100 for percentile in percentiles], by
    )
    quantile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    exploded_df = quantiles_df.select(
        *by, "n", explode(quantile_map).alias("quantile_pct", "estimate")
    )
    return exploded_df.select(*by, "quantile_pct", "n", "estimate")


def accuracy_interval(
    cells_df: DataFrame, by: Sequence[str] = (), confidence_level: float = 0.95
) -> DataFrame:
    """Compute accuracy and its bootstrap interval (``ci_low``, ``ci_high``) from confusion cells.

    When n rows are sampled with replacement, the number of correct predictions is binomial, so no
    resampling is needed. Quantiles use the Cornish-Fisher expansion and are accurate to one row.
    """
    is_correct = col("label") == col("prediction")
    totals_df = cells_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(when(is_correct, col("n")).otherwise(0)).alias("correct"),
    )
    n, correct = col("n"), col("correct")
    accuracy = correct / n
    stddev = sqrt(correct * (1 - accuracy))
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    skew_correction = when(stddev > 0, (1 - 2 * accuracy) * (z * z - 1) / 6).otherwise(
        0
    )
    low = greatest(least(rint(correct + skew_correction - z * stddev), correct), lit(0))
    high = least(greatest(rint(correct + skew_correction + z * stddev), correct), n)
    return totals_df.select(
        *by,
        n,
        accuracy.alias("accuracy"),
        (low / n).alias("ci_low"),
        (high / n).alias("ci_high"),
    )


def vocabulary_growth(
    df: DataFrame, words: Column, period_column: str, max_ngram_length: int = 3
) -> DataFrame:
    """Compute cumulative n-gram counts for each period and n-gram length.

    ``occurrences`` is exact. ``distinct_estimate`` comes from one HyperLogLog sketch per period,
    merged with the sketches of all earlier periods.
    """
    lengths = range(1, max_ngram_length + 1)

    def hash_ngram(length: int) -> Column:
        tokens = [get("words", col("position") + offset) for offset in range(length)]
        return when(tokens[-1].isNotNull(), xxhash64(*tokens)).alias(f"phrase_{length}")

    # Project first to avoid copying the document's full word array into every exploded row.
    ngrams_df = _explode_words(df, words, period_column).select(
        period_column, *map(hash_ngram, lengths)
    )
    partial_df = ngrams_df.groupBy(period_column, merge_salt(df.sparkSession)).agg(
        *(count(f"phrase_{n}").alias(f"count_{n}") for n in lengths),
        *(
            hll_sketch_agg(f"phrase_{n}", _LOG2_REGISTERS).alias(f"sketch_{n}")
            for n in lengths
        ),
    )

    def build_ngram_stats(length: int) -> Column:
        return struct(
            lit(length).alias("n_words"),
            col(f"count_{length}").alias("count"),
            col(f"sketch_{length}").alias("sketch"),
        )

    periods_df = (
        partial_df.select(
            period_column, inline(array(*map(build_ngram_stats, lengths)))
        )
        .groupBy(period_column, "n_words")
        .agg(F.sum("count").alias("count"), hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_window = Window.partitionBy("n_words").orderBy(period_column)
    return periods_df.select(
        period_column,
        "n_words",
        F.sum("count").over(cumulative_window).alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_estimate"
        ),
    )


def frequent_pairs(df: DataFrame, words: Column, one_in: int = 2000) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``1 / one_in``.

    A frequent-items sketch keeps the error of ``count_estimate`` below a quarter of that threshold.
    Every bigram that meets the threshold is returned, and none below half of it.
    """
    max_items_tracked = 16 * one_in
    next_word = get("words", col("position") + 1)
    bigrams_df = (
        _explode_words(df, words)
        .filter(next_word.isNotNull())
        .select(concat_ws(" ", "word", next_word).alias("ngram"))
    )
    partial_df = bigrams_df.groupBy(merge_salt(df.sparkSession)).agg(
        expr(f"approx_top_k_accumulate(ngram, {max_items_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged_df = partial_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("total_occurrences"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    return merged_df.select(
        top_k.alias("ngram", "count_estimate"), "total_occurrences"
    ).filter(col("count_estimate") >= 0.75 * col("total_occurrences") / one_in)


def _explode_words(df: DataFrame, words: Column, *keep_columns: str) -> DataFrame:
    """Explode ``words`` into ``position`` and ``word``; a text with no words yields one null pair."""
    words_df = df.select(*keep_columns, words.alias("words"))
    return words_df.select("*", posexplode_outer("words").alias("position", "word"))


def _approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], by: Sequence[str]
) -> DataFrame:
    """Compute each group's row count ``n`` and ``quantiles`` with a two-stage sketch aggregation."""
    partial_df = (
        df.dropna(subset=[column])
        .groupBy(*by, merge_salt(df.sparkSession))
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double(column, _SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", constant_array(probabilities, "double")
    )
    return merged_df.filter(col("n") > 0).select(*by, "n", quantiles.alias("quantiles"))


def _quantile_point_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each label's quantile points at each score, returning at most 2,000 rows per group."""
    probabilities = [
        (index + 0.5) / _N_QUANTILE_POINTS for index in range(_N_QUANTILE_POINTS)
    ]
    quantiles_df = _approx_quantiles(scored_df, "score", probabilities, [*by, "label"])
    is_positive = col("label") == 1
    return (
        quantiles_df.withColumn("score", explode("quantiles"))
        .groupBy(*by, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("n")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("n")).otherwise(0)).alias("n_negative"),
        )
    )
