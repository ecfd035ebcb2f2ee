"""Classification metrics.

A single shuffle with partial aggregation reduces the predictions to confusion matrix *cells*: a
count ``n`` for each (``label``, ``prediction``) pair. All metrics are computed from that small
table. A group's classes are the distinct values in either column, and a ratio with a zero
denominator is 0.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

_METRIC_COLUMNS = ("precision_value", "recall_value", "f1_value")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision_recall_f1(
    true_positives: Column, n_predicted: Column, support: Column
) -> dict[str, Column]:
    """Compute a class's precision, recall and F1, keyed by output column name."""
    metrics = (
        safe_divide(true_positives, n_predicted),
        safe_divide(true_positives, support),
        safe_divide(2 * true_positives, n_predicted + support),
    )
    return dict(zip(_METRIC_COLUMNS, metrics))


def confusion_cells(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``label`` and ``prediction``, excluding rows where either is null."""
    valid_df = predictions_df.filter(
        col("label").isNotNull() & col("prediction").isNotNull()
    )
    return valid_df.groupBy(*by, "label", "prediction").agg(count("*").alias("n"))


def confusion_matrix(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a dense confusion matrix for each group, filling missing class pairs with zero."""

    def build_zero_cell(label: Column, prediction: Column) -> Column:
        zero = lit(0).cast("bigint")
        return struct(
            label.alias("label"), prediction.alias("prediction"), zero.alias("n")
        )

    def build_zero_row(label: Column) -> Column:
        return transform(
            "classes", lambda prediction: build_zero_cell(label, prediction)
        )

    matrices_df = cells_df.groupBy(*by).agg(
        collect_list(struct("label", "prediction", "n")).alias("cells"),
        array_union(collect_set("label"), collect_set("prediction")).alias("classes"),
    )
    padded_cells = concat("cells", flatten(transform("classes", build_zero_row)))
    return (
        matrices_df.select(*by, inline(padded_cells))
        .groupBy(*by, "label", "prediction")
        .agg(F.sum("n").alias("n"))
    )


def class_metrics(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute support, prediction counts, precision, recall and F1 for each ``class_id``."""
    is_actual = col("class_id") == col("label")
    is_predicted = col("class_id") == col("prediction")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    class_counts_df = (
        cells_df.withColumn(
            "class_id", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy(*by, "class_id")
        .agg(
            sum_counts_if(is_actual).alias("support"),
            sum_counts_if(is_predicted).alias("predicted"),
            sum_counts_if(is_actual & is_predicted).alias("correct"),
        )
    )
    return class_counts_df.withColumns(
        precision_recall_f1(col("correct"), col("predicted"), col("support"))
    )


def summary_metrics(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, accuracy and support-weighted precision, recall and F1.

    The metrics are null when there are no rows.
    """
    return (
        class_metrics(cells_df, by)
        .groupBy(*by)
        .agg(
            coalesce(F.sum("support"), lit(0)).alias("n"),
            _accuracy().alias("accuracy"),
            _support_weighted_mean("precision_value").alias("weighted_precision"),
            _accuracy().alias("weighted_recall"),
            _support_weighted_mean("f1_value").alias("weighted_f1"),
        )
    )


def class_report(
    cells_df: DataFrame,
    by: Sequence[str] = (),
    class_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Build a report with a row per class, plus ``accuracy``, ``macro avg`` and ``weighted avg``.

    Classes missing from ``class_names`` are shown by their numeric ID.
    """

    def build_report_row(
        name: Column, metric_fn: Callable[[str], Column], support: Column
    ) -> Column:
        metrics = (metric_fn(column).alias(column) for column in _METRIC_COLUMNS)
        return struct(name.alias("row_name"), *metrics, support.alias("support"))

    class_row = build_report_row(
        class_name("class_id", class_names), col, col("support")
    )
    total_support = F.sum("support")
    summary_rows = array(
        build_report_row(lit("accuracy"), lambda _: _accuracy(), total_support),
        build_report_row(lit("macro avg"), avg, total_support),
        build_report_row(lit("weighted avg"), _support_weighted_mean, total_support),
    )
    report_rows = when(
        total_support > 0, concat(collect_list(class_row), summary_rows)
    ).alias("rows")
    return (
        class_metrics(cells_df, by)
        .groupBy(*by)
        .agg(report_rows)
        .select(*by, inline("rows"))
    )


def class_name(column: str, class_names: Mapping[int, str] | None) -> Column:
    """Map the class IDs in ``column`` to names, falling back to the ID as a string."""
    name_exprs = (
        when(col(column) == class_id, name)
        for class_id, name in (class_names or {}).items()
    )
    return coalesce(*name_exprs, col(column).cast("string"))


def _accuracy() -> Column:
    return F.sum("correct") / F.sum("support")


def _support_weighted_mean(metric_column: str) -> Column:
    return F.sum(col(metric_column) * col("support")) / F.sum("support")
