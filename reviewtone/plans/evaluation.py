"""Evaluation job: score held-out text once and write all reports from those predictions."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from reviewtone.functions.scores import CLASS_NAMES, round_for_comparison
from reviewtone.models.classifier import MAX_CLASSES
from reviewtone.models.sentiment import SentimentModel
from reviewtone.operators.joins import join_summaries
from reviewtone.operators.metrics import (
    class_metrics,
    class_name,
    class_report,
    confusion_cells,
    confusion_matrix,
    summary_metrics,
)
from reviewtone.operators.preparation import build_processed_corpus
from reviewtone.operators.roc import binary_scores, class_auc, overall_auc, roc_curve
from reviewtone.operators.splitting import TEST, require_train_and_test, side
from reviewtone.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    create_small_df,
)
from reviewtone.sources.tables import write_table

_CONFUSION_SCHEMA = "label int, prediction int, n bigint"


def evaluate_on_split(
    model: SentimentModel,
    split_df: DataFrame,
    report_folder: str,
    text_column: str = "cleaned_text",
    label_column: str = "sentiment",
    class_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Run ``evaluate_model`` on a processed split's test set. Fails if train or test is empty."""
    require_train_and_test(split_df)
    corpus = build_processed_corpus(
        split_df, text_column, label_column, model.classifier.classes
    )
    return evaluate_model(model, side(corpus, TEST), report_folder, class_names)


def evaluate_model(
    model: SentimentModel,
    corpus: DataFrame,
    report_folder: str,
    class_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Score each ``text`` whose ``label`` is a model class, write reports and return the metrics.

    If no rows match, ``n`` is 0 and the metrics are null.
    """
    classes = model.classifier.classes
    scored_df = model.predict(corpus.filter(col("label").isin(*classes)))
    predictions = checkpoint(scored_df.select("label", "prediction", "probabilities"))
    return write_reports(predictions, report_folder, classes, class_names)


def write_reports(
    predictions: DataFrame,
    folder: str,
    classes: Sequence[int] = (0, 1),
    class_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Write the tables ``metrics``, ``class_report``, ``confusion`` and ``roc_points``.

    ``predictions`` is a materialized table of ``label``, ``prediction`` and the ``probabilities``
    of ``classes``. Unless there are two classes and both are present, an empty ROC curve is written
    so that no stale curve remains from an earlier run. With more than two classes,
    ``class_quality`` is also written, with each class's one-vs-rest AUC. Returns the metrics.
    """
    spark = predictions.sparkSession
    if class_names is None and tuple(classes) == (0, 1):
        class_names = CLASS_NAMES
    confusion_rows = collect_bounded(
        confusion_cells(predictions), MAX_CLASSES**2, "pairs of classes"
    )
    confusion_df = create_small_df(spark, confusion_rows, _CONFUSION_SCHEMA).coalesce(1)
    roc_input_df = predictions.select(
        (array_position(lit(list(classes)), col("label")) - 1).alias("label"),
        transform("probabilities", lambda p: round_for_comparison(p)).alias(
            "probabilities"
        ),
    )

    def write_metrics() -> DataFrame:
        metrics = join_summaries(
            summary_metrics(confusion_df), overall_auc(roc_input_df), by=()
        )
        return write_table(metrics, folder, "metrics")

    def write_roc_curve() -> None:
        write_table(roc_curve(binary_scores(roc_input_df)), folder, "roc_points")

    def write_class_quality() -> None:
        if len(classes) > 2:
            report = _build_class_report(
                confusion_df, roc_input_df, classes, class_names
            )
            write_table(report, folder, "class_quality")

    name_columns = {
        f"{column}_name": class_name(column, class_names)
        for column in ("label", "prediction")
    }
    metrics, *_ = run_concurrently(
        spark,
        write_metrics,
        write_roc_curve,
        write_class_quality,
        partial(
            write_table,
            class_report(confusion_df, class_names=class_names),
            folder,
            "class_report",
        ),
        partial(
            write_table,
            _dense_confusion_matrix(confusion_df, classes).withColumns(name_columns),
            folder,
            "confusion",
        ),
    )
    return metrics


def _dense_confusion_matrix(
    confusion_df: DataFrame, classes: Sequence[int]
) -> DataFrame:
    """Build the confusion matrix over all model classes, including those absent from the data."""
    diagonal = create_small_df(
        confusion_df.sparkSession,
        [(label, label, 0) for label in classes],
        _CONFUSION_SCHEMA,
    )
    return confusion_matrix(confusion_df.union(diagonal).coalesce(1))


def _build_class_report(
    confusion_df: DataFrame,
    roc_input_df: DataFrame,
    classes: Sequence[int],
    class_names: Mapping[int, str] | None,
) -> DataFrame:
    """Return per-class metrics and their support-weighted mean, which is null if any value is null."""
    metric_columns = ("precision_value", "recall_value", "f1_value", "roc_auc")
    aucs = class_auc(roc_input_df).select(
        lit(list(classes))[col("class_id")].alias("class_id"),
        col("auc").alias("roc_auc"),
    )
    per_class_df = join_summaries(
        class_metrics(_dense_confusion_matrix(confusion_df, classes)),
        aucs,
        ["class_id"],
    )

    def weighted_mean(name: str) -> Column:
        mean = try_divide(F.sum(col(name) * col("support")), F.sum("support"))
        return when(count(name) == len(classes), mean).alias(name)

    class_row = struct(
        class_name("class_id", class_names).alias("row_name"),
        "support",
        *metric_columns,
    )
    total_support = F.sum("support").alias("support")
    mean_row = struct(
        lit("weighted avg").alias("row_name"),
        total_support,
        *map(weighted_mean, metric_columns),
    )
    rows = array_append(collect_list(class_row), mean_row).alias("rows")
    return per_class_df.agg(rows).select(inline("rows"))
