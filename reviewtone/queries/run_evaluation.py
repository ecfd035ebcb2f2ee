"""Exact evaluation metrics for the runs in the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.operators import calibration, metrics, roc
from reviewtone.operators.joins import join_summaries
from reviewtone.queries.inputs import logged_predictions

BY_RUN = ("run_name",)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted precision, recall and F1, and ROC AUC for each run."""
    predictions = logged_predictions(spark, data_dir).filter(
        col("prediction").isNotNull()
    )
    summary = metrics.summary_metrics(
        metrics.confusion_cells(predictions, BY_RUN), BY_RUN
    )
    return join_summaries(summary, roc.overall_auc(predictions, BY_RUN), BY_RUN)


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC for each run and class."""
    return roc.class_auc(logged_predictions(spark, data_dir), BY_RUN)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per run and class, with accuracy and averages."""
    cells = metrics.confusion_cells(logged_predictions(spark, data_dir), BY_RUN)
    return metrics.class_report(cells, BY_RUN)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix for each run."""
    cells = metrics.confusion_cells(logged_predictions(spark, data_dir), BY_RUN)
    return metrics.confusion_matrix(cells, BY_RUN).withColumnRenamed(
        "label", "true_label"
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each binary run."""
    return roc.roc_curve(roc.binary_scores(logged_predictions(spark, data_dir)), BY_RUN)


def confidence_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy with mean confidence for each run and user-facing confidence band."""
    predictions = calibration.with_confidence(logged_predictions(spark, data_dir))
    return calibration.band_accuracy(predictions, BY_RUN)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics per binary run at each threshold from 0% to 100%."""
    scored = roc.binary_scores(logged_predictions(spark, data_dir))
    return calibration.threshold_sweep(scored, BY_RUN)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binned predicted probabilities with observed positive rates for each binary run."""
    scored = roc.binary_scores(logged_predictions(spark, data_dir))
    return calibration.calibration_bins(scored, BY_RUN)
