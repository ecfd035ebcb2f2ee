"""Training jobs. Each writes its ``model`` and ``reports`` to a single output folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewtone.models.sentiment import SentimentModel, SentimentTrainer
from reviewtone.operators.interpretation import coefficient_summary, strongest_terms
from reviewtone.operators.preparation import build_processed_corpus
from reviewtone.operators.splitting import TEST, TRAIN, require_train_and_test, side
from reviewtone.plans.evaluation import evaluate_model, write_reports
from reviewtone.plans.raw_corpus import SplitSettings, load_raw_corpus
from reviewtone.runtime import run_concurrently
from reviewtone.sources.model_files import load_model, save_model
from reviewtone.sources.review_files import ExportFormat
from reviewtone.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

REPORTED_TERMS = 15


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its saved predictions and a single row of hold-out metrics."""

    model: SentimentModel
    predictions: DataFrame
    metrics: DataFrame


def train_from_exports(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    trainer: SentimentTrainer = SentimentTrainer(),
    export_format: ExportFormat = ExportFormat(),
    split_settings: SplitSettings = SplitSettings(),
) -> TrainingResult:
    """Load, label, clean and split raw exports, then train a model and evaluate it on the test set.

    Predictions cover both splits so that a train/test performance gap can reveal overfitting.
    """
    with load_raw_corpus(
        spark, input_path, export_format, trainer.cleaner, split_settings
    ) as corpus:
        logger.info("%s", corpus.report)
        model, _ = run_concurrently(
            spark,
            partial(trainer.fit, side(corpus.examples, TRAIN), "cleaned_text"),
            partial(
                write_table,
                corpus.report.table(spark),
                f"{output_folder}/reports",
                "corpus",
            ),
        )
        return _save_training_outputs(
            model, model.predict(corpus.examples, "cleaned_text"), output_folder
        )


def train_on_split(
    split_df: DataFrame,
    output_folder: str,
    trainer: SentimentTrainer = SentimentTrainer(),
    text_column: str = "cleaned_text",
    label_column: str = "sentiment",
) -> TrainingResult:
    """Fit on the training set of a processed split, then predict and evaluate on its test set."""
    corpus_df = build_processed_corpus(split_df, text_column, label_column)
    require_train_and_test(split_df)
    model = trainer.fit(side(corpus_df, TRAIN))
    predictions_df = model.predict(side(corpus_df, TEST)).drop("text", text_column)
    return _save_training_outputs(model, predictions_df, output_folder)


def train_multiclass(
    corpus_df: DataFrame,
    class_names: Mapping[int, str],
    output_folder: str,
    trainer: SentimentTrainer = SentimentTrainer(),
) -> DataFrame:
    """Fit and save a model with three or more named classes, then reload and evaluate it.

    ``corpus_df`` needs ``text``, ``label`` and ``split_name`` columns. Returns the ``class_quality``
    report. Fails if any class has no training rows or the test set is empty.
    """
    spark = corpus_df.sparkSession
    report_folder = f"{output_folder}/reports"
    filtered_df = corpus_df.filter(col("label").isin(*class_names))
    require_train_and_test(filtered_df)
    model = trainer.fit(side(filtered_df, TRAIN))
    model.classifier.require_classes(class_names)
    save_model(spark, model, f"{output_folder}/model")
    write_table(model.vectorizer.fit_report(spark), report_folder, "features")

    reloaded_model = load_model(spark, f"{output_folder}/model")
    evaluate_model(reloaded_model, side(filtered_df, TEST), report_folder, class_names)
    return read_table(spark, report_folder, "class_quality")


def _save_training_outputs(
    model: SentimentModel, predictions_df: DataFrame, folder: str
) -> TrainingResult:
    spark = predictions_df.sparkSession
    report_folder = f"{folder}/reports"
    weights_df = model.coefficient_table(spark).coalesce(1)

    def evaluate() -> TrainingResult:
        saved_df = write_table(predictions_df, folder, "predictions")
        return TrainingResult(
            model, saved_df, write_reports(side(saved_df, TEST), report_folder)
        )

    result, *_ = run_concurrently(
        spark,
        evaluate,
        partial(save_model, spark, model, f"{folder}/model"),
        partial(
            write_table, model.vectorizer.fit_report(spark), report_folder, "features"
        ),
        partial(
            write_table,
            strongest_terms(weights_df, REPORTED_TERMS),
            report_folder,
            "strongest_terms",
        ),
        partial(
            write_table,
            coefficient_summary(weights_df),
            report_folder,
            "coefficient_summary",
        ),
    )
    return result
