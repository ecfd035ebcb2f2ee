"""Retrain a model's weights on current text, with checkpoints so that long runs can resume."""

import hashlib
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reviewtone.models.classifier import LinearClassifier, LogisticTrainer, class_sizes
from reviewtone.models.sentiment import SentimentModel
from reviewtone.runtime import checkpoint
from reviewtone.sources import storage
from reviewtone.sources.model_files import load_classifier, save_classifier, save_model
from reviewtone.sources.tables import table_path

logger = logging.getLogger(__name__)


def refit_model(
    model: SentimentModel,
    corpus_df: DataFrame,
    output_folder: str,
    trainer: LogisticTrainer = LogisticTrainer(),
    save_every: int = 25,
) -> SentimentModel:
    """Fit new weights on ``text`` and a binary ``label``, and save them with the same vectorizer.

    Weights are checkpointed to ``progress`` every ``save_every`` iterations, and a later run with
    the same folder resumes from there. The optimum is unique, so resuming only affects run time.
    """
    spark = corpus_df.sparkSession
    config_hash = hashlib.sha256(
        f"{model.vectorizer.fingerprint} {trainer.c}".encode()
    ).hexdigest()
    checkpoint_folder = f"{output_folder}/progress/{config_hash[:16]}"
    completed_iterations, warm_start = _load_latest_checkpoint(spark, checkpoint_folder)

    train_df = checkpoint(
        model.vectorizer.transform(corpus_df).select("features", "label")
    )
    class_counts = class_sizes(train_df)
    partial_fits = trainer.fit_in_legs(
        train_df, model.vectorizer.size, class_counts, save_every, warm_start
    )
    for _, classifier in partial_fits:
        if not classifier.converged:
            iterations = completed_iterations + len(classifier.objective_history) - 1
            save_classifier(spark, classifier, f"{checkpoint_folder}/{iterations:08d}")

    refitted_model = replace(model, classifier=classifier)
    save_model(spark, refitted_model, f"{output_folder}/model")
    return refitted_model


def _load_latest_checkpoint(
    spark: SparkSession, folder: str
) -> tuple[int, LinearClassifier | None]:
    """Return the latest complete checkpoint's iteration count and classifier, or ``(0, None)``."""
    for name in reversed(storage.list_folder(spark, folder)):
        if storage.is_complete(spark, table_path(f"{folder}/{name}", "classifier")):
            logger.info("Resuming the fit after iteration %d", int(name))
            return int(name), load_classifier(spark, f"{folder}/{name}")
    return 0, None
