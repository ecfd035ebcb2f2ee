"""Release job that promotes a candidate only if it outperforms the live model on recent reviews."""

import hashlib
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, unix_micros, xxhash64

from reviewtone.models.sentiment import SentimentModel, SentimentTrainer
from reviewtone.operators.metrics import confusion_cells, summary_metrics
from reviewtone.operators.preparation import ingestion_stats, build_review_corpus
from reviewtone.operators.splitting import TEST, TRAIN, chronological_split, side
from reviewtone.runtime import run_concurrently, create_small_df, spread, work_area
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import read_parquet, write_table

_DECISION_SCHEMA = (
    "model_role string, model_name string, n_test bigint, accuracy double, weighted_f1 double,"
    " is_live boolean"
)


def release_if_better(
    spark: SparkSession,
    reviews_path: str,
    registry_folder: str,
    report_folder: str,
    trainer: SentimentTrainer = SentimentTrainer(),
    publish_folder: str | None = None,
) -> DataFrame:
    """Train on the oldest 80% of dated reviews and compare against the incumbent on the rest.

    The candidate is published to ``publish_folder`` (default: the incumbent's registry) if its
    weighted F1 is higher. Its name is a hash of its data and settings, so publishing is idempotent.
    Writes the ``input``, ``features`` and ``decision`` reports and returns one row per model.
    """
    registry = ModelRegistry(spark, registry_folder)
    incumbent = registry.latest()
    reviews_df = read_parquet(spark, reviews_path)
    dated_df = build_review_corpus(spread(reviews_df), trainer.cleaner).dropna(
        subset=["posted_at"]
    )

    with work_area(spark, "release") as staging:
        corpus_df = staging.store(
            dated_df.select("review_id", "posted_at", "text", "label"), "corpus"
        )
        split_df = chronological_split(
            corpus_df, [unix_micros("posted_at"), col("review_id")]
        )
        train_df = side(split_df, TRAIN)
        test_df = side(split_df, TEST)
        candidate, name, old_metrics = run_concurrently(
            spark,
            partial(trainer.fit, train_df),
            partial(_candidate_name, train_df, trainer),
            lambda: _compute_test_metrics(registry.model_of(incumbent), test_df),
        )
        new_metrics = _compute_test_metrics(candidate, test_df)

    is_better = new_metrics.weighted_f1 > old_metrics.weighted_f1
    rows = [
        ("incumbent", incumbent.name, *old_metrics, not is_better),
        ("candidate", name, *new_metrics, is_better),
    ]
    profile_df = ingestion_stats(
        reviews_df.withColumn("is_malformed", lit(False)), reviews_df.columns
    )
    decision_df, *_ = run_concurrently(
        spark,
        partial(
            write_table,
            create_small_df(spark, rows, _DECISION_SCHEMA),
            report_folder,
            "decision",
        ),
        partial(write_table, profile_df.drop("n_skipped"), report_folder, "input"),
        partial(
            write_table,
            candidate.vectorizer.fit_report(spark),
            report_folder,
            "features",
        ),
    )
    if is_better:
        saved_at = max(
            datetime.now(UTC), incumbent.saved_at + timedelta(microseconds=1)
        )
        ModelRegistry(spark, publish_folder or registry_folder).publish(
            name, candidate, saved_at
        )
    return decision_df.drop("model_name")


def _compute_test_metrics(model: SentimentModel, test_df: DataFrame) -> Row:
    metrics_df = summary_metrics(confusion_cells(model.predict(test_df)))
    return metrics_df.select("n", "accuracy", "weighted_f1").first()


def _candidate_name(train: DataFrame, trainer: SentimentTrainer) -> str:
    data_hash = train.agg(bit_xor(xxhash64("review_id", "text", "label"))).first()[0]
    return "model-" + hashlib.sha256(f"{data_hash} {trainer}".encode()).hexdigest()[:12]
