"""Experiments that fit several models and compare them on held-out text.

Each takes a corpus with ``text`` and a binary ``label``. It assigns each row a ``part`` and
specifies each model's train and test parts, so that text processing is shared across all models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit

from reviewtone.functions.scores import predicted_label
from reviewtone.models.candidates import (
    Candidate,
    FitResult,
    fit_candidates,
    score_members,
    explode_by_member,
)
from reviewtone.operators.joins import join_summaries
from reviewtone.operators.metrics import confusion_cells, summary_metrics
from reviewtone.operators.monitoring import binary_quality
from reviewtone.operators.roc import binary_auc
from reviewtone.operators.splitting import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    nested_subsets,
    side,
    stratified_folds,
)
from reviewtone.runtime import create_small_df, work_area
from reviewtone.sources.tables import write_table

QUALITY_METRICS = ("accuracy", "roc_auc", "log_loss")

# Part IDs for a train or test set that is not subdivided.
_SINGLE_PART = (0,)


def sweep_regularization(
    corpus: DataFrame, base: Candidate, c_values: Sequence[float]
) -> DataFrame:
    """Return hold-out metrics and the L2 norm of the coefficients for each ``c_value``."""
    candidates = {float(c): replace(base, c=c) for c in c_values}
    report = _compare_on_split(corpus, candidates, "c_value double")
    return report.select("c_value", "coefficient_norm", *QUALITY_METRICS)


def sweep_vocabulary_size(
    corpus: DataFrame, base: Candidate, limits: Sequence[int]
) -> DataFrame:
    """Return hold-out metrics and the actual vocabulary size for each ``max_features``."""
    candidates = {
        limit: replace(base, rules=replace(base.rules, max_features=limit))
        for limit in limits
    }
    report = _compare_on_split(corpus, candidates, "max_features int")
    return report.select("max_features", "n_terms", *QUALITY_METRICS)


def compare_stop_lists(
    corpus: DataFrame, base: Candidate, stop_lists: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return hold-out metrics and the vocabulary size for each named ``stop_setting``."""
    candidates = {
        name: replace(base, stop_words=words) for name, words in stop_lists.items()
    }
    report = _compare_on_split(corpus, candidates, "stop_setting string")
    return report.select("stop_setting", "n_terms", *QUALITY_METRICS)


def compute_learning_curve(
    corpus: DataFrame,
    base: Candidate,
    id_column: str,
    percents: Sequence[int],
    output_folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return hold-out metrics for models trained on nested random subsets of the training set.

    Writes each subset's IDs to the ``subsets`` table. Subsets too small to train on get null metrics.
    """
    tiered_df = nested_subsets(side(corpus, TRAIN), [id_column], percents, seed)
    train_df = tiered_df.withColumnRenamed("tier", "part")
    candidates = [
        replace(base, parts=tuple(range(tier + 1))) for tier in range(len(percents))
    ]

    subsets_df = explode_by_member(
        train_df, [candidate.parts for candidate in candidates]
    )
    train_pct = lit(list(percents))[col("member")].alias("train_pct")
    write_table(subsets_df.select(train_pct, id_column), output_folder, "subsets")

    fit_results = fit_candidates(train_df, candidates)
    test_df = _select_split_as_single_part(corpus, TEST)
    report = _build_experiment_report(
        test_df,
        fit_results,
        [_SINGLE_PART] * len(fit_results),
        percents,
        "train_pct int",
    )
    return report.select("train_pct", "n_train", *QUALITY_METRICS)


def cross_validate(
    corpus: DataFrame,
    base: Candidate,
    id_column: str,
    output_folder: str,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute out-of-fold scores, fitting both the vocabulary and the model on the other folds.

    Writes the ``scores`` and ``fold_metrics`` tables and returns ``scores``.
    """
    folds = range(n_folds)
    candidates = [replace(base, parts=tuple(set(folds) - {fold})) for fold in folds]
    with work_area(corpus.sparkSession, "cross-validation") as staging:
        staged_df = staging.store(corpus.select(id_column, "text", "label"), "corpus")
        folds_df = stratified_folds(staged_df, [id_column], n_folds, seed)
        parts_df = folds_df.withColumn("part", col("fold"))
        models = [result.required() for result in fit_candidates(parts_df, candidates)]
        scored_df = score_members(parts_df, models, [[fold] for fold in folds])
        columns = (id_column, "label", "fold", "p_positive")
        scores = write_table(scored_df.select(*columns), output_folder, "scores")

    predictions = scores.withColumn("prediction", predicted_label(col("p_positive")))
    summary = summary_metrics(confusion_cells(predictions, ["fold"]), ["fold"])
    auc = binary_auc(scores.withColumnRenamed("p_positive", "score"), ["fold"])
    metrics = join_summaries(summary, auc.select("fold", "roc_auc"), ["fold"])
    write_table(metrics, output_folder, "fold_metrics")
    return scores


def backtest(corpus: DataFrame, base: Candidate, period_column: str) -> DataFrame:
    """For each date in ``period_column``, train on all earlier periods and test on that period.

    Periods with insufficient training history are omitted.
    """
    with work_area(corpus.sparkSession, "backtest") as staging:
        staged_df = staging.store(
            corpus.select(period_column, "text", "label").dropna(
                subset=[period_column]
            ),
            "corpus",
        )
        # Safe to collect: the number of periods is bounded by the date range, not the row count.
        periods = sorted(
            row[0] for row in staged_df.select(period_column).distinct().collect()
        )
        position = array_position(lit(periods).cast("array<date>"), col(period_column))
        parts_df = staged_df.withColumn("part", position.cast("int") - 1)

        parts = range(len(periods))
        candidates = [replace(base, parts=tuple(range(part))) for part in parts]
        fit_results = fit_candidates(parts_df, candidates)
        report = _build_experiment_report(
            parts_df,
            fit_results,
            [[part] for part in parts],
            periods,
            f"{period_column} date",
        )
    return report.filter(col("n_terms").isNotNull()).select(
        period_column, "n_train", "n_test", *QUALITY_METRICS
    )


def _select_split_as_single_part(corpus: DataFrame, split_name: str) -> DataFrame:
    return side(corpus, split_name).withColumn("part", lit(_SINGLE_PART[0]))


def _compare_on_split(
    corpus: DataFrame, candidates: Mapping, key_ddl: str
) -> DataFrame:
    """Fit candidates on the training set and evaluate on the test set. All must be trainable."""
    train_df = _select_split_as_single_part(corpus, TRAIN)
    test_df = _select_split_as_single_part(corpus, TEST)
    train_candidates = [
        replace(candidate, parts=_SINGLE_PART) for candidate in candidates.values()
    ]
    fit_results = fit_candidates(train_df, train_candidates)
    for result in fit_results:
        result.required()
    return _build_experiment_report(
        test_df,
        fit_results,
        [_SINGLE_PART] * len(fit_results),
        list(candidates),
        key_ddl,
    )


def _build_experiment_report(
    corpus: DataFrame,
    fit_results: Sequence[FitResult],
    test_parts: Sequence[Sequence[int]],
    keys: Sequence,
    key_ddl: str,
) -> DataFrame:
    """Return one row per fit result with its key, model statistics and metrics on its test parts."""
    model_stats, models, model_test_parts = [], [], []
    for key, result, parts in zip(keys, fit_results, test_parts, strict=True):
        if result.model is None:
            model_stats.append((key, result.n_rows, None, None, None))
            continue
        norm = float(np.linalg.norm(result.model.classifier.coefficients))
        model_stats.append(
            (key, result.n_rows, len(models), result.model.vectorizer.size, norm)
        )
        models.append(result.model)
        model_test_parts.append(parts)
    schema = f"{key_ddl}, n_train bigint, member int, n_terms bigint, coefficient_norm double"
    model_stats_df = create_small_df(corpus.sparkSession, model_stats, schema)

    scored_df = score_members(corpus, models, model_test_parts)
    metrics = binary_quality(scored_df, ["member"]).withColumnRenamed("n", "n_test")
    return model_stats_df.join(broadcast(metrics), "member", "left")
