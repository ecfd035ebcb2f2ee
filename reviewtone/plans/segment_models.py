"""Train one model per segment, since a word's polarity can vary by product category."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from reviewtone.models.candidates import Candidate, fit_candidates
from reviewtone.runtime import (
    StagingArea,
    collect_bounded,
    unique_folder_path,
    create_small_df,
    work_area,
)

MAX_SEGMENTS = 100_000

_SCHEMA = "segment string, term string, coefficient double"


def fit_per_segment(
    corpus_df: DataFrame,
    segment_column: str,
    base_candidate: Candidate,
    segments_per_wave: int = 64,
) -> DataFrame:
    """Fit a vectorizer and classifier on each segment's ``text`` and ``label``; return the weights.

    A segment is never collected into a single task. Segments are fitted in batches to limit the
    number of vocabularies held at once. Segments missing a class or a vocabulary produce no rows.
    """
    spark = corpus_df.sparkSession
    segment = col(segment_column).cast("string").alias("segment")
    segmented_df = corpus_df.select(segment, "text", "label").dropna(subset=["segment"])
    weights_path = unique_folder_path(spark, "segment-weights")
    create_small_df(spark, [], _SCHEMA).write.parquet(weights_path)
    with work_area(spark, "segments") as staging:
        for names, batch_df in _iter_segment_batches(
            staging.store(segmented_df, "corpus"), segments_per_wave, staging
        ):
            candidates = [
                replace(base_candidate, parts=(part,)) for part in range(len(names))
            ]
            weights = [
                (name, *weight)
                for name, result in zip(names, fit_candidates(batch_df, candidates))
                if result.model is not None
                for weight in result.model.weights(with_intercept=True)
            ]
            create_small_df(spark, weights, _SCHEMA).write.mode("append").parquet(
                weights_path
            )
    weights_df = spark.read.schema(_SCHEMA).parquet(weights_path)
    return weights_df.withColumnRenamed("segment", segment_column)


def _iter_segment_batches(
    staged_df: DataFrame, batch_size: int, staging: StagingArea
) -> Iterator[tuple[list[str], DataFrame]]:
    """Yield each batch's segment names and rows. ``part`` is the segment's index in the batch."""
    segment_rows = collect_bounded(
        staged_df.select("segment").distinct(), MAX_SEGMENTS, "segments"
    )
    names = sorted(row.segment for row in segment_rows)
    assignments = [
        (name, *divmod(index, batch_size)) for index, name in enumerate(names)
    ]
    lookup_df = create_small_df(
        staged_df.sparkSession, assignments, "segment string, wave int, part int"
    )
    batched_df = staged_df.join(broadcast(lookup_df), "segment")
    if len(names) > batch_size:
        batched_df = staging.store(batched_df, "waves", partition_by=["wave"])
    for batch_index, start in enumerate(range(0, len(names), batch_size)):
        yield names[start : start + batch_size], batched_df.filter(
            col("wave") == batch_index
        )
