"""Test that streaming results match batch results across micro-batches, restarts and failures."""

import os
from datetime import UTC, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from reviewtone.queries import inputs, streams_sql
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import stream_table
from reviewtone.streaming.ingest import CorpusIngest
from reviewtone.streaming.monitors import (
    HourlySentiment,
    ProductAlerts,
    RunningMetrics,
    UnknownTerms,
)
from reviewtone.streaming.product_totals import ProductTotals
from reviewtone.streaming.review_queue import ReviewQueue
from reviewtone.streaming.runner import StreamOptions
from reviewtone.streaming.scoring import RequestScoring, RolloverScoring
from tests.support.compare import assert_same_table, run_sql
from tests.support.faults import stop_after_call
from tests.support.odd_tables import NEW_YEAR, generate_edge_case_rows, write_table

N_BATCHES = 3


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return inputs.live_model(spark, odd_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def replay(spark, tmp_path):
    """Return a function that replays the edge-case tables in batches, restarting the job for each.

    If ``crash`` is an ``(object, method name)`` pair, the second batch fails after writing its
    output but before committing, so it is reprocessed on restart.
    """

    def run(job, table_names, crash=None, start_from=()):
        rows_by_table = generate_edge_case_rows()
        for batch_id in range(N_BATCHES):
            for name in table_names:
                write_table(
                    tmp_path,
                    name,
                    rows_by_table[name][batch_id::N_BATCHES],
                    f"part-{batch_id}",
                )
            sources = [
                *start_from,
                *(stream_table(spark, str(tmp_path), name) for name in table_names),
            ]
            if crash and batch_id == 1:
                with stop_after_call(*crash), pytest.raises(
                    StreamingQueryException, match="Stop"
                ):
                    job.start(*sources).awaitTermination()
            job.start(*sources).awaitTermination()
        return job.read()

    return run


def test_request_scoring(spark, odd_dir, model, output, replay):
    scores_df = replay(RequestScoring(spark, output, model), ["score_requests"])
    assert_same_table(scores_df, run_sql(odd_dir, streams_sql.REQUEST_SCORES))


def test_rollover_scoring(spark, odd_dir, output, replay):
    job = RolloverScoring(spark, output, ModelRegistry(spark, odd_dir))
    scores_df = replay(job, ["score_requests"], crash=(job, "_score_batch"))
    assert_same_table(scores_df, run_sql(odd_dir, streams_sql.SCORES_BY_ACTIVE_MODEL))


def test_hourly_sentiment(spark, odd_dir, model, output, replay):
    job = HourlySentiment(spark, output, model)
    hourly_df = replay(job, ["score_requests"], crash=(job.table, "upsert"))
    assert_same_table(hourly_df, run_sql(odd_dir, streams_sql.HOURLY_SENTIMENT))


def test_product_alerts(spark, odd_dir, model, output, replay):
    job = ProductAlerts(spark, output, model)
    alerts_df = replay(job, ["score_requests"], crash=(job.table, "upsert"))
    assert_same_table(alerts_df, run_sql(odd_dir, streams_sql.PRODUCT_ALERTS))


def test_unknown_terms(spark, odd_dir, model, output, replay):
    known_words = {
        *model.vectorizer.terms,
        *inputs.stop_words(spark, odd_dir, "vectorizer"),
    }
    job = UnknownTerms(spark, output, known_words, limit=3)
    ranking_df = replay(job, ["score_requests"], crash=(job.table, "upsert"))
    top_three_sql = f"FROM ({streams_sql.UNKNOWN_TERMS}) WHERE term_rank <= 3"
    assert_same_table(ranking_df, run_sql(odd_dir, top_three_sql))


def test_running_metrics(spark, odd_dir, output, replay):
    job = RunningMetrics(spark, output)
    daily_metrics_df = replay(job, ["prediction_log"], crash=(job.cells, "upsert"))
    assert_same_table(daily_metrics_df, run_sql(odd_dir, streams_sql.DAILY_RUN_METRICS))


def test_review_queue(spark, odd_dir, model, output, replay):
    job = ReviewQueue(spark, output, model)
    queue_df = replay(
        job, ["score_requests", "request_labels"], crash=(job.queue, "upsert")
    )
    assert_same_table(
        queue_df, run_sql(odd_dir, streams_sql.UNLABELLED_LOW_CONFIDENCE_REQUESTS)
    )


def test_labelled_request_is_not_requeued(spark, model, tmp_path, output):
    job = ReviewQueue(spark, output, model)
    table_names = ("score_requests", "request_labels")
    requests = [
        (request_id, None, "unheard of", None, NEW_YEAR) for request_id in (1, 2, 3)
    ]
    for labelled_id, pending_ids in [(1, [2, 3]), (2, [3]), (9, [3])]:
        for name, rows in zip(
            table_names, [requests, [(labelled_id, labelled_id, None, NEW_YEAR)]]
        ):
            write_table(tmp_path, name, rows, f"part-{labelled_id}")
        job.start(
            *(stream_table(spark, str(tmp_path), name) for name in table_names)
        ).awaitTermination()
        assert sorted(row.request_id for row in job.read().collect()) == pending_ids


def test_product_totals(spark, odd_dir, model, output, replay):
    job = ProductTotals(spark, output, model)
    reviews_df = inputs.reviews(spark, odd_dir)
    totals_df = replay(
        job, ["review_changes"], crash=(job.totals, "add"), start_from=[reviews_df]
    )
    assert_same_table(totals_df, run_sql(odd_dir, streams_sql.PRODUCT_TOTALS))


def test_ingests_each_file_once_regardless_of_age(spark, tmp_path, output):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CorpusIngest(spark, output)
    job.start(str(landing_dir)).awaitTermination()
    assert job.read().collect() == []

    (landing_dir / "new.tsv").write_text("1\tp\tu\th\tFirst!\n1\tp\tu\th\tFirst!\n")
    job.start(str(landing_dir)).awaitTermination()
    (landing_dir / "old.tsv").write_text("-1\tp\tu\th\tSecond\n0\tp\tu\th\tNeutral\n")
    os.utime(landing_dir / "old.tsv", (10**9, 10**9))
    job.start(str(landing_dir)).awaitTermination()

    corpus = sorted(job.read().select("cleaned_text", "label").collect())
    assert corpus == [("first", 1), ("first", 1), ("second", 0)]


def test_running_stream_loads_newly_published_model(spark, model, tmp_path, output):
    def publish_model_and_write_request(day):
        timestamp = NEW_YEAR + timedelta(day)
        registry.publish(f"day-{day}", model, timestamp.replace(tzinfo=UTC))
        write_table(
            tmp_path,
            "score_requests",
            [(day, 1, "good", None, timestamp)],
            f"day-{day}",
        )

    registry = ModelRegistry(spark, str(tmp_path))
    job = RolloverScoring(spark, output, registry)
    publish_model_and_write_request(0)
    requests_df = stream_table(spark, str(tmp_path), "score_requests")
    query = job.start(requests_df, StreamOptions(interval="1 second"))
    try:
        query.processAllAvailable()
        publish_model_and_write_request(1)
        query.processAllAvailable()
    finally:
        query.stop()

    assert sorted(row[:2] for row in job.read().collect()) == [
        (0, "day-0"),
        (1, "day-1"),
    ]


def test_watermark_bounds_state_size(spark, model, tmp_path, output):
    job = HourlySentiment(spark, output, model)
    for request_id, day in enumerate([0, 30, 29, 1]):
        sent_at = NEW_YEAR + timedelta(day)
        request = (request_id, 1, "good", sent_at, sent_at)
        write_table(tmp_path, "score_requests", [request], f"part-{request_id}")
        requests_df = stream_table(spark, str(tmp_path), "score_requests")
        query = job.start(requests_df, StreamOptions(lateness="2 days"))
        query.awaitTermination()

    assert job.read().count() == 3
    for operator in query.lastProgress.stateOperators:
        assert operator.numRowsTotal == 2
        assert any("rocksdb" in name for name in operator.customMetrics)
