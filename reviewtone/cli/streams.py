"""CLI commands for streaming jobs. Rerun a command with the same output path to resume it."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reviewtone.cli import options
from reviewtone.sources.registry import ModelRegistry
from reviewtone.sources.tables import STREAM_SCHEMAS, read_parquet, stream_parquet
from reviewtone.streaming.ingest import CorpusIngest
from reviewtone.streaming.monitors import (
    HourlySentiment,
    ProductAlerts,
    RunningMetrics,
    UnknownTerms,
)
from reviewtone.streaming.online_training import OnlineTraining
from reviewtone.streaming.product_totals import ProductTotals
from reviewtone.streaming.review_queue import ReviewQueue
from reviewtone.streaming.runner import StreamOptions
from reviewtone.streaming.scoring import RequestScoring, RolloverScoring
from reviewtone.streaming.verdicts import LiveConfusion

# Maps each input's CLI option name to its table name in STREAM_SCHEMAS.
_INPUT_SCHEMA_NAMES = {
    "requests": "score_requests",
    "verdicts": "request_labels",
    "changes": "review_changes",
    "log": "prediction_log",
}


def serve(spark: SparkSession, args: Namespace) -> None:
    """Score requests as they arrive."""
    job = RequestScoring(spark, args.output, options.model(spark, args))
    _run_job(job, args, _read_input_stream(spark, args, "requests"))


def serve_releases(spark: SparkSession, args: Namespace) -> None:
    """Score each request with the registry model that was active when it was received."""
    job = RolloverScoring(spark, args.output, ModelRegistry(spark, args.registry))
    _run_job(job, args, _read_input_stream(spark, args, "requests"))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append raw exports to the training corpus as they land."""
    export_format = options.build_export_format(args)
    cleaner = options.cleaner(spark, args)
    _run_job(CorpusIngest(spark, args.output, export_format, cleaner), args, args.input)


def watch_hours(spark: SparkSession, args: Namespace) -> None:
    """Track hourly counts of positive, negative and unscorable requests."""
    job = HourlySentiment(spark, args.output, options.model(spark, args))
    _run_job(job, args, _read_input_stream(spark, args, "requests"))


def watch_products(spark: SparkSession, args: Namespace) -> None:
    """Flag products when most of their recent texts are negative."""
    job = ProductAlerts(spark, args.output, options.model(spark, args))
    _run_job(job, args, _read_input_stream(spark, args, "requests"))


def watch_terms(spark: SparkSession, args: Namespace) -> None:
    """Rank the most frequent out-of-vocabulary words per day."""
    terms = options.model(spark, args).vectorizer.terms
    known_words = {*terms, *options.stop_words(spark, args, "vectorizer")}
    job = UnknownTerms(spark, args.output, known_words)
    _run_job(job, args, _read_input_stream(spark, args, "requests"))


def watch_runs(spark: SparkSession, args: Namespace) -> None:
    """Track daily accuracy and F1 for each run in a prediction log."""
    _run_job(
        RunningMetrics(spark, args.output), args, _read_input_stream(spark, args, "log")
    )


def watch_verdicts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a confusion matrix of model predictions against human labels."""
    job = LiveConfusion(spark, args.output, options.model(spark, args))
    _run_job(
        job,
        args,
        *(_read_input_stream(spark, args, name) for name in ("requests", "verdicts")),
    )


def queue_unclear(spark: SparkSession, args: Namespace) -> None:
    """Maintain a queue of low-confidence requests awaiting human review."""
    job = ReviewQueue(spark, args.output, options.model(spark, args))
    _run_job(
        job,
        args,
        *(_read_input_stream(spark, args, name) for name in ("requests", "verdicts")),
    )


def watch_changes(spark: SparkSession, args: Namespace) -> None:
    """Update scored reviews and product totals from a stream of review changes."""
    job = ProductTotals(spark, args.output, options.model(spark, args))
    reviews = read_parquet(spark, args.reviews)
    _run_job(job, args, reviews, _read_input_stream(spark, args, "changes"))


def learn(spark: SparkSession, args: Namespace) -> None:
    """Train the model online from incoming human labels and publish new versions."""
    model = options.model(spark, args)
    job = OnlineTraining(spark, args.output, model, args.model_name or "model")
    _run_job(
        job,
        args,
        *(_read_input_stream(spark, args, name) for name in ("requests", "verdicts")),
    )


def add_commands(commands: Any) -> None:
    """Register the streaming subcommands."""

    def add(run: Callable, input_names: list[str], *groups: Callable) -> ArgumentParser:
        parser = options.add_command(commands, run, options.add_output, *groups)
        for input_name in input_names:
            schema = STREAM_SCHEMAS[_INPUT_SCHEMA_NAMES[input_name]]
            parser.add_argument(
                f"--{input_name}", required=True, help=f"Parquet files of {schema}"
            )
        parser.add_argument(
            "--interval", help="run until stopped, e.g. every '30 seconds'"
        )
        parser.set_defaults(lateness=None)
        return parser

    add_model = options.add_model
    add(serve, ["requests"], add_model, _add_lateness_option)
    add(serve_releases, ["requests"], _add_lateness_option).add_argument(
        "--registry", required=True
    )
    add(ingest, [], options.add_exports, options.add_cleaning)
    add(watch_hours, ["requests"], add_model, _add_lateness_option)
    add(watch_products, ["requests"], add_model, _add_lateness_option)
    add(
        watch_terms,
        ["requests"],
        add_model,
        options.add_stop_words,
        _add_lateness_option,
    )
    add(watch_runs, ["log"], _add_lateness_option)
    add(watch_verdicts, ["requests", "verdicts"], add_model)
    add(queue_unclear, ["requests", "verdicts"], add_model)
    add(watch_changes, ["changes"], add_model).add_argument("--reviews", required=True)
    add(learn, ["requests", "verdicts"], add_model)


def _add_lateness_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lateness", help="bound the state: ignore rows later than e.g. '7 days'"
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, input_name: str
) -> DataFrame:
    return stream_parquet(
        spark,
        getattr(args, input_name),
        STREAM_SCHEMAS[_INPUT_SCHEMA_NAMES[input_name]],
    )


def _run_job(job: Any, args: Namespace, *inputs: DataFrame | str) -> None:
    job.start(*inputs, StreamOptions(args.interval, args.lateness)).awaitTermination()
    job.read().show(truncate=60)
