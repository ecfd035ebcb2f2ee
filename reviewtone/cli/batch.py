"""CLI commands for batch jobs."""

from argparse import Namespace
from importlib import import_module
from typing import Any

from pyspark.sql import SparkSession

from reviewtone.cli import options
from reviewtone.models.sentiment import SentimentTrainer
from reviewtone.operators.preparation import build_review_corpus
from reviewtone.plans.evaluation import evaluate_on_split
from reviewtone.plans.raw_corpus import export_split
from reviewtone.plans.refit import refit_model
from reviewtone.plans.release import release_if_better
from reviewtone.plans.scored_reviews import ScoredReviews
from reviewtone.plans.scoring import score_table
from reviewtone.plans.term_counts import TermCounts
from reviewtone.plans.themes import discover_themes
from reviewtone.plans.training import train_from_exports, train_on_split
from reviewtone.runtime import create_small_df, spread
from reviewtone.sources.model_files import save_vectorizer
from reviewtone.sources.tables import read_parquet, write_table


def train(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a model from raw exports."""
    result = train_from_exports(
        spark,
        args.input,
        args.output,
        options.build_sentiment_trainer(spark, args),
        options.build_export_format(args),
        options.build_split_settings(args),
    )
    result.metrics.show()


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn raw exports into cleaned train and test CSV files."""
    counts = export_split(
        spark,
        args.input,
        args.output,
        options.build_export_format(args),
        options.cleaner(spark, args),
        options.build_split_settings(args),
    )
    counts.orderBy("split_name", "label").show()


def train_split(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and save a model from a processed split."""
    result = train_on_split(
        options.read_processed_split(spark, args),
        args.output,
        options.build_sentiment_trainer(spark, args),
        args.text_column,
        args.label_column,
    )
    result.metrics.show()


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a saved model on the test set of a processed split and write the reports."""
    model = options.model(spark, args)
    names = args.class_names
    class_names = (
        dict(zip(model.classifier.classes, names, strict=True)) if names else None
    )
    metrics = evaluate_on_split(
        model,
        options.read_processed_split(spark, args),
        args.output,
        args.text_column,
        args.label_column,
        class_names,
    )
    metrics.show()


def release(spark: SparkSession, args: Namespace) -> None:
    """Train a candidate and publish it if it outperforms the active model on the latest reviews."""
    trainer = SentimentTrainer(
        options.vectorizer(spark, args), options.build_logistic_trainer(args)
    )
    paths = (args.reviews, args.registry, args.output)
    release_if_better(spark, *paths, trainer).show()


def themes(spark: SparkSession, args: Namespace) -> None:
    """Cluster reviews predicted as negative into common themes."""
    reviews = spread(read_parquet(spark, args.reviews))
    model = options.model(spark, args)
    stop_words = options.stop_words(spark, args, "vectorizer")
    themes_df = discover_themes(reviews, model, stop_words, args.output, args.count)
    themes_df.orderBy("theme_id").show(args.count + 1, truncate=60)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score every text in a Parquet table with a saved model."""
    score_table(
        spark,
        args.input,
        args.model,
        args.output,
        args.model_name,
        args.id_column,
        args.text_column,
    )


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Show a saved model's predictions for texts passed on the command line."""
    texts = create_small_df(spark, zip(args.texts), "text string")
    options.model(spark, args).score(texts, "text", "text").show(len(args.texts), 80)


def refit(spark: SparkSession, args: Namespace) -> None:
    """Retrain a saved model's weights on a table of reviews; run it again to resume."""
    model = options.model(spark, args)
    corpus = build_review_corpus(spread(read_parquet(spark, args.input)), model.cleaner)
    refit_model(model, corpus, args.output, options.build_logistic_trainer(args))


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge review changes into the scored reviews table, creating it on the first run."""
    table = ScoredReviews(spark, args.output, options.model(spark, args))
    table.initialize(spread(read_parquet(spark, args.reviews)))
    table.merge(read_parquet(spark, args.changes))
    table.current().show()


def refresh_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Update stored term counts from review changes, then refit and save the vectorizer."""
    counts = TermCounts(spark, args.output, options.vectorizer(spark, args))
    reviews = read_parquet(spark, args.reviews)
    counts.initialize(spread(reviews))
    counts.refresh(reviews, read_parquet(spark, args.changes))
    save_vectorizer(spark, counts.fit(), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and show or write its result."""
    module, _, name = args.name.rpartition(".")
    try:
        query_fn = getattr(import_module(f"reviewtone.queries.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"There is no query {args.name!r}") from error
    result = query_fn(spark, args.data)
    if args.output:
        write_table(result, args.output, name)
    else:
        result.show(truncate=60)


def add_commands(commands: Any) -> None:
    """Register the batch subcommands."""
    add = options.add_command
    add_output = options.add_output
    add_model = options.add_model
    add(
        commands,
        train,
        options.add_exports,
        add_output,
        options.add_holdout,
        options.add_trainer,
    )
    add(
        commands,
        prepare,
        options.add_exports,
        add_output,
        options.add_holdout,
        options.add_cleaning,
    )
    add(
        commands,
        train_split,
        options.add_processed_split,
        add_output,
        options.add_trainer,
    )

    parser = add(commands, evaluate, options.add_processed_split, add_model, add_output)
    parser.add_argument(
        "--class-names", nargs="+", help="one for each class, in ascending order"
    )

    option_groups = (options.add_stop_words, options.add_vocabulary, options.add_solver)
    parser = add(commands, release, add_output, *option_groups)
    parser.add_argument(
        "--reviews", required=True, help="a Parquet table of labelled reviews"
    )
    parser.add_argument(
        "--registry", required=True, help="the folder of the released models"
    )

    parser = add(commands, themes, add_model, add_output, options.add_stop_words)
    parser.add_argument("--reviews", required=True, help="a Parquet table of reviews")
    parser.add_argument(
        "--count", type=int, default=12, help="how many themes to look for"
    )

    parser = add(commands, score, add_model, add_output)
    parser.add_argument("--input", required=True, help="a Parquet table")
    parser.add_argument("--id-column", default="review_id")
    parser.add_argument("--text-column", default="review_text")

    parser = add(commands, analyze, add_model)
    parser.add_argument("texts", nargs="+", metavar="TEXT")

    parser = add(commands, refit, add_model, add_output, options.add_solver)
    parser.add_argument(
        "--input", required=True, help="a Parquet table of review_text, sentiment"
    )

    for parser in (
        add(commands, merge_changes, add_model, add_output),
        add(
            commands,
            refresh_vocabulary,
            add_output,
            options.add_stop_words,
            options.add_vocabulary,
        ),
    ):
        parser.add_argument(
            "--reviews", required=True, help="the reviews before any change"
        )
        parser.add_argument(
            "--changes", required=True, help="edits, additions and deletions"
        )

    parser = add(commands, query)
    parser.add_argument(
        "name", help="module and function, such as features.top_tfidf_terms"
    )
    parser.add_argument("--data", required=True, help="a folder of Parquet tables")
    parser.add_argument("--output", help="folder to write the whole result into")
