"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reviewtone.functions.terms import ENGLISH_STOP_WORDS, Analyzer
from reviewtone.functions.text import Cleaner
from reviewtone.models.classifier import LogisticTrainer
from reviewtone.models.sentiment import SentimentModel, SentimentTrainer
from reviewtone.models.tfidf import TfidfVectorizer
from reviewtone.operators.vocabulary import VocabularyRules
from reviewtone.plans.raw_corpus import SplitSettings
from reviewtone.plans.scoring import open_model
from reviewtone.runtime import spread
from reviewtone.sources.review_files import ExportFormat
from reviewtone.sources.split_files import read_split
from reviewtone.sources.tables import read_parquet, stop_list


def add_command(
    commands: Any,
    run: Callable[[SparkSession, Namespace], None],
    *groups: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand named after the handler ``run``, using its docstring as help text."""
    name = run.__name__.replace("_", "-")
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for add_options in groups:
        add_options(parser)
    return parser


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for everything the job writes"
    )


def add_model(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, help="a saved model's folder, or a registry's"
    )
    parser.add_argument("--model-name", help="which model of the registry")


def model(spark: SparkSession, args: Namespace) -> SentimentModel:
    return open_model(spark, args.model, args.model_name)


def add_exports(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("raw exports")
    group.add_argument(
        "--input", required=True, help="a tab-separated file, or a folder of them"
    )
    group.add_argument(
        "--fields", type=int, default=len(ExportFormat.fields), help="per record"
    )
    group.add_argument(
        "--sentiment-position", type=int, default=ExportFormat.sentiment_position
    )
    group.add_argument("--text-position", type=int, default=ExportFormat.text_position)
    group.add_argument("--encoding", default=ExportFormat.encoding)
    group.add_argument(
        "--header", action="store_true", help="each file starts with a header"
    )
    group.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )
    group.add_argument(
        "--max-fields",
        type=int,
        default=ExportFormat.max_fields,
        help="of a malformed line",
    )


def build_export_format(args: Namespace) -> ExportFormat:
    return ExportFormat(
        fields=tuple(f"field_{position}" for position in range(args.fields)),
        sentiment_position=args.sentiment_position,
        text_position=args.text_position,
        encoding=args.encoding,
        header=args.header,
        multiline=not args.single_line,
        max_fields=args.max_fields,
    )


def add_holdout(parser: ArgumentParser) -> None:
    parser.add_argument("--test-size", type=float, default=SplitSettings.test_size)
    parser.add_argument("--seed", type=int, default=SplitSettings.seed)


def build_split_settings(args: Namespace) -> SplitSettings:
    return SplitSettings(args.test_size, args.seed)


def add_processed_split(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("processed split")
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", nargs=2, metavar=("TRAIN", "TEST"), help="CSV with headers"
    )
    source.add_argument("--table", help="a Parquet table with the column split_name")
    group.add_argument("--text-column", default="cleaned_text")
    group.add_argument("--label-column", default="label")


def read_processed_split(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.table:
        split_df = read_parquet(spark, args.table)
    else:
        schema = f"`{args.text_column}` string, `{args.label_column}` int"
        split_df = read_split(spark, *args.csv, schema)
    return spread(split_df)


def add_stop_words(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        help="a Parquet table of list_name and word, with the lists 'cleaning' and 'vectorizer';"
        " by default Spark's English list serves as both",
    )


def stop_words(spark: SparkSession, args: Namespace, list_name: str) -> tuple[str, ...]:
    if args.stop_words:
        return stop_list(read_parquet(spark, args.stop_words), list_name)
    return ENGLISH_STOP_WORDS


def add_cleaning(parser: ArgumentParser) -> None:
    add_stop_words(parser)
    group = parser.add_argument_group("cleaning")
    group.add_argument("--keep-case", action="store_true")
    group.add_argument(
        "--clean-stop-words", action="store_true", help="drop them from the text"
    )


def cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    excluded_words = (
        stop_words(spark, args, "cleaning") if args.clean_stop_words else ()
    )
    return Cleaner(lowercase=not args.keep_case, stop_words=excluded_words)


def add_solver(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("classifier")
    group.add_argument(
        "--c", type=float, default=LogisticTrainer.c, help="inverse regularization"
    )
    group.add_argument(
        "--max-iterations", type=int, default=LogisticTrainer.max_iterations
    )


def build_logistic_trainer(args: Namespace) -> LogisticTrainer:
    return LogisticTrainer(args.c, args.max_iterations)


def add_vocabulary(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("vocabulary")
    group.add_argument("--max-features", type=int, default=VocabularyRules.max_features)
    group.add_argument("--min-df", type=_count_or_share, default=VocabularyRules.min_df)
    group.add_argument("--max-df", type=_count_or_share, default=VocabularyRules.max_df)
    group.add_argument(
        "--ngram-range",
        type=int,
        nargs=2,
        metavar=("FEWEST", "MOST"),
        default=Analyzer.ngram_range,
    )
    group.add_argument(
        "--learn-stop-words", action="store_true", help="let them be terms"
    )


def vectorizer(spark: SparkSession, args: Namespace) -> TfidfVectorizer:
    excluded_words = (
        () if args.learn_stop_words else stop_words(spark, args, "vectorizer")
    )
    return TfidfVectorizer(
        Analyzer(excluded_words, tuple(args.ngram_range)),
        VocabularyRules(args.max_features, args.min_df, args.max_df),
    )


def add_trainer(parser: ArgumentParser) -> None:
    add_cleaning(parser)
    add_vocabulary(parser)
    add_solver(parser)


def build_sentiment_trainer(spark: SparkSession, args: Namespace) -> SentimentTrainer:
    return SentimentTrainer(
        vectorizer(spark, args), build_logistic_trainer(args), cleaner(spark, args)
    )


def _count_or_share(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)
