"""Command-line interface: ``python -m reviewtone COMMAND ...``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from reviewtone.cli import batch, streams
from reviewtone.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a ``(spark, args)`` handler."""
    parser = argparse.ArgumentParser(
        "reviewtone", description="Sentiment analysis of reviews."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    batch.add_commands(commands)
    streams.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input or model is missing or invalid."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reviewtone").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        print(f"reviewtone: {error}", file=sys.stderr)
        return 1
    return 0
