"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickline.cli import batch, streams
from wickline.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand. On a missing input or invalid setting, print a one-line error and return exit code 1."""
    parser = argparse.ArgumentParser(
        prog="wickline", description="Market-candle analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.register(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(options.master), options)
    except (FileNotFoundError, ValueError) as error:
        print(f"wickline: {error}", file=sys.stderr)
        return 1
    return 0
