"""Command registration and shared CLI options."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daymill.sources.jdbc import Database

Command = Callable[[SparkSession, Namespace], int | None]
OptionGroup = Callable[[ArgumentParser], None]


class Commands:
    """Registry of argparse subcommands. The first line of a handler's docstring is its help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        self,
        name: str,
        handler: Command,
        *option_groups: OptionGroup,
        needs_spark: bool = True
    ) -> ArgumentParser:
        """Register a command with its shared options, and return its parser for command-specific arguments."""
        parser = self._subparsers.add_parser(
            name, help=summary(handler), description=summary(handler)
        )
        parser.set_defaults(run=handler, needs_spark=needs_spark)
        for add_group in option_groups:
            add_group(parser)
        return parser


def summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="folder of input tables, NAME.parquet each"
    )


def output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )


def write_or_show(df: DataFrame, options: Namespace, num_rows: int = 20) -> None:
    """Write ``df`` as Parquet to ``--output`` if set, otherwise show the first ``num_rows`` rows."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(num_rows, truncate=40)


def database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        required=True,
        help="JSON file with the JDBC url and other connection settings",
    )
    parser.add_argument(
        "--split-by", help="integer column by which a read is shared among connections"
    )


def open_database(spark: SparkSession, options: Namespace) -> Database:
    """Create a ``Database`` from a JSON settings file, which keeps passwords out of the process list."""
    settings = json.loads(Path(options.database).read_text("utf-8"))
    return Database(spark, settings.pop("url"), settings)
