"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daymill.cli import files, queries, search, warehouse
from daymill.cli.options import Commands
from daymill.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a load or an audit fails its checks."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = ArgumentParser(prog="daymill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    commands = Commands(parser)
    for module in (queries, warehouse, files, search):
        module.register(commands)

    options = parser.parse_args(argv)
    if spark is None and options.needs_spark:
        needs_catalog = "warehouse" in options or "index" in options
        spark = build_session(
            f"daymill {options.command}",
            options.master,
            persistent_catalog=needs_catalog,
        )
    return options.run(spark, options) or 0
