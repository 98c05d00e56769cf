"""CLI commands for listing and running the built-in queries."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from daymill.cli.options import (
    Commands,
    write_or_show,
    output_option,
    summary,
    tables_option,
)

QUERY_PACKAGES = (
    "plans",
    "sources",
    "feeds",
    "search",
    "quality",
    "analytics",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def register(commands: Commands) -> None:
    commands.add("list", _list, needs_spark=False)
    query = commands.add("query", _query, tables_option, output_option)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"daymill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _list(_spark: SparkSession | None, _options: Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {summary(query)}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    write_or_show(discover_queries()[options.name](spark, options.tables), options)
