"""CLI commands for file conversion, synthetic data generation, and database import and export."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession

from daymill.cli.options import (
    Commands,
    database_options,
    write_or_show,
    open_database,
    output_option,
)
from daymill.feeds import csv_arrays, csv_bodies, layouts
from daymill.sources import csv_files, json_files, synthetic, text_dump
from daymill.sources.landed import read_all_landed_files
from daymill.sources.schema_documents import load_schema
from daymill.sources.text_files import suffix_pattern

GENERATORS = {"csv": synthetic.write_people_csv, "json": synthetic.write_people_json}
EXPORTERS = {
    "csv": partial(csv_files.write_csv, layout=csv_files.WITH_HEADER),
    "json": json_files.write_json_lines,
    "text": text_dump.write_dump,
}


def register(commands: Commands) -> None:
    convert = commands.add("convert", _convert)
    convert.add_argument("source")
    convert.add_argument("target")
    convert.add_argument(
        "--schema",
        help="a schema document that every file must fit; without it, types are inferred",
    )
    convert.add_argument(
        "--lines-only",
        action="store_true",
        help="with --schema, write a line per file and no arrays",
    )

    flatten = commands.add("flatten", _flatten, output_option)
    flatten.add_argument("source")
    flatten.add_argument(
        "--long",
        action="store_true",
        help="one row per value instead of one column per path",
    )

    generate = commands.add("generate", _generate)
    generate.add_argument("format", choices=GENERATORS)
    generate.add_argument("target", help="a new folder")
    generate.add_argument("--count", type=int, default=1000)
    generate.add_argument("--seed", type=int, default=0)

    insert = commands.add("insert", _insert, database_options)
    insert.add_argument("table")
    insert.add_argument("source", help="a Parquet table")

    export = commands.add("export", _export, database_options)
    export.add_argument("table")
    export.add_argument("format", choices=EXPORTERS)
    export.add_argument("target", help="a new folder")


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Convert each CSV file in a directory to a JSON array, and show the first rejected files."""
    if options.schema:
        files = read_all_landed_files(spark, options.source, suffix_pattern("csv"))
        schema = load_schema(spark, options.schema)
        converted = csv_bodies.convert_to_json(
            files, options.target, schema, separate_files=not options.lines_only
        )
    else:
        converted = csv_arrays.convert_csv_with_inferred_schema(
            spark, options.source, options.target
        )
    converted.dropna(subset="fault").select("file_path", "fault").show(truncate=False)


def _flatten(spark: SparkSession, options: Namespace) -> None:
    """Flatten a directory of JSON envelopes with arbitrary schemas into a table."""
    flatten = layouts.leaf_values if options.long else layouts.flatten_any_layout
    write_or_show(
        flatten(read_all_landed_files(spark, options.source, suffix_pattern("json"))),
        options,
    )


def _generate(spark: SparkSession, options: Namespace) -> None:
    """Generate synthetic person records as CSV or JSON envelopes."""
    GENERATORS[options.format](spark, options.count, options.seed, options.target)


def _insert(spark: SparkSession, options: Namespace) -> None:
    """Atomically append rows to a relational table, creating it if it does not exist."""
    database = open_database(spark, options)
    df = spark.read.parquet(options.source)
    database.create(options.table, df.schema)
    print(f"inserted {database.append(df, options.table)} rows")


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export a relational table as CSV, as JSON lines or in the backslash-escaped copy format."""
    EXPORTERS[options.format](
        open_database(spark, options).read(options.table, options.split_by),
        options.target,
    )
