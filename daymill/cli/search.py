"""CLI commands for building and querying a search index."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from daymill.cli.options import (
    Commands,
    database_options,
    write_or_show,
    open_database,
    output_option,
)
from daymill.search import answers, scroll
from daymill.search.analyzers import ANALYZERS
from daymill.search.index import SearchIndex


def register(commands: Commands) -> None:
    commands.add("index", _index, _add_index_options).add_argument(
        "source", help="a Parquet table"
    )
    commands.add(
        "index-table", _index_table, _add_index_options, database_options
    ).add_argument("table")

    commands.add("compact", _compact).add_argument("index")

    search = commands.add("search", _search, output_option)
    search.add_argument("index")
    search.add_argument(
        "--match", nargs=2, action="append", default=[], metavar=("FIELD", "TEXT")
    )
    search.add_argument(
        "--term", nargs=2, action="append", default=[], metavar=("FIELD", "VALUE")
    )
    search.add_argument("--size", type=int, default=answers.DEFAULT_SIZE)

    page = commands.add("page", _page, output_option)
    page.add_argument("index")
    page.add_argument("--after", help="the last doc_id of the page before")
    page.add_argument("--size", type=int, default=scroll.PAGE_SIZE)


def _add_index_options(parser: ArgumentParser) -> None:
    parser.add_argument("index")
    parser.add_argument("--fields", required=True, nargs="+")
    parser.add_argument("--analyzer", choices=ANALYZERS, default="simple")
    parser.add_argument("--location", help="folder for a new index")
    parser.add_argument(
        "--term-buckets",
        type=int,
        default=4,
        help="partitions per field of a new index",
    )
    parser.add_argument(
        "--only-missing",
        action="store_true",
        help="skip rows without an id that are already indexed",
    )


def _create_index(spark: SparkSession, options: Namespace) -> SearchIndex:
    analyzer = ANALYZERS[options.analyzer]
    return SearchIndex.create(
        spark,
        options.index,
        options.fields,
        analyzer,
        options.location,
        options.term_buckets,
    )


def _index(spark: SparkSession, options: Namespace) -> None:
    """Add the rows of a Parquet table to a search index, keyed by doc_id if that column exists."""
    index = _create_index(spark, options)
    df = spark.read.parquet(options.source)
    if "doc_id" in df.columns:
        index.add(df)
    else:
        index.add_rows(df, only_missing=options.only_missing)


def _index_table(spark: SparkSession, options: Namespace) -> None:
    """Add the rows of a relational table to a search index as new documents."""
    df = open_database(spark, options).read(options.table, options.split_by)
    _create_index(spark, options).add_rows(df, only_missing=options.only_missing)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the batches of a search index into one."""
    SearchIndex(spark, options.index).compact()


def _search(spark: SparkSession, options: Namespace) -> None:
    """Search an index with match and term clauses, and show the top-ranked documents."""
    request = answers.build_single_request(spark, options.match, options.term)
    write_or_show(
        answers.search(options.index, request, options.size).orderBy("hit_rank"),
        options,
        options.size,
    )


def _page(spark: SparkSession, options: Namespace) -> None:
    """Show the next page of an index's documents."""
    documents = SearchIndex(spark, options.index).documents()
    write_or_show(
        scroll.get_page_after(documents, options.after, options.size),
        options,
        options.size,
    )
