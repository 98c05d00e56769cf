"""Entry points for running indexing and search queries on a directory of input tables.

Each search builds a new index in the shared directory and queries the stored index.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daymill.functions.days import collect_distinct_days, utc_day
from daymill.functions.text import normalise_label
from daymill.search import answers
from daymill.search.common_terms import find_common_terms
from daymill.search.scroll import paginate
from daymill.search.server_ranking import search_with_server_ranking
from daymill.session import materialize
from daymill.sources.inputs import ADDRESS_FIELDS, read_input
from daymill.sources.tables import create_scratch_namespace

CLAUSE_KEY = ["request_id", "clause_no"]


def _read_clause_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "search_requests").filter(col("q").isNull())


def search_scroll_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every user document with its page number and position, using a page size of 500."""
    return paginate(
        read_input(spark, sf_dir, "user_docs").select("doc_id", *ADDRESS_FIELDS)
    )


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the terms in each field that occur in at least 0.5% of user documents."""
    users = read_input(spark, sf_dir, "user_docs", spread=True)
    return find_common_terms(users, ADDRESS_FIELDS).withColumnRenamed(
        "docs", "approx_docs"
    )
