"""Compatible ranking for users migrating from a search server with default settings.

It differs from ``answers.search`` to match such a server: tokenization follows Unicode word boundaries,
every field has a ``.keyword`` subfield, repeated query terms count each time, field lengths are
quantized, and scores use single precision. Ties are broken by ``doc_id``, which represents
indexing order on a single shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, regexp_extract, struct

from daymill.search.analyzers import KEYWORD_SUFFIX
from daymill.search.answers import (
    DEFAULT_SIZE,
    get_top_hits,
    get_match_all_hits,
    with_documents,
)
from daymill.search.index import SearchIndex
from daymill.search.matching import Matcher, match_clause
from daymill.search.scoring import SERVER_BM25

_SHORTHAND_PATTERN = r"\A\s*+(?:([^\s:]++)\s*+:\s*+([^\s:]++))?+\s*+([^:]*?)\s*\z"


def search_with_server_ranking(
    index_name: str, requests: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return each request's top documents, using its shorthand query ``q`` if set and its clauses otherwise."""
    index = SearchIndex(requests.sparkSession, index_name)
    if not (index.analyzer.unicode_boundaries and index.analyzer.keywords):
        raise ValueError(
            f"{index_name} must be built with the unicode or the standard analyzer"
        )
    clause_requests = requests.filter(col("q").isNull())
    searches = clause_requests.select(
        "request_id", lit(0).alias("part"), "match_clauses", "term_clauses"
    ).unionByName(_parse_shorthand_queries(index, requests), allowMissingColumns=True)
    hits = (
        Matcher(index, searches, ["request_id", "part", "tried"], SERVER_BM25)
        .hits()
        .groupBy("request_id", "doc_id", "part")
        .agg(F.max("score").alias("score"))
        .groupBy("request_id", "doc_id")
        .agg(SERVER_BM25.final_score(F.sum("score")).alias("score"))
        .unionByName(get_match_all_hits(index, clause_requests, size))
    )
    return with_documents(index, get_top_hits(hits, ["request_id"], size))


def _parse_shorthand_queries(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Parse ``field:word more words`` into two optional parts whose scores are summed.

    The field prefix applies only to the first word. The remaining words, or a ``q`` without a colon, are
    matched against every field, keeping the highest score. A query with a second colon matches nothing.
    """

    def build_subquery(part: int, field: Column, text: Column) -> Column:
        return struct(lit(part).alias("part"), field.alias("tried"), text.alias("text"))

    field, word, rest = (
        regexp_extract("q", _SHORTHAND_PATTERN, group) for group in (1, 2, 3)
    )
    per_field_queries = [
        build_subquery(2, lit(name + suffix), rest)
        for name in index.fields
        for suffix in ("", KEYWORD_SUFFIX)
    ]
    subqueries = requests.select(
        "request_id", inline(array(build_subquery(1, field, word), *per_field_queries))
    )
    return subqueries.filter(col("text") != "").select(
        "request_id", "part", "tried", match_clause(col("tried"), col("text"))
    )
