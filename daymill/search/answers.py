"""Operations for saved searches: top hits, term filters, hit counts and facets.

Each request is a row with ``request_id`` and either ``match_clauses`` and ``term_clauses``, or the
shorthand query string ``q``. Score ties are broken by ascending ``doc_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    posexplode,
    split,
    struct,
    substring_index,
    when,
)

from daymill.operators.joins import (
    fits_broadcast,
    lookup_join,
    build_pushdown_filter,
    broadcast_or_salted_join,
)
from daymill.operators.ordering import top_k
from daymill.search.blocks import get_top_k_candidates
from daymill.search.index import SearchIndex
from daymill.search.matching import (
    CLAUSE_TYPES,
    TERM_KEY,
    Matcher,
    clause_count,
    match_clause,
    postings_filter,
)
from daymill.search.scoring import UNROUNDED_BM25
from daymill.session import materialize, run_concurrently

DEFAULT_SIZE = 10


def build_single_request(
    spark: SparkSession,
    match: Sequence[tuple[str, str]] = (),
    term: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Build a one-row request DataFrame from (field, text) match pairs and (field, exact value) term pairs."""
    clause_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CLAUSE_TYPES.items()
    )
    return spark.createDataFrame(
        [(1, list(match), list(term), None)],
        f"request_id bigint, {clause_schema}, q string",
    )


def search(index_name: str, requests: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return each request's top documents from the named index, with ``hit_rank``, ``score`` and stored columns."""
    index = SearchIndex(requests.sparkSession, index_name)
    hits = (
        Matcher(index, requests, ["request_id"])
        .hits()
        .unionByName(get_match_all_hits(index, requests, size))
    )
    return with_documents(index, get_top_hits(hits, ["request_id"], size))


def match_text(
    index: SearchIndex, texts: DataFrame, keys: Sequence[str], size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the top documents for each free-text search, given as a row of ``keys``, ``field`` and ``text``."""
    searches = texts.select(*keys, match_clause(col("field"), col("text")))
    return get_top_hits(
        get_top_k_candidates(Matcher(index, searches, keys), size), keys, size
    )


def match_query_string(
    index: SearchIndex, requests: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the top documents for each ``q`` of the form ``field:text``, split on the first colon."""
    query_parts = split("q", ":", 2)
    texts = requests.select(
        "request_id",
        get(query_parts, 0).alias("field"),
        get(query_parts, 1).alias("text"),
    )
    return match_text(index, texts, ["request_id"], size)


def filter_terms(
    index: SearchIndex, terms: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all documents whose ``field`` contains the exact term ``value``, with its text as ``field_value``."""
    query_terms = terms.select(*keys, "field", col("value").alias("term"))
    hits = lookup_join(
        index.postings(postings_filter(index, query_terms)), query_terms, TERM_KEY
    ).select(*keys, "doc_id", substring_index("field", ".", 1).alias("_column"))
    field_value = coalesce(
        *[when(col("_column") == field, col(field)) for field in index.fields]
    )
    return hits.join(index.documents(), "doc_id").select(
        *keys, "doc_id", field_value.alias("field_value")
    )


def count_hits(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each request's exact ``total_hits``, or 0 if nothing matches."""
    counts = (
        Matcher(index, requests, ["request_id"])
        .hits()
        .groupBy("request_id")
        .agg(count("*").alias("hits"))
    )
    document_count = index.documents().agg(count("*")).scalar()
    total = when(clause_count() == 0, document_count).otherwise(
        coalesce("hits", lit(0))
    )
    return requests.join(counts, "request_id", "left").select(
        "request_id", total.alias("total_hits")
    )


def compute_match_totals(
    index: SearchIndex, texts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``total_hits`` and the unrounded ``top_score``, if any, per row of ``keys``, ``field`` and ``text``."""
    searches = texts.select(*keys, match_clause(col("field"), col("text")))
    hits = Matcher(index, searches, keys, UNROUNDED_BM25).hits()
    totals = hits.groupBy(*keys).agg(
        count("*").alias("total_hits"), F.max("score").alias("top_score")
    )
    return (
        texts.select(*keys).join(totals, list(keys), "left").fillna({"total_hits": 0})
    )


def compute_facets(
    index: SearchIndex,
    requests: DataFrame,
    name: str,
    value: Column,
    size: int = DEFAULT_SIZE,
) -> DataFrame:
    """Return each request's largest facet buckets by ``value``, an expression over documents. Nulls are excluded."""
    facet_values = index.documents().select("doc_id", value.alias(name)).dropna()
    sort_order = [desc("hits"), col(name)]
    matched_counts = (
        Matcher(index, requests, ["request_id"])
        .hits()
        .join(facet_values, "doc_id")
        .groupBy("request_id", name)
        .agg(count("*").alias("hits"))
    )
    global_counts = (
        facet_values.groupBy(name)
        .agg(count("*").alias("hits"))
        .orderBy(*sort_order)
        .limit(size)
    )
    facet_counts = matched_counts.unionByName(
        _join_to_match_all_requests(requests, global_counts)
    )
    return top_k(facet_counts, ["request_id"], sort_order, size, "facet_rank").select(
        "request_id", "facet_rank", name, "hits"
    )


def explode_clauses(requests: DataFrame, clauses_col: str) -> DataFrame:
    """Explode a clause array into one row per clause, with ``request_id`` and a 1-based ``clause_no``."""
    exploded = requests.select(
        "request_id", posexplode(clauses_col).alias("index", "clause")
    )
    return exploded.select(
        "request_id", (col("index") + 1).alias("clause_no"), "clause.*"
    )


def get_top_hits(hits: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the ``size`` highest-scoring hits for each search, with a 1-based ``hit_rank``."""
    return top_k(hits, keys, [desc("score"), "doc_id"], size, "hit_rank").select(
        *keys, "hit_rank", "doc_id", "score"
    )


def get_match_all_hits(index: SearchIndex, requests: DataFrame, size: int) -> DataFrame:
    """Return the top hits for requests without clauses. All documents score 0, so the lowest ids rank first."""
    first_docs = (
        index.documents()
        .select("doc_id", lit(0.0).alias("score"))
        .orderBy("doc_id")
        .limit(size)
    )
    return _join_to_match_all_requests(requests, first_docs)


def with_documents(index: SearchIndex, hits: DataFrame) -> DataFrame:
    """Join the stored document columns onto the hits."""
    hits = materialize(hits)
    can_broadcast, doc_filter = run_concurrently(
        index.spark,
        lambda: fits_broadcast(hits),
        lambda: build_pushdown_filter(hits, "doc_id"),
    )
    documents = index.documents().filter(doc_filter)
    return broadcast_or_salted_join(
        documents, hits, ["doc_id"], fits=can_broadcast
    ).select(*hits.columns, *documents.drop("doc_id").columns)


def _join_to_match_all_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Attach ``results``, already limited to the result size, to every request without clauses.

    Computing the results requires a full document scan, which is skipped if there are no such requests.
    """
    match_all_requests = requests.filter(clause_count() == 0)
    required_results = results.limit(0) if match_all_requests.isEmpty() else results
    results_array = required_results.agg(
        collect_list(struct(*results.columns))
    ).scalar()
    return match_all_requests.select(
        "request_id", results_array.alias("answer")
    ).select("request_id", inline("answer"))
