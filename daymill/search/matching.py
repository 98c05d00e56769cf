"""Batch matching of searches against an index, reading only the relevant postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from daymill.operators.joins import (
    fits_broadcast,
    build_pushdown_filter,
    broadcast_or_salted_join,
)
from daymill.operators.partitioning import estimate_task_count
from daymill.search.index import SearchIndex
from daymill.search.scoring import BM25, Scoring
from daymill.session import get_broadcast_threshold, materialize, run_concurrently

CLAUSE_TYPES = {
    "match_clauses": "array<struct<field string, text string>>",
    "term_clauses": "array<struct<field string, value string>>",
}
TERM_KEY = ["field", "term"]

_CLAUSE_COLUMNS = ["search_no", "clause_count", "clause_index", "scored"]
_TERM_COLUMNS = [*TERM_KEY, "term_no", "doc_freq", "field_docs", "avg_len"]
# Broadcast size of one probe row: the clause columns, a term number and a numeric document id.
_PROBE_BYTES = 112


def postings_filter(index: SearchIndex, terms: DataFrame) -> Column:
    """Build a postings filter that prunes all partitions, and most pages, containing none of ``terms(field, term)``."""
    return build_pushdown_filter(
        terms.withColumn("bucket", index.bucket()), "field", "bucket"
    ) & build_pushdown_filter(terms, "term")


class Matcher:
    """Looks up the query terms of a batch of searches in an index and finds the matching documents.

    A search is identified by ``keys`` and has ``match_clauses``, ``term_clauses`` or both. A match
    clause matches on any term in its text and contributes to the score; a term clause requires its
    exact, unanalyzed value and does not affect the score.

    ``wanted`` has one row per search, clause and term found in the index, with the term's number
    and statistics. Each search's most selective clause (fewest postings) is flagged as ``rarest``.
    Searches that have a clause with no postings are excluded.
    """

    def __init__(
        self,
        index: SearchIndex,
        searches: DataFrame,
        keys: Sequence[str],
        scoring: Scoring = BM25,
    ):
        self.spark = index.spark
        self.keys = list(keys)
        self.scoring = scoring
        query_terms = materialize(_get_query_terms(index, searches, keys, scoring))
        self._fits, bucket_filter, term_filter = run_concurrently(
            self.spark,
            lambda: fits_broadcast(query_terms),
            lambda: build_pushdown_filter(
                query_terms.withColumn("bucket", index.bucket()), "field", "bucket"
            ),
            lambda: build_pushdown_filter(query_terms, "term"),
        )
        self._postings = index.postings(bucket_filter & term_filter)
        indexed_terms = self._join(
            index.term_statistics().filter(term_filter), query_terms, TERM_KEY
        )
        self.wanted = materialize(
            _with_rarest_clause(
                indexed_terms.withColumn("term_no", xxhash64(*TERM_KEY))
            )
        )

    def sizes(self) -> tuple[int, int]:
        """Return the number of postings for the query terms and the row count of ``wanted``."""
        counts = (
            self.wanted.groupBy("term_no", "doc_freq")
            .count()
            .agg(F.sum("doc_freq"), F.sum("count"))
            .first()
        )
        return counts[0] or 0, counts[1] or 0

    def postings(self, query_terms: DataFrame | None = None) -> DataFrame:
        """Return ``term_no``, ``doc_id`` and ``score`` for the postings of the given query terms (default: all)."""
        terms = (
            (self.wanted if query_terms is None else query_terms)
            .select(*_TERM_COLUMNS)
            .distinct()
        )
        scored = self._join(self._postings, terms, TERM_KEY).withColumn(
            "score", self.scoring.term_score()
        )
        return scored.select("term_no", "doc_id", "score")

    def hits(self) -> DataFrame:
        """Return ``keys``, ``doc_id`` and ``score`` for every document matching all clauses of a non-empty search.

        A postings scan yields many pairs per input byte and rarely two for the same hit, so the pairs are
        repartitioned according to their estimated count before being aggregated.
        """
        pairs, max_clauses = self.pairs()
        max_pairs = (
            self.wanted.agg(F.sum(least("doc_freq", "candidates"))).first()[0] or 0
        )
        score = F.sum(when(col("scored"), col("score")).otherwise(0.0))
        hits = (
            pairs.repartition(
                estimate_task_count(self.spark, max_pairs), "search_no", "doc_id"
            )
            .groupBy("search_no", "doc_id", "clause_count")
            .agg(
                _count_matched_clauses(max_clauses).alias("clauses_met"),
                score.alias("score"),
            )
            .filter(col("clauses_met") == col("clause_count"))
        )
        keyed_hits = self._join(
            hits,
            self.wanted.filter("names_search").select("search_no", *self.keys),
            ["search_no"],
        )
        return keyed_hits.select(
            *self.keys, "doc_id", self.scoring.final_score(col("score")).alias("score")
        )

    def pairs(self) -> tuple[DataFrame, int]:
        """Return the relevant postings for each search and the maximum clause count across searches.

        Candidate documents come from a search's most selective clause. Its other terms are probed only
        for those candidates, so a common term combined with a rare one costs a scan but no join fan-out.
        Every shuffle key includes the document id, so common terms and broad searches do not cause skew.
        """
        lead_terms = self.wanted.filter("rarest")
        other_terms = self.wanted.filter("NOT rarest")
        pairs = self._join(
            self._postings,
            lead_terms.select(*_CLAUSE_COLUMNS, *_TERM_COLUMNS),
            TERM_KEY,
        )
        pairs = pairs.select(
            *_CLAUSE_COLUMNS, "doc_id", self.scoring.term_score().alias("score")
        )
        max_probes = F.sum(when(~col("rarest"), col("candidates")))
        max_clauses, probe_count = self.wanted.agg(
            F.max("clause_count"), max_probes
        ).first()
        if probe_count:
            candidates = (
                pairs.filter(col("clause_count") > 1)
                .select("search_no", "doc_id")
                .distinct()
            )
            probes = self._join(
                candidates,
                other_terms.select(*_CLAUSE_COLUMNS, "term_no"),
                ["search_no"],
            )
            is_numeric = isinstance(probes.schema["doc_id"].dataType, NumericType)
            if is_numeric and probe_count * _PROBE_BYTES <= get_broadcast_threshold(
                self.spark
            ):
                probes = broadcast(probes)
            pairs = pairs.unionByName(
                self.postings(other_terms)
                .join(probes, ["term_no", "doc_id"])
                .drop("term_no")
            )
        return pairs, max_clauses or 1

    def _join(self, df: DataFrame, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join ``terms`` (at most one row per query term), broadcasting or salting based on their measured size."""
        return broadcast_or_salted_join(df, terms, keys, fits=self._fits)


def clause_count() -> Column:
    """Count the clauses in a search, treating null arrays as empty."""
    return sum(coalesce(array_size(name), lit(0)) for name in CLAUSE_TYPES)


def match_clause(field: Column, text: Column) -> Column:
    """Build a ``match_clauses`` column with a single clause."""
    return array(struct(field.alias("field"), text.alias("text"))).alias(
        "match_clauses"
    )


def _count_matched_clauses(max_clauses: int) -> Column:
    """Count the distinct clauses in a group, using bitmasks to avoid a second aggregation."""
    clause_index = col("clause_index")
    bit = call_function("shiftleft", lit(1).cast("long"), clause_index)
    masks = [
        when(clause_index.between(start, start + 63), bit).otherwise(0)
        for start in range(0, max_clauses, 64)
    ]
    return sum(bit_count(bit_or(mask)) for mask in masks)


def _with_rarest_clause(terms: DataFrame) -> DataFrame:
    """Flag the ``rarest`` clause, add its posting count as ``candidates``, and set ``names_search`` once per search."""
    search_window = Window.partitionBy("search_no")
    clause_window = search_window.orderBy("clause_index")
    with_costs = terms.withColumns(
        {
            "_cost": struct(
                F.sum("doc_freq")
                .over(clause_window.rangeBetween(0, 0))
                .alias("postings"),
                "clause_index",
            ),
            "_clauses_so_far": dense_rank().over(clause_window),
            "names_search": row_number().over(clause_window) == 1,
        }
    )
    search_stats = {
        "_least": F.min("_cost").over(search_window),
        "_held": F.max("_clauses_so_far").over(search_window),
    }
    with_stats = with_costs.withColumns(search_stats)
    rarest_cols = (col("_cost") == col("_least")).alias("rarest"), col(
        "_least.postings"
    ).alias("candidates")
    return with_stats.filter(col("_held") == col("clause_count")).select(
        *terms.columns, *rarest_cols, "names_search"
    )


def _get_query_terms(
    index: SearchIndex, searches: DataFrame, keys: Sequence[str], scoring: Scoring
) -> DataFrame:
    """Return one row per search, clause and term. A clause without terms produces no rows, so it never matches."""

    def build_clause(field: Column, terms: Column, scored: bool) -> Column:
        return struct(
            field.alias("field"), terms.alias("terms"), lit(scored).alias("scored")
        )

    def analyze_match_clause(match: Column) -> Column:
        terms = index.analyzer.search_terms(match["field"], match["text"])
        return build_clause(
            match["field"],
            terms if scoring.counts_repeated_words else array_distinct(terms),
            True,
        )

    def get_clauses(name: str) -> Column:
        empty_array = array().cast(CLAUSE_TYPES[name])
        return coalesce(name, empty_array) if name in searches.columns else empty_array

    clauses = concat(
        transform(get_clauses("match_clauses"), analyze_match_clause),
        transform(
            get_clauses("term_clauses"),
            lambda term: build_clause(term["field"], array(term["value"]), False),
        ),
    )
    numbered = searches.select(
        *keys,
        monotonically_increasing_id().alias("search_no"),
        clauses.alias("clauses")
    )
    return (
        numbered.withColumn("clause_count", size("clauses"))
        .select("*", posexplode("clauses").alias("clause_index", "of"))
        .select("*", "of.scored", "of.field", explode("of.terms").alias("term"))
        .select(*keys, *_CLAUSE_COLUMNS, *TERM_KEY)
        .dropna(subset=TERM_KEY)
    )
