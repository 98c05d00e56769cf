"""Top-k retrieval for batches of free-text searches, without scoring every search-document pair.

Nearly all long searches share their most frequent terms with nearly all long documents, so joining
on the term would approach a cross join. Instead, documents and searches are hash-partitioned into blocks
of bounded size. Within a block, each search processes its rarest terms first. Once the remaining terms
cannot move an unseen document into the top k, they are looked up only for the remaining candidates
(MaxScore: Turtle and Flood, "Query Evaluation: Strategies and Optimizations", 1995). The top hits are
identical to those the join would produce.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from daymill.operators.partitioning import estimate_task_count
from daymill.search.matching import Matcher
from daymill.session import limit

# Retains documents that may tie with the k-th hit once scores are rounded.
ROUNDING_MARGIN = 1e-5


def get_top_k_candidates(matcher: Matcher, size: int) -> DataFrame:
    """Return a scored superset of each search's top ``size`` hits. Every search must be a single match clause."""
    spark, keys = matcher.spark, matcher.keys
    posting_count, term_count = matcher.sizes()
    block_rows = limit(spark, "taskRows")
    document_parts = max(
        estimate_task_count(spark, posting_count), math.ceil(posting_count / block_rows)
    )
    search_parts = max(1, math.ceil(term_count / block_rows))
    task_count = estimate_task_count(
        spark, posting_count * search_parts + term_count * document_parts
    )

    def group_by_block(
        df: DataFrame, document_part: Column, search_part: Column
    ) -> GroupedData:
        with_partition_ids = df.withColumns(
            {"document_part": document_part, "search_part": search_part}
        )
        block_id = (col("document_part") * search_parts + col("search_part")).alias(
            "block"
        )
        return (
            with_partition_ids.select(*df.columns, block_id)
            .repartitionById(task_count, "block")
            .groupBy("block")
        )

    postings = matcher.postings()
    terms_by_doc_freq = sort_array(collect_list(struct("doc_freq", "term_no")))[
        "term_no"
    ]
    searches = matcher.wanted.groupBy(*keys).agg(terms_by_doc_freq.alias("terms"))
    schema = StructType(
        [*searches.select(*keys).schema, *postings.select("doc_id", "score").schema]
    ).toNullable()
    return (
        group_by_block(
            postings,
            _hash_partition_id(["doc_id"], document_parts),
            _explode_partition_ids(search_parts),
        )
        .cogroup(
            group_by_block(
                searches,
                _explode_partition_ids(document_parts),
                _hash_partition_id(keys, search_parts),
            )
        )
        .applyInArrow(make_block_scorer(keys, max(size, 1)), schema)
        .withColumn("score", matcher.scoring.final_score(col("score")))
    )


def _hash_partition_id(columns: list[str], partition_count: int) -> Column:
    return pmod(xxhash64(*columns), lit(partition_count)).cast("int")


def _explode_partition_ids(partition_count: int) -> Column:
    return explode(sequence(lit(0), lit(partition_count - 1)))


def make_block_scorer(
    keys: list[str], size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the function that scores a block. It is self-contained, so executors do not need this package."""

    def get_score_threshold(scores: np.ndarray) -> float:
        """Return the minimum final score needed to reach the top ``size``, given the current scores."""
        return (
            np.partition(scores, -size)[-size] - ROUNDING_MARGIN
            if len(scores) >= size
            else 0.0
        )

    def run_maxscore(
        posting_lists: list[tuple], accumulators: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates and scores from per-term (sorted docs, scores, max score). Resets ``accumulators`` to 0."""
        remaining_bounds = np.cumsum(
            [0.0, *(max_score for _, _, max_score in reversed(posting_lists))]
        )[::-1]
        candidates = np.zeros(0, np.intp)
        term_idx = 0
        threshold = 0.0
        while term_idx < len(posting_lists) and remaining_bounds[term_idx] >= threshold:
            term_docs, scores, _ = posting_lists[term_idx]
            candidates = np.concatenate(
                [candidates, term_docs[accumulators[term_docs] == 0]]
            )
            accumulators[term_docs] += scores
            term_idx += 1
            if 2 * remaining_bounds[term_idx] < remaining_bounds[0]:
                threshold = get_score_threshold(accumulators[candidates])
        totals = accumulators[candidates]
        accumulators[candidates] = 0
        for (term_docs, scores, _), upper_bound in zip(
            posting_lists[term_idx:], remaining_bounds[term_idx:]
        ):
            is_competitive = totals + upper_bound >= get_score_threshold(totals)
            candidates = candidates[is_competitive]
            totals = totals[is_competitive]
            positions = np.searchsorted(term_docs, candidates).clip(
                max=len(term_docs) - 1
            )
            totals += np.where(term_docs[positions] == candidates, scores[positions], 0)
        # Among tied scores, only the lowest document ids can reach the top k.
        eligible = np.flatnonzero(totals >= get_score_threshold(totals))
        eligible = eligible[np.lexsort((candidates[eligible], totals[eligible]))]
        selected = np.concatenate(
            [
                eligible[:size],
                eligible[size:][totals[eligible[size:]] != totals[eligible[:-size]]],
            ]
        )
        return candidates[selected], totals[selected]

    def score_block(postings: pa.Table, searches: pa.Table) -> pa.Table:
        postings = postings.sort_by([("term_no", "ascending"), ("doc_id", "ascending")])
        doc_ids = pc.unique(postings["doc_id"]).sort()
        scores = postings["score"].to_numpy()
        doc_indices = (
            pc.index_in(postings["doc_id"], doc_ids).to_numpy().astype(np.intp)
        )
        terms, starts = np.unique(postings["term_no"].to_numpy(), return_index=True)
        per_term = zip(
            np.split(doc_indices, starts[1:]),
            np.split(scores, starts[1:]),
            np.maximum.reduceat(scores, starts),
        )
        postings_by_term = dict(zip(terms.tolist(), per_term))

        accumulators = np.zeros(len(doc_ids))
        hit_searches = []
        hit_documents = []
        hit_scores = []
        for search_idx, query_terms in enumerate(searches["terms"].to_pylist()):
            top_docs, top_scores = run_maxscore(
                [
                    postings_by_term[term]
                    for term in query_terms
                    if term in postings_by_term
                ],
                accumulators,
            )
            hit_searches += [search_idx] * len(top_docs)
            hit_documents += top_docs.tolist()
            hit_scores += top_scores.tolist()
        return (
            searches.select(keys)
            .take(np.array(hit_searches, np.intp))
            .append_column("doc_id", doc_ids.take(np.array(hit_documents, np.intp)))
            .append_column("score", pa.array(hit_scores, pa.float64()))
        )

    return score_block
