"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

Standard banding computes new MinHash values for each hash table. Tensoring (Andoni and Indyk,
"Efficient Algorithms for Substring Near Neighbor Problem", 2006) computes a few half-length bands
("collections") and keys one table on each pair of them, so hashing cost grows with the square root of the
number of tables.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated first.
Overlapping buckets are merged into candidate groups, whose texts are compared in tasks of bounded size, and
each task returns only a spanning forest of the edges it verified. Per-key counts are materialized before
being joined back, because adaptive query execution (AQE) splits a skewed key only if both sides of the join
are plain shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from daymill.llm.ragged import Ragged, iter_text_batches, splitmix64, concat_ragged
from daymill.llm.shingles import (
    compute_lsh_band_keys,
    build_shingle_sets,
    cluster_by_jaccard,
)
from daymill.operators.graph import connected_components
from daymill.session import materialize, materialize_as_table, make_unique_name

_SET_HASH_COLUMNS = ["set_high", "set_low"]
_TEXT_BATCH_BYTES = 512 << 10


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and candidate generation settings for near-duplicate detection.

    The defaults build 276 tables with 8-value keys from 96 MinHash values instead of 2,208, with a false
    negative rate of about 1 in 17,000 at a similarity of exactly 0.8. Each block of a candidate group holds
    about ``block_docs`` documents or ``block_shingles`` shingles, whichever is reached first, plus about
    ``witnesses`` members replicated to every block. These three affect performance, not which candidates
    are confirmed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    collections: int = 24
    hashes_per_collection: int = 4
    block_docs: int = 1000
    block_shingles: int = 1_000_000
    witnesses: int = 32

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets this similar match in fewer than two collections and share no bucket."""
        match_prob = similarity**self.hashes_per_collection
        n_collections = self.collections
        return (1 - match_prob) ** n_collections + n_collections * match_prob * (
            1 - match_prob
        ) ** (n_collections - 1)


def find_near_duplicate_groups(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold;
    ``kept`` flags the lowest id in each connected component. Null, empty and blank texts have no shingles
    and no edges. Rows with the same id form one node with the edges of all their texts. A row with a
    null id has no edges, gets a null component and is kept. Other columns are not read, and empty
    input gives empty output.
    """
    texts_df = docs_df.select(
        col(id_col).cast("long").alias("node"), col(text_col).alias("text")
    )
    schema = "node long, n_shingles long, set_high long, set_low long, keys array<long>"
    sketches_df = materialize_as_table(
        texts_df.mapInArrow(partial(_sketch_batches, config), schema), "sketches"
    )
    valid_df = sketches_df.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    unique_sets_df = valid_df.groupBy(*_SET_HASH_COLUMNS, "n_shingles").agg(
        F.min("node").alias("node"), first("keys").alias("keys")
    )
    unique_sets_df = materialize_as_table(unique_sets_df, "sets")
    # Texts are joined to tiles by id, so duplicate rows would otherwise all land in one task.
    if not valid_df.groupBy("node").count().filter(col("count") > 1).isEmpty():
        texts_df = texts_df.distinct()

    exact_edges_df = valid_df.select(*_SET_HASH_COLUMNS, col("node").alias("a")).join(
        unique_sets_df.select(*_SET_HASH_COLUMNS, col("node").alias("b")),
        _SET_HASH_COLUMNS,
    )
    edges_df = _find_verified_edges(
        _build_candidate_groups(_assign_lsh_buckets(unique_sets_df)), texts_df, config
    )
    components_df = connected_components(
        sketches_df.select("node", "n_shingles"),
        edges_df.union(exact_edges_df.select("a", "b")),
    )
    return components_df.select(
        col("node").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("node").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, with its columns unchanged.

    Documents are keyed by id and text: rows with the same key are deduplicated, while unrelated texts that
    share an id are all kept. Ties between near duplicates with the same id are broken by hash. Rows with
    a null id are always kept.
    """
    node_col = make_unique_name("node")
    row_number_col = make_unique_name("place")
    keyed_df = docs_df.filter(col(id_col).isNotNull()).withColumn(
        node_col, xxhash64(id_col, text_col)
    )
    groups_df = find_near_duplicate_groups(
        keyed_df, config, node_col, text_col
    ).withColumnRenamed("doc_id", node_col)
    members_df = groups_df.join(
        keyed_df.select(node_col, col(id_col).alias("id")).distinct(), node_col
    )
    representatives_df = members_df.groupBy("component_id").agg(
        min_by(node_col, struct("id", node_col)).alias(node_col)
    )
    retained_df = keyed_df.join(
        materialize(representatives_df.select(node_col)), node_col, "left_semi"
    )
    numbered_df = retained_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(node_col).orderBy(id_col))
    )
    return docs_df.filter(col(id_col).isNull()).unionByName(
        numbered_df.filter(col(row_number_col) == 1).drop(node_col, row_number_col)
    )


def _sketch_batches(
    config: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"], _TEXT_BATCH_BYTES):
            shingle_sets = build_shingle_sets(texts, config.shingle_words)
            band_keys = compute_lsh_band_keys(
                shingle_sets, config.collections, config.hashes_per_collection
            )
            yield pa.record_batch(
                {
                    "node": batch["node"][row_slice],
                    "n_shingles": shingle_sets.lengths,
                    "set_high": shingle_sets.sums().view(np.int64),
                    "set_low": Ragged(
                        splitmix64(shingle_sets.values), shingle_sets.offsets
                    )
                    .sums()
                    .view(np.int64),
                    "keys": pa.ListArray.from_arrays(
                        np.arange(len(band_keys) + 1) * config.collections,
                        band_keys.ravel(),
                    ),
                }
            )


def _assign_lsh_buckets(sets_df: DataFrame) -> DataFrame:
    """Return ``(bucket, node, n_shingles)`` for every pair of a shingle set's band keys.

    A key unique to one set cannot be part of a shared bucket, so it is filtered out before pairing.
    """
    keys_df = sets_df.select("node", "n_shingles", explode("keys").alias("key"))
    shared_keys_df = materialize(
        keys_df.groupBy("key").count().filter(col("count") > 1)
    )
    keys_by_node = keys_df.join(shared_keys_df, "key", "left_semi").groupBy(
        "node", "n_shingles"
    )
    key_arrays_df = keys_by_node.agg(sort_array(collect_set("key")).alias("keys"))
    first_keys_df = key_arrays_df.select(
        "*", posexplode("keys").alias("place", "first")
    )
    key_pairs_df = first_keys_df.select(
        "*", explode(F.slice("keys", col("place") + 2, size("keys"))).alias("second")
    )
    return key_pairs_df.select(
        xxhash64("first", "second").alias("bucket"), "node", "n_shingles"
    )


def _build_candidate_groups(entries_df: DataFrame) -> DataFrame:
    """Return ``(hub, node, n_shingles)`` such that all nodes in a bucket share a ``hub``, the candidate group id.

    A bucket's leader is its lowest node, and its hub is the lowest leader of any bucket containing that node.
    This collapses the many buckets of a duplicate cluster into a few groups.
    """
    entries_df = materialize_as_table(entries_df, "entries")
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    node_leaders_df = entries_df.join(
        materialize(buckets_df.filter(col("members") > 1)), "bucket"
    )
    node_leaders_df = materialize_as_table(
        node_leaders_df.select("leader", "node", "n_shingles").distinct(), "leaders"
    )
    hubs_df = (
        node_leaders_df.groupBy("node")
        .agg(F.min("leader").alias("hub"))
        .withColumnRenamed("node", "leader")
    )
    return materialize(
        node_leaders_df.join(materialize(hubs_df), "leader")
        .select("hub", "node", "n_shingles")
        .distinct()
    )


def _find_verified_edges(
    members_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all similar pairs within candidate groups.

    Large groups are split into blocks, and a small sample of members (witnesses) is replicated to every block.
    This connects any large duplicate cluster in linear time. Cross-block comparisons are then needed only
    for members that are outside the largest component and could still have a match.
    """
    texts_df = materialize_as_table(
        texts_df.join(
            members_df.select("node").distinct().hint("shuffle_hash"),
            "node",
            "left_semi",
        ),
        "candidates",
    )
    group_sizes_df = materialize(
        members_df.groupBy("hub").agg(
            _count_blocks(config).alias("blocks"), F.count("*").alias("members")
        )
    )
    with_sizes_df = members_df.join(group_sizes_df, "hub")
    tiles_df = with_sizes_df.select(
        "hub", "node", pmod(xxhash64("node"), "blocks").alias("tile")
    )
    if group_sizes_df.filter(col("blocks") > 1).isEmpty():
        return _compare_tiles(tiles_df, texts_df, config)

    multi_block_df = materialize(with_sizes_df.filter(col("blocks") > 1))
    witnesses_df = multi_block_df.filter(
        pmod(xxhash64("hub", "node"), "members") < config.witnesses
    )
    replicated_df = witnesses_df.select("hub", "node", explode(_index_range("blocks")))
    edges_df = _compare_tiles(
        tiles_df.union(replicated_df).distinct(), texts_df, config
    )
    candidates_df = multi_block_df.join(
        _find_isolated_members(multi_block_df, texts_df, config),
        ["hub", "node", "n_shingles"],
        "left_anti",
    )
    return edges_df.union(
        _compare_tiles(
            _build_cross_block_tiles(candidates_df, edges_df, config), texts_df, config
        )
    )


def _find_isolated_members(
    members_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return members with too many unshared shingles to meet the similarity threshold with any other member.

    These documents became candidates only because they quote the same passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], _TEXT_BATCH_BYTES):
                shingle_sets = build_shingle_sets(texts, config.shingle_words)
                member_batch = batch.select(["hub", "node"])[row_slice].append_column(
                    "n_shingles", pa.array(shingle_sets.lengths)
                )
                yield member_batch.take(shingle_sets.owners()).append_column(
                    "shingle", pa.array(shingle_sets.values.view(np.int64))
                )

    member_texts_df = members_df.select("hub", "node").join(texts_df, "node")
    shingles_df = member_texts_df.mapInArrow(
        explode_shingles, "hub long, node long, n_shingles long, shingle long"
    )
    shingle_counts_df = shingles_df.groupBy("hub", "shingle").agg(
        F.count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unshared_counts_df = (
        shingle_counts_df.filter(col("holders") == 1)
        .groupBy("hub", "node", "n_shingles")
        .count()
    )
    set_size = col("n_shingles")
    threshold = config.exact_threshold
    return unshared_counts_df.filter(
        (set_size - col("count")) * threshold.denominator
        < set_size * threshold.numerator
    )


def _build_cross_block_tiles(
    members_df: DataFrame, edges_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Build tiles that pair each block of members outside a group's largest component with every block in that group."""
    components_df = materialize(connected_components(members_df, edges_df))
    component_sizes_df = components_df.groupBy("hub", "component").count()
    largest_df = materialize(
        component_sizes_df.groupBy("hub").agg(
            F.max(struct("count", "component")).alias("largest")
        )
    )
    with_largest_df = materialize(components_df.join(largest_df, "hub"))
    in_largest = col("component") == col("largest.component")
    block_counts_df = with_largest_df.groupBy("hub").agg(
        _count_blocks(config, ~in_largest).alias("outer_blocks"),
        _count_blocks(config, in_largest).alias("inner_blocks"),
    )
    outer_blocks = col("outer_blocks")
    inner_blocks = col("inner_blocks")
    node_hash = xxhash64("node")
    block_pairs_df = with_largest_df.join(
        materialize(block_counts_df.filter(outer_blocks > 0)), "hub"
    ).select(
        "hub",
        "node",
        when(in_largest, outer_blocks + pmod(node_hash, inner_blocks))
        .otherwise(pmod(node_hash, outer_blocks))
        .alias("own"),
        explode(
            _index_range(
                when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
            )
        ).alias("other"),
    )
    tile_id = shiftleft(least("own", "other"), 32) + greatest("own", "other")
    return block_pairs_df.select("hub", "node", tile_id.alias("tile"))


def _count_blocks(config: MinHashConfig, condition: Column | bool = True) -> Column:
    doc_cost = greatest(
        col("n_shingles"), lit(config.block_shingles // config.block_docs)
    )
    return ceil(
        F.sum(when(lit(condition), doc_cost).otherwise(0)) / config.block_shingles
    )


def _index_range(count: Column | str) -> Column:
    return sequence(lit(0).cast("long"), try_subtract(count, lit(1)))


def _compare_tiles(
    tiles_df: DataFrame, texts_df: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` from each node to the lowest node it is connected to within its tile."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingle_batches = [
            build_shingle_sets(texts, config.shingle_words)
            for chunk in tile["text"].chunks
            for _, texts in iter_text_batches(chunk, _TEXT_BATCH_BYTES)
        ]
        nodes = tile["node"].to_numpy()
        roots = nodes[
            cluster_by_jaccard(
                concat_ragged(shingle_batches, np.uint64), config.exact_threshold
            )
        ]
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    return materialize_as_table(
        tiles_df.join(texts_df, "node")
        .groupBy("hub", "tile")
        .applyInArrow(cluster_tile, "a long, b long"),
        "links",
    )
