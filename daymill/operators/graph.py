"""Connected components and PageRank implemented as iterative joins, checkpointed at each iteration."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from daymill.operators.hot_keys import SALT_COLUMN, HotKeys
from daymill.operators.joins import (
    fits_broadcast,
    lookup_join,
    broadcast_or_salted_join,
)
from daymill.operators.partitioning import estimate_task_count
from daymill.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the connected components of ``nodes(node, ...)`` over undirected ``edges(a, b)``.

    Adds ``component`` (the smallest node ID in the component) and ``size`` (its distinct node count).
    """
    labels = _label_linked_nodes(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    node_components = lookup_join(labels, components, ["label"])
    return nodes.join(node_components, "node", "left").select(
        *nodes.columns,
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _label_linked_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for every non-isolated node, with one label per component.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
    Local Contractions", 2018). Nodes with the same leader are merged, so the graph shrinks by a constant
    factor per iteration, even for path graphs, and fully contracted components drop out.
    """
    edges = _normalize_edges(edges)
    contractions = []
    for seed in count():
        leaders, can_broadcast = _assign_leaders(edges, seed)
        contractions.append((leaders, can_broadcast))
        for endpoint in ("a", "b"):
            endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
            edges = (
                broadcast_or_salted_join(
                    edges, endpoint_leaders, [endpoint], fits=can_broadcast
                )
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = _normalize_edges(edges)
        if edges.isEmpty():
            break

    labels, can_broadcast = contractions.pop()
    for leaders, can_broadcast_leaders in reversed(contractions):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = broadcast_or_salted_join(
            leaders, final_labels, ["label"], "left", fits=can_broadcast
        )
        labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
        can_broadcast = can_broadcast_leaders
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return materialize(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Label each node with the lowest-hash node within two hops, and report whether the labels can be broadcast."""
    endpoints = array("a", "b")
    neighbors = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", explode("ends").alias("near"))
    min_hash_label = min_by(
        "label", struct(xxhash64(lit(seed), "label"), "label")
    ).alias("label")
    one_hop_labels = (
        neighbors.withColumnRenamed("near", "label")
        .groupBy(col("node").alias("near"))
        .agg(min_hash_label)
    )
    two_hop_labels = materialize(
        lookup_join(neighbors, one_hop_labels, ["near"])
        .groupBy("node")
        .agg(min_hash_label)
    )
    return two_hop_labels, fits_broadcast(two_hop_labels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank ``(node, score)`` for distinct ``nodes(node)`` over ``edges(node, target, weight)``.

    Dangling nodes (no outgoing weight) distribute their score uniformly. That mass is the score not
    propagated along edges, so it needs only one sum per iteration instead of an edge to every node.
    """
    nodes = materialize(nodes)
    num_nodes = nodes.count()
    scores = nodes.withColumn("score", lit(1 / max(num_nodes, 1)))
    if not num_nodes:
        return scores

    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup_join(edges, out_weights, ["node"]).select(
        "node", "target", (col("weight") / col("outgoing")).alias("share")
    )
    # Add zero-weight self-loops so that nodes with no incoming edges still appear in the aggregation.
    transitions = materialize(
        transitions.union(nodes.select("node", col("node").alias("target"), lit(0.0)))
    )
    # Partition the edges once for the chosen join strategy, so only scores are shuffled or broadcast afterwards.
    if can_broadcast := fits_broadcast(scores):
        transitions = transitions.repartition(
            estimate_task_count(transitions.sparkSession, transitions.count())
        )
    else:
        hot_keys = HotKeys(transitions, ["node"])
        transitions = (
            hot_keys.scatter(transitions)
            .repartition("node", SALT_COLUMN)
            .sortWithinPartitions("node", SALT_COLUMN)
        )
    transitions.persist()
    try:
        for _ in range(iterations):
            if can_broadcast:
                scored_edges = transitions.join(broadcast(scores), "node")
            else:
                scored_edges = transitions.join(
                    hot_keys.replicate(scores).hint("merge"), ["node", SALT_COLUMN]
                )
            contribution_sum = F.sum(col("score") * col("share")).alias("delivered")
            contributions = materialize(
                scored_edges.groupBy(col("target").alias("node")).agg(contribution_sum)
            )
            base_score = (
                1 - damping * contributions.agg(F.sum("delivered")).first()[0]
            ) / num_nodes
            scores = contributions.select(
                "node", (base_score + damping * col("delivered")).alias("score")
            )
    finally:
        transitions.unpersist()
    return scores
