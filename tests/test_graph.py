"""Compare connected components and PageRank with brute-force reference implementations."""

import random
from collections import Counter

import pytest

from daymill.analytics import network
from daymill.analytics.queries import station_flow_rank
from daymill.operators.graph import connected_components
from tests.helpers import to_multiset, make_input_df
from tests.odd_tables import TRIPS


def brute_force_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def brute_force_ranks(trips: list[dict], iterations: int) -> dict[str, float]:
    routes = [(trip["start_station_id"], trip["end_station_id"]) for trip in trips]
    stations = {station for route in routes for station in route} - {None}
    edges = [route for route in routes if None not in route]
    out_degree = Counter(start for start, _ in edges)
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(iterations):
        dangling_mass = sum(
            score for station, score in scores.items() if not out_degree[station]
        )
        contributions = dict.fromkeys(stations, dangling_mass / len(stations))
        for start, end in edges:
            contributions[end] += scores[start] / out_degree[start]
        scores = {
            station: 0.15 / len(stations) + 0.85 * contributions[station]
            for station in stations
        }
    return scores


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    nodes = random.Random(3).sample(range(-1000, 1000), 500)
    chain = nodes[:300]
    spokes = nodes[301:480]
    isolated = nodes[490]
    edges = [
        *zip(chain, chain[1:]),
        *[(spoke, nodes[300]) for spoke in spokes * 2],
        (isolated, isolated),
    ]
    components_df = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node long"),
        spark.createDataFrame(edges, "a long, b long"),
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force_components(nodes, edges)
    )


def test_pagerank_handles_dangling_nodes_self_loops_and_null_stations(
    spark, odd_tables
):
    scores = dict(station_flow_rank(spark, odd_tables).collect())
    assert scores == pytest.approx(brute_force_ranks(TRIPS, 20), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.usefixtures("as_if_huge")
def test_pagerank_matches_reference_when_scores_exceed_broadcast_threshold(spark):
    scores = dict(
        network.compute_station_pagerank(
            make_input_df(spark, "trips", TRIPS), iterations=3
        ).collect()
    )
    assert scores == pytest.approx(brute_force_ranks(TRIPS, 3), rel=1e-10)


def test_empty_input_returns_no_stations(spark):
    assert network.compute_station_pagerank(make_input_df(spark, "trips", [])).isEmpty()
    assert network.find_station_components(make_input_df(spark, "trips", [])).isEmpty()
