"""Test the graph algorithms against dense, brute-force reference implementations."""

import numpy
import pytest

from tests import rows
from tests.comparison import assert_same_rows, run_duckdb_query, collect_tuples
from tripmart.operators import graph
from tripmart.plans import analytics
from tripmart.plans.sql import LAYER_CTES
from tripmart.sources.inputs import create_dataframe

KNOWN_ZONES_FILTER = "'Unknown' NOT IN (pickup_zone, dropoff_zone)"


def solve_pagerank(edges):
    nodes = sorted(
        {node for origin, destination, _ in edges for node in (origin, destination)}
    )
    weights = numpy.zeros((len(nodes), len(nodes)))
    for origin, destination, trip_count in edges:
        weights[nodes.index(origin), nodes.index(destination)] = trip_count
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport = numpy.full(len(nodes), 0.15 / max(len(nodes), 1))
    return list(
        zip(
            nodes,
            numpy.linalg.solve(
                numpy.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport
            ).tolist(),
            strict=True,
        )
    )


def test_pagerank_matches_closed_form_solution(spark, any_dir):
    edges_sql = f"WITH {LAYER_CTES} SELECT pickup_zone, dropoff_zone, total_trips FROM routes WHERE {KNOWN_ZONES_FILTER}"
    edges = collect_tuples(run_duckdb_query(any_dir, edges_sql))
    assert_same_rows(analytics.zone_flow_rank(spark, any_dir), solve_pagerank(edges))


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "a", 3)],
        [("", "b", 1), ("", "c", 5), ("", "d", 1)],
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)],
    ],
    ids=["one zone", "dead ends and an empty name", "a cycle that traps the walk"],
)
def test_pagerank_handles_self_loops_dangling_nodes_and_cycles(spark, edges):
    routes_df = create_dataframe(
        spark, edges, "pickup_zone string, dropoff_zone string, total_trips long"
    )
    assert_same_rows(graph.compute_pagerank(routes_df), solve_pagerank(edges))


def compute_shortest_paths(edges):
    direct_seconds = {
        (origin, destination): seconds for origin, destination, seconds in edges
    }
    min_costs = {pair: (seconds, 1) for pair, seconds in direct_seconds.items()}
    for via in {node for pair in direct_seconds for node in pair}:
        incoming = [
            (origin, cost) for (origin, end), cost in min_costs.items() if end == via
        ]
        outgoing = [
            (destination, cost)
            for (start, destination), cost in min_costs.items()
            if start == via
        ]
        for origin, in_cost in incoming:
            for destination, out_cost in outgoing:
                path_cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
                if origin != destination:
                    min_costs[origin, destination] = min(
                        path_cost, min_costs.get((origin, destination), path_cost)
                    )
    return [
        (*pair, *cost, direct_seconds.get(pair)) for pair, cost in min_costs.items()
    ]


def check_paths(spark, data_dir):
    edges_sql = f"""WITH {LAYER_CTES} SELECT pickup_zone, dropoff_zone, median(trip_seconds) FROM trips
               WHERE {KNOWN_ZONES_FILTER} AND pickup_zone != dropoff_zone GROUP BY ALL HAVING count(*) >= 5"""
    assert_same_rows(
        analytics.zone_fastest_paths(spark, data_dir),
        compute_shortest_paths(collect_tuples(run_duckdb_query(data_dir, edges_sql))),
    )


def test_fastest_paths_match_brute_force(spark, any_dir):
    check_paths(spark, any_dir)


def test_fastest_paths_match_brute_force_on_a_denser_graph(spark, medium_dir):
    check_paths(spark, medium_dir)


def test_fastest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(node, node + 1, 1) for node in range(1, 20)] + [(1, 3, 2), (1, 4, 9)]
    trips_df = rows.create_valid_trips_df(
        spark,
        [rows.make_trip(*endpoints, minutes=minutes) for *endpoints, minutes in edges],
    )
    zones_df = rows.zones(
        spark, [(node, None, str(node), None) for node in range(1, 21)]
    )
    paths = collect_tuples(graph.find_fastest_paths(trips_df, zones_df, min_trips=1))
    assert {
        ("1", "3", 120, 1, 120),
        ("1", "4", 180, 2, 540),
        ("1", "20", 1140, 18, None),
    } <= set(paths)
    assert len(paths) == 20 * 19 // 2


def test_communities_have_locally_optimal_modularity(spark, any_dir):
    in_lookup_sql = "IN (SELECT locationid FROM zone_lookup)"
    edges_sql = f"""WITH {LAYER_CTES} SELECT pulocationid, dolocationid, count(*) FROM trips
                WHERE pulocationid != dolocationid AND pulocationid {in_lookup_sql} AND dolocationid {in_lookup_sql} GROUP BY ALL"""
    edges = collect_tuples(run_duckdb_query(any_dir, edges_sql))
    result = sorted(collect_tuples(analytics.zone_communities(spark, any_dir)))
    nodes = sorted({node for edge in edges for node in edge[:2]})
    assert [row[0] for row in result] == nodes
    if not nodes:
        return
    weights = numpy.zeros((len(nodes), len(nodes)))
    for origin, destination, trip_count in edges:
        weights[nodes.index(origin), nodes.index(destination)] = trip_count
    weights = weights + weights.T
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - numpy.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def compute_modularity(labels):
        return modularity_matrix[numpy.equal.outer(labels, labels)].sum()

    labels = numpy.array([row[2] for row in result])
    boroughs = dict(
        collect_tuples(
            run_duckdb_query(
                any_dir, "SELECT locationid, hash(borough) FROM zone_lookup"
            )
        )
    )
    actual_modularity = compute_modularity(labels)
    assert [row[1] for row in result] == degrees.tolist()
    assert (
        actual_modularity
        >= max(0, compute_modularity(numpy.array([boroughs[node] for node in nodes])))
        - 1e-12
    )
    for community in set(labels):
        assert community == numpy.array(nodes)[labels == community].min()
        move_masks = [
            *numpy.eye(len(nodes), dtype=bool),
            *(labels == label for label in set(labels)),
        ]
        assert (
            max(
                compute_modularity(numpy.where(mask, community, labels))
                for mask in move_masks
            )
            <= actual_modularity + 0.001
        )


@pytest.mark.parametrize("boroughs", ["NNSNSS", "NNNNNN", "ABCDEF"])
def test_communities_depend_on_trips_not_boroughs(spark, boroughs):
    edges = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4)] * 5 + [
        (3, 4),
        (1, 1),
        (1, 99),
    ]
    zones_df = rows.zones(
        spark,
        [
            (zone_id, borough, None, None)
            for zone_id, borough in enumerate(boroughs, start=1)
        ],
    )
    communities_df = graph.detect_communities(
        rows.create_valid_trips_df(spark, [rows.make_trip(*edge) for edge in edges]),
        zones_df,
    )
    assert sorted(collect_tuples(communities_df)) == [
        (1, 10, 1),
        (2, 10, 1),
        (3, 11, 1),
        (4, 11, 4),
        (5, 10, 4),
        (6, 10, 4),
    ]
