"""Test graph algorithms against brute-force references on real trips and edge-case graphs."""

import numpy as np
import pytest

from cabstand.operators.balancing import fit_marginals
from cabstand.operators.communities import refine_communities
from cabstand.operators.components import connected_components, strong_components
from cabstand.operators.graphs import pagerank, shortest_paths
from cabstand.plans.network import queries
from tests import brute_force
from tests.builders import columns, values
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_edges_df(spark, edges: dict[tuple[int, int], int]):
    src, dst = zip(*edges, strict=True)
    return columns(spark, src=src, dst=dst, weight=list(edges.values()))


def to_adjacency_matrix(edges: dict[tuple[int, int], int]) -> np.ndarray:
    matrix = np.zeros((1 + max(map(max, edges)),) * 2)
    for edge, weight in edges.items():
        matrix[edge] = weight
    return matrix


def group_nodes_by_label(labels_df) -> set[frozenset[int]]:
    labels_pdf = labels_df.toDF("node", "label").toPandas()
    return {frozenset(nodes) for _, nodes in labels_pdf.groupby("label").node}


def test_zone_pagerank_matches_reference(spark, data_dir):
    ids, weights = brute_force.build_route_matrix(brute_force.clean_trips(data_dir))
    expected = dict(zip(ids, brute_force.pagerank(weights), strict=True))
    assert dict(values(queries.zone_pagerank(spark, data_dir))) == pytest.approx(
        expected, rel=1e-7
    )


def test_pagerank_with_dangling_nodes_and_self_loops(spark):
    edges = {(0, 1): 3, (0, 2): 1, (0, 3): 1, (4, 0): 1, (4, 4): 1}
    scores = [score for _, score in values(pagerank(make_edges_df(spark, edges)))]
    assert scores == pytest.approx(
        brute_force.pagerank(to_adjacency_matrix(edges)), rel=1e-7
    )


def test_fastest_connections_match_shortest_paths_over_median_durations(
    spark, data_dir
):
    trips = brute_force.clean_trips(data_dir)
    trips = trips[np.floor(trips.duration).between(60, 10_800)]
    edges = {
        route: int(sorted(durations)[(len(durations) - 1) // 2])
        for route, durations in trips.groupby(["pulocationid", "dolocationid"]).duration
        if len(durations) >= 3 and route[0] != route[1]
    }
    expected = [
        (*path, edges.get(path[:2])) for path in brute_force.shortest_paths(edges)
    ]
    assert values(queries.zone_fastest_connections(spark, data_dir)) == expected


@pytest.mark.parametrize("max_tails", [70, 1000])
def test_shortest_paths_handle_long_chains_and_prefer_fewer_hops(spark, max_tails):
    edges = {(node, (node + 1) % 21): 10 for node in range(21)} | {
        (0, 3): 30,
        (5, 9): 41,
    }
    result = shortest_paths(make_edges_df(spark, edges), max_tails)
    assert values(result) == brute_force.shortest_paths(edges)


def test_connected_components_of_path_and_star_graphs(spark):
    edges = {(node, node + 1): 1 for node in range(300)} | {
        (1000, n): 1 for n in range(1000, 1200)
    }
    result = group_nodes_by_label(connected_components(make_edges_df(spark, edges)))
    assert result == {frozenset(range(301)), frozenset(range(1000, 1200))}


def test_strong_components_of_cycles_joined_by_one_way_edges(spark):
    edges = {(node, (node + 1) % 25): 1 for node in range(25)}
    edges |= {(node, node + 1): 1 for node in range(24, 40)}
    edges |= {(28, 26): 1, (33, 32): 1, (35, 35): 1}
    reachable = brute_force.transitive_closure(to_adjacency_matrix(edges) > 0)
    expected = {frozenset(np.flatnonzero(row)) for row in reachable & reachable.T}
    assert (
        group_nodes_by_label(strong_components(make_edges_df(spark, edges))) == expected
    )


def test_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, data_dir
):
    trips = brute_force.clean_trips(data_dir)
    ids, weights = brute_force.build_route_matrix(
        trips[trips.pulocationid != trips.dolocationid]
    )
    zones = run_sql("SELECT locationid, borough FROM zones", data_dir).to_pydict()
    boroughs = dict(zip(*zones.values(), strict=True))

    communities = dict(values(queries.zone_communities(spark, data_dir)))
    result = brute_force.GraphPartition(weights, [communities[node] for node in ids])
    baseline = brute_force.GraphPartition(weights, [boroughs.get(node) for node in ids])
    assert list(communities) == ids
    assert all(
        communities[label] == label <= node for node, label in communities.items()
    )
    assert result.modularity() >= baseline.modularity()
    assert result.best_step() <= 0.001


def test_communities_recover_cliques_from_poor_initial_labels(spark):
    cliques = [range(start, start + 6) for start in (0, 6, 12)]
    edges = {(a, b): 5 for clique in cliques for a in clique for b in clique if a < b}
    edges |= {(0, 6): 1, (7, 12): 1}
    initial_labels = columns(
        spark, node=range(16), label=list("aaaabc" + "bbbbba" + "ccdd")
    )
    result = refine_communities(make_edges_df(spark, edges), initial_labels)
    assert group_nodes_by_label(result) == set(map(frozenset, cliques))


def assert_balanced(seed: np.ndarray, target: np.ndarray, fitted: np.ndarray) -> None:
    for axis in (0, 1):
        np.testing.assert_allclose(fitted.sum(axis), target.sum(axis), rtol=1e-8)
    factors = fitted / seed
    np.testing.assert_allclose(
        factors * factors[0, 0], np.outer(factors[:, 0], factors[0])
    )


def test_expected_flows_match_last_month_marginals(spark, sample_dir):
    trips = brute_force.clean_trips(sample_dir)
    route_cols = ["pulocationid", "dolocationid"]
    june_flows, prior_flows = (
        period_trips.groupby(route_cols).size().unstack(fill_value=0)
        for period_trips in (
            trips[trips.dropoff_month == 6],
            trips[trips.dropoff_month < 6],
        )
    )
    result = (
        queries.flow_matrix_balancing(spark, sample_dir)
        .toPandas()
        .set_index(route_cols)
        .unstack()
    )
    np.testing.assert_array_equal(result.june_trips, june_flows)
    np.testing.assert_array_equal(
        result.prior_trips, prior_flows.reindex_like(june_flows).fillna(0)
    )
    assert_balanced(
        result.prior_trips.values + 1, june_flows.values, result.expected_trips.values
    )


def test_balancing_with_one_dominant_cell(spark):
    seed = np.array([[400, 1, 2], [1, 3, 1]])
    target = np.array([[0, 5, 1], [9, 0, 30]])
    row, col = np.indices(seed.shape).reshape(2, -1)
    result = fit_marginals(
        columns(spark, row=row, col=col, seed=seed.ravel(), target=target.ravel())
    )
    fitted = [cell for _, _, cell in values(result, "row", "col", "fitted")]
    assert_balanced(seed, target, np.reshape(fitted, seed.shape))
