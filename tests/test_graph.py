"""Test the iterative graph algorithms against brute-force reference implementations."""

from itertools import combinations, pairwise
from random import Random

import pytest

from kithstar import schemas
from kithstar.graph import (
    betweenness,
    cliques,
    cohesion,
    components,
    separation,
    strong_groups,
)
from kithstar.graph.numbering import NumberedGraph
from tests.support import brute_force
from tests.support.answers import parametrize_queries
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.datasets import frame, make_symmetric_adjacency

DATASETS = "small_data", "awkward_data"


def test_users_are_numbered_in_id_order_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = sorted(map(str, range(60)))
    graph = NumberedGraph.of_links(
        frame(spark, schemas.ADJACENCY_SCHEMA, [(user, []) for user in ids])
    )
    assert_rows_equal(graph.nodes.frame, enumerate(ids))


def test_long_chain_is_one_component(spark):
    chain = frame(
        spark,
        schemas.ADJACENCY_SCHEMA,
        make_symmetric_adjacency(pairwise(range(2, 300))),
    )
    assert_rows_equal(
        components.friend_components(chain),
        [(str(n), "10", 298) for n in range(2, 300)],
    )


def test_cycles_linked_in_one_direction_are_separate_strong_components(spark):
    cycles = [range(0, 12), range(12, 15), range(15, 19), range(19, 22)]
    edges = [edge for cycle in cycles for edge in pairwise([*cycle, cycle[0]])]
    edges += [(3, 12), (13, 30), (30, 31), (31, 15), (16, 19), (20, 32), (33, 0)]
    rows = [(str(a), [str(b)]) for a, b in edges]
    actual = strong_groups.strongly_connected_groups(
        frame(spark, schemas.ADJACENCY_SCHEMA, rows)
    )
    assert_rows_equal(
        actual, brute_force.connected_components(brute_force.build_link_graph(rows))
    )


@pytest.mark.parametrize(
    "start, expected", [("alone", [("alone", 0, None)]), ("ghost", [])]
)
def test_separation_from_isolated_or_unknown_user(spark, start, expected):
    adjacency = frame(
        spark,
        schemas.ADJACENCY_SCHEMA,
        [("alone", ["1", "ghost"]), *make_symmetric_adjacency([(1, 2)])],
    )
    assert_rows_equal(separation.degrees_of_separation(adjacency, start), expected)


def test_core_numbers_of_long_chain(spark):
    rows = make_symmetric_adjacency([*pairwise(range(3000)), (0, 2)])
    actual = cohesion.user_core_numbers(frame(spark, schemas.ADJACENCY_SCHEMA, rows))
    assert_rows_equal(actual, [(str(n), 2 if n < 3 else 1) for n in range(3000)])


def test_k_core_peeling_handles_long_cascades_without_grouped_map(spark):
    cycle = [*range(60), 0]
    bridge = [0, *range(60, 101)]
    tail = [30, *range(200, 300)]
    pairs = [
        *pairwise(cycle),
        *pairwise(bridge),
        *pairwise(tail),
        *combinations(range(100, 105), 2),
    ]
    rows = make_symmetric_adjacency(pairs)
    actual = cohesion.user_core_numbers(frame(spark, schemas.ADJACENCY_SCHEMA, rows))
    assert "FlatMapGroups" not in get_physical_plan(actual)
    assert_rows_equal(
        actual, brute_force.core_numbers(brute_force.build_friend_graph(rows)).items()
    )


def test_cliques_in_dense_random_graph(spark):
    rng = Random(3)
    rows = make_symmetric_adjacency(
        pair for pair in combinations(range(24), 2) if rng.random() < 0.6
    )
    expected = brute_force.maximal_cliques(brute_force.build_friend_graph(rows), 3)
    actual = cliques.friend_cliques(
        frame(spark, schemas.ADJACENCY_SCHEMA, rows), min_size=3
    )
    assert_rows_equal(actual, [(members, len(members)) for members in expected])


def make_clique_rows(members):
    return [(user, members) for user in members]


def assert_betweenness_close(rows, graph):
    estimates = dict(rows)
    exact = brute_force.betweenness(graph)
    assert estimates.keys() == exact.keys()
    for user, value in exact.items():
        assert abs(estimates[user] - value) <= (0.01 + 0.2 * value if value else 0)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.05)


@parametrize_queries("approx_betweenness", *DATASETS)
def test_betweenness(answer):
    assert_betweenness_close(answer.rows, answer.friends())


@pytest.mark.parametrize(
    "pairs",
    [
        [(n, f"{n}:{leaf}") for n in range(200) for leaf in range(1 + n % 7)],
        list(combinations(range(12), 2))[1:],
    ],
    ids=["many islands", "all but two are friends"],
)
def test_betweenness_when_few_pairs_have_intermediate_nodes(spark, pairs):
    rows = make_symmetric_adjacency(pairs)
    actual = betweenness.approx_betweenness(
        frame(spark, schemas.ADJACENCY_SCHEMA, rows)
    )
    assert_betweenness_close(actual.collect(), brute_force.build_friend_graph(rows))


def test_betweenness_in_large_complete_graph_missing_one_edge(spark):
    ids = [str(n) for n in range(400)]
    rows = [(user, ids[2:] if user in ids[:2] else ids) for user in ids]
    actual = dict(
        betweenness.approx_betweenness(
            frame(spark, schemas.ADJACENCY_SCHEMA, rows)
        ).collect()
    )
    assert actual["0"] == actual["1"] == 0
    assert sum(actual.values()) == pytest.approx(2 / (399 * 398))


def test_betweenness_when_both_endpoints_reach_hubs(spark, as_if_large):
    rng = Random(5)
    pairs = [
        (n, f"hub{hub}") for n in range(90) for hub in rng.sample(range(6), 1 + n % 2)
    ]
    rows = make_symmetric_adjacency(
        [*pairs, ("hub0", "hub1"), *(rng.sample(range(110), 2) for _ in range(60))]
    )
    actual = betweenness.approx_betweenness(
        frame(spark, schemas.ADJACENCY_SCHEMA, rows), samples=10_000
    )
    assert_betweenness_close(actual.collect(), brute_force.build_friend_graph(rows))
