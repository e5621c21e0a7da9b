"""Tests that friend circles of non-hub users are computed with a single shuffle."""

from itertools import combinations, pairwise

from kithstar import schemas
from kithstar.graph.components import friend_circles
from kithstar.session import HUB_SIZE_KEY
from tests.support import brute_force
from tests.support.datasets import frame, make_symmetric_adjacency
from tests.support.traffic import traffic


def test_small_graphs_are_not_contracted(spark, as_if_large, configure, tmp_path):
    configure({HUB_SIZE_KEY: "900"})
    path_nodes = [100 + 7 * n % 30 for n in range(30)]
    rows = make_symmetric_adjacency(
        [
            *combinations(range(40), 2),
            *pairwise(path_nodes),
            *((0, node) for node in path_nodes),
        ]
    )
    with traffic(spark, tmp_path) as shuffle_metrics:
        circles = friend_circles(frame(spark, schemas.ADJACENCY_SCHEMA, rows)).collect()
    assert sorted(circles) == sorted(
        brute_force.ego_network_components(brute_force.build_friend_graph(rows))
    )
    assert shuffle_metrics.rows < 40 * 39 * 38
