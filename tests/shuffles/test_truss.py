"""K-truss peeling does not reprocess triangles that have already been removed."""

from itertools import combinations
from random import Random

import pytest

from kithstar import schemas
from kithstar.graph.cohesion import mutual_friend_truss
from kithstar.session import BROADCAST_ROWS_KEY
from tests.support import brute_force
from tests.support.datasets import frame, make_symmetric_adjacency
from tests.support.traffic import traffic


@pytest.mark.parametrize("broadcast_rows", ["0", "500"])
def test_removed_triangles_are_not_reshuffled(
    spark, as_if_large, configure, tmp_path, broadcast_rows
):
    configure({BROADCAST_ROWS_KEY: broadcast_rows})
    triangle_edges = [
        pair for n in range(100, 3100, 3) for pair in combinations(range(n, n + 3), 2)
    ]
    rng = Random(11)
    random_edges = [
        (a, b) for a, b in combinations(range(40), 2) if rng.random() < 0.36 or b < 6
    ]
    rows = make_symmetric_adjacency(triangle_edges + random_edges)
    with traffic(spark, tmp_path) as metrics:
        actual = mutual_friend_truss(
            frame(spark, schemas.ADJACENCY_SCHEMA, rows)
        ).collect()
    assert sorted(actual) == sorted(
        brute_force.k_truss(brute_force.build_friend_graph(rows), 3)
    )
    assert metrics.rows < 14 * len(rows)
