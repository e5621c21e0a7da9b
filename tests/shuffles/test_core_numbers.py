"""Tests that k-core decomposition does not reshuffle friendship edges."""

from random import Random

from kithstar import schemas
from kithstar.graph.cohesion import user_core_numbers
from kithstar.session import BLOCK_ARCS_KEY
from tests.support import brute_force
from tests.support.datasets import frame, make_symmetric_adjacency
from tests.support.traffic import traffic


def test_iterations_do_not_shuffle_per_user_or_per_edge_rows(
    spark, as_if_large, configure, tmp_path
):
    configure({BLOCK_ARCS_KEY: "2000"})
    rng = Random(1)
    rows = make_symmetric_adjacency(
        rng.sample(range(rng.randint(20, 300)), 2) for _ in range(4000)
    )
    with traffic(spark, tmp_path) as shuffle_metrics:
        actual = dict(
            user_core_numbers(frame(spark, schemas.ADJACENCY_SCHEMA, rows)).collect()
        )
    assert actual == brute_force.core_numbers(brute_force.build_friend_graph(rows))
    assert shuffle_metrics.rows < 2 * len(rows)
