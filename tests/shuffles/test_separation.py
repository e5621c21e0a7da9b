"""The separation profile of a large graph shuffles only the sketch registers it needs."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from kithstar import schemas
from kithstar.graph import separation, surroundings
from kithstar.session import BLOCK_ARCS_KEY
from tests.support.datasets import frame, make_symmetric_adjacency
from tests.support.traffic import traffic


def social_graph(spark):
    """Build a random friendship graph with a hub, a long path and a disconnected clique."""
    rng = Random(1)
    pairs = [rng.sample(range(3000), 2) for _ in range(9000)] + [
        (0, n) for n in range(1, 300)
    ]
    pairs += [*pairwise(range(2999, 3020)), *combinations(range(4000, 4010), 2)]
    return frame(spark, schemas.ADJACENCY_SCHEMA, make_symmetric_adjacency(pairs))


def collect_separation_profile(adjacency):
    return dict(separation.approx_separation_profile(adjacency).collect())


def test_register_pruning_reduces_shuffle_bytes(
    spark, as_if_large, monkeypatch, tmp_path
):
    with traffic(spark, tmp_path) as baseline_metrics:
        expected = collect_separation_profile(social_graph(spark))
    monkeypatch.setattr(separation, "_FEW_FRIENDSHIPS", 0)
    with traffic(spark, tmp_path) as pruned_metrics:
        actual = collect_separation_profile(social_graph(spark))
    assert actual == pytest.approx(expected, rel=0.02)
    assert pruned_metrics.bytes < baseline_metrics.bytes / 2


def test_register_floors_and_block_size_do_not_change_estimates(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(separation, "_FEW_FRIENDSHIPS", 0)
    with monkeypatch.context() as patch:
        patch.setattr(
            surroundings, "_centre_sketches", lambda *_: np.zeros((8, 1024), np.uint8)
        )
        without_floors = collect_separation_profile(social_graph(spark))
    configure({BLOCK_ARCS_KEY: "40000"})
    assert collect_separation_profile(social_graph(spark)) == without_floors


def test_handles_blocks_without_intra_block_messages(spark, configure, monkeypatch):
    monkeypatch.setattr(separation, "_FEW_FRIENDSHIPS", 0)
    configure({BLOCK_ARCS_KEY: "30"})
    chain = frame(
        spark, schemas.ADJACENCY_SCHEMA, make_symmetric_adjacency(pairwise("abcde"))
    )
    assert collect_separation_profile(chain) == {1: 4, 2: 7, 3: 9, 4: 10, 5: 10, 6: 10}
