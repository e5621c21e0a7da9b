"""The star rating model's solver does not reshuffle the reviews on every iteration."""

from random import Random

import numpy as np
import pytest

from kithstar.learning.offsets import OffsetModel
from kithstar.session import BLOCK_ARCS_KEY
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_reviews_are_not_shuffled_every_iteration(
    spark, as_if_large, configure, tmp_path
):
    configure({BLOCK_ARCS_KEY: "1500"})
    rng = Random(1)
    rows = [
        (u, b, rng.randint(1, 5))
        for u in range(60)
        for b in rng.sample(range(60, 120), 30)
    ]
    reviews = frame(spark, "u bigint, b bigint, stars bigint", rows).selectExpr(
        "string(u) AS user_id", "string(b) AS business_id", "double(stars) AS stars"
    )
    with traffic(spark, tmp_path) as metrics:
        model = OffsetModel.fit(reviews, penalty=2, tolerance=1e-4)
        actual = {int(node[1:]): offset for node, offset in model.offsets.collect()}
    assert metrics.rows < 5 * len(rows)

    users, businesses, stars = np.array(rows).T
    design = np.eye(120)[users] + np.eye(120)[businesses]
    exact = np.linalg.solve(
        design.T @ design + 2 * np.eye(120), design.T @ (stars - stars.mean())
    )
    assert actual == pytest.approx(dict(enumerate(exact)), abs=3e-4)
