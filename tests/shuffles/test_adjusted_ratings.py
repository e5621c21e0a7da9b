"""Tests that rating bias adjustment shuffles each review a constant number of times."""

from random import Random

import numpy as np
import pytest

from kithstar import schemas
from kithstar.learning.offsets import bias_adjusted_ratings
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_reviews_are_not_reshuffled_each_iteration(spark, as_if_large, tmp_path):
    rng = Random(1)
    pairs = [
        (user, business) for user in range(60) for business in rng.sample(range(60), 30)
    ]
    rows = [
        ("r", str(user), str(business), rng.uniform(1, 5)) for user, business in pairs
    ]
    with traffic(spark, tmp_path) as shuffle_metrics:
        ratings = bias_adjusted_ratings(
            frame(spark, schemas.REVIEWS_SCHEMA, rows)
        ).collect()
    assert sum(row.review_count for row in ratings) == len(rows)
    assert shuffle_metrics.rows < 5 * len(rows)


def test_reviews_are_shuffled_in_batches_and_skewed_ratings_match_exact_solution(
    spark, as_if_large, tmp_path
):
    rng = Random(2)
    pairs = [(u, b) for u in range(80) for b in rng.sample(range(80, 160), 40)]
    hot_key_pairs = [(u, 80) for u in range(80)] * 150
    rows = [("r", str(u), str(b), rng.uniform(1, 5)) for u, b in pairs + hot_key_pairs]
    with traffic(spark, tmp_path) as shuffle_metrics:
        ratings = bias_adjusted_ratings(
            frame(spark, schemas.REVIEWS_SCHEMA, rows)
        ).collect()
    assert shuffle_metrics.rows < 2.5 * len(pairs)

    design = np.eye(160)[pairs + hot_key_pairs].sum(axis=1)
    stars = np.array([row[3] for row in rows])
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(160), design.T @ (stars - stars.mean())
    )
    expected = {str(b): stars.mean() + biases[b] for b in range(80, 160)}
    assert {r.business_id: r.adjusted_stars for r in ratings} == pytest.approx(
        expected, rel=1e-3
    )
