"""Test two-hop rankings of nodes with many hubs for cost and agreement with all-pairs results."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithstar.functions.subsets import MAX_ELEMENTS, subset_count, with_subsets
from kithstar.operators import shortlists, suggestions, two_hop
from kithstar.operators.two_hop import PathRanking, top_two_hop
from kithstar.session import HUB_SIZE_KEY
from kithstar.sources.scratch import save
from tests.support.compare import assert_rows_equal
from tests.support.datasets import frame

K = 10


def compute_overlap_matrix(edges):
    nodes, hubs = np.array(edges).T
    incidence = np.zeros((nodes.max() + 1, hubs.max() + 1))
    incidence[nodes, hubs] = 1
    return (incidence @ incidence.T).astype(int)


def rank_by_path_count(spark, rows):
    edges = frame(spark, "source bigint, via bigint", rows)
    ranking = PathRanking(K, F.col("paths"), F.asc("target"), skip_self=True)
    return top_two_hop(edges, edges.selectExpr("via", "source AS target"), ranking)


@pytest.fixture
def rows_made(monkeypatch):
    """Record, for each ranking, how many rows are fed into or read from shortlists."""
    row_counts = []

    def record_row_count(df):
        table = save(df)
        row_counts[-1] += table.rows
        return table.frame

    def shortlisted_spy(sources, edges, select_top_k, score):
        def select_top_k_spy(candidates, group):
            return select_top_k(record_row_count(candidates), group)

        row_counts.append(0)
        return record_row_count(
            shortlists.shortlisted(sources, edges, select_top_k_spy, score)
        )

    monkeypatch.setattr(two_hop, "shortlisted", shortlisted_spy)
    return row_counts


def test_subsets_within_size_limits(spark):
    limits = [(1, 1, 1), (5, 1, 8), (9, 6, 9), (7, 3, 4), (3, 4, 5)]
    limits += [(MAX_ELEMENTS, 1, 2), (MAX_ELEMENTS, MAX_ELEMENTS - 1, MAX_ELEMENTS)]
    cases = [
        (n, [*range(size)][::-1], low, high)
        for n, (size, low, high) in enumerate(limits)
    ]
    df = spark.createDataFrame(cases, "n int, values array<int>, low int, high int")
    expected = {
        n: [
            list(subset)
            for size in range(low, high + 1)
            for subset in combinations(values[::-1], size)
        ]
        for n, values, low, high in cases
    }
    size_bounds = F.col("low"), F.col("high")
    actual = with_subsets(df, "values", *size_bounds, "subset").select("n", "subset")
    assert_rows_equal(actual, [(n, subset) for n in expected for subset in expected[n]])
    counts = df.select("n", subset_count("values", *size_bounds))
    assert dict(counts.collect()) == {
        n: len(subsets) for n, subsets in expected.items()
    }


@pytest.mark.parametrize("hubs_each", [6, 9])
def test_shortlist_row_count_scales_linearly_with_users(
    spark, configure, rows_made, hubs_each
):
    configure({HUB_SIZE_KEY: "100"})
    for user_count in (1500, 3000):
        hubs_by_user = (
            Random(user).sample(range(24), hubs_each) for user in range(user_count)
        )
        rank_by_path_count(
            spark,
            [(user, hub) for user, hubs in enumerate(hubs_by_user) for hub in hubs],
        )
    assert rows_made[1] < 2.2 * rows_made[0] and rows_made[1] < 500 * 3000


def test_ranking_is_exact_across_node_degrees(spark, configure):
    configure({HUB_SIZE_KEY: "75"})
    rng = Random(0)
    degrees = [*rng.choices(range(1, 13), k=420), *[68] * 80]
    hubs_by_user = [
        rng.sample(range(18 if degree < 18 else 70), degree) for degree in degrees
    ]
    hubs_by_user += [hubs_by_user[-1]] * 15 + [range(11)] * 15
    rows = [(user, hub) for user, hubs in enumerate(hubs_by_user) for hub in hubs]

    overlap = compute_overlap_matrix(rows)
    np.fill_diagonal(overlap, 0)
    top_targets = np.argsort(-overlap, kind="stable")[:, :K].tolist()
    expected = [
        (source, rank, target, int(overlap[source, target]))
        for source, targets in enumerate(top_targets)
        for rank, target in enumerate(targets, 1)
    ]
    assert_rows_equal(rank_by_path_count(spark, rows).drop("score"), expected)


def test_business_with_few_reviewers_can_rank_first_despite_small_overlap(
    spark, configure
):
    configure({HUB_SIZE_KEY: "30"})
    rng = Random(1)
    rows = [
        (n, user)
        for n in range(300)
        for user in rng.sample(range(20), rng.randint(1, 14))
    ]
    overlap = compute_overlap_matrix(rows)
    jaccard = overlap / (overlap.diagonal() + overlap.diagonal()[:, None] - overlap)
    expected = []
    for source in range(300):
        targets = [
            target
            for target in range(300)
            if target != source and overlap[source, target] >= 2
        ]
        targets.sort(key=lambda target: (jaccard[source, target], target), reverse=True)
        expected += [
            (f"{source:03}", rank, f"{target:03}")
            for rank, target in enumerate(targets[:4], 1)
        ]

    review_rows = [(f"{business:03}", f"u{user}", 3.0) for business, user in rows]
    reviews = frame(
        spark, "business_id string, user_id string, stars double", review_rows
    )
    actual = suggestions.similar_businesses(reviews, k=4)
    assert_rows_equal(actual.select("business_id", "place", "similar_id"), expected)
