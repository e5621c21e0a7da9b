"""Approximate results stay within their error bounds of the exact values."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from kithstar import schemas
from kithstar.operators import estimates, lookalikes
from kithstar.plans import estimates as queries
from tests.support import brute_force
from tests.support.compare import run_reference_sql
from tests.support.datasets import frame, make_symmetric_adjacency, read_table_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def graph(data):
    return brute_force.build_friend_graph(read_table_rows(data, "adjacency"))


def test_distinct_reviewers(spark, data):
    expected = run_reference_sql(
        """SELECT business_id, count(*), count(DISTINCT user_id) FROM reviews
           WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL""",
        data,
    )
    assert sorted(queries.approx_distinct_reviewers(spark, data).collect()) == sorted(
        expected
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates_and_order(spark):
    reviews = spark.range(60_000).selectExpr(
        "'b' AS business_id", "string(id) AS user_id"
    )
    baseline, with_duplicates = (
        estimates.approx_distinct_reviewers(df).first().reviewer_estimate
        for df in (reviews.coalesce(1), reviews.union(reviews).repartition(5))
    )
    assert baseline == with_duplicates == pytest.approx(60_000, rel=0.05)


def test_audience_overlap(spark, data):
    audiences = run_reference_sql(
        """SELECT locality, list(DISTINCT user_id)
           FROM reviews JOIN business_localities USING (business_id)
           WHERE user_id IS NOT NULL GROUP BY ALL ORDER BY locality""",
        data,
    )
    expected = [
        (a, b, len({*users_a, *users_b}), len(set(users_a) & set(users_b)))
        for (a, users_a), (b, users_b) in combinations(audiences, 2)
    ]
    assert (
        sorted(queries.approx_locality_audience_overlap(spark, data).collect())
        == expected
    )


def test_audience_overlap_above_sketch_capacity(spark):
    ranges = [spark.range(start, start + 60_000) for start in (0, 40_000)]
    east, west = (
        users.selectExpr("'r' AS review_id", "string(id) AS user_id", "3d AS stars")
        for users in ranges
    )
    reviews = east.withColumn("business_id", F.lit("e")).union(
        west.withColumn("b", F.lit("w"))
    )
    businesses = frame(
        spark, schemas.BUSINESSES_SCHEMA, [("e", "east", ""), ("w", "west", "")]
    )
    localities = frame(spark, schemas.LOCALITIES_SCHEMA, [("east",), ("west",)])
    [actual] = estimates.approx_locality_audience_overlap(
        reviews, businesses, localities
    ).collect()
    assert actual[2:] != (100_000, 20_000)
    assert actual[2:] == pytest.approx((100_000, 20_000), abs=3000)


def test_similar_friend_lists_match_brute_force(spark):
    rng, friends = Random(2), {}
    for user in range(400):
        base_ids = Random(user // 8).sample(range(300), 5 + user // 8)
        sampled = rng.sample(
            base_ids, len(base_ids) - rng.randrange(len(base_ids) // 5 + 1)
        )
        friends[f"u{user}"] = {
            str(entry) for entry in sampled + rng.sample(range(300), user % 2)
        }
    expected = {
        (a, b): len(friends[a] & friends[b]) / len(friends[a] | friends[b])
        for a, b in combinations(
            sorted(user for user in friends if len(friends[user]) >= 5), 2
        )
    }
    expected = {pair: jaccard for pair, jaccard in expected.items() if jaccard >= 0.8}

    adjacency = frame(
        spark,
        schemas.ADJACENCY_SCHEMA,
        [(user, list(ids)) for user, ids in friends.items()],
    )
    actual = {
        row[:2]: row.jaccard
        for row in lookalikes.similar_friend_lists(adjacency).collect()
    }
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.99 * len(expected) > 500
    )
    assert all(pair in actual for pair, jaccard in expected.items() if jaccard == 1)


def test_popular_ids_yield_fewer_candidate_pairs_than_users(spark):
    rng = Random(1)
    popular_ids = [str(n) for n in range(60)]
    rows = [(f"u{user}", 8, rng.sample(popular_ids, 8)) for user in range(8000)]
    shards = frame(spark, "user_id string, size bigint, entries array<string>", rows)
    assert lookalikes.candidate_pairs(shards, 0.8, 0.002).count() < 8000


def test_lsh_band_size_grows_with_user_count_at_fixed_false_negative_rate(spark):
    rng = Random(1)
    popular_ids = [str(n) for n in range(24)]
    band_sizes = []
    for user_count in (10, 500, 20_000):
        rows = [
            (f"u{user}", 8, rng.sample(popular_ids, 8)) for user in range(user_count)
        ]
        shards = frame(
            spark, "user_id string, size bigint, entries array<string>", rows
        )
        band_size, num_bands = lookalikes.choose_lsh_params(shards, 0.8, 0.002)
        assert (
            (1 - 0.8**band_size) ** num_bands
            <= 0.002
            < (1 - 0.8**band_size) ** (num_bands - 1)
        )
        band_sizes.append(band_size)
    assert 8 == band_sizes[0] < band_sizes[1] < band_sizes[2]


def test_most_reviewed(spark, data):
    counts = Counter(
        row[2] for row in read_table_rows(data, "reviews") if row[2] is not None
    )
    total = counts.total()
    expected = [
        (business, n, total) for business, n in counts.items() if n >= 0.0005 * total
    ]
    assert sorted(queries.approx_most_reviewed(spark, data).collect()) == sorted(
        expected
    )


def test_most_reviewed_above_sketch_capacity(spark):
    row_id = F.col("id")
    business = F.when(row_id % 10 == 0, row_id % 2000).when(
        row_id % 10 == 1, row_id % 2600
    )
    business_id = business.otherwise(row_id).cast("string").alias("business_id")
    actual = estimates.approx_most_reviewed(
        spark.range(400_000).select(business_id)
    ).collect()
    assert {row.business_id for row in actual} == {str(n) for n in range(0, 2000, 10)}
    assert all(
        200 <= row.review_estimate <= 240 and row.total_reviews == 400_000
        for row in actual
    )


def test_rating_quantiles(spark, data):
    statement = """SELECT category, list(avg_stars)
                   FROM business_categories JOIN means USING (business_id) GROUP BY ALL"""
    means = dict(run_reference_sql(statement, data))
    actual = queries.approx_rating_quantiles(spark, data).collect()
    assert sorted(row.category for row in actual) == sorted(means)
    for category, count, *quantiles in actual:
        assert count == len(means[category])
        for level, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert value in means[category]
            assert (
                sum(mean < value for mean in means[category]) <= (level + 0.01) * count
            )
            assert (
                sum(mean <= value for mean in means[category]) >= (level - 0.01) * count
            )


def test_two_hop_reach(spark, data, graph):
    actual = queries.approx_two_hop_reach(spark, data).collect()
    assert {user: count for user, count, _ in actual} == {
        u: len(f) for u, f in graph.items()
    }
    for user, _, estimate in actual:
        reach = len(
            graph[user].union(*(graph[friend] for friend in graph[user])) - {user}
        )
        assert estimate == pytest.approx(reach, rel=0.1)


def test_separation_profile(spark, data, graph):
    counts = Counter(
        d for user in graph for d in brute_force.bfs_distances(graph, user).values()
    )
    expected = {
        hops: sum(counts[d] for d in range(1, hops + 1)) / 2 for hops in range(1, 7)
    }
    actual = dict(sorted(queries.approx_separation_profile(spark, data).collect()))
    assert actual == pytest.approx(expected, rel=0.1)
    assert list(actual.values()) == sorted(actual.values())


def test_triangle_count(spark, data, graph):
    triangles = sum(len(graph[a] & graph[b]) for a in graph for b in graph[a]) / 6
    friendships, estimate, mean_common = queries.approx_triangle_count(
        spark, data
    ).first()
    assert friendships == sum(map(len, graph.values())) / 2
    assert estimate == pytest.approx(triangles, rel=0.05)
    assert mean_common == pytest.approx(3 * estimate / friendships)


def test_triangle_count_uses_sampling_on_large_graph(spark):
    pairs = [
        pair for n in range(0, 40_000, 5) for pair in combinations(range(n, n + 5), 2)
    ]
    actual = estimates.approx_triangle_count(
        frame(spark, schemas.ADJACENCY_SCHEMA, make_symmetric_adjacency(pairs))
    )
    assert 0 < abs(actual.first().triangle_estimate - 80_000) <= 4_000


def test_triangle_count_samples_more_when_triangles_are_rare(spark):
    pairs = [*combinations("abcde", 2), *((n, n + 1) for n in range(60_000))]
    actual = estimates.approx_triangle_count(
        frame(spark, schemas.ADJACENCY_SCHEMA, make_symmetric_adjacency(pairs))
    )
    assert actual.first().triangle_estimate == 10
