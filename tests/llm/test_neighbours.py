"""Tests for nearest-neighbour search with one-bit quantization, checked against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kithstar.llm import neighbours, one_bit, queries
from kithstar.llm.vector_index import build_index
from tests.llm.support import table, with_placeholder_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def collect_ranked_neighbours(result_df):
    ranked = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(ranked[row.query_id]) + 1
        ranked[row.query_id].append((row.vec_id, row.score))
    return dict(ranked)


def recall_at_k(ranked, vectors, k):
    hits = 0
    for query_id, matches in ranked.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ids, reported = map(list, zip(*matches))
        assert (
            reported
            == sorted(reported, reverse=True)
            == pytest.approx(scores[ids], rel=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return hits / (k * len(ranked))


def brute_force_knn(rows, k):
    for i, (query_id, query) in enumerate(rows):
        candidates = [
            row for j, row in enumerate(rows) if j != i and len(row[1]) == len(query)
        ]
        scored = [
            (vec_id, float(np.dot(query, vector))) for vec_id, vector in candidates
        ]
        scored.sort(key=lambda pair: (-pair[1], pair[0] is None, pair[0] or 0))
        yield from (
            (query_id, rank, *pair) for rank, pair in enumerate(scored[:k], start=1)
        )


def test_recall_on_embeddings_table(spark, medium_data):
    rows = sorted(table(medium_data, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.nearest_embeddings(spark, medium_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    ranked = collect_ranked_neighbours(result_df)
    assert sorted(ranked) == [row["vec_id"] for row in rows if row["vec_id"] % 20 == 0]
    assert recall_at_k(ranked, np.array([row["embedding"] for row in rows]), 20) >= 0.98


def test_recall_on_uncentred_unnormalized_vectors_across_many_tiles(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(0.5, 1, (3000, 24)) * rng.lognormal(0, 1, (3000, 1))).astype(
        np.float32
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = build_index(df)
    query_df = df.filter("vec_id < 300")
    result_df = neighbours.nearest_neighbours(
        index, query_df, 10, tile_coordinates=2**13
    )
    assert (
        recall_at_k(collect_ranked_neighbours(result_df), vectors.astype(float), 10)
        >= 0.98
    )


def test_estimate_count_grows_subquadratically_on_clustered_data(spark):
    def count_estimates(size):
        rng = np.random.default_rng(size)
        vectors = rng.normal(size=(size, 4)) @ np.random.default_rng(0).normal(
            size=(4, 48)
        )
        vectors += rng.normal(0, 0.02, vectors.shape)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": list(vectors)})
        )
        n_estimates = spark.sparkContext.accumulator(0)
        query_df = df.filter("vec_id % 20 = 0")
        ranked = collect_ranked_neighbours(
            neighbours.nearest_neighbours(
                build_index(df), query_df, estimates=n_estimates
            )
        )
        assert len(ranked) == size // 20 and recall_at_k(ranked, vectors, 20) >= 0.98
        assert 0 < n_estimates.value < 0.2 * size * len(ranked)
        return n_estimates.value

    assert count_estimates(24_000) < 3 * count_estimates(12_000)


def test_estimates_are_unbiased_and_mostly_within_error_bounds():
    vectors = np.random.default_rng(5).normal(size=(2000, 64))
    query = np.ones(64) / 8
    rotation = one_bit.Rotation()
    assert rotation(vectors[:9]) @ rotation(vectors).T == pytest.approx(
        vectors[:9] @ vectors.T
    )
    codes, scale, std_error = one_bit.encode(rotation(vectors))
    assert codes.view(np.uint8).shape == (2000, one_bit.MIN_BITS // 8)

    [estimates] = (
        one_bit.approx_sign_inner_products(rotation(query[None]), codes) * scale
    )
    z_scores = (estimates - vectors @ query) / std_error
    assert abs(z_scores.mean()) < 0.1
    assert np.mean(np.abs(z_scores) < neighbours.CONFIDENCE) > 0.97
    upper_bounds = estimates + neighbours.CONFIDENCE * std_error
    assert np.mean(upper_bounds >= np.sort(vectors @ query)[-20]) < 0.2


def test_handles_edge_case_vectors_ids_ties_and_column_collisions(spark):
    valid = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 0.0]),
    ]
    valid += [(1, [-(2.0**127), 0.0]), (None, [2.0, 1.0]), (0, [0.5, -0.0]), (7, [4.0])]
    valid += [(20, [1.0] * 3), (21, [1.0, 2.0, 3.0])]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [*valid, *enumerate(invalid, start=10)]
    df = with_placeholder_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "vector", "score", "key"
    )
    actual = neighbours.nearest_neighbours(build_index(df), df, 5).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_knn(valid, 5))


def test_duplicate_vectors_are_searched_once_and_ties_break_by_lowest_id(spark):
    df = spark.createDataFrame(
        [(n, [0.3, 0.7, 0.1]) for n in range(400)], VECTORS_SCHEMA
    )
    n_estimates = spark.sparkContext.accumulator(0)
    ranked = collect_ranked_neighbours(
        neighbours.nearest_neighbours(build_index(df), df, 3, estimates=n_estimates)
    )
    assert [[vec_id for vec_id, _ in ranked[query_id]] for query_id in (1, 9)] == [
        [0, 2, 3],
        [0, 1, 2],
    ]
    assert (len(ranked), n_estimates.value) == (400, 3)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(build_index(df), df).collect() == []
