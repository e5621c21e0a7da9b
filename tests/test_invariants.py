"""Test consistency between operators and invariance under equivalent inputs."""

import pytest
from pyspark.sql import functions as F

from kithstar.operators import localities, mutual, ratings
from kithstar.plans import streams
from kithstar.sources.tables import read_table, read_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def adjacency(spark, awkward_data):
    return read_table(spark, awkward_data, "adjacency")


def test_mutual_friend_counts_match_list_lengths(adjacency):
    lengths = [
        (a, b, len(ids))
        for a, b, ids in mutual.mutual_friend_lists(adjacency).collect()
    ]
    assert_rows_equal(mutual.mutual_friend_counts(adjacency), lengths)


def test_single_pair_query_is_symmetric_and_matches_all_pairs(adjacency):
    rows = mutual.mutual_friend_lists(adjacency).collect()
    self_loop_row = next(
        row for row in rows if {row.user_a, row.user_b} & set(row.mutual_friends)
    )
    no_mutual_friends_row = next(row for row in rows if not row.mutual_friends)
    for row in (self_loop_row, no_mutual_friends_row):
        assert mutual.mutual_friends(adjacency, row.user_a, row.user_b).collect() == [
            row
        ]
        assert mutual.mutual_friends(adjacency, row.user_b, row.user_a).collect() == [
            row
        ]


@pytest.mark.parametrize("k", [0, 1, 40])
def test_pruned_top_pairs_match_unpruned_ranking(adjacency, k):
    expected = mutual.top_pairs(mutual.mutual_friend_counts(adjacency), k)
    assert mutual.top_mutual_friends(adjacency, k).collect() == expected.collect()


def test_split_and_duplicate_adjacency_rows_do_not_change_result(adjacency):
    exploded = adjacency.select("user_id", F.explode("friends").alias("entry"))
    split_adjacency = exploded.select("user_id", F.array("entry").alias("friends"))
    actual = mutual.mutual_friend_lists(
        split_adjacency.union(split_adjacency).repartition(5)
    )
    assert_rows_equal(actual, mutual.mutual_friend_lists(adjacency).collect())


@pytest.mark.parametrize(
    "operator",
    [
        ratings.top_rated_businesses,
        localities.locality_user_ratings,
        localities.top_rated_in_locality,
    ],
)
def test_duplicate_business_rows_do_not_change_result_or_order(
    spark, awkward_data, operator
):
    reviews, businesses = read_tables(spark, awkward_data, "reviews", "businesses")
    actual = operator(reviews.repartition(3), businesses.union(businesses))
    assert actual.collect() == operator(reviews, businesses).collect()


def test_table_path_must_exist_and_may_be_a_directory(spark, awkward_data, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_top_rated_businesses(spark, str(tmp_path))
    reviews = read_table(spark, awkward_data, "reviews")
    reviews.repartition(3).write.parquet(str(tmp_path / "reviews.parquet"))
    actual = streams.stream_top_rated_businesses(spark, str(tmp_path))
    assert_matches_sql(actual, "stream_top_rated_businesses", awkward_data)
