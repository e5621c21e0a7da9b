"""Queries on the friend graph."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators import friends, mutual, network, suggestions
from kithstar.sources.tables import read_table, read_tables
from kithstar.sources.text import join_array_columns


def drop_friendless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency rows with a non-empty friend list."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return join_array_columns(friends.drop_friendless(adjacency))


def select_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency rows of users who appear in a request."""
    adjacency, requests = read_tables(spark, data_dir, "adjacency", "pair_requests")
    return join_array_columns(
        friends.select_users(adjacency, friends.requested_users(requests))
    )


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edge, labelled with its unordered user pair."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return friends.friend_pairs(adjacency)


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who list each other, with the size of both friend lists."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return friends.reciprocal_pairs(adjacency)


def mutual_friends(
    spark: SparkSession, data_dir: str, user1: str = "0", user2: str = "4"
) -> DataFrame:
    """Return the mutual friends of two users who list each other."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return join_array_columns(mutual.mutual_friends(adjacency, user1, user2))


def mutual_friends_for_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each requested pair of friends."""
    adjacency, requests = read_tables(spark, data_dir, "adjacency", "pair_requests")
    return join_array_columns(mutual.mutual_friends_for_pairs(adjacency, requests))


def mutual_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mutual friends of each pair of friends."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return join_array_columns(mutual.mutual_friend_lists(adjacency))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each pair of friends."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return mutual.mutual_friend_counts(adjacency)


def top_mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend pairs by mutual friend count."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return mutual.top_mutual_friends(adjacency)


def closest_friends_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten friends by mutual friend count."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return mutual.closest_friends_per_user(adjacency)


def common_friends_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link type and the number of shared friend-list ids for each requested pair."""
    adjacency, requests = read_tables(spark, data_dir, "adjacency", "pair_requests")
    return mutual.common_friends_for_requests(adjacency, requests)


def request_connection_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of separation of each requested pair, up to three hops."""
    adjacency, requests = read_tables(spark, data_dir, "adjacency", "pair_requests")
    return network.request_connection_degree(adjacency, requests)


def people_you_may_know(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten non-friends by mutual friend count."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return suggestions.people_you_may_know(adjacency)


def friendship_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the strength of each friendship by friend-list overlap."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return network.friendship_overlap_scores(adjacency)


def user_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the friendship triangles that each user belongs to."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return network.user_triangles(adjacency)


def friend_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph's size, reciprocity and triangles in one row."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return network.friend_graph_summary(adjacency)


def friend_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree distribution: the number of users per friend count."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return network.friend_count_distribution(adjacency)
