"""Queries on reviewers and the influence of friendships on their reviews."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators import reviewers, suggestions, word_of_mouth
from kithstar.sources.tables import read_table, read_tables


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each reviewer's activity and ratings against the same businesses' averages."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviewers.reviewer_profiles(reviews)


def friend_recommended_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unreviewed businesses by the number of friends who like them."""
    adjacency, reviews = read_tables(spark, data_dir, "adjacency", "reviews")
    return suggestions.friend_recommended_businesses(adjacency, reviews)


def friend_taste_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each friend pair's rating agreement on co-rated businesses."""
    adjacency, reviews = read_tables(spark, data_dir, "adjacency", "reviews")
    return reviewers.friend_taste_agreement(adjacency, reviews)


def top_friend_pairs_in_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend pairs by mutual friend count among Palo Alto reviewers."""
    tables = read_tables(spark, data_dir, "adjacency", "reviews", "businesses")
    return reviewers.top_friend_pairs_in_locality(*tables)


def review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses whose five-star reviews come from triangles of friends."""
    adjacency, reviews = read_tables(spark, data_dir, "adjacency", "reviews")
    return reviewers.review_rings(adjacency, reviews)


def reviews_after_a_friend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews written within thirty days after a friend's review of the same business."""
    adjacency, feed = read_tables(spark, data_dir, "adjacency", "review_feed")
    return word_of_mouth.reviews_after_a_friend(adjacency, feed)
