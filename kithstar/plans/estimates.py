"""Approximate queries that trade a bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.graph import betweenness, separation
from kithstar.operators import estimates, lookalikes
from kithstar.sources.tables import read_table, read_tables


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per business."""
    reviews = read_table(spark, data_dir, "reviews")
    return estimates.approx_distinct_reviewers(reviews)


def approx_locality_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of localities."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "localities")
    return estimates.approx_locality_audience_overlap(*tables)


def approx_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: businesses with a large share of all reviews."""
    reviews = read_table(spark, data_dir, "reviews")
    return estimates.approx_most_reviewed(reviews)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the mean business rating per category."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return estimates.approx_rating_quantiles(reviews, businesses)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return separation.approx_two_hop_reach(adjacency)


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles in the friend graph."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return estimates.approx_triangle_count(adjacency)


def approx_similar_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with near-duplicate friend lists, with no false negatives."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return lookalikes.similar_friend_lists(adjacency)


def approx_separation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of user pairs within one to six hops."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return separation.approx_separation_profile(adjacency)


def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's betweenness centrality."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return betweenness.approx_betweenness(adjacency)
