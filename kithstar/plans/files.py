"""File-to-file batch jobs over the dataset's text exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.jobs import friends, ratings, transfer
from kithstar.sources.scratch import scratch_path
from kithstar.sources.tables import read_table, read_tables, table_path, unpack_export
from kithstar.sources.text import join_array_columns


def mutual_friends_job(
    spark: SparkSession, data_dir: str, user1: str = "0", user2: str = "4"
) -> DataFrame:
    """Read friend-list text files and write the mutual friends of two users."""
    input_path = unpack_export(spark, data_dir, "adjacency_lines")
    output_path = scratch_path(spark, "mutual_friends")
    return join_array_columns(
        friends.mutual_friends_job(spark, input_path, output_path, user1, user2)
    )


def mutual_friends_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read friend-list text files and write the mutual friends of all requested pairs."""
    input_path = unpack_export(spark, data_dir, "adjacency_lines")
    requests_path = table_path(data_dir, "pair_requests")
    output_path = scratch_path(spark, "mutual_friends")
    return join_array_columns(
        friends.mutual_friends_batch_job(spark, input_path, requests_path, output_path)
    )


def top_mutual_friend_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read friend-list text files and write the top ten pairs by mutual friend count."""
    input_path = unpack_export(spark, data_dir, "adjacency_lines")
    return friends.top_mutual_friend_pairs_job(
        spark, input_path, scratch_path(spark, "top_pairs")
    )


def top_rated_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text exports and write the ten top-rated businesses with their details."""
    output_paths = scratch_path(spark, "ranking"), scratch_path(spark, "top_rated")
    return ratings.top_rated_businesses_job(
        spark, *_unpack_rating_inputs(spark, data_dir), *output_paths
    )


def locality_user_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text exports and write the user and star rating of every review in Palo Alto."""
    output_path = scratch_path(spark, "user_ratings")
    return ratings.locality_user_ratings_job(
        spark, *_unpack_rating_inputs(spark, data_dir), output_path
    )


def top_rated_in_locality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read text exports and write the ten top-rated businesses in Palo Alto with their details."""
    output_path = scratch_path(spark, "top_rated")
    return ratings.top_rated_in_locality_job(
        spark, *_unpack_rating_inputs(spark, data_dir), output_path
    )


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load friend-list text files into a typed table."""
    input_path = unpack_export(spark, data_dir, "adjacency_lines")
    adjacency = transfer.load_adjacency(
        spark, input_path, scratch_path(spark, "adjacency")
    )
    return join_array_columns(
        adjacency.withColumn("entry_count", F.array_size("friends").cast("long"))
    )


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load review text files into a typed table and quarantine malformed lines."""
    output_paths = scratch_path(spark, "reviews"), scratch_path(spark, "quarantine")
    return transfer.load_reviews(
        spark, unpack_export(spark, data_dir, "review_lines"), *output_paths
    )


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load business text files into a typed table and quarantine malformed lines."""
    input_path = unpack_export(spark, data_dir, "business_lines")
    output_paths = scratch_path(spark, "businesses"), scratch_path(spark, "quarantine")
    return transfer.load_businesses(spark, input_path, *output_paths)


def save_and_reload_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each business's mean rating as tab-separated text and read it back."""
    reviews = read_table(spark, data_dir, "reviews")
    return transfer.save_ratings(reviews, scratch_path(spark, "ratings"))


def export_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged friend lists in the text format that the friend jobs read."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return transfer.export_friend_lists(adjacency, scratch_path(spark, "friend_lists"))


def reviews_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews of all listed localities, partitioned by locality."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "localities")
    return transfer.store_reviews_by_locality(
        *tables, scratch_path(spark, "reviews_by_locality")
    )


def _unpack_rating_inputs(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        unpack_export(spark, data_dir, name)
        for name in ("review_lines", "business_lines")
    ]
