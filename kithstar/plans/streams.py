"""Streaming jobs that run until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.sources.scratch import scratch_path
from kithstar.sources.tables import read_table, stream_table, unpack_export
from kithstar.streaming import feed as feed_jobs
from kithstar.streaming import friends as friend_jobs
from kithstar.streaming import reviews as review_jobs
from kithstar.streaming.sinks import OutputConfig


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming review text files and store the deduplicated reviews."""
    input_path = unpack_export(spark, data_dir, "review_lines")
    return review_jobs.ingest_reviews(
        spark, input_path, _scratch_output(spark)
    ).finish()


def stream_top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten top-rated businesses as reviews arrive."""
    reviews = stream_table(spark, data_dir, "reviews")
    return review_jobs.top_rated_businesses(reviews, _scratch_output(spark)).finish()


def stream_locality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the review stream to businesses in Palo Alto."""
    reviews = stream_table(spark, data_dir, "reviews")
    businesses = read_table(spark, data_dir, "businesses")
    return review_jobs.locality_ratings(
        reviews, businesses, _scratch_output(spark)
    ).finish()


def stream_mutual_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer mutual-friend requests as they arrive."""
    requests = stream_table(spark, data_dir, "pair_requests")
    adjacency = read_table(spark, data_dir, "adjacency")
    return friend_jobs.mutual_friend_requests(
        requests, adjacency, _scratch_output(spark)
    ).finish()


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mean ratings as reviews are inserted, updated and deleted."""
    feed = stream_table(spark, data_dir, "review_feed")
    return feed_jobs.current_ratings(feed, _scratch_output(spark)).finish()


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each business's daily review count and mean rating, separating out late events."""
    feed = stream_table(spark, data_dir, "review_feed")
    return feed_jobs.daily_ratings(feed, _scratch_output(spark)).finish()


def stream_low_star_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for businesses that receive bursts of low-star reviews."""
    feed = stream_table(spark, data_dir, "review_feed")
    return feed_jobs.low_star_bursts(feed, _scratch_output(spark)).finish()


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming reviews per user."""
    feed = stream_table(spark, data_dir, "review_feed")
    return (
        feed_jobs.reviewer_sessions(feed, _scratch_output(spark))
        .finish()
        .drop("star_sum")
    )


def stream_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's friend count as friend lists change."""
    change_log = stream_table(spark, data_dir, "friend_changes")
    adjacency = read_table(spark, data_dir, "adjacency")
    return friend_jobs.friend_counts(
        change_log, adjacency, _scratch_output(spark)
    ).finish()


def stream_returned_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect friend additions that are reciprocated within a week."""
    change_log = stream_table(spark, data_dir, "friend_changes")
    return friend_jobs.returned_adds(change_log, _scratch_output(spark)).finish()


def _scratch_output(spark: SparkSession) -> OutputConfig:
    return OutputConfig(scratch_path(spark, "stream"))
