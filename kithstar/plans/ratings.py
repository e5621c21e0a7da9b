"""Queries on the business directory and its ratings."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators import (
    changes,
    directory,
    localities,
    ranking,
    ratings,
    suggestions,
)
from kithstar.sources.tables import read_table, read_tables


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the business id and star rating of each review."""
    reviews = read_table(spark, data_dir, "reviews")
    return ratings.project_ratings(reviews, "business_id")


def average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count and mean rating of each reviewed business."""
    reviews = read_table(spark, data_dir, "reviews")
    return ratings.average_rating(reviews)


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean rating, sorted by business id."""
    reviews = read_table(spark, data_dir, "reviews")
    return ranking.order_by_key(ratings.average_rating(reviews), "business_id")


def top_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest mean ratings."""
    reviews = read_table(spark, data_dir, "reviews")
    return ratings.top_ratings(ratings.average_rating(reviews))


def clean_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim every field of the business directory."""
    businesses = read_table(spark, data_dir, "businesses")
    return directory.clean_businesses(businesses)


def unique_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the directory to one trimmed row per business."""
    businesses = read_table(spark, data_dir, "businesses")
    return directory.deduplicate_businesses(businesses)


def attach_business_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rated business's mean rating with its address and categories."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return ratings.attach_business_details(ratings.average_rating(reviews), businesses)


def top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses, with address and categories."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return ratings.top_rated_businesses(reviews, businesses)


def businesses_in_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business located in Palo Alto, with its matching address."""
    businesses = read_table(spark, data_dir, "businesses")
    return localities.local_addresses(businesses)


def distinct_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct business ids in the directory."""
    businesses = read_table(spark, data_dir, "businesses")
    return directory.distinct_business_ids(businesses)


def reviews_of_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter reviews to businesses listed in the directory."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return localities.reviews_of_businesses(reviews, businesses)


def locality_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and star rating of every review in Palo Alto."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return localities.locality_user_ratings(reviews, businesses)


def top_rated_in_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses in Palo Alto, with address and categories."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return localities.top_rated_in_locality(reviews, businesses)


def top_rated_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses per category."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return ratings.top_rated_per_category(reviews, businesses)


def top_rated_per_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated businesses in each listed locality."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "localities")
    return localities.top_rated_per_locality(*tables)


def locality_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by locality and category, with subtotals for each."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "localities")
    return localities.locality_category_ratings(*tables)


def postal_area_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ratings by postcode, by state and overall."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return ratings.postal_area_ratings(reviews, businesses)


def weighted_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by weighted rating, which discounts low review counts."""
    reviews = read_table(spark, data_dir, "reviews")
    return ratings.weighted_top_businesses(reviews)


def business_star_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's star histogram, median and deviation."""
    reviews = read_table(spark, data_dir, "reviews")
    return ratings.business_star_profile(reviews)


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar businesses for each business, by reviewer overlap."""
    reviews = read_table(spark, data_dir, "reviews")
    return suggestions.similar_businesses(reviews)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly rating and running mean."""
    feed = read_table(spark, data_dir, "review_feed")
    return changes.monthly_rating_trend(feed)
