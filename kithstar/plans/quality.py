"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from kithstar.operators import directory, quality
from kithstar.sources.tables import read_table, read_tables


def input_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of the three text exports by issue type."""
    tables = read_tables(
        spark, data_dir, "adjacency_lines", "review_lines", "business_lines"
    )
    return quality.input_line_report(*tables)


def friend_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's duplicate, unknown, unreciprocated and self-referencing entries."""
    adjacency = read_table(spark, data_dir, "adjacency")
    return quality.friend_list_audit(adjacency)


def unmatched_review_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviewed business ids missing from the directory, with the likely cause."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    return quality.unmatched_review_businesses(reviews, businesses)


def duplicate_business_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses listed in the directory under multiple ids."""
    businesses = read_table(spark, data_dir, "businesses")
    return directory.duplicate_business_listings(businesses)
