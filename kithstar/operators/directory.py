"""Clean the business directory and extract attributes from its text fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.text import (
    split_categories,
    match_key,
    null_to_empty,
    postal_area,
    strip_padding,
)
from kithstar.operators.skew import skew_join

DETAIL_COLUMNS = ["full_address", "categories"]


def clean_businesses(businesses: DataFrame) -> DataFrame:
    """Drop rows with a null id, replace other nulls with empty strings and trim every field."""
    return businesses.filter(F.isnotnull("business_id")).select(
        *(
            strip_padding(null_to_empty(name)).alias(name)
            for name in ["business_id", *DETAIL_COLUMNS]
        )
    )


def deduplicate_businesses(businesses: DataFrame) -> DataFrame:
    """Return one cleaned row per business, keeping the smallest by address, then categories."""
    return (
        clean_businesses(businesses)
        .groupBy("business_id")
        .agg(F.min(F.struct(*DETAIL_COLUMNS)).alias("details"))
        .select("business_id", "details.*")
    )


def distinct_business_ids(businesses: DataFrame) -> DataFrame:
    """Return the distinct non-null `business_id` values, without trimming them."""
    return (
        businesses.filter(F.isnotnull("business_id")).select("business_id").distinct()
    )


def business_categories(businesses: DataFrame) -> DataFrame:
    """Return the distinct (business_id, category) pairs across all rows of each business."""
    exploded = businesses.select(
        "business_id", F.explode(split_categories("categories")).alias("item")
    )
    return (
        exploded.select("business_id", F.trim("item").alias("category"))
        .filter(F.isnotnull("business_id") & (F.col("category") != ""))
        .distinct()
    )


def business_areas(businesses: DataFrame) -> DataFrame:
    """Return each business's smallest (state_code, postcode); nulls if no address ends in one."""
    return (
        businesses.groupBy("business_id")
        .agg(F.min(postal_area("full_address")).alias("area"))
        .select(
            "business_id",
            F.substring_index("area", " ", 1).alias("state_code"),
            F.substring_index("area", " ", -1).alias("postcode"),
        )
    )


def duplicate_business_listings(businesses: DataFrame) -> DataFrame:
    """Find ids with the same address and categories, ignoring case, spacing and punctuation.

    Each id is mapped to its group's canonical (smallest) id, so the output is linear rather than
    quadratic in the group size.
    """
    dedup_keys = ["address_key", "category_key"]
    listings = (
        businesses.select(
            match_key("full_address").alias("address_key"),
            match_key("categories").alias("category_key"),
            strip_padding("business_id").alias("business_id"),
        )
        .filter(F.isnotnull("business_id") & (F.col("address_key") != ""))
        .distinct()
    )
    duplicate_groups = (
        listings.groupBy(*dedup_keys)
        .agg(F.min("business_id").alias("kept_id"), F.count("*").alias("id_count"))
        .filter(F.col("id_count") > 1)
    )
    return skew_join(listings, duplicate_groups, dedup_keys)
