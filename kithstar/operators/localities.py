"""Businesses, reviews and ratings by locality.

A business belongs to a locality if any of its addresses contains the locality name, ignoring case.
Street names can therefore match too. Business ids are matched exactly here, without trimming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.text import contains_ignore_case
from kithstar.operators import directory, ratings
from kithstar.operators.ranking import DEFAULT_K, order_by_key, top_k_per_group
from kithstar.operators.skew import semi_join, skew_join
from kithstar.sources.scratch import save

DEFAULT_LOCALITY = "palo alto"

# Length of the name prefix used as the join key when matching many localities to addresses.
_NAME_PREFIX_LENGTH = 6


def businesses_in_locality(
    businesses: DataFrame, locality: str = DEFAULT_LOCALITY
) -> DataFrame:
    """Return the directory rows whose address contains the locality name."""
    return businesses.filter(
        F.isnotnull("business_id") & contains_ignore_case("full_address", locality)
    )


def local_addresses(
    businesses: DataFrame, locality: str = DEFAULT_LOCALITY
) -> DataFrame:
    """Return one row per business in the locality, with its smallest matching address."""
    local_businesses = businesses_in_locality(businesses, locality)
    return local_businesses.groupBy("business_id").agg(
        F.min("full_address").alias("full_address")
    )


def reviews_of_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Semi-join reviews to `businesses` on `business_id`, so duplicate businesses add no rows."""
    return semi_join(reviews, businesses, "business_id")


def local_reviews(
    reviews: DataFrame, businesses: DataFrame, locality: str = DEFAULT_LOCALITY
) -> DataFrame:
    """Return the reviews of businesses in the locality."""
    return reviews_of_businesses(reviews, businesses_in_locality(businesses, locality))


def locality_user_ratings(
    reviews: DataFrame, businesses: DataFrame, locality: str = DEFAULT_LOCALITY
) -> DataFrame:
    """Return (user_id, stars) for every valid review in the locality, ordered by user."""
    valid_reviews = local_reviews(
        ratings.filter_valid_reviews(reviews), businesses, locality
    )
    return order_by_key(ratings.project_ratings(valid_reviews, "user_id"), "user_id")


def top_rated_in_locality(
    reviews: DataFrame,
    businesses: DataFrame,
    locality: str = DEFAULT_LOCALITY,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return the locality's k top-rated businesses with their local details, ordered by id."""
    local_businesses = businesses_in_locality(businesses, locality)
    business_ids = directory.distinct_business_ids(local_businesses)
    # Aggregate first so the join handles one row per business instead of one per review.
    avg_ratings = ratings.average_rating(reviews).join(business_ids, "business_id")
    top_rated = ratings.attach_top_business_details(
        ratings.top_ratings(avg_ratings, k), local_businesses
    )
    return order_by_key(top_rated, "business_id")


def business_localities(
    businesses: DataFrame, localities: DataFrame, max_inline_names: int = 256
) -> DataFrame:
    """Return the distinct (business_id, locality) matches, with locality names lower-cased.

    Up to `max_inline_names` names are tested directly against each address during the scan. A
    longer list is matched by a join, which gives the same rows.
    """
    names = (
        localities.select(F.lower("locality").alias("locality"))
        .filter(F.col("locality") != "")
        .distinct()
    )
    addresses = businesses.filter(F.isnotnull("business_id")).select(
        "business_id", F.lower("full_address").alias("address")
    )
    inline_names = [row.locality for row in names.take(max_inline_names + 1)]
    if len(inline_names) <= max_inline_names:
        candidates = addresses.withColumn(
            "locality", F.explode(F.lit(inline_names).cast("array<string>"))
        )
    else:
        candidates = _candidates_by_prefix(addresses, names)
    matches = candidates.filter(F.contains("address", "locality"))
    return matches.select("business_id", "locality").distinct()


def _candidates_by_prefix(addresses: DataFrame, names: DataFrame) -> DataFrame:
    """Join each address to the locality names whose prefix occurs anywhere in it."""
    prefixes = names.withColumn(
        "anchor", F.substring("locality", 1, _NAME_PREFIX_LENGTH)
    )
    prefix_lengths = prefixes.select(F.collect_set(F.length("anchor"))).first()[0]
    starts = F.sequence(F.lit(1), F.length("address"))
    ngrams = F.transform(
        starts, lambda start: F.substring("address", start, F.col("length"))
    )
    address_ngrams = addresses.withColumn(
        "length", F.explode(F.lit(prefix_lengths))
    ).withColumn("anchor", F.explode(F.array_distinct(ngrams)))
    return skew_join(address_ngrams, prefixes, "anchor")


def reviews_by_locality(
    reviews: DataFrame, businesses: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return each review once per locality of its business, adding a `locality` column."""
    locality_lookup = save(business_localities(businesses, localities))
    return skew_join(reviews, locality_lookup.join_side, "business_id").select(
        "locality", *reviews.columns
    )


def top_rated_per_locality(
    reviews: DataFrame, businesses: DataFrame, localities: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the k top-rated businesses in each locality."""
    candidates = business_localities(businesses, localities).join(
        ratings.average_rating(reviews), "business_id"
    )
    return top_k_per_group(candidates, ["locality"], ratings.ranking_order(), k)


def locality_category_ratings(
    reviews: DataFrame, businesses: DataFrame, localities: DataFrame
) -> DataFrame:
    """Aggregate ratings by locality and category; subtotals have null in the rolled-up dimension.

    A business can belong to several groups, so summing the groups would double count it. The
    grouping sets first deduplicate businesses within each output group.
    """
    business_cols = ["business_id", "review_count", "star_sum"]
    dimension_sets = (["locality", "category"], ["locality"], ["category"])
    return (
        ratings.rating_totals(reviews)
        .join(business_localities(businesses, localities), "business_id")
        .join(directory.business_categories(businesses), "business_id")
        .groupingSets(
            [business_cols + dims for dims in dimension_sets],
            *business_cols,
            "locality",
            "category"
        )
        .agg(F.count("*"))
        .groupBy("locality", "category")
        .agg(*ratings.pooled_rating_aggregates())
    )
