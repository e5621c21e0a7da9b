"""Mean ratings and the rankings built on them.

A review is valid if it has a business id and finite stars; duplicate rows all count. Reviews are
aggregated to one row per business before any join, so popular businesses do not become hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import is_finite
from kithstar.functions.text import strip_padding
from kithstar.operators import directory
from kithstar.operators.ranking import DEFAULT_K, order_by_key, top_k, top_k_per_group
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates

MIN_STARS, MAX_STARS = 1, 5
STAR_LEVELS = range(MIN_STARS, MAX_STARS + 1)


def clamp_stars(stars: Column) -> Column:
    """Clamp a value to the range [MIN_STARS, MAX_STARS]."""
    return F.least(F.greatest(stars, F.lit(MIN_STARS)), F.lit(MAX_STARS))


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null business id and finite stars."""
    return reviews.filter(F.isnotnull("business_id") & is_finite(F.col("stars")))


def project_ratings(reviews: DataFrame, id_column: str) -> DataFrame:
    """Select one id column and the stars from reviews, keeping duplicates."""
    return reviews.select(id_column, "stars")


def count_and_mean() -> list[Column]:
    """Return the `review_count` and `avg_stars` aggregate expressions."""
    return [F.count("*").alias("review_count"), F.avg("stars").alias("avg_stars")]


def count_and_sum() -> list[Column]:
    """Return the additive `review_count` and `star_sum` aggregate expressions."""
    return [F.count("*").alias("review_count"), F.sum("stars").alias("star_sum")]


def pooled_rating_aggregates() -> list[Column]:
    """Return aggregates that roll `rating_totals` up to business count, review count and mean stars."""
    return [
        F.count("review_count").alias("business_count"),
        F.zeroifnull(F.sum("review_count")).alias("review_count"),
        (F.sum("star_sum") / F.sum("review_count")).alias("avg_stars"),
    ]


def ranking_order(score: str = "avg_stars") -> list[Column]:
    """Return the sort order for all business rankings: score descending, then id descending."""
    return [F.desc(score), F.desc("business_id")]


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Return (business_id, review_count, star_sum) for each reviewed business."""
    return filter_valid_reviews(reviews).groupBy("business_id").agg(*count_and_sum())


def average_rating(reviews: DataFrame) -> DataFrame:
    """Return (business_id, review_count, avg_stars) for each reviewed business."""
    return filter_valid_reviews(reviews).groupBy("business_id").agg(*count_and_mean())


def top_ratings(ratings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top k (business_id, avg_stars) rows in rank order."""
    return ratings.select("business_id", "avg_stars").orderBy(*ranking_order()).limit(k)


def attach_business_details(ratings: DataFrame, businesses: DataFrame) -> DataFrame:
    """Join address and categories to each mean rating on the trimmed business id.

    Ratings with no match in the directory are dropped.
    """
    return directory.deduplicate_businesses(businesses).join(
        _trim_business_ids(ratings), "business_id"
    )


def attach_top_business_details(
    top_rated: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Apply `attach_business_details` to a short ranking, prefiltering the directory with a semi join."""
    cleaned = directory.clean_businesses(businesses)
    matched = skew_join(
        cleaned, _trim_business_ids(top_rated), "business_id", "left_semi"
    )
    return attach_business_details(top_rated, matched)


def _trim_business_ids(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        strip_padding("business_id").alias("business_id"), "avg_stars"
    )


def top_rated_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the k top-rated businesses with their details, sorted by id.

    Ranking happens before the join, so a business missing from the directory is not replaced.
    """
    top_rated = top_ratings(average_rating(reviews), k)
    return order_by_key(
        attach_top_business_details(top_rated, businesses), "business_id"
    )


def top_rated_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the k top-rated businesses in each category."""
    categories = directory.business_categories(businesses)
    candidates = categories.join(average_rating(reviews), "business_id")
    return top_k_per_group(candidates, ["category"], ranking_order(), k)


def weighted_top_businesses(
    reviews: DataFrame, k: int = DEFAULT_K, prior_weight: float = 10
) -> DataFrame:
    """Return the top k businesses by Bayesian average, adding `prior_weight` reviews at the overall mean."""
    totals = rating_totals(reviews)
    review_count = F.col("review_count")
    star_sum = F.col("star_sum")
    overall_mean = totals.select(F.sum(star_sum) / F.sum(review_count)).scalar()
    scored = totals.select(
        "business_id",
        "review_count",
        (star_sum / review_count).alias("avg_stars"),
        (
            (star_sum + prior_weight * overall_mean) / (review_count + prior_weight)
        ).alias("score"),
    )
    return top_k(scored, ranking_order("score"), k)


def postal_area_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Roll up ratings by postcode, state and overall. Null marks a total, an empty string an unknown area."""
    area_columns = ["state_code", "postcode"]
    areas = directory.business_areas(businesses)
    totals_with_area = rating_totals(reviews).join(areas, "business_id", "left")
    # A rollup of empty input has no rows, so an uncounted placeholder guarantees a grand total row.
    placeholder = reviews.sparkSession.range(1, numPartitions=1).select()
    return (
        union_by_name([totals_with_area.fillna("", area_columns), placeholder])
        .rollup(*area_columns)
        .agg(*pooled_rating_aggregates(), F.grouping("state_code").alias("overall"))
        .filter("business_count > 0 OR overall = 1")
        .drop("overall")
    )


def business_star_profile(reviews: DataFrame) -> DataFrame:
    """Return each business's whole-star histogram, exact median and population standard deviation.

    All statistics are derived from the review count per distinct star value, so no task ever holds
    all of a business's reviews.
    """
    stars = F.col("stars")
    frequency = F.col("count")
    review_count = F.col("review_count")
    star_counts = filter_valid_reviews(reviews).groupBy("business_id", "stars").count()
    totals = star_counts.groupBy("business_id").agg(
        F.sum(frequency).alias("review_count"),
        (F.sum(stars * frequency) / F.sum(frequency)).alias("mean"),
    )
    cumulative_counts = with_preceding_aggregates(
        star_counts,
        ["business_id"],
        F.round(stars, 2),
        ["stars"],
        below=(F.sum, frequency),
    ).fillna(0, ["below"])

    level = F.floor(clamp_stars(stars))
    histogram = [
        F.sum(F.when(level == n, frequency).otherwise(0)).alias(f"stars_{n}")
        for n in STAR_LEVELS
    ]
    lower_median = F.max(F.when(2 * F.col("below") < review_count, stars))
    upper_median = F.max(F.when(2 * F.col("below") <= review_count, stars))
    stddev = F.sqrt(F.sum(frequency * (stars - F.col("mean")) ** 2) / review_count)
    return (
        skew_join(cumulative_counts, totals, "business_id")
        .groupBy("business_id", "review_count")
        .agg(
            *histogram,
            (lower_median / 2 + upper_median / 2).alias("median_stars"),
            F.when(F.count("*") > 1, stddev).otherwise(0.0).alias("stddev_stars"),
        )
    )
