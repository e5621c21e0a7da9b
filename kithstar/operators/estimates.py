"""Approximate aggregates using fixed-size sketches and samples, for when exact ones are too costly.

Sketches are built map-side and then merged, so hot keys do not increase the shuffle size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_uniform
from kithstar.operators import directory, friends, ratings
from kithstar.operators.localities import reviews_by_locality
from kithstar.operators.ranking import add_global_index
from kithstar.operators.skew import skew_join
from kithstar.operators.triangles import (
    with_common_successors,
    oriented_edges_with_degree,
)
from kithstar.sources.scratch import broadcast_if_small, materialize, save

# Audience sketches keep the 2^13 smallest hashes: exact up to that size, 1.1% standard error above.
_AUDIENCE_SKETCH_BITS = 13

# When every task emits a large sketch, pre-merge them in this many groups before the final merge.
_MERGE_GROUPS = 1024

# Triangle samples are sized so that this many standard deviations fit within the error tolerance.
_SAFETY_SIGMAS = 4


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Count reviews with a `user_id` (exact) and distinct reviewers (approximate) per business."""
    return (
        reviews.dropna(subset=["business_id", "user_id"])
        .groupBy("business_id")
        .agg(
            F.count("*").alias("review_count"),
            F.theta_sketch_estimate(_audience_sketch()).alias("reviewer_estimate"),
        )
    )


def approx_locality_audience_overlap(
    reviews: DataFrame, businesses: DataFrame, localities: DataFrame
) -> DataFrame:
    """Estimate the reviewer union and intersection sizes for each pair of reviewed localities.

    Reviews are aggregated into one sketch per locality. Only sketches are joined, one pair per
    output row, so the join cost is independent of the number of reviews.
    """
    sketches = (
        reviews_by_locality(
            reviews.filter(F.isnotnull("user_id")), businesses, localities
        )
        .groupBy("locality", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(_audience_sketch().alias("audience"))
        .groupBy("locality")
        .agg(F.theta_union_agg("audience", _AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    indexed = add_global_index(sketches, ["locality"], "position").frame
    earlier_positions = F.explode(F.sequence(F.lit(0), F.col("position") - 1)).alias(
        "position"
    )
    replicated = (
        indexed.filter(F.col("position") > 0)
        .repartition(reviews.sparkSession.sparkContext.defaultParallelism, "position")
        .select("locality", "audience", earlier_positions)
    )
    pairs = skew_join(
        replicated.toDF("locality_b", "audience_b", "position"),
        indexed.toDF("position", "locality_a", "audience_a"),
        "position",
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience_a", "audience_b", _AUDIENCE_SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience_a", "audience_b")
    )
    return pairs.select(
        "locality_a",
        "locality_b",
        union_size.alias("either_estimate"),
        F.least(intersection_size, union_size).alias("both_estimate"),
    )


def _audience_sketch() -> Column:
    """Build a theta sketch of `user_id` that is unaffected by row order and duplicates.

    Ids are hashed first because the sketch ignores empty strings.
    """
    return F.theta_sketch_agg(F.xxhash64("user_id"), _AUDIENCE_SKETCH_BITS)


def approx_most_reviewed(
    reviews: DataFrame, min_share: float = 0.0005, max_error: float = 0.0001
) -> DataFrame:
    """Find businesses with at least `min_share` of all reviews, in one pass and fixed memory.

    A frequent-items sketch never undercounts, so there are no false negatives. It overcounts by at
    most `max_error` of all reviews.
    """
    max_items_tracked = round(3 / max_error)
    top_k = round(1 / (min_share - max_error)) + 1
    merged = (
        reviews.filter(F.isnotnull("business_id"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(business_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("reviews"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("reviews").alias("total_reviews"),
        )
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_reviews"
        )
        .toDF("business_id", "review_estimate", "total_reviews")
        .filter(F.col("review_estimate") / F.col("total_reviews") >= min_share)
    )


def approx_rating_quantiles(
    reviews: DataFrame, businesses: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 of the average business ratings in each category."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "avg_stars", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        directory.business_categories(businesses)
        .join(ratings.average_rating(reviews), "business_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("business_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_triangle_count(
    adjacency: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Estimate the number of triangles in the friendship graph by edge sampling.

    An edge is sampled with probability `rate` times its maximum possible triangle count, which
    bounds the variance by triangles / rate. The rate is raised until the estimate confirms it is
    high enough, so the sample size depends on the error tolerance rather than the graph size.
    Adjacency lists are built only for the endpoints of sampled edges.
    """
    max_triangles = F.col("low_degree") - 1
    pairs = materialize(friends.friendships(adjacency))
    edges = save(
        oriented_edges_with_degree(pairs), capacity=F.zeroifnull(F.sum(max_triangles))
    )
    required_samples = (_SAFETY_SIGMAS / relative_error) ** 2

    assumed_triangles = edges.rows / 2
    while True:
        rate = min(1.0, required_samples / max(assumed_triangles, 1))
        probability = F.least(max_triangles * rate, F.lit(1.0))
        sampled_edges = edges.frame.filter(hash_uniform("low", "high") < probability)
        # Edges are sampled independently, so twice the expected sample size is a safe upper bound.
        max_sampled = min(edges.rows, int(2 * rate * edges.metrics["capacity"]) + 100)
        endpoints = sampled_edges.select(F.explode(F.array("low", "high")).alias("low"))
        out_edges = skew_join(
            edges.frame,
            broadcast_if_small(endpoints, 2 * max_sampled),
            "low",
            "left_semi",
        )
        total = F.zeroifnull(F.round(F.sum(F.array_size("apexes") / probability))).cast(
            "long"
        )
        result = save(
            with_common_successors(sampled_edges, out_edges).agg(
                total.alias("triangle_estimate")
            ),
            estimate=F.max("triangle_estimate"),
        )
        if rate == 1.0 or result.metrics["estimate"] >= assumed_triangles:
            break
        assumed_triangles = max(result.metrics["estimate"] / 2, assumed_triangles / 64)

    friendship_count = F.lit(edges.rows).cast("long")
    mean_common = F.try_divide(3 * F.col("triangle_estimate"), friendship_count)
    return result.frame.select(
        friendship_count.alias("friendship_count"),
        "triangle_estimate",
        mean_common.alias("mean_common_estimate"),
    )
