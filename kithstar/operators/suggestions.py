"""Exact top-k recommendations from two-hop paths. High-degree users and reviewers are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import is_finite
from kithstar.operators import friends
from kithstar.operators.ranking import DEFAULT_K, add_global_index
from kithstar.operators.reviewers import distinct_visits
from kithstar.operators.skew import skew_join
from kithstar.operators.two_hop import PathRanking, top_two_hop
from kithstar.sources.scratch import materialize

_AUDIENCE_LIMIT = 1 << 32


def people_you_may_know(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each user's top k non-friends by common friend count, breaking ties by smaller id."""
    edges = friends.symmetrize_pairs(materialize(friends.friendships(adjacency)))
    top_matches = top_two_hop(
        edges.toDF("source", "via"),
        edges.toDF("via", "target"),
        PathRanking(k, F.col("paths"), F.asc("target"), skip_self=True),
        skipped=edges.toDF("source", "target"),
    )
    return top_matches.drop("score").toDF(
        "user_id", "place", "suggested_id", "common_count"
    )


def friend_recommended_businesses(
    adjacency: DataFrame, reviews: DataFrame, k: int = DEFAULT_K, min_stars: float = 4
) -> DataFrame:
    """Return the top k businesses each user has not reviewed, by how many friends rated them highly."""
    stars = F.col("stars")
    visits = materialize(
        reviews.dropna(subset=["user_id", "business_id"])
        .groupBy("user_id", "business_id")
        .agg(F.bool_or(is_finite(stars) & (stars >= min_stars)).alias("liked"))
    )
    edges = friends.symmetrize_pairs(materialize(friends.friendships(adjacency)))
    top_matches = top_two_hop(
        edges.toDF("source", "via"),
        visits.filter(F.col("liked")).drop("liked").toDF("via", "target"),
        PathRanking(k, F.col("paths"), F.desc("target")),
        skipped=visits.drop("liked").toDF("source", "target"),
    )
    return top_matches.drop("score").toDF(
        "user_id", "place", "business_id", "fan_count"
    )


def similar_businesses(
    reviews: DataFrame, k: int = DEFAULT_K, min_shared: int = 2
) -> DataFrame:
    """Return each business's k most similar businesses by Jaccard similarity of their reviewers.

    Two businesses are compared if at least `min_shared` users reviewed both. A business is shuffled
    once per path, so its index in id order and its reviewer count are packed into a single `tag`.
    """
    visits = materialize(distinct_visits(reviews))
    reviewer_counts = (
        visits.groupBy("business_id").count().filter(F.col("count") >= min_shared)
    )
    indexed = add_global_index(
        materialize(reviewer_counts), ["business_id"], "position"
    ).join_side
    packed_id = F.col("position") * _AUDIENCE_LIMIT + F.col("count")
    id_mapping = indexed.select("business_id", packed_id.alias("tag"))
    encoded_visits = materialize(
        skew_join(visits, id_mapping, "business_id").select("user_id", "tag")
    )

    shared_count = F.col("paths")
    source_count, target_count = (
        F.col(column) % _AUDIENCE_LIMIT for column in ("source", "target")
    )
    ranking = PathRanking(
        k,
        score=shared_count / (source_count + target_count - shared_count),
        tie_break=F.desc("target"),
        equal_paths_order=[F.asc(target_count)],
        min_paths=min_shared,
        skip_self=True,
    )
    top_matches = top_two_hop(
        encoded_visits.toDF("via", "source"),
        encoded_visits.toDF("via", "target"),
        ranking,
    )
    for endpoint, id_column in (("source", "business_id"), ("target", "similar_id")):
        top_matches = skew_join(
            top_matches, id_mapping.toDF(id_column, endpoint), endpoint
        )
    return top_matches.selectExpr(
        "business_id",
        "place",
        "similar_id",
        "paths AS shared_count",
        "score AS jaccard",
    )
