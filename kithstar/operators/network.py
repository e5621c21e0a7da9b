"""Friend graph metrics. Only mutual friendships count here, not one-way links."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS
from kithstar.operators import friends
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import skew_join, union_by_name
from kithstar.operators.triangles import triangles_per_user
from kithstar.sources.scratch import materialize, save


@dataclass(frozen=True)
class FriendIndex:
    """Precomputed friendships, friend counts and friend lists for scoring user pairs."""

    pairs: DataFrame
    counts: DataFrame
    lists: ShardedLists

    @classmethod
    def build(cls, adjacency: DataFrame) -> Self:
        """Build the index, materializing the friendships and counts for reuse."""
        pairs = materialize(friends.friendships(adjacency))
        counts = save(friends.friend_counts(pairs)).join_side
        return cls(
            pairs,
            counts,
            ShardedLists.build(friends.symmetrize_pairs(pairs), *LINK_COLUMNS),
        )


def friend_count_distribution(adjacency: DataFrame) -> DataFrame:
    """Return the number of users per friend count and the fraction with at least that many friends."""
    histogram = (
        friends.users_with_friend_counts(adjacency, friends.friendships(adjacency))
        .groupBy("friend_count")
        .agg(F.count("*").alias("user_count"))
    )
    # Distinct friend counts sum to at most twice the number of friendships, so there are at most
    # 2 * sqrt(friendships) + 1 rows here and an unpartitioned window is safe.
    cumulative_window = Window.orderBy(F.desc("friend_count"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("user_count")
    return histogram.withColumn(
        "share_at_least", total.over(cumulative_window) / total.over(total_window)
    )


def user_triangles(adjacency: DataFrame) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient."""
    return _user_triangles(adjacency, materialize(friends.friendships(adjacency)))


def _user_triangles(adjacency: DataFrame, pairs: DataFrame) -> DataFrame:
    clustering_coefficient = F.try_divide("triangle_count", _friend_pair_count())
    return (
        friends.users_with_friend_counts(adjacency, pairs)
        .join(triangles_per_user(pairs), "user_id", "left")
        .withColumn("clustering_share", clustering_coefficient)
        .fillna(0, ["triangle_count", "clustering_share"])
    )


def friend_graph_summary(adjacency: DataFrame) -> DataFrame:
    """Return a one-row summary of the graph's size, reciprocity, triangles and transitivity."""
    link_count = F.col("a_lists_b").cast("long") + F.col("b_lists_a").cast("long")
    linked = friends.linked_pairs(friends.explode_friend_lists(adjacency))
    linked = materialize(linked.select(*PAIR_COLUMNS, link_count.alias("links")))
    pairs = linked.filter(F.col("links") == 2).select(*PAIR_COLUMNS)
    combined = union_by_name(
        [_user_triangles(adjacency, pairs), linked.select("links")]
    )
    totals = combined.agg(
        F.count("user_id").alias("user_count"),
        F.sum("links").alias("link_count"),
        F.expr("sum(friend_count) DIV 2").alias("friendship_count"),
        F.try_divide(F.sum("friend_count"), F.sum("links")).alias("reciprocity"),
        F.max("friend_count").alias("max_friends"),
        F.expr("sum(triangle_count) DIV 3").alias("triangle_count"),
        F.try_divide(F.sum("triangle_count"), F.sum(_friend_pair_count())).alias(
            "transitivity"
        ),
    )
    return totals.fillna(
        0, ["link_count", "friendship_count", "max_friends", "triangle_count"]
    )


def overlap_scores(pairs: DataFrame, index: FriendIndex) -> DataFrame:
    """Score distinct (user_a, user_b) pairs by their common friends.

    Adds both friend counts, `common_count`, `jaccard` and `adamic_adar`, which weights each common
    friend by 1 / ln(their friend count).
    """
    common_friends = index.lists.shared_entries(
        pairs.select(*PAIR_COLUMNS), PAIR_COLUMNS, "user_id"
    )
    weight = F.try_divide(F.lit(1), F.log("friend_count"))
    overlap_stats = (
        skew_join(common_friends, index.counts, "user_id")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("common_count"), F.sum(weight).alias("adamic_adar"))
    )
    union_size = (
        F.col("friend_count_a") + F.col("friend_count_b") - F.col("common_count")
    )
    return (
        friends.join_to_both_users(pairs, index.counts, "friend_count")
        .join(overlap_stats, PAIR_COLUMNS, "left")
        .withColumn("jaccard", F.try_divide("common_count", union_size))
        .fillna(
            0,
            [
                "friend_count_a",
                "friend_count_b",
                "common_count",
                "jaccard",
                "adamic_adar",
            ],
        )
    )


def friendship_overlap_scores(adjacency: DataFrame) -> DataFrame:
    """Return the common friend count, Jaccard similarity and Adamic-Adar index of each friendship."""
    index = FriendIndex.build(adjacency)
    scores = overlap_scores(index.pairs, index)
    return scores.select(*PAIR_COLUMNS, "common_count", "jaccard", "adamic_adar")


def count_short_walks(pairs: DataFrame, index: FriendIndex) -> DataFrame:
    """Count the walks of length 1, 2 and 3 between distinct (user_a, user_b) pairs.

    A walk of length 3 is one hop from the user with fewer friends, then a common friend with the
    other user. The friend list of a destination or intermediate hub is thus probed, never expanded.
    """
    lists = index.lists.stored()
    with_counts = friends.join_to_both_users(
        pairs.select(*PAIR_COLUMNS), index.counts, "friend_count"
    ).fillna(0)
    a_is_near = F.col("friend_count_a") <= F.col("friend_count_b")
    user_a, user_b = map(F.col, PAIR_COLUMNS)
    endpoints = with_counts.select(
        *PAIR_COLUMNS,
        F.when(a_is_near, user_a).otherwise(user_b).alias("near"),
        F.when(a_is_near, user_b).otherwise(user_a).alias("far"),
    )
    near = F.col("near")
    step = F.col("step")
    far = F.col("far")
    zero_hop_steps = endpoints.withColumn("step", near)
    steps = materialize(
        zero_hop_steps.unionByName(lists.expand(endpoints, "near", "step"))
    )

    # Many requests can pass through the same two users; deduplicate to intersect their lists once.
    step_pairs = steps.filter(step != far).select("step", "far").distinct()
    shared_counts = lists.shared_count(step_pairs, ["step", "far"], "shared")
    return (
        skew_join(steps, shared_counts, ["step", "far"], "left")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count_if(step == far).alias("walks_1"),
            F.sum(F.when(step == near, F.col("shared"))).alias("walks_2"),
            F.sum(F.when(step != near, F.col("shared"))).alias("walks_3"),
        )
        .fillna(0)
    )


def request_connection_degree(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested pair's distance, if at most 3 hops, and its number of shortest paths."""
    walks = count_short_walks(
        friends.requested_pairs(requests), FriendIndex.build(adjacency)
    )
    # A shortest walk never revisits a user, so its walk count is also the path count.
    counts = {hops: F.col(f"walks_{hops}") for hops in (1, 2, 3)}
    return walks.select(
        *PAIR_COLUMNS,
        F.coalesce(*(F.when(count > 0, hops) for hops, count in counts.items())).alias(
            "hops"
        ),
        F.coalesce(*map(F.nullifzero, counts.values()), F.lit(0)).alias("path_count"),
    )


def _friend_pair_count() -> Column:
    return F.col("friend_count") / 2 * (F.col("friend_count") - 1)
