"""Mutual friends: the intersection of two users' friend lists.

Any listed id counts, even if it has no list of its own or is one of the two users. Friendships with
no mutual friends are retained, with an empty list or a count of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS
from kithstar.operators import friends
from kithstar.operators.lists import ShardedLists
from kithstar.operators.ranking import DEFAULT_K, top_k_per_group
from kithstar.sources.scratch import ScratchTable, materialize, save

_LONG_LIST_QUANTILE = 0.95


def friend_lists(adjacency: DataFrame) -> ShardedLists:
    """Build each user's friend list, merged across their adjacency rows."""
    return ShardedLists.build(friends.explode_friend_lists(adjacency), *LINK_COLUMNS)


def mutual_friends(adjacency: DataFrame, user1: str, user2: str) -> DataFrame:
    """Return one row with two users' mutual friends, or no rows if they do not list each other."""
    user_a, user_b = sorted((user1, user2))
    user_id = F.col("user_id")
    friend_id = F.col("friend_id")
    in_a, in_b = F.col("in_a"), F.col("in_b")
    is_reciprocal = F.bool_or(in_a & (friend_id == user_b)) & F.bool_or(
        in_b & (friend_id == user_a)
    )
    return (
        friends.explode_friend_lists(friends.select_users(adjacency, [user_a, user_b]))
        .groupBy("friend_id")
        .agg(
            F.bool_or(user_id == user_a).alias("in_a"),
            F.bool_or(user_id == user_b).alias("in_b"),
        )
        .agg(
            F.sort_array(F.collect_list(F.when(in_a & in_b, friend_id))).alias(
                "mutual_friends"
            ),
            is_reciprocal.alias("listed_back"),
        )
        .filter(F.col("listed_back") & F.lit(user_a != user_b))
        .select(
            F.lit(user_a).alias("user_a"),
            F.lit(user_b).alias("user_b"),
            "mutual_friends",
        )
    )


def mutual_friends_for_pairs(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the mutual friends of each distinct requested (user1, user2) pair who are friends."""
    subgraph = _filter_requested_users(adjacency, requests)
    pairs = friends.friendships(subgraph).join(
        friends.requested_pairs(requests), PAIR_COLUMNS, "left_semi"
    )
    return friend_lists(subgraph).shared_list(pairs, PAIR_COLUMNS, "mutual_friends")


def mutual_friend_lists(adjacency: DataFrame) -> DataFrame:
    """Return every friendship with its `mutual_friends`, sorted ascending."""
    pairs = friends.friendships(adjacency)
    return friend_lists(adjacency).shared_list(pairs, PAIR_COLUMNS, "mutual_friends")


def mutual_friend_counts(adjacency: DataFrame) -> DataFrame:
    """Return every friendship with its `mutual_count`."""
    pairs = friends.friendships(adjacency)
    return friend_lists(adjacency).shared_count(pairs, PAIR_COLUMNS, "mutual_count")


def pair_order(count_col: str = "mutual_count") -> list[Column]:
    """Return the sort order for pairs: count descending, then user ids ascending."""
    return [F.desc(count_col), F.asc("user_a"), F.asc("user_b")]


def top_pairs(
    counts: DataFrame, k: int = DEFAULT_K, count_col: str = "mutual_count"
) -> DataFrame:
    """Return the k pairs with the highest count, in rank order."""
    return counts.orderBy(*pair_order(count_col)).limit(k)


def top_mutual_friends(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the k friendships with the most mutual friends, in rank order.

    A pair's mutual count is bounded by the length of its shorter list. The longest lists are
    therefore compared first, and their k-th highest count is used to prune the rest. This usually
    prunes them all; otherwise a second pass includes the remaining candidates.
    """
    length = F.col("length")
    list_lengths = save(
        adjacency.groupBy("user_id").agg(
            F.sum(F.array_size("friends")).alias("length")
        ),
        long=F.zeroifnull(F.percentile_approx(length, _LONG_LIST_QUANTILE, 1000)),
    )

    def compute_top_k(min_length: int) -> ScratchTable:
        candidate_users = list_lengths.frame.filter(length >= min_length)
        subgraph = materialize(friends.select_users(adjacency, candidate_users))
        return save(
            top_pairs(mutual_friend_counts(subgraph), k), lowest=F.min("mutual_count")
        )

    top_k = compute_top_k(list_lengths.metrics["long"])
    lower_bound = top_k.metrics["lowest"] if 0 < k == top_k.rows else 0
    if lower_bound < list_lengths.metrics["long"]:
        top_k = compute_top_k(lower_bound)
    return top_pairs(top_k.frame, k)


def closest_friends_per_user(adjacency: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return each user's top k friends by mutual count, breaking ties by the smaller id."""
    directed_counts = friends.symmetrize_pairs(mutual_friend_counts(adjacency))
    return top_k_per_group(
        directed_counts, ["user_id"], [F.desc("mutual_count"), "friend_id"], k
    )


def common_friends_for_requests(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `relation` and `common_count` of every requested pair, including non-friends."""
    subgraph = _filter_requested_users(adjacency, requests)
    common_counts = friend_lists(subgraph).shared_count(
        friends.requested_pairs(requests), PAIR_COLUMNS, "common_count"
    )
    known_users = friends.distinct_user_ids(subgraph).withColumn("known", F.lit(True))
    relation = (
        F.when(F.isnull("known_a") | F.isnull("known_b"), "unknown_user")
        .when(F.col("a_lists_b") & F.col("b_lists_a"), "friends")
        .when(F.col("a_lists_b") | F.col("b_lists_a"), "one_way")
        .otherwise("none")
    )
    return (
        friends.join_to_both_users(common_counts, known_users, "known")
        .join(
            friends.linked_pairs(friends.explode_friend_lists(subgraph)),
            PAIR_COLUMNS,
            "left",
        )
        .select(
            *PAIR_COLUMNS, "request_count", relation.alias("relation"), "common_count"
        )
    )


def _filter_requested_users(adjacency: DataFrame, requests: DataFrame) -> DataFrame:
    """Materialize the requested users' adjacency rows so the full graph is scanned only once."""
    return materialize(
        friends.select_users(adjacency, friends.requested_users(requests))
    )
