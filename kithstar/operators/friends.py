"""Derive users, links and friendships from friend lists.

A user may have several adjacency rows; their friend list is the union of those rows' entries. A
*link* is a directed edge from a user to one entry in their list. A *friendship* is a pair of
different users who list each other, stored as (user_a, user_b) with the smaller id first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import (
    LINK_COLUMNS,
    PAIR_COLUMNS,
    is_valid_id,
    unordered_pair,
)
from kithstar.operators.skew import semi_join, skew_join


def drop_friendless(adjacency: DataFrame) -> DataFrame:
    """Drop rows with a null or empty friend list."""
    return adjacency.filter(F.array_size("friends") > 0)


def select_users(
    adjacency: DataFrame, user_ids: Sequence[str] | DataFrame
) -> DataFrame:
    """Filter to the given users: a few ids, or a DataFrame of any size with a `user_id` column."""
    if isinstance(user_ids, DataFrame):
        return semi_join(adjacency, user_ids, "user_id")
    return adjacency.filter(F.col("user_id").isin(list(user_ids)))


def distinct_user_ids(adjacency: DataFrame) -> DataFrame:
    """Return the distinct valid `user_id` values, including users with no friends."""
    return adjacency.filter(is_valid_id("user_id")).select("user_id").distinct()


def explode_friend_lists(adjacency: DataFrame) -> DataFrame:
    """Return one (user_id, friend_id) row per entry, keeping duplicates. Requires no shuffle."""
    # With a plain explode, Spark adds a non-empty filter that would parse a text list again.
    links = adjacency.select("user_id", F.explode_outer("friends").alias("friend_id"))
    return links.filter(is_valid_id("user_id") & is_valid_id("friend_id"))


def friend_pairs(adjacency: DataFrame) -> DataFrame:
    """Return each distinct link with its unordered (user_a, user_b) pair."""
    return (
        explode_friend_lists(adjacency)
        .distinct()
        .select(*LINK_COLUMNS, *unordered_pair(*LINK_COLUMNS))
    )


def linked_pairs(links: DataFrame) -> DataFrame:
    """Return each linked pair with `a_lists_b` and `b_lists_a` flags, excluding self-loops.

    Grouping by the pair finds both directions in one shuffle, on a key that hubs do not skew.
    """
    is_a_to_b = F.col("user_id") < F.col("friend_id")
    return (
        links.filter(F.col("user_id") != F.col("friend_id"))
        .groupBy(*unordered_pair(*LINK_COLUMNS))
        .agg(
            F.bool_or(is_a_to_b).alias("a_lists_b"),
            F.bool_or(~is_a_to_b).alias("b_lists_a"),
        )
    )


def reciprocated_pairs(links: DataFrame) -> DataFrame:
    """Return the friendships among (user_id, friend_id) rows, which may contain duplicates."""
    return (
        linked_pairs(links)
        .filter(F.col("a_lists_b") & F.col("b_lists_a"))
        .select(*PAIR_COLUMNS)
    )


def friendships(adjacency: DataFrame) -> DataFrame:
    """Return every (user_a, user_b) pair of users who list each other."""
    return reciprocated_pairs(explode_friend_lists(adjacency))


def symmetrize_pairs(
    pairs: DataFrame,
    endpoint_cols: Sequence[str] = PAIR_COLUMNS,
    names: Sequence[str] = LINK_COLUMNS,
) -> DataFrame:
    """Emit each pair in both directions in a single pass, preserving its other columns."""
    directions = [
        F.struct(
            *(
                F.col(endpoint).alias(name)
                for endpoint, name in zip(order, names, strict=True)
            )
        )
        for order in (endpoint_cols, endpoint_cols[::-1])
    ]
    other_cols = [column for column in pairs.columns if column not in endpoint_cols]
    return pairs.select(F.inline(F.array(*directions)), *other_cols)


def friend_counts(pairs: DataFrame) -> DataFrame:
    """Return (user_id, friend_count) for every user in at least one friendship."""
    endpoints = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("user_id"))
    return endpoints.groupBy("user_id").agg(F.count("*").alias("friend_count"))


def users_with_friend_counts(adjacency: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (user_id, friend_count) for every user, with zero for those absent from `pairs`."""
    return (
        distinct_user_ids(adjacency)
        .join(friend_counts(pairs), "user_id", "left")
        .fillna(0)
    )


def join_to_both_users(
    pairs: DataFrame, user_values: DataFrame, value_col: str
) -> DataFrame:
    """Left join a value onto both users of each pair, as `<value_col>_a` and `<value_col>_b`."""
    for side in "ab":
        lookup = user_values.select("user_id", value_col).toDF(
            f"user_{side}", f"{value_col}_{side}"
        )
        pairs = skew_join(pairs, lookup, f"user_{side}", "left")
    return pairs


def reciprocal_pairs(adjacency: DataFrame) -> DataFrame:
    """Return every friendship with the number of distinct entries in each user's friend list."""
    links = explode_friend_lists(adjacency).distinct()
    list_sizes = links.groupBy("user_id").agg(F.count("*").alias("list_size"))
    return join_to_both_users(friendships(adjacency), list_sizes, "list_size")


def collect_friend_lists(links: DataFrame) -> DataFrame:
    """Return one (user_id, friends) row per user, with friends deduplicated and sorted ascending.

    Each list is held in a single array, so use this for output only; compute with `ShardedLists`.
    """
    return links.groupBy("user_id").agg(
        F.sort_array(F.collect_set("friend_id")).alias("friends")
    )


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the `request_count` of each unordered (user1, user2) pair of different, valid ids."""
    is_valid = (
        is_valid_id("user1") & is_valid_id("user2") & (F.col("user1") != F.col("user2"))
    )
    return (
        requests.filter(is_valid)
        .groupBy(*unordered_pair("user1", "user2"))
        .agg(F.count("*").alias("request_count"))
    )


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the ids on both sides of each request as `user_id`, keeping duplicates."""
    return requests.select(F.explode(F.array("user1", "user2")).alias("user_id"))
