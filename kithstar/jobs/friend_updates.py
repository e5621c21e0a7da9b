"""Incremental updates to stored friend lists and mutual-friend counts.

Lists are stored as one row per link, so a change to a hub's list writes one row. A removed link
is kept as a tombstone (`listed` is false), so a late-arriving older add cannot restore it.
The initial lists are read only when the store is empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS
from kithstar.operators import changes, friends, mutual
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import semi_join, skew_join
from kithstar.sources.scratch import materialize, save
from kithstar.sources.store import REMOVED_COL, KeyedStore, TableSpec

LINK_TABLES = {
    "links": TableSpec(
        "user_id string, friend_id string, listed boolean, changed_at timestamp, change_id bigint",
        LINK_COLUMNS,
    )
}
MUTUAL_COUNT_TABLES = {
    **LINK_TABLES,
    "counts": TableSpec(
        "user_a string, user_b string, mutual_count bigint", PAIR_COLUMNS
    ),
}


def build_initial_links(adjacency: DataFrame) -> DataFrame:
    """Build the initial rows of the `links` table, with null change metadata."""
    defaults = {
        "listed": F.lit(True),
        "changed_at": F.lit(None),
        "change_id": F.lit(None),
    }
    return friends.explode_friend_lists(adjacency).distinct().withColumns(defaults)


def get_superseding_changes(store: KeyedStore, friend_changes: DataFrame) -> DataFrame:
    """Return the changes that supersede the stored `links`, each with its `old` row."""
    incoming = materialize(changes.latest_links(friend_changes))
    stored = store.lookup("links", incoming)
    return changes.filter_newer_than_stored(
        incoming, stored, LINK_COLUMNS, changes.LINK_ORDER
    )


def apply_friend_changes(
    adjacency: DataFrame, friend_changes: DataFrame, store_path: str
) -> DataFrame:
    """Apply a change log of adds and removes to the stored friend lists.

    Returns the non-empty friend lists.
    """
    store = KeyedStore(adjacency.sparkSession, store_path, LINK_TABLES)
    if store.is_empty:
        store.replace({"links": build_initial_links(adjacency)})
    store.merge({"links": get_superseding_changes(store, friend_changes)})
    return friends.collect_friend_lists(store.read("links").filter(F.col("listed")))


def refresh_mutual_friend_counts(
    adjacency: DataFrame, friend_changes: DataFrame, store_path: str
) -> DataFrame:
    """Update the stored mutual-friend counts from a change log of adds and removes.

    A pair's count depends only on its two friend lists, so counts are recomputed only for the
    friendships of users whose list changed. Returns the pairs whose `old_count` and `new_count`
    differ; a null count means that the two users are not friends.
    """
    store = KeyedStore(adjacency.sparkSession, store_path, MUTUAL_COUNT_TABLES)
    if store.is_empty:
        counts = mutual.mutual_friend_counts(adjacency)
        store.replace({"links": build_initial_links(adjacency), "counts": counts})

    upserts = materialize(get_superseding_changes(store, friend_changes))
    changed_links = upserts.filter(
        F.col("listed") != F.coalesce("old.listed", F.lit(False))
    )
    affected_users = save(
        changed_links.select("user_id", F.lit(True).alias("touched")).distinct()
    ).join_side
    links = (
        store.preview("links", upserts).filter(F.col("listed")).select(*LINK_COLUMNS)
    )

    old_counts = _filter_affected_pairs(
        store.read("counts"), affected_users
    ).withColumnRenamed("mutual_count", "old_count")
    count_changes = materialize(
        old_counts.join(
            _recount_mutual_friends(links, affected_users), PAIR_COLUMNS, "full"
        ).filter(~F.equal_null("old_count", "new_count"))
    )
    new_count = F.col("new_count")
    counts = count_changes.withColumns(
        {"mutual_count": new_count, REMOVED_COL: new_count.isNull()}
    )
    store.merge({"links": upserts, "counts": counts})
    return count_changes


def _recount_mutual_friends(links: DataFrame, affected_users: DataFrame) -> DataFrame:
    """Compute `new_count` for affected users' friendships from their own and neighbours' lists."""
    affected_links = skew_join(links, affected_users, "user_id", "left_semi")
    required_users = affected_links.select(
        F.explode(F.array(*LINK_COLUMNS)).alias("user_id")
    )
    required_links = materialize(semi_join(links, required_users, "user_id"))
    pairs = _filter_affected_pairs(
        friends.reciprocated_pairs(required_links), affected_users
    )
    return ShardedLists.build(required_links, *LINK_COLUMNS).shared_count(
        pairs, PAIR_COLUMNS, "new_count"
    )


def _filter_affected_pairs(pairs: DataFrame, affected_users: DataFrame) -> DataFrame:
    flagged = friends.join_to_both_users(pairs, affected_users, "touched")
    return flagged.filter(F.col("touched_a") | F.col("touched_b")).select(
        *pairs.columns
    )
