"""Point-in-time mutual friend counts, as of when one user added another.

Friend list snapshots are never rebuilt. Each link becomes a series of on/off state changes. For
each pair with an add event, the changes to ids that both users ever listed form a running count,
which the add events look up. The pair's shorter list is thus scanned once, however many adds it has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS, unordered_pair
from kithstar.functions.times import HOUR, time_bucket
from kithstar.operators import friends
from kithstar.operators.changes import LINK_ORDER, link_changes
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates
from kithstar.sources.scratch import materialize


def mutual_friends_when_added(
    adjacency: DataFrame, friend_changes: DataFrame
) -> DataFrame:
    """Return (change_id, user_id, friend_id, listed_back, mutual_count) as of just before each add.

    Events in which users add themselves are excluded.
    """
    change_log = materialize(link_changes(friend_changes).distinct())
    is_not_self_link = F.col("user_id") != F.col("friend_id")
    is_user_a = F.col("user_id") < F.col("friend_id")
    add_events = change_log.filter(F.col("listed") & is_not_self_link).select(
        "*", *unordered_pair(*LINK_COLUMNS)
    )
    pairs = materialize(add_events.select(*PAIR_COLUMNS).distinct())
    affected_users = pairs.select(F.explode(F.array(*PAIR_COLUMNS)).alias("user_id"))
    state_changes = materialize(
        _link_state_changes(friends.select_users(adjacency, affected_users), change_log)
    )

    direct_changes = state_changes.select(
        *unordered_pair(*LINK_COLUMNS),
        *LINK_ORDER,
        F.when(is_user_a, F.col("shift")).alias("a_lists_b"),
        F.when(~is_user_a, F.col("shift")).alias("b_lists_a"),
    )
    direct_changes = skew_join(direct_changes, pairs, PAIR_COLUMNS, "left_semi")
    events = union_by_name(
        [add_events, direct_changes, _mutual_count_deltas(pairs, state_changes)]
    )
    totals = {
        name: (F.sum, F.col(name)) for name in ("a_lists_b", "b_lists_a", "mutual")
    }
    # An add event can itself create a mutual friend, so sort it before its own state change.
    order = [*LINK_ORDER, F.isnull("user_id")]
    prior_totals = with_preceding_aggregates(
        materialize(events), PAIR_COLUMNS, _band(), order, **totals
    )
    listed_back = F.when(is_user_a, F.col("b_lists_a")).otherwise(F.col("a_lists_b"))
    return prior_totals.filter(F.isnotnull("user_id")).select(
        "change_id",
        *LINK_COLUMNS,
        (F.zeroifnull(listed_back) > 0).alias("listed_back"),
        F.zeroifnull("mutual").alias("mutual_count"),
    )


def _link_state_changes(adjacency: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the changes that alter a link's state, with `shift` 1 or -1. Initial links have a null timestamp."""
    initial_links = materialize(friends.explode_friend_lists(adjacency).distinct())
    history = union_by_name(
        [initial_links.withColumn("listed", F.lit(True)), change_log]
    )
    previous_state_agg = (F.max, F.struct(*LINK_ORDER, "listed"))
    delta = F.col("listed").cast("int") - F.zeroifnull(F.col("last.listed").cast("int"))
    return (
        with_preceding_aggregates(
            history, LINK_COLUMNS, _band(), LINK_ORDER, last=previous_state_agg
        )
        .select(*LINK_COLUMNS, *LINK_ORDER, delta.alias("shift"))
        .filter(F.col("shift") != 0)
    )


def _mutual_count_deltas(pairs: DataFrame, state_changes: DataFrame) -> DataFrame:
    """Return the events where a pair gains or loses a mutual friend, with the delta in `mutual`."""
    ever_shared = ShardedLists.build(state_changes, *LINK_COLUMNS).shared_entries(
        pairs, PAIR_COLUMNS, "friend_id"
    )
    links = ever_shared.withColumn("user_id", F.explode(F.array(*PAIR_COLUMNS)))
    pair_changes = materialize(
        skew_join(links, state_changes, LINK_COLUMNS).drop("user_id")
    )
    delta = F.col("shift")
    prior_link_count = F.zeroifnull("held")
    mutual_delta = (prior_link_count + delta == 2).cast("int") - (
        prior_link_count == 2
    ).cast("int")
    return (
        with_preceding_aggregates(
            pair_changes,
            [*PAIR_COLUMNS, "friend_id"],
            _band(),
            LINK_ORDER,
            held=(F.sum, delta),
        )
        .select(*PAIR_COLUMNS, *LINK_ORDER, mutual_delta.alias("mutual"))
        .filter(F.col("mutual") != 0)
    )


def _band() -> Column:
    return time_bucket("changed_at", HOUR)
