"""Detection of reviews that follow a friend's review of the same business.

Joining reviews to friends' reviews would explode when one user reviews one business very often.
Instead, each review marks its author as active for a time window, and later reviews get the number
of active friends from a running sum over a timeline. For each pair of friends who reviewed the same
business, only the events of the one with fewer reviews of it are replicated: either the follower's
reviews are copied to the leader's timeline, or the leader's window deltas are copied to a timeline
that aggregates them for the follower.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.times import DAY, to_microseconds
from kithstar.operators import changes, friends
from kithstar.operators.reviewers import VISIT, attach_visit_values, shared_visits
from kithstar.operators.skew import skew_join, union_by_name, with_preceding_aggregates
from kithstar.sources.scratch import materialize

_TIMELINE_KEYS = ["business_id", "host", "hosted_by_leader"]


def reviews_after_a_friend(
    adjacency: DataFrame, feed: DataFrame, within: timedelta = 30 * DAY
) -> DataFrame:
    """Return new reviews preceded by a friend's, with the friend count and latest prior review."""
    events = materialize(
        changes.new_reviews(feed)
        .filter(F.isnotnull("user_id"))
        .select("event_id", *VISIT, F.unix_micros("changed_at").alias("at"))
    )
    assignments = materialize(_assign_timelines(friends.friendships(adjacency), events))

    def replicate_events(role: str) -> DataFrame:
        timelines = assignments.select(
            F.col(role).alias("user_id"), *_TIMELINE_KEYS
        ).distinct()
        return skew_join(events, timelines, VISIT)

    timeline_events = materialize(
        union_by_name(
            [
                replicate_events("follower"),
                _active_window_deltas(replicate_events("leader"), within),
            ]
        )
    )
    # Reviews have a null `step` and sort first, so a delta affects only strictly later reviews.
    running_totals = with_preceding_aggregates(
        timeline_events,
        _TIMELINE_KEYS,
        _day_bucket(),
        ["at", "step"],
        friends_on=(F.sum, F.col("step")),
        latest=(F.max, F.col("lead")),
    )
    return (
        running_totals.filter(F.isnull("step") & (F.col("friends_on") > 0))
        .groupBy("event_id", *VISIT)
        .agg(
            F.sum("friends_on").alias("friend_count"),
            F.max("latest")["event_id"].alias("lead_event_id"),
            F.max("latest")["user_id"].alias("lead_user_id"),
        )
    )


def _assign_timelines(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Assign each (follower, leader, business_id) to the timeline of the user with more reviews."""
    review_counts = events.groupBy(*VISIT).agg(F.count("*").alias("events"))
    shared = attach_visit_values(
        shared_visits(pairs, review_counts), review_counts, "events"
    )
    a_is_host = F.col("events_a") >= F.col("events_b")
    host = F.when(a_is_host, F.col("user_a")).otherwise(F.col("user_b"))
    directed_pairs = friends.symmetrize_pairs(
        shared.withColumn("host", host), names=["follower", "leader"]
    )
    return directed_pairs.withColumn(
        "hosted_by_leader", F.col("host") == F.col("leader")
    ).select("follower", "leader", *_TIMELINE_KEYS)


def _active_window_deltas(leader_events: DataFrame, within: timedelta) -> DataFrame:
    """Emit +1 and -1 deltas that mark an author as active for `within` after each review.

    A window starts no earlier than the end of the previous one, so an author is never counted
    twice. An additional zero delta records the review itself in `lead`.
    """
    event_time = F.col("at")
    window_micros = to_microseconds(within)
    with_previous = with_preceding_aggregates(
        leader_events,
        [*_TIMELINE_KEYS, "user_id"],
        _day_bucket(),
        ["at", "event_id"],
        previous=(F.max, event_time),
    )
    delta_times = {
        0: event_time,
        1: F.greatest(event_time, F.col("previous") + window_micros),
        -1: event_time + window_micros,
    }
    delta_structs = [
        F.struct(F.lit(delta).alias("step"), ts.alias("at"))
        for delta, ts in delta_times.items()
    ]
    lead_review = F.struct("at", "event_id", "user_id").alias("lead")
    deltas = with_previous.select(
        *_TIMELINE_KEYS, lead_review, F.inline(F.array(*delta_structs))
    )
    return deltas.withColumn("lead", F.when(F.col("step") == 0, F.col("lead")))


def _day_bucket() -> Column:
    return F.floor(F.col("at") / to_microseconds(DAY))
