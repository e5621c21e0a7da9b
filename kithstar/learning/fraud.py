"""Heuristic fraud scores for detecting fake reviewers.

The score needs no labelled training data: it combines signals from the review spam literature
(Lim et al., 2010; Mukherjee et al., 2013). Each signal ranges from 0 to 1 and is returned
alongside the score to explain why an account was flagged.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.times import HOUR, time_bucket
from kithstar.operators import changes, friends, ratings, reviewers
from kithstar.operators.ranking import DEFAULT_K
from kithstar.operators.reviewers import VISIT
from kithstar.operators.skew import skew_join, union_by_name
from kithstar.sources.scratch import materialize, save

# The fraud score that each signal produces on its own at its maximum value.
SIGN_WEIGHTS = {
    "contrary": 0.6,
    "extreme": 0.15,
    "repeating": 0.6,
    "rushed": 0.7,
    "flooding": 0.8,
    "in_rings": 0.7,
    "friendless": 0.1,
}

# Smooth each share as if the account had this many additional benign reviews.
_SMOOTHING_COUNT = 1

_CONTRARY_STAR_GAP = 2
_RUSHED_REVIEWS_PER_HOUR = 5
_FLOOD_SLOT = 6 * HOUR
_FLOOD_REVIEWS = 5
_FLOOD_STARS = 2


def fake_reviewer_scores(
    reviews: DataFrame, feed: DataFrame, adjacency: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return each reviewer's signals, `fraud_score` from 0 to 1, and `suspect` flag.

    Uses both stored reviews and new ones from the feed. The signals are the shares of reviews that
    are `contrary` (two or more stars from other users' mean), `extreme`, `repeating` (same business
    again), `rushed` (five or more in an hour), `flooding` (review bombing), or `in_rings` (friends
    who all gave five stars), plus whether the account is `friendless`.
    """
    events = materialize(changes.new_reviews(feed).filter(F.isnotnull("user_id")))
    valid_reviews = ratings.filter_valid_reviews(reviews).filter(F.isnotnull("user_id"))
    all_reviews = valid_reviews.select(*VISIT, "stars").unionByName(
        events.select(*VISIT, "stars")
    )
    friendships = materialize(friends.friendships(adjacency))
    ring_members = reviewers.ring_members(
        friendships, materialize(reviewers.five_star_fans(all_reviews))
    )

    evidence = [
        _rating_evidence(all_reviews),
        _review_burst_evidence(events),
        _review_bombing_evidence(events),
        ring_members.select("user_id", F.lit(1).alias("in_rings")),
        friends.friend_counts(friendships),
    ]
    signals = (
        union_by_name(evidence)
        .groupBy("user_id")
        .agg(
            F.sum("review_count").alias("review_count"),
            *(
                _smoothed_share(signal, "review_count")
                for signal in ("contrary", "extreme", "repeating")
            ),
            *(_smoothed_share(signal, "dated") for signal in ("rushed", "flooding")),
            _smoothed_share("in_rings", "review_count"),
            F.isnull(F.max("friend_count")).cast("double").alias("friendless"),
        )
        .filter(F.isnotnull("review_count"))
    )
    benign_score = math.prod(
        1 - weight * F.col(signal) for signal, weight in SIGN_WEIGHTS.items()
    )
    return signals.withColumn("fraud_score", 1 - benign_score).withColumn(
        "suspect", F.col("fraud_score") >= threshold
    )


def trusted_top_businesses(
    reviews: DataFrame, scores: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return the top k businesses by weighted rating, ignoring reviewers flagged in `scores`."""
    suspects = scores.filter(F.col("suspect")).select("user_id")
    trusted_reviews = skew_join(
        reviews, save(suspects).join_side, "user_id", "left_anti"
    )
    return ratings.weighted_top_businesses(trusted_reviews, k)


def _smoothed_share(signal: str, total_column: str) -> Column:
    return F.zeroifnull(F.sum(signal) / (F.sum(total_column) + _SMOOTHING_COUNT)).alias(
        signal
    )


def _rating_evidence(reviews: DataFrame) -> DataFrame:
    """Count total, contrary, extreme and repeat reviews per user and business."""
    review_count = F.col("review_count")
    star_sum = F.col("star_sum")
    is_extreme = (F.col("stars") <= ratings.MIN_STARS) | (
        F.col("stars") >= ratings.MAX_STARS
    )
    visit_totals = reviews.groupBy(*VISIT).agg(
        *ratings.count_and_sum(), F.count_if(is_extreme).alias("extreme")
    )
    business_totals = ratings.rating_totals(reviews).toDF(
        "business_id", "all_count", "all_sum"
    )
    peer_mean = F.try_divide(
        F.col("all_sum") - star_sum, F.col("all_count") - review_count
    )
    return skew_join(visit_totals, business_totals, "business_id").select(
        "user_id",
        "review_count",
        "extreme",
        F.when(
            F.abs(star_sum / review_count - peer_mean) >= _CONTRARY_STAR_GAP,
            review_count,
        ).alias("contrary"),
        (review_count - 1).alias("repeating"),
    )


def _review_burst_evidence(events: DataFrame) -> DataFrame:
    """Count timestamped reviews (`dated`) and those in a burst (`rushed`) per user and hour."""
    hour = time_bucket("changed_at", HOUR)
    hourly_counts = events.groupBy("user_id", hour).agg(F.count("*").alias("dated"))
    burst_count = F.when(F.col("dated") >= _RUSHED_REVIEWS_PER_HOUR, F.col("dated"))
    return hourly_counts.select("user_id", "dated", burst_count.alias("rushed"))


def _review_bombing_evidence(events: DataFrame) -> DataFrame:
    """Return one row per low rating in time buckets with many, mostly low, ratings of a business."""
    is_low = F.col("stars") <= _FLOOD_STARS
    bucket_keys = ["business_id", "slot"]
    bucketed = events.withColumn("slot", time_bucket("changed_at", _FLOOD_SLOT))
    low_count = F.count_if(is_low)
    is_bombing = (low_count >= _FLOOD_REVIEWS) & (2 * low_count >= F.count("*"))
    flagged_buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(is_bombing.alias("is_flood"))
        .filter("is_flood")
    )
    flagged_reviews = skew_join(
        bucketed.filter(is_low), flagged_buckets, bucket_keys, "left_semi"
    )
    return flagged_reviews.select("user_id", F.lit(1).alias("flooding"))
