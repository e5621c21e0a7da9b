"""Streaming jobs over the review change feed (inserts, updates and deletes)."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import is_finite
from kithstar.functions.times import DAY, HOUR, to_microseconds, utc_date
from kithstar.operators import changes, ratings
from kithstar.sources.store import REMOVED_COL
from kithstar.streaming.sinks import OutputConfig, ResultTable, StreamJob
from kithstar.streaming.state import track_session_changes, track_value_changes

CURRENT_RATINGS = ResultTable(
    "ratings",
    "business_id string, review_count bigint, avg_stars double",
    ["business_id"],
)
DAILY_RATINGS = ResultTable(
    "days",
    "business_id string, review_date date, review_count bigint, avg_stars double",
    ["business_id", "review_date"],
    dated_by="review_date",
)
ALERTS = ResultTable(
    "alerts",
    "business_id string, window_start timestamp, review_count bigint, low_count bigint",
    ["business_id", "window_start"],
    dated_by="window_start",
)
SESSIONS = ResultTable(
    "sessions",
    "user_id string, first_at timestamp, last_at timestamp, review_count bigint, "
    "avg_stars double, star_sum double",
    ["user_id", "first_at"],
    dated_by="first_at",
)

_RATING_SCHEMA = "business_id string, stars double"
_DECIMAL_TYPE = "decimal(38, 18)"
# Larger values could overflow the decimal sum, so they are summed separately as doubles. That sum
# is ignored once they have all been retracted.
_MAX_DECIMAL_STARS = 1e9


def current_ratings(feed: DataFrame, output: OutputConfig) -> StreamJob:
    """Maintain each business's review count and average rating over the latest review versions.

    State holds each review's versions and each business's totals. A change retracts the old
    version from its business's totals and adds the new one. Stars are summed as decimals, so
    retractions leave no rounding error, regardless of micro-batch boundaries.
    """
    is_active = (
        ~F.col("deleted") & F.isnotnull("business_id") & is_finite(F.col("stars"))
    )
    rating_json = F.when(is_active, F.to_json(F.struct("business_id", "stars")))
    versions_df = changes.review_versions(feed).withColumns(
        {"part": F.lit(0), "value": rating_json}
    )
    deltas = [
        F.from_json(F.col(state_col)[0], _RATING_SCHEMA).withField("votes", F.lit(sign))
        for state_col, sign in (("before", -1), ("after", 1))
    ]
    sign, stars = F.col("votes"), F.col("stars")
    fits_decimal = F.abs(stars) < _MAX_DECIMAL_STARS
    outlier_sum = F.when(
        F.sum(F.when(~fits_decimal, sign)) > 0,
        F.sum(F.when(~fits_decimal, sign * stars)),
    )
    decimal_sum = F.sum(F.when(fits_decimal, sign * stars).cast(_DECIMAL_TYPE)).cast(
        "double"
    )
    star_sum = F.zeroifnull(decimal_sum) + F.zeroifnull(outlier_sum)
    totals_df = (
        track_value_changes(versions_df, ["review_id"], changes.REVIEW_ORDER)
        .select(F.inline(F.array_compact(F.array(*deltas))))
        .groupBy("business_id")
        .agg(
            F.sum(sign).alias("review_count"),
            F.try_divide(star_sum, F.sum(sign)).alias("avg_stars"),
            (F.sum(sign) == 0).alias(REMOVED_COL),
        )
    )
    return output.revise(totals_df, CURRENT_RATINGS)


def daily_ratings(
    feed: DataFrame, output: OutputConfig, grace: timedelta = DAY
) -> StreamJob:
    """Maintain the count and average rating of new reviews per business and UTC day.

    Reviews received more than `grace` after their event time go to the `late` output directory
    instead. Lateness depends only on the row, so replaying the feed gives the same results.
    """
    events_df = changes.new_reviews(feed)
    is_late = F.unix_micros("received_at") - F.unix_micros(
        "changed_at"
    ) > to_microseconds(grace)
    daily_df = (
        events_df.filter(~is_late)
        .groupBy("business_id", utc_date("changed_at").alias("review_date"))
        .agg(*ratings.count_and_mean())
    )
    job = output.revise(daily_df, DAILY_RATINGS)
    return job.alongside(
        output.append(changes.new_reviews(feed.filter(is_late)), "late")
    )


def low_star_bursts(
    feed: DataFrame,
    output: OutputConfig,
    window_hours: int = 6,
    low_stars: float = 2,
    min_low_count: int = 5,
) -> StreamJob:
    """Maintain an alert for each business and window with at least `min_low_count` low ratings.

    Windows slide hourly. At least half of a window's ratings must be low, so late-arriving
    higher ratings can retract an alert.
    """
    window = F.window("changed_at", f"{window_hours} hours", "1 hour")
    alerts_df = (
        changes.new_reviews(feed)
        .groupBy("business_id", window)
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("stars") <= low_stars).alias("low_count"),
        )
        .filter(F.col("low_count") >= min_low_count)
        .withColumn("window_start", F.col("window.start"))
        .withColumn(REMOVED_COL, 2 * F.col("low_count") < F.col("review_count"))
    )
    return output.revise(alerts_df, ALERTS)


def reviewer_sessions(
    feed: DataFrame, output: OutputConfig, gap: timedelta = HOUR / 2
) -> StreamJob:
    """Sessionize each user's new reviews, splitting on inactivity longer than `gap`.

    Spark's built-in session windows either drop late rows or emit all sessions after every
    micro-batch. Here each micro-batch writes only the sessions it creates, extends or merges.
    """
    sessions_df = track_session_changes(
        changes.new_reviews(feed.filter(F.isnotnull("user_id"))), gap
    )
    avg_stars = F.col("star_sum") / F.col("review_count")
    return output.revise(sessions_df.withColumn("avg_stars", avg_stars), SESSIONS)
