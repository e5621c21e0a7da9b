"""Validation, latest state and history for the review and friend link change logs.

Changes are ordered by event time and then by event id, never by arrival time, so late and duplicate
deliveries do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, is_valid_id
from kithstar.functions.times import HOUR, time_bucket, utc_date
from kithstar.operators import ratings
from kithstar.operators.skew import drop_copies, with_preceding_aggregates

REVIEW_ORDER = ["changed_at", "event_id"]
LINK_ORDER = ["changed_at", "change_id"]


def new_reviews(feed_df: DataFrame) -> DataFrame:
    """Return valid, timestamped "new" review events, deduplicated by id. Supports streaming."""
    new_df = feed_df.filter((F.col("change_type") == "new") & F.isnotnull("changed_at"))
    return drop_copies(ratings.filter_valid_reviews(new_df), ["event_id"])


def link_changes(changes_df: DataFrame) -> DataFrame:
    """Return timestamped add and remove events with valid ids; `listed` is true for adds."""
    change_type = F.col("change_type")
    is_valid = (
        change_type.isin("add", "remove")
        & is_valid_id("user_id")
        & is_valid_id("friend_id")
    )
    return changes_df.filter(is_valid & F.isnotnull("changed_at")).select(
        *LINK_COLUMNS, (change_type == "add").alias("listed"), *LINK_ORDER
    )


def latest_links(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each link in the log."""
    return _latest_per_key(link_changes(changes_df), LINK_COLUMNS, LINK_ORDER)


def review_versions(feed_df: DataFrame) -> DataFrame:
    """Return the feed's timestamped review versions with a `deleted` flag. Supports streaming."""
    change_type = F.col("change_type")
    return (
        feed_df.filter(change_type.isin("new", "edit", "delete"))
        .dropna(subset=["review_id", "changed_at"])
        .withColumn("deleted", change_type == "delete")
        .drop("change_type", "received_at")
    )


def latest_reviews(feed_df: DataFrame) -> DataFrame:
    """Return the latest version of each review in the feed."""
    return _latest_per_key(review_versions(feed_df), ["review_id"], REVIEW_ORDER)


def _latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def filter_newer_than_stored(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return incoming rows newer than the stored row with the same key, adding that row as `old`.

    Both inputs must have one row per key. Stored rows that have never been updated have null
    `order_by` columns, which sort first.
    """
    old_df = stored_df.select(*keys, F.struct("*").alias("old"))
    is_newer = F.struct(*order_by) > F.struct(
        *(F.col(f"old.{c}").alias(c) for c in order_by)
    )
    return incoming_df.join(old_df, list(keys), "left").filter(is_newer)


def friend_link_history(changes_df: DataFrame) -> DataFrame:
    """Return the validity intervals of each friend link; `listed_until` is null while active.

    A remove always deactivates a link, so removes split its log into segments. Each segment with an
    add yields one interval, from its first add to the remove that ends the segment.
    """
    listed = F.col("listed")
    sort_key = F.struct(*LINK_ORDER)
    segments_df = with_preceding_aggregates(
        link_changes(changes_df).distinct(),
        LINK_COLUMNS,
        time_bucket("changed_at", HOUR),
        LINK_ORDER,
        last_remove=(F.max, F.when(~listed, sort_key)),
    )
    return (
        segments_df.groupBy(
            *LINK_COLUMNS, F.col("last_remove.change_id").alias("stretch")
        )
        .agg(
            F.min(F.when(listed, sort_key)).alias("opening"),
            F.max(F.when(~listed, F.col("changed_at"))).alias("listed_until"),
        )
        .filter(F.isnotnull("opening"))
        .select(
            F.col("opening.change_id").alias("opened_by"),
            *LINK_COLUMNS,
            F.col("opening.changed_at").alias("listed_from"),
            "listed_until",
        )
    )


def monthly_rating_trend(feed_df: DataFrame) -> DataFrame:
    """Aggregate new reviews by business and UTC month, with running and previous-month averages."""
    month_start = F.trunc(utc_date("changed_at"), "month").alias("month_start")
    monthly_df = (
        new_reviews(feed_df)
        .groupBy("business_id", month_start)
        .agg(*ratings.count_and_sum())
    )

    window = Window.partitionBy("business_id").orderBy("month_start")
    mean = F.col("star_sum") / F.col("review_count")
    running_mean = F.sum("star_sum").over(window) / F.sum("review_count").over(window)
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly_df.select(
        "business_id",
        "month_start",
        "review_count",
        mean.alias("avg_stars"),
        running_mean.alias("running_avg_stars"),
        F.when(is_consecutive, F.lag(mean).over(window)).alias("previous_avg_stars"),
    )
