"""Incremental updates to the stored business directory, reviews and ratings.

Each job takes an initial snapshot, an incoming batch and the path of a `KeyedStore`. The snapshot
is read only to bootstrap an empty store. An update is a single commit containing only the changed
rows, and is idempotent: replaying the same batch changes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar import schemas
from kithstar.operators import changes, directory, ratings
from kithstar.operators.skew import union_by_name
from kithstar.sources.scratch import materialize
from kithstar.sources.store import KeyedStore, TableSpec

DIRECTORY_TABLES = {"businesses": TableSpec(schemas.BUSINESSES_SCHEMA, ["business_id"])}

RATING_TABLES = {
    "totals": TableSpec(
        "business_id string, review_count bigint, star_sum double", ["business_id"]
    ),
    "seen": TableSpec("review_id string", ["review_id"]),
}

# Deleted reviews are kept as tombstones, so a late-arriving older change cannot restore them.
REVIEW_TABLES = {
    "reviews": TableSpec(
        f"{schemas.REVIEWS_SCHEMA}, changed_at timestamp, event_id bigint, deleted boolean",
        ["review_id"],
    )
}


def merge_business_export(
    businesses: DataFrame, export: DataFrame, store_path: str
) -> DataFrame:
    """Upsert an export of businesses into the stored directory.

    Returns the directory with each id's `outcome`: inserted, updated, unchanged, or kept (absent
    from the export).
    """
    store = KeyedStore(export.sparkSession, store_path, DIRECTORY_TABLES)
    if store.is_empty:
        store.replace({"businesses": directory.deduplicate_businesses(businesses)})

    details = F.struct(*directory.DETAIL_COLUMNS)
    snapshot = store.read("businesses")
    incoming = materialize(directory.deduplicate_businesses(export))
    stored = store.lookup("businesses", incoming).select(
        "business_id", details.alias("old")
    )
    outcome = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") == details, "unchanged")
        .otherwise("updated")
    )
    diff = materialize(
        incoming.join(stored, "business_id", "left")
        .withColumn("outcome", outcome)
        .drop("old")
    )
    store.merge({"businesses": diff.filter(F.col("outcome") != "unchanged")})
    unmatched = snapshot.join(diff, "business_id", "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return diff.unionByName(unmatched)


def refresh_average_ratings(
    reviews: DataFrame, delivery: DataFrame, store_path: str
) -> DataFrame:
    """Update the stored ratings with the reviews in `delivery` that have not been counted yet.

    Processed review ids are committed together with the totals. Returns every business's rating
    and its `added_count`.
    """
    store = KeyedStore(delivery.sparkSession, store_path, RATING_TABLES)
    if store.is_empty:
        seen_ids = reviews.select("review_id").dropna().distinct()
        store.replace({"totals": ratings.rating_totals(reviews), "seen": seen_ids})

    incoming = (
        ratings.filter_valid_reviews(delivery)
        .filter(F.col("review_id") != "")
        .groupBy("review_id")
        .agg(F.min(F.struct("business_id", "stars")).alias("review"))
        .select("review_id", "review.*")
    )
    incoming = materialize(incoming)
    new_reviews = materialize(
        incoming.join(store.lookup("seen", incoming), "review_id", "left_anti")
    )
    deltas = ratings.rating_totals(new_reviews)
    totals = (
        union_by_name([store.lookup("totals", deltas), deltas])
        .groupBy("business_id")
        .agg(*(F.sum(name).alias(name) for name in ("review_count", "star_sum")))
    )
    store.merge({"totals": totals, "seen": new_reviews})

    added_counts = deltas.select("business_id", F.col("review_count").alias("added"))
    return (
        store.read("totals")
        .join(added_counts, "business_id", "left")
        .select(
            "business_id",
            "review_count",
            F.zeroifnull("added").alias("added_count"),
            (F.col("star_sum") / F.col("review_count")).alias("avg_stars"),
        )
    )


def merge_review_feed(
    reviews: DataFrame, feed: DataFrame, store_path: str
) -> DataFrame:
    """Apply a change feed of inserts, updates and deletes to the stored reviews.

    Returns the non-deleted reviews; `changed_at` is null for those that no feed has modified.
    """
    store = KeyedStore(feed.sparkSession, store_path, REVIEW_TABLES)
    if store.is_empty:
        store.replace({"reviews": _build_initial_reviews(reviews)})
    store.merge({"reviews": get_superseding_versions(store, feed)})
    return store.read("reviews").filter(~F.col("deleted")).drop("event_id", "deleted")


def get_superseding_versions(store: KeyedStore, feed: DataFrame) -> DataFrame:
    """Return the feed's versions that supersede the stored `reviews`, each with its `old` row."""
    incoming = materialize(changes.latest_reviews(feed))
    stored = store.lookup("reviews", incoming)
    return changes.filter_newer_than_stored(
        incoming, stored, ["review_id"], changes.REVIEW_ORDER
    )


def _build_initial_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review id, keeping the smallest (user, business, stars), nulls last."""
    value_columns = ["user_id", "business_id", "stars"]
    sort_key = F.struct(
        *(field for name in value_columns for field in (F.isnull(name), F.col(name)))
    )
    return (
        reviews.filter(F.isnotnull("review_id"))
        .groupBy("review_id")
        .agg(F.min(sort_key).alias("review"))
        .select("review_id", *(f"review.{name}" for name in value_columns))
        .withColumns(
            {
                "changed_at": F.lit(None),
                "event_id": F.lit(None),
                "deleted": F.lit(False),
            }
        )
    )
