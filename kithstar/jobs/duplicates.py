"""Deduplicate businesses listed under multiple ids so that their ratings cover all reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar import schemas
from kithstar.functions.numbers import is_finite
from kithstar.functions.text import strip_padding
from kithstar.graph.components import component_labels
from kithstar.graph.numbering import NumberedGraph
from kithstar.operators.directory import duplicate_business_listings
from kithstar.operators.skew import skew_join
from kithstar.sources.counted import counted_rows, counted_table
from kithstar.sources.scratch import materialize, save
from kithstar.sources.store import KeyedStore, TableSpec

MERGED_TABLES = {
    "businesses": counted_table(schemas.BUSINESSES_SCHEMA),
    "reviews": counted_table(schemas.REVIEWS_SCHEMA),
    "replaced_ids": TableSpec("business_id string, kept_id string", ["business_id"]),
}


def build_canonical_id_map(businesses: DataFrame) -> DataFrame:
    """Return (listed_id, kept_id) for every trimmed id of a business with multiple ids.

    Duplicate listings are matched transitively, and the smallest id becomes the canonical id.
    """
    pairs = duplicate_business_listings(businesses).select("business_id", "kept_id")
    graph = NumberedGraph.of_pairs(
        materialize(pairs.filter("business_id != kept_id").distinct())
    )
    components = graph.name_groups(component_labels(graph.edges), "kept")
    return components.select(F.col("user_id").alias("listed_id"), "kept_id")


def merge_duplicate_businesses(
    businesses: DataFrame, reviews: DataFrame, store_path: str
) -> DataFrame:
    """Reassign the directory rows and reviews of duplicate businesses to their canonical id.

    The first run stores both input tables. They are updated with `replaced_ids` in a single
    commit, so the merge is atomic. It is also idempotent and leaves all other data unchanged.
    Returns the merged businesses: (kept_id, merged_ids, moved_reviews, review_count, avg_stars).
    """
    store = KeyedStore(businesses.sparkSession, store_path, MERGED_TABLES)
    if store.is_empty:
        tables = {
            "businesses": counted_rows(businesses),
            "reviews": counted_rows(reviews),
        }
        store.replace(tables | {"replaced_ids": store.read("replaced_ids")})
    id_map = save(build_canonical_id_map(store.read("businesses")))

    def remap_business_ids(table_name: str) -> DataFrame:
        df = store.read(table_name).withColumn(
            "listed_id", strip_padding("business_id")
        )
        matched = skew_join(df, id_map.join_side, "listed_id")
        return materialize(matched.withColumn("business_id", F.col("kept_id")))

    updates = {name: remap_business_ids(name) for name in ("businesses", "reviews")}
    is_remapped = F.col("listed_id") != F.col("kept_id")
    copies = F.col("copies")
    replaced_ids = id_map.frame.filter(is_remapped).withColumnRenamed(
        "listed_id", "business_id"
    )
    store.merge(updates | {"replaced_ids": replaced_ids})

    rating_weight = F.when(is_finite(F.col("stars")), copies)
    ratings = (
        updates["reviews"]
        .groupBy("kept_id")
        .agg(
            F.sum(F.when(is_remapped, copies)).alias("moved_reviews"),
            F.sum(rating_weight).alias("review_count"),
            (F.sum(rating_weight * F.col("stars")) / F.sum(rating_weight)).alias(
                "avg_stars"
            ),
        )
    )
    merged_ids = F.sort_array(F.collect_list("listed_id")).alias("merged_ids")
    merged = (
        id_map.frame.groupBy("kept_id").agg(merged_ids).join(ratings, "kept_id", "left")
    )
    return merged.fillna(0, ["moved_reviews", "review_count"])
