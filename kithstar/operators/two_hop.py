"""Exact, skew-aware top-k ranking of two-hop targets per source by path count.

Friend suggestions, business recommendations and business similarity all count paths source -> via
-> target. Enumerating paths is cheap while a via has few targets. For a hub (a high-degree via) it
would produce the cross product of its sources and targets, so those paths are counted implicitly:

* Every source and target carries an array of its hubs. The number of hub paths between a source
  and a target is the size of the intersection of these arrays.
* Targets reachable only through hubs still have to be generated as candidates. The `shortlists`
  module finds the few that can reach the top k.

For the rare source or target whose own list of hubs or excluded targets could be very long, paths
are enumerated instead and distributed across many tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.operators.lists import ShardedLists, explode_entries_where
from kithstar.operators.ranking import Order, top_k_per_group
from kithstar.operators.shortlists import shortlisted
from kithstar.operators.skew import flag_keys, find_hot_keys, skew_join, union_by_name
from kithstar.sources.scratch import materialize, save

# Number of salt buckets used to aggregate the targets of a hot source.
_HOT_SOURCE_SALTS = 4096


@dataclass(frozen=True)
class PathRanking:
    """Ranking rules for the targets of a source: descending `score`, then `tie_break`.

    `score` may use `paths` and any source or target column, and must increase with `paths`. If it
    also depends on the target, `equal_paths_order` sorts targets with equal `paths` by descending
    score.
    """

    k: int
    score: Column
    tie_break: Column
    equal_paths_order: Order = ()
    min_paths: int = 1
    skip_self: bool = False


def top_two_hop(
    first: DataFrame,
    second: DataFrame,
    ranking: PathRanking,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Return the top k targets per source as (source, place, target, paths, score).

    `first` has distinct (source, via) rows and `second` distinct (via, target) rows; any other
    columns are source or target attributes. `skipped` has the (source, target) pairs to exclude.
    The inputs are read several times, so expensive ones should be materialized.
    """
    source_keys = union_by_name(
        [df.select("source") for df in (first, skipped) if df is not None]
    )
    hot_sources = find_hot_keys(source_keys, "source")
    flagged_first = flag_keys(first, hot_sources, "source", "busy")

    target_lists = ShardedLists.build(
        second, "via", F.struct(*second.drop("via").columns)
    )
    path_count = F.sum("walked")
    if target_lists.hubs is None:
        batches = target_lists.attach(flagged_first, "via").withColumn(
            "walked", F.lit(1)
        )
    else:
        hubs = target_lists.hubs.toDF("via", "size")
        batches = _build_hub_aware_batches(
            flagged_first, second, hubs, skipped, ranking
        )
        path_count += F.zeroifnull(
            F.max(F.array_size(F.array_intersect("source_hubs", "target_hubs")))
        )
    if skipped is not None:
        markers = _build_exclusion_markers(
            flag_keys(skipped, hot_sources, "source", "busy"), batches
        )
        batches = union_by_name([batches, markers])

    attribute_columns = (
        first.drop("source", "via").columns + second.drop("via", "target").columns
    )
    is_candidate = ~F.col("is_skipped") & (F.col("paths") >= ranking.min_paths)
    if ranking.skip_self:
        is_candidate &= F.col("source") != F.col("target")
    candidates = (
        _repartition_and_explode(batches)
        .groupBy("source", "lane", "target")
        .agg(
            path_count.alias("paths"),
            F.bool_or(F.isnull("walked")).alias("is_skipped"),
            *(F.max(column).alias(column) for column in attribute_columns),
        )
        .filter(is_candidate)
        .withColumn("score", ranking.score)
    )
    order = [F.desc("score"), ranking.tie_break]
    top_targets = top_k_per_group(candidates, ["source", "lane"], order, ranking.k)
    if hot_sources is not None:
        top_targets = top_k_per_group(
            top_targets.drop("place"), ["source"], order, ranking.k
        )
    return top_targets.select("source", "place", "target", "paths", "score")


def _repartition_and_explode(batches: DataFrame) -> DataFrame:
    """Repartition by source and explode to one row per target, salting hot sources with `lane`.

    Targets are shuffled as arrays to the task that counts and ranks them. This is the only large
    shuffle.
    """
    salt = F.when(
        F.col("busy"), hash_bucket(_HOT_SOURCE_SALTS, F.get("entries", 0)["target"])
    )
    return (
        explode_entries_where(batches.drop("via"), F.col("busy"))
        .withColumn("lane", salt)
        .repartition("source", "lane")
        .select("*", F.inline("entries"))
    )


def _build_hub_aware_batches(
    first: DataFrame,
    second: DataFrame,
    hubs: DataFrame,
    skipped: DataFrame | None,
    ranking: PathRanking,
) -> DataFrame:
    """Build target arrays per source; `walked` is 1 for enumerated paths, 0 if shortlisted."""
    target_struct = F.struct(*second.drop("via").columns, "target_hubs")
    second = _with_target_hubs(second, hubs)
    explicit_lists = ShardedLists.build(
        second.filter(~F.col("implied")), "via", target_struct
    )
    implicit_edges = second.filter(F.col("implied")).drop("implied")
    hub_edges = save(implicit_edges, most_hubs=F.max(F.size("target_hubs")))
    hub_lists = ShardedLists.build(hub_edges.frame, "via", target_struct)

    hubs_by_size_desc = F.sort_array(
        F.collect_list(F.struct("size", "via")), asc=False
    )["via"]
    source_hubs = (
        skew_join(first.filter(~F.col("busy")), hubs, "via")
        .groupBy(*first.drop("via").columns)
        .agg(hubs_by_size_desc.alias("source_hubs"))
    )
    base_depth = ranking.k + int(ranking.skip_self)
    sources = save(
        _with_required_depth(source_hubs, skipped, base_depth),
        most_hubs=F.max(F.size("source_hubs")),
        most_needs=F.max("needs"),
    )
    first = skew_join(
        first, sources.frame.select("source", "source_hubs"), "source", "left"
    )
    enumerated = explicit_lists.attach(first, "via").unionByName(
        hub_lists.attach(first.filter(F.col("busy")), "via")
    )

    def select_top_candidates(df: DataFrame, group_keys: list[str]) -> DataFrame:
        order = [*ranking.equal_paths_order, ranking.tie_break]
        eligible = df.filter(F.col("paths") >= ranking.min_paths)
        return top_k_per_group(
            eligible, group_keys, order, sources.metrics["most_needs"] or 1
        )

    candidates = shortlisted(
        sources, hub_edges, select_top_candidates, ranking.score
    ).select(*source_hubs.columns, F.array(target_struct).alias("entries"))
    return union_by_name(
        [
            enumerated.withColumn("walked", F.lit(1)),
            candidates.withColumn("walked", F.lit(0)),
        ]
    )


def _with_target_hubs(second: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add each target's array of hubs and flag the edges it represents as `implied`."""
    columns = second.columns
    second = flag_keys(second, hubs, "via", "from_hub")
    hot_targets = find_hot_keys(second.filter(F.col("from_hub")), "target")
    second = flag_keys(second, hot_targets, "target", "crowded").select(
        *columns, (F.col("from_hub") & ~F.col("crowded")).alias("implied")
    )
    target_hubs = (
        second.filter(F.col("implied"))
        .groupBy("target")
        .agg(F.collect_list("via").alias("target_hubs"))
    )
    return materialize(skew_join(second, target_hubs, "target", "left"))


def _with_required_depth(
    sources: DataFrame, skipped: DataFrame | None, base_depth: int
) -> DataFrame:
    """Add `needs`, the shortlist length per source: `base_depth` plus its exclusion count."""
    if skipped is None:
        return sources.withColumn("needs", F.lit(base_depth))
    with_counts = sources.join(skipped.groupBy("source").count(), "source", "left")
    return with_counts.withColumn(
        "needs", (F.zeroifnull("count") + base_depth).cast("int")
    ).drop("count")


def _build_exclusion_markers(skipped: DataFrame, batches: DataFrame) -> DataFrame:
    """Encode excluded pairs as batches without `walked` to avoid an anti-join on all candidates."""
    fields = [
        (F.col("target") if field.name == "target" else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in batches.schema["entries"].dataType.elementType
    ]
    return skipped.select("source", "busy", F.array(F.struct(*fields)).alias("entries"))
