"""The few targets that a source needs to see, of all those that it reaches through hubs alone.

Sources that have some hubs in common share a *shortlist*: the best targets that overlap those hubs
by a given number. A source needs k entries of it, plus one for every target that it must skip. Any
target further down is beaten by k of those, so nothing that belongs in the result is missed.

Where all ends have few hubs, every subset of an end's hubs names a shortlist. That is a bounded
number of rows per source and target, however many hubs the network has. Otherwise each source first
scouts some similar targets. Their scores give its *floor*, the overlap below which a target cannot
compete. Every end then takes the cheaper of two exact routes:

* Its subsets, but only those as large as the floor. Their number does not grow with the network.
* The lists of its hubs. The source's hubs are ordered from the largest down, and each *beginning*
  of that order names shortlists, one per size of overlap, of the targets of its last hub. A
  beginning shorter than the floor names none, so the largest hubs stay closed.

A source first looks at the top and at the last needed entry of each shortlist. These give a score
that k targets are sure to reach, and only shortlists that can match it are read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithstar.functions.subsets import (
    MAX_ELEMENTS,
    sample_prefix_subsets,
    subset_count,
    with_subsets,
)
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import skew_join, union_by_name
from kithstar.sources.scratch import ScratchTable, materialize, save

SMALL_HUB_SET_SIZE = 8

_MAX_SUBSETS = 1 << 18
_NUM_PROBE_CHAINS = 6
_SHORTLIST_KEYS = ["kind", "hubs"]

TopKSelector = Callable[[DataFrame, list[str]], DataFrame]


def shortlisted(
    sources: ScratchTable, links: ScratchTable, keep_best: TopKSelector, score: Column
) -> DataFrame:
    """Pair each source with every target that could be among its best.

    `sources` has `source_hubs`, largest first, and the number of places that each `needs`. `links`
    has the (via, target) rows of the hubs, with `target_hubs`. Both tables have measured their
    `most_hubs`. `keep_best` numbers the leading rows of each group by `place`.
    """
    if all(
        (table.metrics["most_hubs"] or 0) <= SMALL_HUB_SET_SIZE
        for table in (sources, links)
    ):
        sizes = F.lit(1), F.lit(SMALL_HUB_SET_SIZE)
        readers = _explode_hub_subsets(sources.frame, "source_hubs", *sizes).drop(
            "paths"
        )
        entrants = _explode_hub_subsets(
            _deduplicate_targets(links.frame), "target_hubs", *sizes
        )
    else:
        floored = with_min_shared_hubs(
            sources.frame, _deduplicate_targets(links.frame), keep_best, score
        )
        readers, entrants = _assign_shortlists_by_cost(
            materialize(floored), links.frame
        )
    lists = materialize(keep_best(entrants, [*_SHORTLIST_KEYS, "paths"]))

    place, needs = F.col("place"), F.col("needs")
    glances = readers.withColumn(
        "place", F.explode(F.array_distinct(F.array(F.lit(1), needs)))
    )
    by_one_list = F.max(F.when(place == needs, score)).over(
        Window.partitionBy("source")
    )
    opened = (
        _with_score_lower_bound(
            skew_join(glances, lists, [*_SHORTLIST_KEYS, "place"]), score
        )
        .withColumn("assured", F.greatest("assured", by_one_list))
        .filter((place == 1) & (score >= F.coalesce("assured", score)))
        .select(*sources.frame.columns, *_SHORTLIST_KEYS, "paths")
        .withColumn("place", _explode_range(needs))
    )
    return skew_join(opened, lists, [*_SHORTLIST_KEYS, "paths", "place"])


def with_min_shared_hubs(
    sources: DataFrame, targets: DataFrame, keep_best: TopKSelector, score: Column
) -> DataFrame:
    """Add each source's `floor`: a target that has only fewer hubs in common with it must lose.

    Ends meet where their hubs begin alike in some random order, as similar ones tend to. Scouting
    that finds too little only lowers a floor. A source that no target can qualify for is left out.
    """

    def chained(ends: DataFrame, hubs: str) -> DataFrame:
        return ends.withColumn(
            "hubs", F.explode(sample_prefix_subsets(hubs, _NUM_PROBE_CHAINS))
        )

    entrants = chained(targets, "target_hubs").withColumn("paths", F.size("hubs"))
    samples = keep_best(entrants, ["hubs"])
    scouts = chained(sources, "source_hubs").withColumn(
        "place", _explode_range(F.col("needs"))
    )
    met = _with_score_lower_bound(skew_join(scouts, samples, ["hubs", "place"]), score)
    assured = met.groupBy("source").agg(F.max("assured").alias("assured"))

    # For each overlap, the target that would score best if it had that overlap.
    ideals = keep_best(
        targets.withColumn("paths", _explode_range(F.size("target_hubs"))), ["paths"]
    )
    overlaps = sources.join(assured, "source", "left").withColumn(
        "paths", _explode_range(F.size("source_hubs"))
    )
    floors = (
        skew_join(overlaps, save(ideals.filter(F.col("place") == 1)).join_side, "paths")
        .filter(score >= F.coalesce("assured", score))
        .groupBy("source")
        .agg(F.min("paths").alias("floor"))
    )
    return sources.join(floors, "source")


def _with_score_lower_bound(pairs: DataFrame, score: Column) -> DataFrame:
    """Add the score that as many of a source's targets reach as it needs; null if it has fewer."""
    overlap = F.size(F.array_intersect("source_hubs", "target_hubs"))
    of_source = Window.partitionBy("source")
    last_needed = F.when(F.col("standing") == F.col("needs"), F.col("reached"))
    return (
        pairs.withColumns({"listed_paths": F.col("paths"), "paths": overlap})
        .withColumns({"reached": score, "paths": F.col("listed_paths")})
        .withColumn(
            "standing",
            F.dense_rank().over(of_source.orderBy(F.desc("reached"), "target")),
        )
        .withColumn("assured", F.max(last_needed).over(of_source))
    )


def _assign_shortlists_by_cost(
    sources: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The sources with the shortlists that they read, and the targets with those that they enter.

    Two ends meet by subsets if that is the cheaper route for both, and otherwise by beginnings.
    """
    floor = F.col("floor")
    width = F.size("source_hubs")
    narrow = F.col("narrow")
    routed = save(
        sources.join(_estimate_prefix_costs(sources, links), "source")
        .withColumn("narrow", _should_use_subsets("source_hubs", floor, width))
        .drop("cost"),
        smallest=F.min(F.when(narrow, floor)),
        largest=F.max(F.when(narrow, width)),
    )
    sizes = [F.lit(routed.metrics[end] or 1) for end in ("smallest", "largest")]
    wide_sources = _explode_hub_prefixes(routed.frame.filter(~narrow), "wide source")
    narrow_sources = _explode_hub_prefixes(routed.frame.filter(narrow), "wide target")

    openings = narrow_sources.select("via", "hubs").distinct().groupBy("via").count()
    costs = (
        skew_join(links, openings, "via")
        .groupBy("target")
        .agg(F.sum("count").alias("cost"))
    )
    wanted = materialize(
        links.join(costs, "target")
        .withColumn("narrow", _should_use_subsets("target_hubs", *sizes))
        .drop("cost")
    )
    by_subsets = _explode_hub_subsets(
        routed.frame.filter(narrow), "source_hubs", floor, width
    )
    entrants = [
        _explode_hub_subsets(
            _deduplicate_targets(wanted.filter(narrow).drop("narrow")),
            "target_hubs",
            *sizes
        ),
        _match_prefix_targets(wide_sources, links),
        _match_prefix_targets(narrow_sources, wanted.filter(~narrow).drop("narrow")),
    ]
    readers = union_by_name([by_subsets, wide_sources, narrow_sources])
    return readers.select(*sources.columns, *_SHORTLIST_KEYS), union_by_name(entrants)


def _estimate_prefix_costs(sources: DataFrame, links: DataFrame) -> DataFrame:
    """(source, cost): the entries that its beginnings read, split among all that begin alike."""
    steps = _explode_hub_prefixes(sources, "").select(
        "source", "via", F.xxhash64("hubs").alias("beginning")
    )
    sharers = steps.groupBy("via", "beginning").count()
    lengths = links.groupBy("via").agg(F.count("*").alias("length"))
    share = (F.col("length") / F.col("count")).alias("share")
    shares = skew_join(sharers, lengths, "via").select("beginning", share)
    return (
        skew_join(steps, shares, "beginning")
        .groupBy("source")
        .agg(F.sum("share").alias("cost"))
    )


def _should_use_subsets(hubs: str, smallest: Column, largest: Column) -> Column:
    is_cheaper = subset_count(hubs, smallest, largest) <= F.least(
        "cost", F.lit(_MAX_SUBSETS)
    )
    return F.size(hubs) <= F.when(is_cheaper, MAX_ELEMENTS).otherwise(
        SMALL_HUB_SET_SIZE
    )


def _explode_hub_subsets(
    ends: DataFrame, hubs: str, smallest: Column, largest: Column
) -> DataFrame:
    """Each end once per subset of its hubs within these sizes, with the size as `paths`."""
    named = with_subsets(ends, hubs, smallest, largest, "hubs")
    return named.withColumns({"kind": F.lit("subset"), "paths": F.size("hubs")})


def _explode_hub_prefixes(sources: DataFrame, kind: str) -> DataFrame:
    """Each source once per beginning of its hubs that reaches its floor, the last hub as `via`."""
    steps = sources.withColumn(
        "length", F.explode(F.sequence("floor", F.size("source_hubs")))
    )
    beginning = F.slice("source_hubs", 1, F.col("length"))
    last = F.element_at("source_hubs", F.col("length"))
    return steps.withColumns(
        {"kind": F.lit(kind), "hubs": beginning, "via": last}
    ).drop("length")


def _match_prefix_targets(beginnings: DataFrame, links: DataFrame) -> DataFrame:
    """Every distinct beginning with those targets of its last hub whose `paths` reach its floor."""
    lists = ShardedLists.build(links, "via", F.struct(*links.drop("via").columns))
    return (
        lists.attach(
            beginnings.groupBy(*_SHORTLIST_KEYS, "via").agg(
                F.min("floor").alias("floor")
            ),
            "via",
        )
        .select(*_SHORTLIST_KEYS, "floor", F.inline("entries"))
        .withColumn("paths", F.size(F.array_intersect("hubs", "target_hubs")))
        .filter(F.col("paths") >= F.col("floor"))
        .drop("floor")
    )


def _deduplicate_targets(links: DataFrame) -> DataFrame:
    return links.filter(F.col("via") == F.array_min("target_hubs")).drop("via")


def _explode_range(last: Column) -> Column:
    return F.explode(F.sequence(F.lit(1), last))
