"""Hop distances between users: exact single-source distances and all-pairs estimates."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS
from kithstar.graph.surroundings import estimate_pairs_within_hops
from kithstar.operators import friends
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import skew_join, union_by_name
from kithstar.sources.scratch import materialize, read_scratch_tables, save

# A HyperLogLog sketch with b bits takes up to 2^b bytes and has a standard error of 1.04 / 2^(b/2).
# One-hop sketches are usually sparse, so the two-hop reach can use a higher precision.
_REACH_PRECISION_BITS = 11
_PROFILE_PRECISION_BITS = 10
# Full sketches shuffle about 4 KB per friendship, which stays under 1 GB up to this threshold.
_FEW_FRIENDSHIPS = 200_000


def degrees_of_separation(adjacency: DataFrame, start: str) -> DataFrame:
    """Return users reachable from `start`, with their `hops` and smallest predecessor (`via_id`).

    Uses breadth-first search. A visited neighbour of the frontier must be in the last two levels,
    so earlier levels are not rescanned.
    """
    links = friends.symmetrize_pairs(materialize(friends.friendships(adjacency)))
    friend_lists = ShardedLists.build(links, *LINK_COLUMNS).stored()
    source = friends.distinct_user_ids(friends.select_users(adjacency, [start]))
    levels = [
        save(
            source.withColumns({"hops": F.lit(0), "via_id": F.lit(None).cast("string")})
        )
    ]

    message_cols = [F.col("user_id").alias("via_id"), (F.col("hops") + 1).alias("hops")]
    agg_exprs = [F.min("hops").alias("hops"), F.min("via_id").alias("via_id")]
    is_new = (F.count("via_id") == F.count("*")).alias("is_new")
    while (frontier := levels[-1]).rows:
        messages = frontier.frame.select(*message_cols)
        neighbours = friend_lists.fan_out(messages, "via_id", "user_id", frontier.rows)
        visited = read_scratch_tables(levels[-2:]).select("user_id")
        candidates = (
            union_by_name([neighbours, visited])
            .groupBy("user_id")
            .agg(*agg_exprs, is_new)
        )
        levels.append(save(candidates.filter("is_new").drop("is_new")))
    return read_scratch_tables(levels)


def approx_two_hop_reach(adjacency: DataFrame) -> DataFrame:
    """Return each user's friend count and the estimated number of other users within two hops."""
    pairs = materialize(friends.friendships(adjacency))
    links = friends.symmetrize_pairs(pairs)
    reach = F.greatest(F.hll_sketch_estimate("ball") - 1, "friend_count")
    return (
        friends.users_with_friend_counts(adjacency, pairs)
        .join(
            _merge_neighbour_sketches(
                _init_neighbourhood_sketches(links, _REACH_PRECISION_BITS), links
            ),
            "user_id",
            "left",
        )
        .select("user_id", "friend_count", reach.alias("reach_estimate"))
    )


def approx_separation_profile(adjacency: DataFrame, max_hops: int = 6) -> DataFrame:
    """Estimate the number of user pairs within each distance from 1 to `max_hops`.

    Each user's neighbourhood is a HyperLogLog sketch that expands by one hop per iteration
    (HyperANF; Boldi, Rosa and Vigna, 2011), so user pairs are never enumerated. Small graphs
    shuffle Spark's built-in sketches, which are exact for small sets. Large graphs compute the
    same registers, but send only those that could change a neighbour's sketch.
    """
    pairs = save(friends.friendships(adjacency))
    if pairs.rows > _FEW_FRIENDSHIPS and max_hops > 1:
        totals = estimate_pairs_within_hops(pairs, max_hops, _PROFILE_PRECISION_BITS)
    else:
        totals = _estimate_pairs_with_full_sketches(
            friends.symmetrize_pairs(pairs.frame), max_hops
        )
    monotonic_totals = list(enumerate(accumulate(totals, max), start=1))
    return adjacency.sparkSession.createDataFrame(
        monotonic_totals, "hops int, pair_estimate bigint"
    )


def _estimate_pairs_with_full_sketches(links: DataFrame, max_hops: int) -> list[int]:
    pair_count = F.round(F.sum(F.hll_sketch_estimate("ball") - 1) / 2).cast("long")
    sketches, totals = None, []
    for _ in range(max_hops):
        expanded = (
            _init_neighbourhood_sketches(links, _PROFILE_PRECISION_BITS)
            if sketches is None
            else _merge_neighbour_sketches(sketches.frame, links)
        )
        sketches = save(expanded, replacing=sketches, pairs=pair_count)
        totals.append(sketches.metrics["pairs"] or 0)
    return totals


def _init_neighbourhood_sketches(links: DataFrame, precision: int) -> DataFrame:
    """Build a sketch of each user and their friends, omitting users with no friends."""
    members = links.select("user_id", F.explode(F.array(*LINK_COLUMNS)).alias("member"))
    return members.groupBy("user_id").agg(
        F.hll_sketch_agg("member", precision).alias("ball")
    )


def _merge_neighbour_sketches(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """Union the sketches of each user's friends, which extends the user's own sketch by one hop."""
    neighbour_sketches = skew_join(
        links, sketches.toDF("friend_id", "ball"), "friend_id"
    )
    return neighbour_sketches.groupBy("user_id").agg(
        F.hll_union_agg("ball").alias("ball")
    )
