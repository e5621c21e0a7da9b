"""Exact similarity join between groups of shingle sets, without materializing set pairs.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes
(prefix filtering; Xiao et al., 2008). Each prefix shingle defines a bucket (the `cell` column).
Texts that have only a passage in common never share a bucket, however many there are.

Sets that do share a bucket are grouped into blocks of bounded size. Two blocks are compared only if
they share a bucket, using one matrix product in a separate task. The cost is quadratic only for a
cluster of sets whose pairwise similarities are all just below the threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.llm.links import spanning_links
from kithstar.operators.skew import flag_keys, skew_join
from kithstar.sources.scratch import materialize, save

BLOCK_SHINGLES = 1 << 19

_SETS_PER_BLOCK = 1024
_MAX_MATRIX_CELLS = 1 << 22
_TILE_KEYS = ["home", "part", "other", "other_part"]


def is_similar[T: (Column, np.ndarray)](
    overlap: T, size_sum: T, threshold: Fraction
) -> T:
    """Check exactly whether two sets meet the Jaccard threshold, given overlap and summed sizes."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def find_group_edges(
    members: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return (src, dst) edges that connect all groups containing similar sets, and no others.

    `members` has one (node, group, shingles) row per non-empty set, and is read several times.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.table(list(_find_tile_edges(tile, threshold)), ["src", "dst"])

    assignments = assign_tiles(members, threshold, block_shingles)
    tiles = members.join(assignments, "node").groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(find_edges, "src bigint, dst bigint")


def assign_tiles(
    members: DataFrame, threshold: Fraction, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return one row per tile (block pair to compare) and `node`, with `left` and `right` flags.

    A set's blocking key (`home`) is its largest bucket, which co-locates the sets of a cluster even
    though they share many buckets. A group larger than a block gets its own blocking key and is not
    compared with itself.
    """
    buckets = materialize(_cross_group_buckets(members, threshold))
    weight = F.greatest("n", F.lit(block_shingles // _SETS_PER_BLOCK))
    largest_bucket = F.max(F.struct("size", "cell"))["cell"].alias("fullest")
    sets = buckets.groupBy("node", "group", "n").agg(largest_bucket)
    group_weights = sets.groupBy("group").agg(F.sum(weight).alias("load"))
    sets = flag_keys(
        sets, group_weights.filter(F.col("load") > block_shingles), "group", "large"
    )
    blocking_key = F.when(F.col("large"), F.col("group")).otherwise(F.col("fullest"))
    keyed = materialize(sets.select("node", "group", "n", blocking_key.alias("home")))
    num_parts = F.ceil(F.sum(weight) / block_shingles).alias("parts")
    key_stats = keyed.groupBy("home").agg(num_parts, _has_multiple_groups())
    keyed = materialize(skew_join(keyed, key_stats, "home"))

    left_keys = (
        buckets.join(keyed, "node").select("cell", "home", "parts", "mixed").distinct()
    )
    right_keys = left_keys.select("cell", "home", "parts").toDF(
        "cell", "other", "other_parts"
    )
    left = F.struct("home", "part")
    right = F.struct("other", "other_part")
    is_same_key = F.col("home") == F.col("other")
    tiles = (
        skew_join(left_keys, right_keys, "cell")
        .filter((F.col("home") < F.col("other")) | (is_same_key & F.col("mixed")))
        .select("home", "parts", "other", "other_parts")
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
        )
        .filter(left <= right)
    )
    block_type = "struct<home: bigint, part: bigint>"
    blocks = F.array_distinct(F.array(left.cast(block_type), right.cast(block_type)))
    block_id = (
        F.struct("home", hash_bucket(F.col("parts"), "node"))
        .cast(block_type)
        .alias("block")
    )
    side_flags = [
        (F.col("block") == left).alias("left"),
        (F.col("block") == right).alias("right"),
    ]
    assignments = skew_join(
        tiles.withColumn("block", F.explode(blocks)),
        keyed.select("node", block_id),
        "block",
    )
    return assignments.select(*_TILE_KEYS, "node", *side_flags)


def _cross_group_buckets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (cell, size, node, group, n) rows for prefix shingles shared by multiple groups.

    Shingles unique to one group sort first and count toward the prefix length. The smaller of two
    similar sets has a higher overlap ratio, so the shared shingle falls in an even shorter prefix.
    """
    set_size = F.size("shingles").cast("long").alias("n")
    postings = members.select("node", "group", set_size, "shingles")
    postings = postings.select(
        "node", "group", "n", F.explode("shingles").alias("cell")
    )
    doc_freqs = postings.groupBy("cell").agg(
        F.count("*").alias("holders"), _has_multiple_groups()
    )
    shared_shingles = save(doc_freqs.filter("mixed").drop("mixed"))

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = F.ceil(
            F.col("n") * overlap_ratio.numerator / overlap_ratio.denominator
        )
        return F.greatest(F.size("cells") - min_overlap + 1, F.lit(0)).cast("int")

    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "cell")))["cell"]
    short_prefix_length = prefix_length(2 * threshold / (1 + threshold)).alias("short")
    prefix = F.posexplode(F.slice("cells", 1, prefix_length(threshold))).alias(
        "at", "cell"
    )
    prefixes = materialize(
        skew_join(postings, shared_shingles.join_side, "cell")
        .groupBy("node", "group", "n")
        .agg(sorted_shingles.alias("cells"))
        .select("*", short_prefix_length)
        .select("node", "group", "n", "short", prefix)
    )
    in_short_prefix = F.bool_or(F.col("at") < F.col("short")).alias("in_short")
    stats = prefixes.groupBy("cell").agg(
        F.count("*").alias("size"), _has_multiple_groups(), in_short_prefix
    )
    candidates = stats.filter(F.col("mixed") & F.col("in_short"))
    return skew_join(prefixes, candidates, "cell").select(
        "cell", "size", "node", "group", "n"
    )


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("mixed")


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Find group edges by comparing all left and right sets over the shingles both sides share."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    left, right = (tile[side].to_numpy() for side in ("left", "right"))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    _, shingle_ids, doc_freqs = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    on_left, on_right = (
        np.bincount(shingle_ids, side[set_ids]) > 0 for side in (left, right)
    )
    is_shared = on_left & on_right & (doc_freqs > 1)
    entry_mask = is_shared[shingle_ids]
    set_ids, column_ids = (
        set_ids[entry_mask],
        (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]],
    )

    overlap = np.zeros((left.sum(), right.sum()))
    chunk_width = max(1, min(is_shared.sum(), _MAX_MATRIX_CELLS // len(sizes)))
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (column_ids >= start) & (column_ids < start + chunk_width)
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[set_ids[in_chunk], column_ids[in_chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    rows, columns = np.nonzero(
        is_similar(overlap, sizes[left, None] + sizes[right], threshold)
    )
    edges = np.stack([np.flatnonzero(left)[rows], np.flatnonzero(right)[columns]])
    return spanning_links(tile["group"].to_numpy(), edges)
