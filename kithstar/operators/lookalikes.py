"""Find near-duplicate friend lists with locality-sensitive hashing (LSH), avoiding a cross join.

Each list gets multiple signatures (LSH bands), each made of several MinHash values (Broder, 1997).
The probability that two lists share a signature falls steeply as their Jaccard similarity drops,
and only those that share one are compared exactly. A signature depends on several entries, so a
single popular id generates few candidates. False positives still grow quadratically with the number
of lists, so a trial run measures collisions and signatures are lengthened as they start to dominate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS, unordered_pair
from kithstar.operators import friends
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import semi_join, skew_join
from kithstar.sources.scratch import materialize, save

# The minimum signature length gives a pair at the threshold about this collision probability.
_MATCH_PROBABILITY = 0.16
_MAX_BASE_SIGNATURE_LENGTH = 32
_SIGNATURE_LENGTH_INCREMENTS = (0, 1, 2, 4, 6, 9, 12, 16)
# Approximate cost of fetching and comparing two lists, relative to computing one signature.
_COMPARISON_COST = 16
# Target number of MinHash values held by each task that computes signatures.
_MINHASHES_PER_TASK = 8_000_000


def similar_friend_lists(
    adjacency: DataFrame,
    min_jaccard: float = 0.8,
    min_size: int = 5,
    false_negative_rate: float = 0.002,
) -> DataFrame:
    """Return (user_a, user_b, jaccard) for pairs of lists that meet `min_size` and `min_jaccard`.

    Identical lists are first deduplicated to one representative (`model`), so they are compared
    once and never missed. Any other pair is missed with probability at most `false_negative_rate`.
    The reported similarity is exact.
    """
    links = materialize(friends.explode_friend_lists(adjacency).distinct())
    members = materialize(_copies(links, min_size))
    representatives = members.filter(F.col("user_id") == F.col("model")).select(
        "user_id", "size"
    )
    lists = ShardedLists.build(links, *LINK_COLUMNS).stored()

    candidates = candidate_pairs(
        lists.attach(representatives, "user_id"), min_jaccard, false_negative_rate
    )
    overlaps = lists.shared_count(candidates, PAIR_COLUMNS, "shared")
    jaccard = F.col("shared") / (F.col("total_size") - F.col("shared"))
    matches = overlaps.select(*PAIR_COLUMNS, jaccard.alias("jaccard")).filter(
        F.col("jaccard") >= min_jaccard
    )

    groups = ShardedLists.build(members, "model", "user_id")
    cross_group = groups.expand(
        groups.expand(matches, "user_a", "first"), "user_b", "second"
    )
    within_group = groups.expand(members, "model", "other").filter(
        F.col("user_id") < F.col("other")
    )
    return cross_group.select(*unordered_pair("first", "second"), "jaccard").union(
        within_group.select("user_id", "other", F.lit(1.0))
    )


def _copies(links: DataFrame, min_size: int) -> DataFrame:
    """Return (user_id, size, model), where `model` is the smallest user id with the same list."""
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    fingerprints = (
        links.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            *(
                F.bit_xor(F.xxhash64(F.lit(seed), "friend_id")).alias(f"hash_{seed}")
                for seed in (1, 2)
            ),
        )
        .filter(F.col("size") >= min_size)
    )
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("model")
    )
    return skew_join(fingerprints, representatives, fingerprint_cols).select(
        "user_id", "size", "model"
    )


def candidate_pairs(
    shards: DataFrame, min_jaccard: float, false_negative_rate: float
) -> DataFrame:
    """Return distinct (user_a, user_b, total_size) rows for lists that share a signature.

    `shards` has columns (user_id, size, entries), with one or more rows per list.
    """
    stored = save(shards)
    length, num_signatures = choose_lsh_params(
        stored.frame, min_jaccard, false_negative_rate
    )
    # Repartition unsharded lists before hashing, as they are far smaller than their MinHash values.
    # Only a hub's shards are hashed separately and have their MinHash values shuffled.
    is_unsharded = F.size("entries") == F.col("size")
    num_partitions = max(
        shards.sparkSession.sparkContext.defaultParallelism,
        math.ceil(stored.rows * num_signatures * length / _MINHASHES_PER_TASK),
    )
    unsharded = _compute_signatures(
        stored.frame.filter(is_unsharded).repartition(num_partitions, "user_id"),
        length,
        num_signatures,
    )
    signatures = materialize(
        unsharded.union(
            _compute_signatures(
                stored.frame.filter(~is_unsharded), length, num_signatures
            )
        )
    )
    stored.free()
    shared_signatures = (
        signatures.groupBy("signature").count().filter(F.col("count") > 1)
    )
    collisions = materialize(semi_join(signatures, shared_signatures, "signature"))
    buckets = ShardedLists.build(collisions, "signature", F.struct("user_id", "size"))
    joined = buckets.expand(collisions, "signature", "other").filter(
        "user_id < other.user_id"
    )
    pairs = joined.select(
        "user_id", "other.user_id", F.col("size") + F.col("other.size")
    )
    return pairs.toDF(*PAIR_COLUMNS, "total_size").distinct()


def _compute_signatures(
    shards: DataFrame, length: int, num_signatures: int
) -> DataFrame:
    """Return `num_signatures` rows of (user_id, size, signature) for each list."""
    return (
        shards.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(num_signatures)))
        )
        .withColumn("entry", F.explode("entries"))
        .withColumn("entry", F.xxhash64("number", "entry"))
        .groupBy("user_id", "size", "number")
        .agg(F.xxhash64(*_minhash_aggregates(length)).alias("signature"))
        .drop("number")
    )


def choose_lsh_params(
    shards: DataFrame, min_jaccard: float, false_negative_rate: float
) -> tuple[int, int]:
    """Return the lowest-cost signature length and count that satisfy `false_negative_rate`.

    Longer signatures produce fewer false positives, but more of them are needed. One trial
    signature per list, truncated to several lengths, estimates the candidate pairs at each length.
    """
    if not (0 < min_jaccard <= 1 and 0 < false_negative_rate < 1):
        raise ValueError("min_jaccard and miss_chance must lie between 0 and 1")

    def get_signature_count(length: int) -> int:
        match_probability = min(min_jaccard**length, 1 - false_negative_rate)
        return math.ceil(math.log(false_negative_rate) / math.log1p(-match_probability))

    base_lengths = (
        n
        for n in range(1, _MAX_BASE_SIGNATURE_LENGTH + 1)
        if min_jaccard**n >= _MATCH_PROBABILITY
    )
    min_length = max(base_lengths, default=1)
    lengths = [min_length + increment for increment in _SIGNATURE_LENGTH_INCREMENTS]
    bucket_size = F.col("count").cast("double")
    trial_costs = (
        shards.select("user_id", F.explode("entries").alias("entry"))
        .groupBy("user_id")
        .agg(F.array(*_minhash_aggregates(lengths[-1])).alias("minima"))
        .withColumn("length", F.explode(F.lit(lengths)))
        .groupBy("length", F.xxhash64(F.slice("minima", 1, F.col("length"))))
        .count()
        .groupBy("length")
        .agg(
            F.sum(bucket_size + _COMPARISON_COST * bucket_size * (bucket_size - 1) / 2)
        )
    )
    total_costs = [
        (cost * get_signature_count(length), length)
        for length, cost in trial_costs.collect()
    ]
    _, length = min(total_costs, default=(0, min_length))
    return length, get_signature_count(length)


def _minhash_aggregates(length: int) -> list[Column]:
    return [F.min(F.xxhash64(F.lit(seed), "entry")) for seed in range(length)]
