"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes a separate band of minhashes for each hash table. Here each text gets only
m half bands, and every pair of them forms a bucket key, giving m (m - 1) / 2 tables for roughly the
square root of the hashing cost. A half band unique to one text cannot be part of a shared key, so
most texts are filtered out before any bucket keys are built.

Texts that share a key are candidates, and every edge is verified against the full shingle sets.
Buckets are never expanded into all pairs. Instead, members are compared with a bucket leader, which
resolves buckets of true near-duplicates. Buckets that still span multiple components fall back to
an exact similarity join, so no candidate is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.graph.components import component_labels
from kithstar.llm.batches import map_texts
from kithstar.llm.columns import pack_row
from kithstar.llm.set_join import BLOCK_SHINGLES, is_similar, find_group_edges
from kithstar.operators.ranking import top_k_per_group
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import materialize, save

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
FALSE_NEGATIVE_RATE = 1e-4
HALF_BAND = 4

# Use several leaders so that one outlier cannot leave a cluster of near-duplicates split.
_LEADERS_PER_NODE = 3
_SHINGLES_PER_BATCH = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: `halves` half bands of `width` minhashes each.

    Texts that match in any two half bands share a bucket key.
    """

    halves: int
    width: int = HALF_BAND
    seed: int = 0

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        false_negative_rate: float = FALSE_NEGATIVE_RATE,
        width: int = HALF_BAND,
    ) -> "Banding":
        """Return the smallest banding that meets `false_negative_rate` at this similarity."""
        if not (0 < similarity <= 1 and false_negative_rate > 0):
            raise ValueError(
                "The similarity must be in (0, 1] and the miss chance positive"
            )
        bandings = (cls(halves, width) for halves in count(2))
        return next(
            b for b in bandings if b.miss_chance(similarity) <= false_negative_rate
        )

    @property
    def tables(self) -> int:
        return self.halves * (self.halves - 1) // 2

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative rate for two sets with this Jaccard similarity.

        This is the probability that they match in fewer than two half bands.
        """
        match_prob = similarity**self.width
        return (1 - match_prob) ** (self.halves - 1) * (
            1 + (self.halves - 1) * match_prob
        )

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Hash each half band's index and minhashes into an array of shape (sets, halves)."""
        multipliers = (
            np.random.PCG64(self.seed).random_raw((self.width * self.halves, 1)) | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for offset in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[offset : offset + _SHINGLES_PER_BATCH]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        keys = np.arange(self.halves, dtype=np.uint64)
        for minhashes in np.split(signatures, self.width, axis=1):
            keys = _mix_hash_bits(keys + minhashes)
        return keys


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
    banding: Banding | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) for every row.

    Two documents share an edge if the Jaccard similarity of their `shingle_set` is at least
    `similarity`. Each connected component is identified by its smallest id, and rows with that id
    are marked `kept`. There are no false positives. By default, a pair exactly at the threshold is
    missed with probability `FALSE_NEGATIVE_RATE`, and more similar pairs far less often. Identical
    sets are deduplicated first, so many copies cost no more than a single text.

    Texts are never truncated. A null text or one without words has no shingles and matches nothing.
    Duplicate rows are all returned. A component id is null only if the component has no non-null
    id. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    banding = banding or Banding.for_similarity(similarity)
    threshold = Fraction(similarity).limit_denominator(10_000)
    rows = docs.select(doc_id, F.xxhash64(text), text).toDF(*_DOCUMENT_KEY, "text")
    sketch = _minhash_sketch_column(docs.sparkSession, shingle_words, banding).alias(
        "sketch"
    )
    sketches = materialize(
        rows.select(*_DOCUMENT_KEY, sketch).select(*_DOCUMENT_KEY, "sketch.*")
    )
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first"),
            F.count("*").alias("size"),
            F.min(F.struct(*_DOCUMENT_KEY)).alias("example"),
            F.any_value("halves").alias("halves"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    buckets = _shared_buckets(nodes)
    shingle_sets = _candidate_shingle_sets(rows, nodes, buckets, shingle_words)
    labels = _verified_components(buckets, shingle_sets, threshold, block_shingles)

    labeled_nodes = materialize(
        nodes.join(labels, "node").select("digest", "first", "label")
    )
    min_ids = labeled_nodes.groupBy("label").agg(F.min("first").alias("first"))
    near_dups = skew_join(labeled_nodes.drop("first"), min_ids, "label")
    exact_dups = nodes.filter(F.col("size") > 1).join(labels, "node", "left_anti")
    duplicates = save(
        near_dups.select("digest", "first").union(exact_dups.select("digest", "first"))
    )
    component_id = F.coalesce("first", "doc_id")
    return skew_join(sketches, duplicates.join_side, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    doc_id: str = "doc_id",
    text: str = "text",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash and then by the
    other columns. Texts without words match nothing and are kept once per id. Empty input produces
    empty output.

    If an `earlier` corpus is given, both corpora are clustered together and any group containing an
    earlier document is dropped, leaving only what the new batch adds. Ids may overlap between the
    two corpora.
    """

    def build_member_key(is_new: bool) -> Column:
        fields = [F.lit(is_new), F.isnull(doc_id), F.col(doc_id), F.xxhash64(text)]
        names = ["is_new", "nameless", *_DOCUMENT_KEY]
        aliased_fields = (
            field.alias(name) for field, name in zip(fields, names, strict=True)
        )
        return F.struct(*aliased_fields).alias("member")

    texts = docs.select(build_member_key(True), text)
    if earlier is not None:
        texts = texts.union(earlier.select(build_member_key(False), text))
    groups = near_duplicate_groups(
        texts.toDF("doc_id", "text"), shingle_words, similarity
    )
    # The lookup only needs the rows to drop and the rare kept rows that have duplicate keys.
    duplicates = save(
        groups.filter("doc_id.is_new")
        .groupBy(F.col("doc_id").alias("member"), "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    rows = docs.select(pack_row(docs), build_member_key(True))
    flagged = skew_join(rows, duplicates.join_side, "member", "left")
    deduped = flagged.filter(F.isnull("kept")).select("row")
    if duplicates.metrics["repeated"]:
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.union(
            flagged.filter("kept").groupBy("member").agg(min_row).select("row")
        )
    return deduped.select("row.*")


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Return the distinct shingles of a text as 64-bit hashes in ascending order.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    `shingle_words` produces one shingle, and a text without words produces none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = _mix_hash_bits(shingles + hashes[offset : offset + len(shingles)])
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _minhash_sketch_column(
    spark: SparkSession, shingle_words: int, banding: Banding
) -> Column:
    def compute_sketches(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [shingle_set(text, shingle_words) for text in texts]
            digests = pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            )
            columns = [
                pa.array(map(len, sets)),
                digests,
                _to_list_array(banding.half_keys(sets)),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "halves"]
            )

    schema = "n_shingles bigint, digest binary, halves array<bigint>"
    return map_texts(spark, "text", schema, compute_sketches)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (key, node, size, leader) for each member of an LSH bucket with multiple nodes."""
    half_bands = nodes.select("node", F.explode("halves").alias("half"))
    shared_halves = save(
        half_bands.groupBy("half").count().filter(F.col("count") > 1).select("half")
    )
    keys = materialize(
        skew_join(half_bands, shared_halves.join_side, "half", "left_semi")
        .groupBy("node")
        .agg(F.collect_list("half").alias("halves"))
        .withColumn("one", F.explode("halves"))
        .withColumn("other", F.explode("halves"))
        .filter(F.col("one") < F.col("other"))
        .select(F.xxhash64("one", "other").alias("key"), "node")
    )
    leader = F.min_by("node", F.xxhash64("key", "node")).alias("leader")
    buckets = keys.groupBy("key").agg(F.count("*").alias("size"), leader)
    return materialize(
        skew_join(keys, save(buckets.filter(F.col("size") > 1)).join_side, "key")
    )


def _candidate_shingle_sets(
    rows: DataFrame, nodes: DataFrame, buckets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (node, shingles) for candidates only; sets for all nodes would exceed the corpus size."""

    def compute_shingle_sets(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _to_list_array([shingle_set(text, shingle_words) for text in texts])

    candidates = save(
        nodes.join(buckets.select("node").distinct(), "node").select(
            "node", "example.*"
        )
    )
    texts = (
        skew_join(rows, candidates.join_side, _DOCUMENT_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingles = map_texts(
        rows.sparkSession, "text", "array<bigint>", compute_shingle_sets
    )
    return materialize(texts.select("node", shingles.alias("shingles")))


def _verified_components(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return (node, label) component assignments for nodes with at least one verified edge."""
    leader_edges = save(_links_to_leaders(buckets, shingle_sets, threshold))
    labels = component_labels(leader_edges)

    representatives = labels.groupBy("label").agg(F.min("node").alias("group"))
    groups = save(skew_join(labels, representatives, "label").select("node", "group"))
    grouped = skew_join(buckets, groups.join_side, "node", "left")
    grouped = grouped.select("key", "node", F.coalesce("group", "node").alias("group"))
    is_split = (F.min("group") != F.max("group")).alias("divided")
    split_buckets = save(
        grouped.groupBy("key").agg(is_split).filter("divided").select("key")
    )
    if not split_buckets.rows:
        return labels
    unresolved = skew_join(grouped, split_buckets.join_side, "key", "left_semi").select(
        "node", "group"
    )
    unresolved_sets = shingle_sets.join(save(unresolved.distinct()).join_side, "node")
    extra_edges = find_group_edges(unresolved_sets, threshold, block_shingles)
    return component_labels(save(groups.frame.toDF("src", "dst").union(extra_edges)))


def _links_to_leaders(
    buckets: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified (src, dst) edges between each node and the leaders of its largest buckets."""
    node_leaders = (
        buckets.filter(F.col("node") != F.col("leader"))
        .groupBy("node", "leader")
        .agg(F.max("size").alias("size"))
    )
    top_leaders = top_k_per_group(
        node_leaders, ["node"], [F.desc("size"), "leader"], _LEADERS_PER_NODE
    )
    endpoints = [
        F.least("node", "leader").alias("src"),
        F.greatest("node", "leader").alias("dst"),
    ]
    pairs = top_leaders.select(*endpoints).distinct()
    for endpoint in ("src", "dst"):
        pairs = skew_join(
            pairs, shingle_sets.toDF(endpoint, f"{endpoint}_set"), endpoint
        )
    overlap = F.size(F.array_intersect("src_set", "dst_set")).cast("long")
    total_size = F.size("src_set").cast("long") + F.size("dst_set")
    return pairs.filter(is_similar(overlap, total_size, threshold)).select("src", "dst")


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * _HASH_MULTIPLIER
    return values ^ (values >> 29)


def _to_list_array(hashes: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, hashes)])
    return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))
