"""Near-duplicate detection by SimHash (Charikar, 2002), with exact comparison in tiles.

Two fingerprints match if their Hamming distance is at most `radius`. Distinct fingerprints are
grouped into tiles of equal popcount. Two tiles are compared exhaustively, using XOR and popcount in
NumPy, unless their popcounts differ by more than the radius, which rules out any match.

Comparing all remaining tiles would still be quadratic in the corpus size, so fingerprints are first
partitioned into buckets of bounded size (the `cell` column). Matching fingerprints always share a
bucket: when split into more blocks than the radius, they must have an identical block. No step
introduces false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithstar.graph.components import component_labels
from kithstar.llm.batches import map_texts
from kithstar.llm.columns import pack_row
from kithstar.llm.links import spanning_links
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import ScratchTable, materialize, save

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 2048

_HASH_SEED = 42
# The most common popcount covers a tenth of a bucket, so most popcounts fit in a single tile.
_TILES_PER_BUCKET = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_ROW_BATCH_SIZE = 32


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of the whole text as a signed integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of all shingles, including duplicates. A text shorter than a shingle counts as
    one shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(batches: Iterator[list[bytes]]) -> Iterator[pa.Array]:
        for texts in batches:
            bits = [
                _majority_bits(text.lower().split(), shingle_words) for text in texts
            ]
            yield pa.array(np.packbits(bits).view(np.int64))

    return map_texts(spark, text, "bigint", compute_fingerprints)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for every row.

    Each connected component of the match graph is identified by its smallest document ID. The
    fingerprint is 16 hexadecimal digits. Fingerprints are deduplicated before comparison, so exact
    duplicates add no comparison cost.

    Null texts and texts without words are matched like any others. Duplicate rows are preserved,
    and a component's ID is null only if all its document IDs are. Other columns are ignored. Empty
    input returns no rows.
    """
    return _assign_components(
        docs, shingle_words, radius, doc_id, text, tile_size
    ).select(
        "member.doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `near_duplicate_groups` component.

    The canonical row is the one with the smallest ID, nulls last. Ties are broken by a hash of the
    text, then by the other columns.
    """
    members = _assign_components(docs, shingle_words, radius, doc_id, text, tile_size)
    is_canonical = F.col("stays")
    # The lookup table only needs the rows to drop and the rare canonical rows that are duplicated.
    lookup = save(
        members.filter(F.col("size") > 1)
        .groupBy("member", (F.col("member") == F.col("first")).alias("stays"))
        .count()
        .filter(~is_canonical | (F.col("count") > 1))
        .select("member.doc_id", "member.text_hash", is_canonical),
        repeated=F.count_if(is_canonical),
    )
    rows = docs.select(pack_row(docs), _member_sort_key(doc_id, text)).select(
        "row", "member.*"
    )
    flagged = skew_join(rows, lookup.join_side, ["doc_id", "text_hash"], "left")
    deduped = flagged.filter(is_canonical.isNull()).select("row")
    if lookup.metrics["repeated"]:
        min_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = deduped.union(
            flagged.filter(is_canonical)
            .groupBy("doc_id", "text_hash")
            .agg(min_row)
            .select("row")
        )
    return deduped.select("row.*")


def tile_pairs(
    fingerprints: ScratchTable, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the candidate (tile, other) pairs to compare, as arrays of distinct fingerprints.

    Near-duplicates can skew a single bucket. Each of its popcounts is then split into as many tiles
    as needed, and the tile pairs are distributed across tasks.
    """
    num_buckets = max(1, math.ceil(fingerprints.rows / (tile_size * _TILES_PER_BUCKET)))
    value = F.col("fingerprint")
    buckets = [
        F.pmod(F.xxhash64(value.bitwiseAND(mask)), F.lit(num_buckets)) + i * num_buckets
        for i, mask in enumerate(_block_masks(radius, num_buckets))
    ]
    popcount = F.bit_count(value).alias("ones")
    keyed = fingerprints.frame.select(
        value, popcount, F.explode(F.array(*buckets)).alias("cell")
    )
    num_tiles = F.ceil(F.count("*") / tile_size).alias("parts")
    tile_counts = save(keyed.groupBy("cell", "ones").agg(num_tiles)).join_side
    tiles = materialize(
        skew_join(keyed, tile_counts, ["cell", "ones"])
        .groupBy(
            "cell", "ones", F.pmod(F.xxhash64(value), F.col("parts")).alias("part")
        )
        .agg(F.collect_list(value).alias("tile"))
    )

    probe_popcount = F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones")
    left_tiles = tiles.select(
        "cell", "tile", F.struct("ones", "part").alias("own"), probe_popcount
    )
    candidates = (
        skew_join(left_tiles, tile_counts, ["cell", "ones"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter(F.col("own") <= F.struct("ones", "part"))
    )
    right_tiles = tiles.withColumnRenamed("tile", "other")
    return candidates.join(right_tiles, ["cell", "ones", "part"]).select(
        "tile", "other"
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    doc_id: str,
    text: str,
    tile_size: int,
) -> DataFrame:
    """Return each row's `member` key, fingerprint, and its component's `first` member and size."""
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31")
    simhash = fingerprint(docs.sparkSession, text, shingle_words).alias("fingerprint")
    members = materialize(docs.select(_member_sort_key(doc_id, text), simhash))
    first = F.min("member").alias("first")
    size = F.count("*").alias("size")
    distinct = save(members.groupBy("fingerprint").agg(first, size))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["tile"], batch["other"], strict=True)
            tile_edges = [
                _find_spanning_edges(a.values.to_numpy(), b.values.to_numpy(), radius)
                for a, b in pairs
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_edges, axis=1)), ["src", "dst"]
            )

    edges = tile_pairs(distinct, radius, tile_size).mapInArrow(
        find_edges, "src bigint, dst bigint"
    )
    labels = component_labels(save(edges.distinct())).withColumnRenamed(
        "node", "fingerprint"
    )

    labeled = materialize(distinct.frame.join(labels, "fingerprint"))
    stats = labeled.groupBy("label").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    near_matches = skew_join(
        labeled.select("fingerprint", "label"), stats, "label"
    ).drop("label")
    exact_matches = distinct.frame.filter(F.col("size") > 1).join(
        labels, "fingerprint", "left_anti"
    )
    duplicates = save(near_matches.unionByName(exact_matches))
    return skew_join(members, duplicates.join_side, "fingerprint", "left").withColumns(
        {"first": F.coalesce("first", "member"), "size": F.coalesce("size", F.lit(1))}
    )


def _member_sort_key(doc_id: str, text: str) -> Column:
    """Build the key that identifies a row and sorts the canonical row first."""
    fields = {
        "unnamed": F.isnull(doc_id),
        "doc_id": F.col(doc_id),
        "text_hash": F.xxhash64(text),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "member"
    )


def _block_masks(radius: int, num_buckets: int) -> list[int]:
    """Return signed bitmasks such that matching fingerprints are equal under at least one.

    Out of radius + n blocks, at least n are identical. A larger corpus uses a larger n, so that the
    wider masks have enough distinct values to fill all buckets.
    """
    key_blocks = 1
    while 2 ** (64 * key_blocks // (radius + key_blocks)) < num_buckets:
        key_blocks += 1
    count = radius + key_blocks
    blocks = [
        (1 << 64 * (i + 1) // count) - (1 << 64 * i // count) for i in range(count)
    ]
    masks = map(sum, combinations(blocks, key_blocks))
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _find_spanning_edges(
    tile: np.ndarray, other: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of edges with the same connectivity as all matches between the tiles.

    There is at most one edge per fingerprint, however dense the matches are.
    """
    left = tile.view(np.uint64)
    right = other.view(np.uint64)
    matches = []
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        distances = np.bitwise_count(
            left[start : start + _ROW_BATCH_SIZE, None] ^ right
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    return spanning_links(
        np.concatenate([tile, other]), np.stack([rows, columns + len(left)])
    )
