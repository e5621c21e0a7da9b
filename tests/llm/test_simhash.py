"""Tests for SimHash near-duplicate detection, checked against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from kithstar.llm import queries, simhash
from kithstar.sources.scratch import save
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_placeholder_columns,
    split_words,
)

TEXTS_SCHEMA = "doc_id bigint, text string"
ASCII_LOWER = {codepoint: codepoint + 32 for codepoint in range(65, 91)}


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWER))
    starts = range(max(1, len(words) - 2)) if words else []
    shingles = (" ".join(words[start : start + 3]).encode() for start in starts)
    hashes = Counter(xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles)
    bit_counts = [
        sum(n for h, n in hashes.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def brute_force_duplicate_groups(docs, radius=3):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        while stack:
            current, unvisited = (
                fingerprints[stack.pop()],
                fingerprints.keys() - component_ids,
            )
            neighbours = [
                other
                for other in unvisited
                if (fingerprints[other] ^ current).bit_count() <= radius
            ]
            component_ids.update(dict.fromkeys(neighbours, root_id))
            stack += neighbours
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


def test_near_duplicate_documents_match_brute_force(spark, small_data):
    docs = [(doc["doc_id"], doc["text"]) for doc in table(small_data, "documents")]
    rows = queries.near_duplicate_documents(spark, small_data).collect()
    assert sorted(row[:3] for row in rows) == brute_force_duplicate_groups(docs)
    sizes = Counter(row.component_id for row in rows)
    assert all(row.component_size == sizes[row.component_id] for row in rows)


@pytest.mark.parametrize("radius", [3, 5])
def test_groups_transitive_matches_and_dense_clusters_across_small_tiles(
    spark, as_if_large, radius
):
    rng = random.Random(2)
    words = generate_text(0, 200).split()
    texts = [f"{generate_text(1, 150)} {generate_text(n, 2)}" for n in range(150)]
    for step in range(150):
        words[rng.randrange(len(words))] = str(step)
        texts.append(" ".join(words))
    texts += [
        None,
        "",
        " \t",
        "One",
        "oNE\x0b",
        "É a",
        "é a",
        "a b c",
        "a b c d " * 50_000,
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = spark.createDataFrame(docs, TEXTS_SCHEMA)
    groups_df = simhash.near_duplicate_groups(docs_df, radius=radius, tile_size=4)
    assert sorted(
        row[:3] for row in groups_df.collect()
    ) == brute_force_duplicate_groups(docs, radius)


def test_tiles_are_bounded_and_paired_only_within_radius(spark):
    # Like near-duplicates, these fingerprints share their upper 32 bits, so they skew one bucket.
    values = np.random.default_rng(1).choice(2**32, 3000, replace=False).tolist()
    fingerprints = save(
        spark.createDataFrame([(value,) for value in values], "fingerprint bigint")
    )
    for left, right in simhash.tile_pairs(fingerprints, 3, tile_size=64).collect():
        [left_popcount], [right_popcount] = (
            {value.bit_count() for value in tile} for tile in (left, right)
        )
        assert 0 <= right_popcount - left_popcount <= 3 and len(left) < 100


@given(
    st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 2**16, 2**20, 2**30])
)
def test_fingerprints_within_radius_share_a_bucket_for_any_bucket_count(
    differing_bits, n_buckets
):
    masks = simhash._block_masks(3, n_buckets)
    assert any(not mask & sum(1 << bit for bit in differing_bits) for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() >= n_buckets for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(None, "a b c"), (5, "A B C"), (7, "a b  c"), (1, "twice"), (1, "twice")]
    rows += [(1, "same id"), (None, "nameless"), (None, "nameless"), (3, None), (2, "")]
    docs_df = with_placeholder_columns(
        spark.createDataFrame(rows, TEXTS_SCHEMA), "fingerprint", "member", "stays"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(5, "A B C"), (1, "twice"), (1, "same id"), (None, "nameless"), (2, "")]
    actual = Counter(row[:3] for row in deduped_df.collect())
    assert actual == Counter((*row, "fingerprint") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.near_duplicate_groups(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
