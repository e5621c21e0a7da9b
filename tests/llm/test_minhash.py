"""Tests comparing MinHash near-duplicate groups with a brute-force all-pairs reference on synthetic texts."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from kithstar.llm import minhash, queries, set_join
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_placeholder_columns,
)

TEXTS_SCHEMA = "doc_id bigint, text string"
MEMBERS_SCHEMA = "node bigint, group bigint, shingles array<bigint>"


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {b" ".join(words[i : i + width]) for i in starts}


def brute_force_duplicate_groups(docs, width, threshold_pct):
    shingles = {doc_id: extract_shingles(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
                groups[id_a] |= groups[id_b]
                groups.update(dict.fromkeys(groups[id_b], groups[id_a]))
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def collect_duplicate_groups(spark, docs, *args, **options):
    docs_df = with_placeholder_columns(
        spark.createDataFrame(docs, TEXTS_SCHEMA), "node", "digest", "kept"
    )
    return minhash.near_duplicate_groups(docs_df, *args, **options).collect()


def test_similar_document_groups_match_brute_force(spark, medium_data):
    docs = [(doc["doc_id"], doc["text"]) for doc in table(medium_data, "documents")]
    result_df = queries.similar_document_groups(spark, medium_data)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    expected = brute_force_duplicate_groups(docs, 3, 85)
    assert sorted(result_df.collect()) == expected
    assert sum(kept for *_, kept in expected) < len({text for _, text in docs})


def test_large_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(1)
    base_text = generate_text(0, 150)
    shared_passage = generate_text(1, 100)
    texts = [apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(250)]
    texts += [
        f"{shared_passage} {generate_text(10 + n, rng.randint(8, 40))}"
        for n in range(200)
    ]
    edit_chain = [generate_text(2, 120)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    docs = list(enumerate(texts + edit_chain))
    expected = brute_force_duplicate_groups(docs, 5, 80)
    assert (
        sorted(collect_duplicate_groups(spark, docs, block_shingles=4000)) == expected
    )
    assert 100 < sum(kept for *_, kept in expected) < 400


def test_jaccard_threshold_is_exact(spark):
    words = generate_text(3, 100).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    actual = sorted(collect_duplicate_groups(spark, docs, 1, 0.85))
    assert actual == [(1, 100, 1, True), (2, 85, 1, False), (3, 84, 3, True)]


def test_null_empty_short_duplicate_and_very_long_texts(spark):
    long_text = generate_text(4, 200_000)
    docs = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, ""),
        (5, "Two words"),
        (6, "two\tWORDS"),
    ]
    docs += [
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} end"),
        (11, "a a a a a a a"),
    ]
    null_id_docs = [(None, "two words"), (None, "all alone")]
    actual = collect_duplicate_groups(spark, [*docs, docs[4], *null_id_docs])
    expected = brute_force_duplicate_groups(docs, 5, 80)
    assert sorted(row for row in actual if row.doc_id) == sorted(
        [*expected, expected[4]]
    )
    assert {row[2:] for row in actual if row.doc_id is None} == {
        (5, False),
        (None, True),
    }


@pytest.mark.parametrize(
    "operator", [minhash.near_duplicate_groups, minhash.drop_near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []


def test_incremental_dedup_keeps_one_full_row_per_new_group(spark):
    existing_text, new_text, other_text, null_id_text = (
        generate_text(seed, 200) for seed in range(4)
    )
    long_text = generate_text(4, 50_000)
    expected = [
        (1, new_text),
        (3, other_text),
        (None, null_id_text),
        (6, None),
        (7, None),
        (8, long_text),
    ]
    duplicates = [
        (0, f"{existing_text} more"),
        (3, existing_text),
        (2, f"{new_text} more"),
        (None, new_text),
        (1, new_text),
    ]
    duplicates += [(6, None), (9, f"{long_text} end")]
    colliding_cols = ["row", "member", "kept", "count"]
    docs = with_placeholder_columns(
        spark.createDataFrame(expected + duplicates, TEXTS_SCHEMA), *colliding_cols
    )
    existing_df = spark.createDataFrame([(1, existing_text), (6, None)], TEXTS_SCHEMA)
    result_df = minhash.drop_near_duplicates(docs, earlier=existing_df)
    assert result_df.columns == docs.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, *colliding_cols) for row in expected
    )


def test_tensoring_reduces_minhash_count_to_about_its_square_root():
    banding = minhash.Banding.for_similarity(0.85)
    assert (
        banding.miss_chance(0.85) <= minhash.FALSE_NEGATIVE_RATE
        and banding.miss_chance(0.2) > 0.999
    )
    assert (banding.halves * banding.width, banding.tables) == (68, 136)
    assert banding.halves == math.ceil(math.sqrt(2 * banding.tables))


@pytest.mark.parametrize("similarity", [0.4, 0.6, 0.8])
def test_candidate_miss_rate_matches_predicted_probability(similarity):
    banding = minhash.Banding(halves=8)
    num_unique_words = round(50 * (1 - similarity))
    texts = [[f"{n}.{i}" for i in range(100)] for n in range(3000)]
    left_keys, right_keys = (
        banding.half_keys(
            [minhash.shingle_set(" ".join(text[part]).encode(), 1) for text in texts]
        )
        for part in (slice(num_unique_words, None), slice(-num_unique_words))
    )
    miss_rate = np.mean((left_keys == right_keys).sum(axis=1) < 2)
    assert miss_rate == pytest.approx(banding.miss_chance(similarity), abs=0.03)


def test_skips_pairwise_comparison_for_shared_passages_and_within_groups(spark):
    shared_shingles = list(range(85))
    base_shingles = list(range(100, 200))
    shared_passage_rows = [
        (n, n, shared_shingles + [1000 * n + i for i in range(15)])
        for n in range(1, 2001)
    ]
    grouped_rows = [(n, 5000, [*base_shingles, -n]) for n in range(5000, 7000)]
    singleton_row = (9000, 9000, base_shingles[1:])
    members_df = spark.createDataFrame(
        [*shared_passage_rows, *grouped_rows, singleton_row], MEMBERS_SCHEMA
    )
    assigned_nodes = [
        row.node
        for row in set_join.assign_tiles(members_df, Fraction(4, 5), 10_000).collect()
    ]
    assert sorted(node for node in assigned_nodes if node != 9000) == [
        node for node, *_ in grouped_rows
    ]
    edges = set_join.find_group_edges(members_df, Fraction(4, 5), 10_000).collect()
    assert {frozenset(edge) for edge in edges} == {frozenset([5000, 9000])}
