"""Test token alignment against full-text encoding and set intersection, with synthetic text too."""

import base64
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kithstar.llm import alignment, queries
from kithstar.llm.tokens import SPLIT_PATTERN
from kithstar.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_placeholder_columns,
)
from tests.support.compare import get_physical_plan

TEXTS_SCHEMA = "doc_id bigint, text string"
TEXT_FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x1c", "\x00"]
TEXT_FRAGMENTS += ["é", "😀", "漢字", "ﬁ"]
TEXT_FRAGMENTS += [
    "the",
    "ing",
    "It",
    "'s",
    "12",
    ".",
    "<s>",
    "</s>",
    "<unk>",
    "<|endoftext|>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def encode():
    """Return a function that computes each tokenizer's ids and end byte offsets for a full text."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{tokenizer_dir}/{alignment.DEFAULT_VOCABULARY_A}")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{alignment.DEFAULT_VOCABULARY_B}"
    )

    def get_token_bytes(token_id):
        piece = b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    token_bytes = [get_token_bytes(token_id) for token_id in range(len(b))]

    def encode_with_both(text):
        b_ids = b.encode(text or "")
        if (
            not text
            or b"".join(token_bytes[token_id] for token_id in b_ids)
            != f" {text}".encode()
        ):
            return [], [], [], []
        a_encoding = a.encode(f" {text}", add_special_tokens=False)
        b_ends = accumulate(len(token_bytes[token_id]) for token_id in b_ids)
        return (
            a_encoding.ids,
            [*accumulate(map(len, a_encoding.tokens))],
            b_ids,
            [*b_ends],
        )

    return encode_with_both


def find_shared_boundaries(ends, other_ends):
    other_offsets = set(other_ends)
    return [i + 1 for i, end in enumerate(ends) if end in other_offsets]


def brute_force_alignment(docs, encode):
    aligned_docs = []
    for doc_id, text in docs:
        a_ids, a_ends, b_ids, b_ends = encode(text)
        a_groups = [
            a_ids[i:j]
            for i, j in pairwise([0, *find_shared_boundaries(a_ends, b_ends)])
        ]
        b_groups = [
            b_ids[i:j]
            for i, j in pairwise([0, *find_shared_boundaries(b_ends, a_ends)])
        ]
        aligned_docs.append(
            (doc_id, len(a_ids), len(b_ids), [*zip(a_groups, b_groups, strict=True)])
        )
    pair_counts = Counter(
        (a[-1], b[-1]) for *_, groups in aligned_docs for a, b in groups
    )
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }

    for *doc_fields, groups in aligned_docs:
        links = [(pair_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        num_best = sum(count == max_count for count, max_count in links)
        total = sum(count for count, _ in links)
        yield *doc_fields, len(groups), len(links), num_best, total, digest


def generate_random_texts(count):
    rng = random.Random(2)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5), st.booleans(), st.integers(1, 200))))
def test_galloping_search_matches_searchsorted(runs):
    ends = np.cumsum([1, *(gap for gap, _, length in runs for _ in range(length))])
    probe_mask = [
        True,
        *(is_probed for _, is_probed, length in runs for _ in range(length)),
    ]
    probes = np.unique(ends[probe_mask] // 3 * 3)
    assert (
        alignment.gallop(probes, ends).tolist()
        == np.searchsorted(ends, probes).tolist()
    )


def test_aligned_documents_match_brute_force(spark, small_data, encode):
    docs = [(doc["doc_id"], doc["text"]) for doc in table(small_data, "documents")]
    actual_df = queries.aligned_documents(spark, small_data)
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert sorted(actual_df.collect()) == sorted(brute_force_alignment(docs, encode))


def test_ids_boundaries_and_overlaps_for_edge_case_texts(spark, encode, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    docs_df = spark.createDataFrame(
        list(enumerate(generate_random_texts(3000))), TEXTS_SCHEMA
    ).coalesce(2)
    docs_df = with_placeholder_columns(docs_df, "row", "alignment")
    aligned_df = alignment.align_tokens(docs_df, remembered_words=300)
    assert aligned_df.columns == ["doc_id", "text", "row", "alignment"]
    for row in aligned_df.collect():
        a_ids, a_ends, b_ids, b_ends = encode(row.text)
        b_spans = list(enumerate(pairwise([0, *b_ends])))
        overlaps = [
            [
                i
                for i, (b_start, b_end) in b_spans
                if b_start < a_end and a_start < b_end
            ]
            for a_start, a_end in pairwise([0, *a_ends])
        ]
        boundaries = find_shared_boundaries(a_ends, b_ends), find_shared_boundaries(
            b_ends, a_ends
        )
        ranges = [indices[0] for indices in overlaps], [
            indices[-1] + 1 for indices in overlaps
        ]
        assert row.alignment == (a_ids, b_ids, *boundaries, *ranges)


def test_handles_null_empty_lossy_duplicate_and_long_texts(spark, encode):
    docs = [
        (1, None),
        (2, ""),
        (3, "a ▁ b"),
        (4, " "),
        (None, "no id"),
        *[(5, "again")] * 2,
    ]
    docs += [
        (6, generate_text(1, 60_000)),
        (7, "x" * 5000),
        *enumerate(generate_random_texts(200), start=10),
    ]
    aligned_df = alignment.align_tokens(
        spark.createDataFrame(docs, TEXTS_SCHEMA).coalesce(2)
    )
    expected = Counter(brute_force_alignment(docs, encode))
    assert (3, 0, 0, 0, 0, 0, 0, "") in expected
    for df in (aligned_df, materialize(aligned_df)):
        assert Counter(map(tuple, alignment.alignment_report(df).collect())) == expected


def test_projects_mask_by_byte_overlap(spark, encode):
    docs_df = spark.createDataFrame(
        [*enumerate([None, "", generate_text(1, 30_000), *generate_random_texts(200)])],
        TEXTS_SCHEMA,
    )
    mask = F.transform("alignment.b_ids", lambda b_id: b_id % 3 == 0)
    masked_df = alignment.align_tokens(docs_df.coalesce(2)).withColumn("mask", mask)
    for text, projected in masked_df.select(
        "text", alignment.project_token_values("mask")
    ).collect():
        _, a_ends, b_ids, b_ends = encode(text)
        byte_mask = np.repeat([b_id % 3 == 0 for b_id in b_ids], np.diff([0, *b_ends]))
        assert projected == [
            byte_mask[start:end].any() for start, end in pairwise([0, *a_ends])
        ]


def test_token_lengths_sum_to_group_byte_length_on_both_sides(spark, encode):
    rows = [("two words", None, [1])]
    expected = [(None, None)]
    for text in [None, "", generate_text(1, 30_000), *generate_random_texts(200)]:
        _, a_ends, _, b_ends = encode(text)
        rows.append(
            (text, np.diff([0, *a_ends]).tolist(), np.diff([0, *b_ends]).tolist())
        )
        expected.append((np.diff([0, *sorted({*a_ends} & {*b_ends})]).tolist(),) * 2)
    lengths_df = spark.createDataFrame(
        rows, "text string, a array<int>, b array<int>"
    ).coalesce(1)
    sums = [alignment.group_sums(side, side) for side in "ab"]
    assert alignment.align_tokens(lengths_df).select(sums).collect() == expected


def test_summary_plan_has_single_python_eval(spark):
    aligned_df = alignment.align_tokens(spark.createDataFrame([(1, "a")], TEXTS_SCHEMA))
    assert (
        get_physical_plan(alignment.summarise_alignments(aligned_df)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert (
        alignment.alignment_report(alignment.align_tokens(invalid_df)).first().n_a == 0
    )
    empty_df = alignment.align_tokens(spark.createDataFrame([], DOCUMENTS_SCHEMA))
    assert alignment.alignment_report(empty_df).collect() == []


def test_tiktoken_alignment_matches_full_text_encodings(spark):
    def load_encoding(path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    names = ["byte_bpe_50k", "byte_bpe_multi_50k"]
    paths = [f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken" for name in names]
    a, b = map(load_encoding, paths)
    docs_df = spark.createDataFrame(
        list(enumerate([None, "", *generate_random_texts(500)])), TEXTS_SCHEMA
    ).coalesce(2)
    for _, text, actual in alignment.align_tokens(docs_df, *paths).collect():
        a_ids, b_ids = (
            encoding.encode_ordinary(f" {text}" if text else "") for encoding in (a, b)
        )
        a_ends = [*accumulate(map(len, a.decode_tokens_bytes(a_ids)))]
        b_ends = [*accumulate(map(len, b.decode_tokens_bytes(b_ids)))]
        assert actual[:4] == (
            a_ids,
            b_ids,
            find_shared_boundaries(a_ends, b_ends),
            find_shared_boundaries(b_ends, a_ends),
        )
