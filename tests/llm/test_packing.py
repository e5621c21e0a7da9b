"""Tests for best-fit sequence packing with variable capacities."""

import base64
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithstar.llm import packing, queries, tokens
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    spark_hash,
    table,
    with_placeholder_columns,
)


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    bpe = tiktoken.Encoding(
        "whole", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [*bpe.encode_ordinary(text or ""), len(ranks)]


def validate_and_get_fill_rate(chunks, costs):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        filled = sum(chunk.length for chunk in sequence)
        best_capacity = min((size for size in costs if size >= filled), key=costs.get)
        assert {(chunk.capacity, chunk.filled) for chunk in sequence} == {
            (best_capacity, filled)
        }
    return sum(chunk.length for chunk in chunks) / sum(
        s[0].capacity for s in sequences.values()
    )


def reference_best_fit_packing(docs, encode, pool_size):
    """Pack by best fit with a linear scan of open sequences, each opened with capacity >= 2048."""
    chunks, pools = [], defaultdict(list)
    for (doc_id, text), copies in Counter(docs).items():
        n_tokens, key = len(encode(text)), (doc_id, spark_hash(text))
        for start in range(0, n_tokens, 8192):
            chunk_hash = spark_hash(0, *key, n_tokens, start)
            chunks += [
                (-min(8192, n_tokens - start), chunk_hash, n, key, start)
                for n in range(copies)
            ]
    for neg_length, chunk_hash, copy, key, start in sorted(chunks):
        length, sequences = (
            -neg_length,
            pools[(chunk_hash + copy) % -(-len(chunks) // pool_size)],
        )
        candidates = [
            seq
            for seq in sequences
            if seq["room"] >= length and chunk_hash not in seq["held"]
        ]
        if not candidates:
            size = min(size for size in (2048, 4096, 8192) if size >= length)
            sequences.append(
                {"room": size, "held": {}, "order": spark_hash(chunk_hash, copy)}
            )
        best_fit = min(
            candidates,
            key=lambda seq: (seq["room"], seq["last"]),
            default=sequences[-1],
        )
        best_fit["held"][chunk_hash] = (*key, copy, start, length)
        best_fit.update(
            room=best_fit["room"] - length, last=(length, -chunk_hash, copy)
        )
    for pool, sequences in pools.items():
        for position, sequence in enumerate(
            sorted(sequences, key=lambda seq: seq["order"])
        ):
            filled, offset = sum(chunk[-1] for chunk in sequence["held"].values()), 0
            capacity = min(size for size in packing.SEQUENCE_COSTS if size >= filled)
            for chunk in sequence["held"].values():
                yield (pool << 32) + position, capacity, filled, offset, *chunk
                offset += chunk[-1]


def test_best_fit_matches_worked_example():
    # Size 8 has the lowest cost per token, so new bins use it unless a chunk needs 16.
    bins, offsets, sizes, fills = packing.pack_best_fit(
        [11, 6, 4, 3, 2, 1], {4: 5, 8: 8, 16: 20}
    )
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 1, 0, 2, 1, 0],
        [0, 0, 11, 0, 6, 15],
    )
    assert (sizes.tolist(), fills.tolist()) == ([16, 8, 4], [16, 8, 3])


@given(st.lists(st.integers(1, 16), min_size=1))
def test_assigns_each_chunk_to_best_fitting_bin(lengths):
    bins, *_ = packing.pack_best_fit(lengths, {4: 5, 8: 8, 16: 20})
    free_space = []
    for length, bin_id in zip(lengths, bins, strict=True):
        if candidates := [space for space in free_space if space >= length]:
            assert free_space[bin_id] == min(candidates)
        else:
            assert bin_id == len(free_space)
            free_space.append(8 if length <= 8 else 16)
        free_space[bin_id] -= length


def test_packs_every_token_exactly_once(spark, medium_data, encode):
    chunks = queries.packed_documents(spark, medium_data).collect()
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == token_counts[chunk.doc_id]
            and chunk.start % max(packing.SEQUENCE_COSTS) == 0
        )
        token_counts[chunk.doc_id] += chunk.length
    docs = table(medium_data, "documents")
    assert token_counts == {doc["doc_id"]: len(encode(doc["text"])) for doc in docs}
    assert validate_and_get_fill_rate(chunks, packing.SEQUENCE_COSTS) > 0.99
    assert len({chunk.capacity for chunk in chunks}) > 2
    texts = [(doc["doc_id"], doc["text"]) for doc in docs]
    assert sorted(chunks) == sorted(
        reference_best_fit_packing(texts, encode, packing.POOL_SIZE)
    )


def test_separates_duplicates_and_shuffles_sequences_by_seed(spark, encode):
    rows = [
        (n, generate_text(n, 1 + n * n % 700))
        for n in range(400)
        for _ in range(1 + n % 4)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    plan_df = packing.pack_documents(docs_df, pool_size=600)
    chunks = plan_df.collect()
    assert sorted(chunks) == sorted(reference_best_fit_packing(rows, encode, 600))
    assert len({(chunk.sequence_id, chunk.doc_id) for chunk in chunks}) == len(rows)
    first_chunks = [
        (chunk.sequence_id % 2**32, chunk.length)
        for chunk in chunks
        if not chunk.offset
    ]
    assert abs(np.corrcoef(np.transpose(first_chunks))[0, 1]) < 0.15
    assert set(packing.pack_documents(docs_df, pool_size=600, seed=1).collect()) != set(
        chunks
    )

    sequence_ids = [
        row.sequence_id for row in packing.fill_sequences(plan_df, docs_df).collect()
    ]
    assert sorted(sequence_ids, key=lambda sequence_id: sequence_id >> 32) == sorted(
        sequence_ids
    )


def test_token_ids_are_independent_of_next_row(spark, tmp_path):
    ranks = {bytes([n]): n for n in range(256)} | {b"  ": 256, b" b": 257, b"    ": 258}
    lines = (
        b"%b %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    bpe = tiktoken.Encoding(
        "spaces", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["a  ", "b", "a ", " b", "", "a     b  \n  b ", "b", " "]
    docs_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    actual = docs_df.select(
        tokens.token_ids(spark, "text", str(tmp_path / "ranks"))
    ).collect()
    assert [ids[:-1] for (ids,) in actual] == [
        bpe.encode_ordinary(text) for text in texts
    ]


def test_edge_case_documents_round_trip_through_filled_sequences(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "same id"),
    ]
    rows += [
        (4, "  a   b \n\n c\t   d's 😀 <|endoftext|> "),
        (5, generate_text(1, 30_000)),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs_df = with_placeholder_columns(
        docs_df, "n_tokens", "start", "pool", "text_hash"
    )
    plan_df = packing.pack_documents(docs_df, pool_size=5)
    sequences = {
        row.sequence_id: row
        for row in packing.fill_sequences(plan_df, docs_df).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in plan_df.orderBy("start").collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            len(sequence.token_ids) == chunk.filled
            and chunk.offset in sequence.piece_offsets
        )
        chunk_tokens = sequence.token_ids[chunk.offset : chunk.offset + chunk.length]
        reconstructed[chunk.doc_id, chunk.text_hash, chunk.copy] += chunk_tokens
    assert sorted(reconstructed.values()) == sorted(encode(text) for _, text in rows)


def test_counts_tokens_in_text_without_spaces(spark):
    texts_df = spark.range(1).select(F.repeat(F.lit("ab\n"), 400_000).alias("text"))
    ids = tokens.token_ids(spark, "text")
    n_tokens, n_ids = texts_df.select(
        tokens.token_count(spark, "text"), F.size(ids)
    ).first()
    assert n_tokens == n_ids >= 800_000


def test_long_runs_without_spaces_match_reference_tokenizer(spark, encode):
    texts = ["value=items[index];" * 900, "漢字とかな。" * 3000, "nation" * 5000]
    texts += [
        "a" + "\n" * size + suffix
        for size in range(8191, 8195)
        for suffix in ("", "b", " b")
    ]
    docs_df = spark.createDataFrame([(text,) for text in texts], "text string")
    result_df = docs_df.select(
        tokens.token_ids(spark, "text"), tokens.token_count(spark, "text")
    )
    for text, (ids, count) in zip(texts, result_df.collect(), strict=True):
        assert count == len(encode(text)) and ids == encode(text)


def test_encodes_over_a_million_spaces_without_truncation(spark, encode):
    texts_df = spark.range(1).select(F.lpad(F.lit("x"), 1_200_001, " ").alias("text"))
    [ids] = texts_df.select(tokens.token_ids(spark, "text")).first()
    # The vocabulary has no multi-space tokens.
    assert ids == encode(" ")[:1] * 1_199_999 + encode(" x")


def test_spreads_duplicates_across_pools_regardless_of_partitioning(spark):
    costs = {32: 40, 64: 72}
    df = spark.range(3000).selectExpr("if(id < 1500, 0, id) AS item")
    df = df.selectExpr(
        "item", "CASE item WHEN 1500 THEN NULL ELSE (item + 7) % 90 END AS n"
    )
    chunks = packing.pack_lengths(df, ["item"], "n", costs, pool_size=500).collect()
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 600
    assert sorted(chunk.copy for chunk in chunks if chunk.item == 0) == list(
        range(1500)
    )
    assert sum(chunk.length for chunk in chunks) == df.agg(F.sum("n")).first()[0]
    assert validate_and_get_fill_rate(chunks, costs) > 0.95
    repacked_df = packing.pack_lengths(
        df.repartition(3), ["item"], "n", costs, pool_size=500
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack_documents(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )
