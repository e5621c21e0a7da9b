"""Tests for minimax contiguous sharding, checked against a dynamic programming solution."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithstar.llm import queries, sharding
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    uses_python_udf,
    table,
    with_placeholder_columns,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, key string, bytes bigint"


def compute_optimal_cost(sizes, n_shards):
    prefix_sums = np.cumsum([0, *sizes])
    min_costs = prefix_sums
    for _ in range(n_shards - 1):
        split_costs = (
            np.maximum(min_costs[:n], end - prefix_sums[:n])
            for n, end in enumerate(prefix_sums, start=1)
        )
        min_costs = np.array([costs.min() for costs in split_costs])
    return min_costs[-1]


def validate_and_get_shard_loads(rows, size_col="bytes"):
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += max(row[size_col] or 0, 0)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


@pytest.mark.parametrize(
    ("groups", "shards", "hot_rows"),
    [(3000, 7, 0), (3000, 24, 1500), (30, 24, 0), (5, 1, 0)],
)
def test_minimizes_max_shard_size(spark, groups, shards, hot_rows):
    rng = random.Random(groups + shards)
    keys = [
        *map(str, range(groups)),
        *map(str, rng.choices(range(groups), k=50)),
        *"0" * hot_rows,
    ]
    rows = [(n, key, int(rng.lognormvariate(6, 1.2))) for n, key in enumerate(keys)]
    sharded_df = sharding.assign_shards(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), shards, "bytes", "key"
    )
    actual = sharded_df.orderBy(sharding.group_position(F.col("key"))).collect()

    group_sizes = Counter()
    for row in actual:
        group_sizes[row.key] += row.bytes
    assert (
        len(actual) == len(rows)
        and len({(row.key, row.shard) for row in actual}) == groups
    )
    assert [row.shard for row in actual] == sorted(row.shard for row in actual)
    loads = validate_and_get_shard_loads(actual)
    assert sorted(loads) == list(range(shards))
    assert max(loads.values()) == compute_optimal_cost(
        list(group_sizes.values()), shards
    )


def test_boundary_search_examines_small_fraction_of_groups(spark, monkeypatch):
    splits, original_fn = [], sharding._break_up
    monkeypatch.setattr(
        sharding,
        "_break_up",
        lambda *args: splits.append(original_fn(*args)) or splits[-1],
    )
    docs_df = spark.range(400_000).selectExpr("id AS doc_id", "1 AS bytes")
    loads = (
        sharding.assign_shards(docs_df, 4, "bytes", "doc_id")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sorted(map(tuple, loads)) == [(shard, 100_000) for shard in range(4)]
    assert sum(map(len, splits)) < 10_000


def test_writes_shards_with_edge_case_rows_and_column_collisions(spark, tmp_path):
    rows = [
        (None, None, 5),
        (None, None, 5),
        (1, "a", None),
        (2, "a", -4),
        (3, "", 10**15),
    ]
    docs_df = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    docs_df = with_placeholder_columns(
        docs_df, "position", "_band", "shard", "size", "part", "PART_1"
    )
    sharded_df = sharding.assign_shards(docs_df, 8, "bytes", "key")
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=1)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(written_df.inputFiles()) == 5 and written_df.columns[-1] == "part_2"
    assert written_df.select("part", "PART_1").distinct().collect() == [
        ("part", "PART_1")
    ]
    loads = validate_and_get_shard_loads(
        written_df.filter("position = 'position' AND size = 'size'").collect()
    )
    assert (sorted(loads), sorted(loads.values())) == ([0, 1, 2], [0, 10, 10**15])


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SIZED_DOCS_SCHEMA)
    assert sharding.assign_shards(empty_df, 3, "bytes", "key").collect() == []


def test_builds_shard_manifest_for_documents_table(spark, medium_data):
    manifest_df = queries.document_shards(spark, medium_data)
    assert not uses_python_udf(manifest_df)
    rows = manifest_df.collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in table(medium_data, "documents")
    }
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = validate_and_get_shard_loads(rows, "size")
    assert len(loads) == 24 and max(loads.values()) < 1.1 * loads.total() / 24


def test_manifest_handles_null_empty_and_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 2_000_000]
    docs_df = spark.createDataFrame(
        [(n, t, None, None, None) for n, t in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    null_row, empty_row, long_row = sorted(
        queries.document_shards(spark, str(tmp_path)).collect()
    )
    assert null_row[1:5] == empty_row[1:5] and null_row[1:3] == (8, 0)
    assert long_row.size == 4_000_008 and long_row.shard != null_row.shard
