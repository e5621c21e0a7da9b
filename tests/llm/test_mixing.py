"""Tests for mixing sources by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from kithstar.llm import mixing, queries
from kithstar.llm.distributions import poisson_quantile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    spark_hash,
    table,
    with_placeholder_columns,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def make_skewed_docs(spark, num_rows=20_000):
    source = F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 9, "hot")
    return (
        spark.range(num_rows)
        .select("id", source, F.lit("abcd"))
        .toDF("doc_id", "source", "text")
    )


def inverse_poisson_cdf(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def reference_mixture(docs, temperature):
    source_bytes, mixture = Counter(), []
    for doc in docs:
        source_bytes[doc["source"]] += len(doc["text"].encode())
    weights = Counter(
        {source: size ** (1 / temperature) for source, size in source_bytes.items()}
    )
    for doc in docs:
        rate = (
            weights[doc["source"]]
            / weights.total()
            * source_bytes.total()
            / source_bytes[doc["source"]]
        )
        row_hash = spark_hash(bytes(4), doc["doc_id"], doc["text"])
        for copy in range(inverse_poisson_cdf((row_hash % 2**64 >> 12) / 2**52, rate)):
            mixture.append(
                (
                    *doc.values(),
                    copy,
                    (spark_hash(row_hash, copy) % 2**64 >> 12) / 2**52,
                )
            )
    return sorted(mixture, key=lambda row: row[-1])


def test_poisson_quantile_matches_inverse_cdf(spark):
    means = (0.001, 1.0, 7.5, 470.0, 900.0, 9000.0, 300_000.0)
    cases = [
        (probability, mean)
        for probability in (0.001, 0.3, 0.5, 0.999999)
        for mean in means
    ]
    cases_df = spark.createDataFrame(cases, "level double, mean double")
    actual = cases_df.select(poisson_quantile(F.col("level"), F.col("mean"))).collect()
    assert [row[0] for row in actual] == [inverse_poisson_cdf(*case) for case in cases]


def test_mixture_matches_weights_with_poisson_copy_counts(spark):
    rows = mixing.mix_sources(
        make_skewed_docs(spark), {"hot": 2, "rare": 2, None: 1, "absent": 9}
    ).collect()
    shares = {
        source: n / 20_000 for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"hot": 0.4, "rare": 0.4, None: 0.2}, abs=0.015)

    copy_counts = Counter(row.doc_id for row in rows if row.source == "hot")
    for k, num_docs in Counter(copy_counts.values()).items():
        assert num_docs / 16_000 == pytest.approx(
            math.exp(-0.5) * 0.5**k / math.factorial(k), abs=0.01
        )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_partition_count_scales_with_output_size_and_preserves_order(spark):
    docs = make_skewed_docs(spark, 2000)
    mixed_df = mixing.mix_sources(docs, epochs=3, partition_bytes=1001)
    partition_sizes = [
        row["count"]
        for row in mixed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 24 and 4 * max(partition_sizes) < 1300
    assert mixed_df.collect() == mixing.mix_sources(docs, epochs=3).collect()


def test_duplicate_rows_reach_target_count_in_every_partition(spark):
    docs = spark.range(24_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id",
        "'web' AS source",
        "'abcd' AS text",
        "map(1, 2) AS m",
    )
    mixed_df = mixing.mix_sources(docs)
    duplicate_counts = (
        mixed_df.filter(F.isnull("doc_id"))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in duplicate_counts] == pytest.approx(
        [1000] * 8, rel=0.15
    )
    assert mixed_df.collect() == mixing.mix_sources(docs.repartition(3)).collect()


def test_global_order_depends_on_seed_not_input_partitioning(spark):
    docs = make_skewed_docs(spark, 2000)
    rows = mixing.mix_sources(docs, temperature=2).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 10
    assert mixing.mix_sources(docs.repartition(5), temperature=2).collect() == rows
    assert mixing.mix_sources(docs, temperature=2, seed=1).collect() != rows


def test_repetition_rates_depend_on_source_bytes_and_temperature(spark):
    rows = [(1, "a", "x" * 900), (2, None, "é" * 50), (3, "blank", None)]
    rates_df = mixing.repetition_rates(
        spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA), temperature=2, epochs=2
    )
    actual = {row.source: row.rate for row in rates_df.collect()}
    assert actual == pytest.approx({"a": 1500 / 900, None: 5.0, "blank": 0.0})


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a", "x"),
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "y"),
        (3, "a", "y"),
    ]
    docs = spark.createDataFrame(
        [*rows, (4, "a", "long " * 100_000)], SOURCE_DOCS_SCHEMA
    )
    mixed_df = mixing.mix_sources(
        with_placeholder_columns(docs, "rate", "row", "a.b", "COPY"), epochs=20
    )
    assert mixed_df.columns == [
        *docs.columns,
        "rate",
        "row",
        "a.b",
        "copy",
        "shuffle_key",
    ]
    actual = mixed_df.collect()
    assert {row.doc_id for row in actual} == {None, 1, 2, 3, 4}
    assert {(row.rate, row.row) for row in actual} == {("rate", "row")}
    copy_ids = sorted(row.copy for row in actual if row.doc_id == 3)
    max_copies = copy_ids[-1] + 1
    assert copy_ids[:2] == [0, 0] and copy_ids == sorted(
        [*range(max_copies), *range(len(copy_ids) - max_copies)]
    )
    assert len({row.shuffle_key for row in actual}) == len(actual)
    assert {len(row.text) for row in actual if row.doc_id == 4} == {500_000}


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix_sources(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect() == []
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        mixing.mix_sources(make_skewed_docs(spark), {"hot": -1})


def test_mixed_documents_preserve_text_and_match_reference(spark, medium_data):
    texts = {row["doc_id"]: row["text"] for row in table(medium_data, "documents")}
    rows = queries.mixed_documents(spark, medium_data).collect()
    assert len(rows) == pytest.approx(len(texts), rel=0.15)
    assert all(row.text == texts[row.doc_id] for row in rows)
    assert rows == reference_mixture(
        table(medium_data, "documents"), queries.MIXING_TEMPERATURE
    )


def test_mixture_is_independent_of_fan_out(spark):
    docs = make_skewed_docs(spark, 30)
    weights = {"rare": 500, "hot": 1}
    expected = mixing.mix_sources(docs, weights, epochs=40, fan_out=10**6).collect()
    assert len(expected) == pytest.approx(1200, rel=0.1)
    for fan_out in (3, mixing.FAN_OUT):
        assert (
            mixing.mix_sources(docs, weights, epochs=40, fan_out=fan_out).collect()
            == expected
        )


def test_heavy_replication_of_one_document_is_balanced_across_tasks(spark, monkeypatch):
    captured_dfs, original_copies = [], mixing._copies

    def copies_spy(*args):
        captured_dfs.append(original_copies(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(mixing, "_copies", copies_spy)
    mixing.mix_sources(make_skewed_docs(spark, 1), epochs=2_000_000)
    rows_per_task = [
        row["count"]
        for row in captured_dfs[-1].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert rows_per_task == pytest.approx([250_000] * 8, rel=0.1)
    assert (
        captured_dfs[-1].agg(F.count_distinct("copy"), F.max("copy") + 1).first()
        == (sum(rows_per_task),) * 2
    )
