"""Tests for segmenting text by language. Mixed-language inputs are built from held-out documents."""

from itertools import groupby
from random import Random

import pytest

from kithstar.llm import jobs, language, language_model
from kithstar.llm.tables import read_corpus_table
from tests.llm.support import table, with_placeholder_columns
from tests.support.compare import get_physical_plan

TEXTS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def two_scripts(spark):
    labelled_df = spark.createDataFrame(
        [("en", "the house"), ("ru", "этот дом")], ["lang", "text"]
    )
    return language_model.train_language_model(labelled_df)


def test_splits_concatenated_held_out_documents_by_language(spark, medium_data):
    train_df = read_corpus_table(spark, medium_data, "documents").filter(
        "doc_id % 2 = 0"
    )
    model = language_model.train_language_model(train_df)
    held_out_docs = [
        doc
        for doc in table(medium_data, "documents")
        if doc["doc_id"] % 2 and doc["lang"]
    ]
    excerpts = [
        (doc["lang"], " ".join(doc["text"].split()[:40]) + " ") for doc in held_out_docs
    ]
    mixtures = [Random(n).sample(excerpts, 4) for n in range(300)]
    texts = ["".join(excerpt for _, excerpt in mixture) for mixture in mixtures]

    segments_df = language.split_by_language(
        spark.createDataFrame([*enumerate(texts)], TEXTS_SCHEMA), model
    )
    assert "Exchange" not in get_physical_plan(segments_df)
    reconstructed, correct_chars = [], 0
    for doc_id, group in groupby(sorted(segments_df.collect()), lambda row: row.doc_id):
        rows = list(group)
        reconstructed.append("".join(row.text for row in rows))
        assert all(texts[doc_id].startswith(row.text, row.start) for row in rows)
        predictions = (row.lang_pred for row in rows for _ in row.text)
        true_labels = (lang for lang, excerpt in mixtures[doc_id] for _ in excerpt)
        correct_chars += sum(
            pred == label for pred, label in zip(predictions, true_labels, strict=True)
        )
    assert reconstructed == texts
    assert correct_chars / sum(map(len, texts)) > 0.95


def test_handles_edge_case_rows_and_column_name_collisions(spark, two_scripts):
    rows = [(None, None), (1, ""), (2, "12 !"), *[(3, " 😀 house. «дом»house ")] * 2]
    docs = with_placeholder_columns(
        spark.createDataFrame(rows, TEXTS_SCHEMA), "start", "pos"
    )
    assert [
        tuple(row) for row in language.split_by_language(docs, two_scripts).collect()
    ] == [
        (None, "pos", 0, 0, "und", None),
        (1, "pos", 0, 0, "und", ""),
        (2, "pos", 0, 0, "und", "12 !"),
    ] + 2 * [
        (3, "pos", 0, 0, "en", " 😀 house. "),
        (3, "pos", 1, 10, "ru", "«дом»"),
        (3, "pos", 2, 15, "en", "house "),
    ]
    assert language.split_by_language(docs.limit(0), two_scripts).collect() == []


def test_very_long_text_is_written_partitioned_by_language(
    spark, two_scripts, tmp_path
):
    model_dir, docs_dir, output_dir = (
        str(tmp_path / name) for name in ("model", "docs", "output")
    )
    language_model.write_model(spark, two_scripts, model_dir)
    spark.createDataFrame(
        [(1, "the house этот дом " * 50_000)], TEXTS_SCHEMA
    ).write.parquet(docs_dir)
    jobs.split_languages(spark, model_dir, docs_dir, output_dir)
    counts_df = spark.read.parquet(f"{output_dir}/lang_pred=ru").groupBy("text").count()
    assert counts_df.collect() == [("этот дом ", 50_000)]
