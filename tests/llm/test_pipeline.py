"""Tests for the document-to-sequence pipeline, using a synthetic corpus with known edge cases."""

import json
import os
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from kithstar.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, with_placeholder_columns

BANNER = "cheap deal ahead"


def make_test_documents():
    rows = [(n, f"{BANNER}\n{generate_text(n, 60)}", "aa", "big") for n in range(300)]
    rows += [
        (300 + n, generate_text(300 + n, 60, "qrstuvwxyz"), "bb", None)
        for n in range(20)
    ]
    long_text = generate_text(400, 5000)
    rows += [
        (400, long_text, "aa", "big"),
        (401, f"{long_text.upper()} end", "aa", "big"),
    ]
    rows += [(402, f"{BANNER}\n{generate_text(402, 60)}", None, None)] * 2
    rows += [
        (500, None, "aa", "big"),
        (501, "", "aa", "big"),
        (502, "1 + 2", None, "big"),
    ]
    rows += [
        (503, generate_text(503, 60, "αβγδε"), None, "big"),
        (None, generate_text(504, 60), "aa", "big"),
    ]
    return [(*row, None) for row in rows]


def run_stages(spark, docs_df):
    results, input_dtypes = [], docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    docs_df = spark.createDataFrame(make_test_documents(), DOCUMENTS_SCHEMA)
    extra_columns = ("row", "lang_pred", "n_lines", "copy", "fingerprint")
    docs_df = with_placeholder_columns(docs_df, *extra_columns)
    lang_filtered, cleaned, deduped, mixed, packed = run_stages(spark, docs_df)

    expected_ids = Counter([*range(320), 400, 401, 402, 402, None])
    assert Counter(row.doc_id for row in lang_filtered) == expected_ids
    assert {row.lang for row in lang_filtered if row.doc_id == 402} == {"aa"}

    assert Counter(row.doc_id for row in cleaned) == expected_ids
    assert {row.doc_id for row in cleaned if BANNER in row.text} == {402}
    assert all(row.n_chars == len(row.text) for row in cleaned)

    assert Counter(row.doc_id for row in deduped) == expected_ids - Counter([401, 402])

    assert set(mixed) <= set(deduped) and {row[5:] for row in mixed} == {extra_columns}
    assert sum(row.source is None for row in mixed) > 2 * 21

    first_chunk_counts = Counter(chunk.doc_id for chunk in packed if chunk.start == 0)
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)


def test_keeps_one_intact_copy_of_heavily_duplicated_text(spark):
    duplicate_text = f"{generate_text(1000, 40)}\n{generate_text(1001, 40)}"
    texts = [generate_text(n, 60) for n in range(200)] + [duplicate_text] * 100
    rows = [(n, f"{BANNER}\n{text}", "aa", "big", None) for n, text in enumerate(texts)]
    cleaned_df = corpus_pipeline.drop_boilerplate(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, materialize(cleaned_df), ""
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == dict(
        enumerate(texts[:201])
    )


def test_language_filter_keeps_language_with_few_heavily_duplicated_texts(spark):
    rows = [(n, generate_text(n, 30), "aa", "big", None) for n in range(50)]
    rows += [
        (50 + n, generate_text(n, 30, "абвгде"), "cy", "big", None) for n in range(5)
    ] * 5000
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
    )
    assert dict(filtered_df.groupBy("lang").count().collect()) == {
        "aa": 50,
        "cy": 25_000,
    }


def test_stages_do_not_truncate_long_texts(spark):
    texts = {n: generate_text(n, 150_000) for n in range(4)}
    rows = [(n, text, "aa", "big", None) for n, text in texts.items()]
    *outputs, packed = run_stages(spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    assert all(row.text == texts[row.doc_id] for docs in outputs for row in docs)
    assert len(outputs[2]) == 4 and sum(
        chunk.length for chunk in packed
    ) > 150_000 * len(outputs[3])


def test_all_stages_handle_empty_input(spark):
    assert run_stages(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA)) == [[]] * 5


def test_pipeline_end_to_end(spark, small_data):
    chunks = corpus_pipeline.run(spark, small_data).collect()
    sequences = {(chunk.sequence_id, chunk.capacity) for chunk in chunks}
    assert (
        sum(chunk.length for chunk in chunks)
        > 0.98 * sum(size for _, size in sequences)
        > 0
    )
    assert len(
        {(chunk.sequence_id, chunk.doc_id, chunk.start) for chunk in chunks}
    ) == len(chunks)
    assert any(chunk.copy for chunk in chunks)


def test_written_sequences_decode_to_mixed_documents(spark, tmp_path):
    short_docs = [row for row in make_test_documents() if len(row[1] or "") < 1000]
    spark.createDataFrame(short_docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    output_dir = tmp_path / "out"
    sequences = corpus_pipeline.write_training_data(
        spark, str(tmp_path), str(output_dir)
    ).collect()

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    decoded = "".join(tokenizer.decode(row.token_ids, False) for row in sequences)
    manifest = json.loads((output_dir / "source_mixing.json").read_text())
    mixed_counts = Counter(
        row.text
        for row in spark.read.parquet(str(output_dir / manifest["table"])).collect()
    )
    assert Counter(decoded.split("<|endoftext|>")[:-1]) == mixed_counts
    assert manifest["rows"] == mixed_counts.total() > 0

    written_paths = set(output_dir.iterdir())
    rerun_df = corpus_pipeline.write_training_data(
        spark, str(tmp_path), str(output_dir)
    )
    assert (
        rerun_df.count() == len(sequences)
        and set(output_dir.iterdir()) == written_paths
    )
