"""Tests for language identification, using synthetic languages with small alphabets."""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kithstar.llm import language, language_model, queries
from kithstar.llm.tables import read_corpus_table
from kithstar.llm.viterbi import decode_labels, score_margins
from tests.llm.plain_language import ReferenceModel, reference_viterbi
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    spark_hash,
    table,
    with_placeholder_columns,
)
from tests.support.compare import get_physical_plan

ALPHABETS = {"aa": "abcdeé", "bb": "uvwxyz", "cy": "абвгде"}
STEP_STRATEGY = st.tuples(st.booleans(), st.tuples(*[st.integers(-6, 0)] * 3))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 500, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 3)
    ]
    rows += [(20, None, "aa"), (None, "", "bb"), (21, "ωμέγα", None)]
    labelled_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return language_model.train_language_model(labelled_df)


def identify(spark, model, *texts):
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    result_df = language.identify_languages(
        with_placeholder_columns(docs, "result", "score"), model
    )
    assert result_df.columns == ["text", "result", "lang_pred", "score", "spans"]
    return result_df.collect()


def labelling(scores, is_start, penalty, chunk_size):
    def score(items):
        yield np.arange(len(items)), np.arange(3), scores[items]

    items = np.arange(len(scores))
    best_labels = scores.argmax(axis=1)
    return decode_labels(
        score, items, best_labels, score_margins(scores), is_start, penalty, chunk_size
    )


def assert_matches_reference(actual, reference_model, text):
    lang, score, spans = reference_model.identify(text)
    assert (actual["lang_pred"], actual["score"]) == (lang, pytest.approx(score))
    assert [
        (span["start"], span["end"], span["lang"]) for span in actual["spans"]
    ] == spans


@pytest.fixture(scope="module")
def many_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n:03}": rng.sample("abcdefghijklmnopqrstuvwxyz", 6) for n in range(300)
    }
    rows = [
        (lang, generate_text(1, 1500, letters)) for lang, letters in alphabets.items()
    ]
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    return alphabets, labelled_df, language_model.train_language_model(labelled_df)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(STEP_STRATEGY, min_size=1, max_size=40),
    st.integers(0, 4),
    st.integers(1, 9),
)
def test_viterbi_matches_reference_for_any_chunk_size(steps, penalty, chunk_size):
    scores = np.array([row for _, row in steps])
    actual = labelling(scores, np.arange(len(steps)) == 0, penalty, chunk_size)
    assert actual.tolist() == reference_viterbi(
        [dict(enumerate(row)) for row in scores], penalty
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(STEP_STRATEGY, min_size=1, max_size=6),
    st.integers(0, 4),
    st.integers(1, 6),
)
def test_viterbi_path_is_optimal(steps, penalty, chunk_size):
    is_start = np.array([start for start, _ in steps])
    scores = np.array([row for _, row in steps])
    is_start[0] = True

    def path_score(labels):
        num_switches = sum(
            a != b and not start
            for a, b, start in zip(labels, labels[1:], is_start[1:])
        )
        return (
            sum(row[label] for row, label in zip(scores, labels))
            - penalty * num_switches
        )

    actual = labelling(scores, is_start, penalty, chunk_size)
    assert path_score(actual) == max(
        map(path_score, product(range(3), repeat=len(steps)))
    )


def test_mixed_language_text_is_split_into_spans(spark, model):
    parts = [("aa", 30), ("bb", 12), ("cy", 1), ("aa", 20)]
    passages = [
        generate_text(50 + n, num_words, ALPHABETS[lang])
        for n, (lang, num_words) in enumerate(parts)
    ]
    text = "😀 " + ". ".join(passages).upper() + "!"
    mixed, one_foreign_word = identify(
        spark, model, text, f"{passages[0]} uvwx {passages[3]}"
    )
    assert [span.lang for span in mixed.spans] == [lang for lang, _ in parts]
    assert [text[span.start : span.end].lower() for span in mixed.spans] == passages
    assert mixed.lang_pred == "aa" and 0.65 < mixed.score < 0.9
    assert [span.lang for span in one_foreign_word.spans] == ["aa"]


def test_handles_edge_case_texts(spark, model):
    long_text = (
        f"{generate_text(7, 2000, ALPHABETS['bb'])} "
        + f"{generate_text(8, 2000, ALPHABETS['cy'])} " * 150
    )
    *no_letters, unknown_script, combining_mark, long_row = identify(
        spark, model, None, "", "12 + 3 ́", "12 + 3 ́", "ωμέγα", "abéd", long_text
    )
    assert [row[2:] for row in no_letters] == [("und", 0.0, [])] * 4
    assert unknown_script[2:] == ("aa", 0.0, [(0, 5, "und")])
    assert combining_mark.spans == [(0, 5, "aa")]
    assert long_row.lang_pred == "cy" and long_row.spans[-1].end == len(long_text) - 1


def test_score_filter_evaluates_udf_once(spark, model):
    texts = [
        (generate_text(1, 9, ALPHABETS["bb"]),),
        ("ωμέγα άλφα abc",),
        ("...",),
        (None,),
    ]
    filtered_df = language.filter_by_language_score(
        spark.createDataFrame(texts, "text string"), model
    )
    assert get_physical_plan(filtered_df).count("over_texts(") == 1
    assert [tuple(row) for row in filtered_df.collect()] == [(*texts[0], "bb")]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    empty_model = language_model.train_language_model(empty_df)
    assert language.identify_languages(empty_df, empty_model).collect() == []
    assert identify(spark, empty_model, "word")[0][2:4] == ("und", 0.0)


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_data, tmp_path):
    predictions = sorted(queries.document_languages(spark, medium_data).collect())
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in table(medium_data, "documents")
    }
    assert len(predictions) == len(true_labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.97
    )

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    docs = read_corpus_table(spark, medium_data, "documents")
    mislabelled_df = docs.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        sorted(queries.document_languages(spark, str(tmp_path)).collect())
        == predictions
    )


def test_duplicate_texts_do_not_skew_the_model(spark):
    # Two synthetic languages that share most letters, plus one heavily duplicated page.
    alphabets = {"aa": "abcdefgh", "bb": "abcdefgz"}
    texts = [
        (generate_text(n, 200, alphabets[lang]), lang)
        for n in range(20)
        for lang in alphabets
    ]
    texts += [("not found " * 100, "aa")] * 500
    rows = [(n, text, lang, None, None) for n, (text, lang) in enumerate(texts)]
    model = language_model.train_language_model(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    held_out_rows = [
        (lang, generate_text(99, 200, letters)) for lang, letters in alphabets.items()
    ]
    result_df = language.identify_languages(
        spark.createDataFrame(held_out_rows, ["lang", "text"]), model
    )
    assert [row.lang_pred for row in result_df.collect()] == ["aa", "bb"]


def test_document_languages_match_reference_model(spark, small_data):
    docs = {doc["doc_id"]: doc for doc in table(small_data, "documents")}
    train_docs = [
        doc for doc_id, doc in docs.items() if zlib.crc32(str(doc_id).encode()) % 5
    ]
    reference_model = ReferenceModel((doc["lang"], doc["text"]) for doc in train_docs)
    predictions = queries.document_languages(spark, small_data).collect()
    assert len(predictions) == len(docs)
    for row in predictions:
        assert_matches_reference(row, reference_model, docs[row.doc_id]["text"])


def test_mixed_scripts_and_similar_languages_match_reference_for_any_table_size(spark):
    alphabets = [
        ("aa", "abcd"),
        ("bb", "abce"),
        ("cc", "bcde"),
        ("cc", "абв"),
        ("dd", "бвг"),
    ]
    rows = [
        (lang, generate_text(n, 300, letters))
        for n, (lang, letters) in enumerate(alphabets)
    ]
    model = language_model.train_language_model(
        spark.createDataFrame(rows, ["lang", "text"])
    )
    rng = random.Random(3)
    test_alphabets = [letters for _, letters in alphabets] + ["αβγ", "bc", "aбв"]
    texts = [
        ", ".join(
            generate_text(rng.random(), rng.randint(1, 9), rng.choice(test_alphabets))
            for _ in range(n)
        )
        for n in range(30)
    ]
    texts.append("abce" * 500)
    reference_model = ReferenceModel(rows)
    encoded = [text.encode() for text in texts]
    for table_cells in (1, 37, language.TABLE_CELLS):
        predictions = language.label_texts(
            encoded, model, table_cells=table_cells
        ).to_pylist()
        for prediction, text in zip(predictions, texts, strict=True):
            assert_matches_reference(prediction, reference_model, text)


def test_sampling_selects_distinct_texts_with_smallest_hashes(spark):
    texts = [generate_text(n, 5) for n in range(40)]
    rows = [("aa", text) for n, text in enumerate(texts) for _ in range(1 + n * n)]
    rows += [("bb", texts[0]), ("bb", None), (None, texts[1])]
    labelled_df = spark.createDataFrame(rows, ["lang", "text"])
    sample = language_model.sample_training_texts(
        labelled_df, examples_per_language=7
    ).collect()
    smallest_by_hash = [("aa", text) for text in sorted(texts, key=spark_hash)[:7]]
    assert sorted(sample) == sorted([*smallest_by_hash, ("bb", texts[0])])


def test_duplicate_rows_do_not_change_predictions(spark, tmp_path):
    rows = [(n, generate_text(n, 30, ALPHABETS["aa"]), "aa") for n in range(50)]
    cyrillic_rows = [
        (50 + n, generate_text(n, 30, ALPHABETS["cy"]), "cy") for n in range(5)
    ]
    null_id_row = (None, generate_text(0, 30, ALPHABETS["bb"]), "bb")
    results = []
    for num_copies in (1, 5000):
        input_rows = [*rows, null_id_row, *cyrillic_rows * num_copies]
        docs = spark.createDataFrame(input_rows, ["doc_id", "text", "lang"])
        docs.write.parquet(f"{tmp_path}/{num_copies}/documents.parquet")
        predictions = (
            queries.document_languages(spark, f"{tmp_path}/{num_copies}")
            .distinct()
            .collect()
        )
        results.append({row.doc_id: row for row in predictions})
    assert results[0] == results[1] and len(predictions) == 56
    assert all(
        results[1][doc_id].lang_pred == lang for doc_id, _, lang in rows + cyrillic_rows
    )
    assert results[1][None][1:3] == (True, "aa")


def test_trains_hundreds_of_languages_within_model_size_limit(spark, many_languages):
    alphabets, labelled_df, full_model = many_languages
    compact_model = language_model.train_language_model(
        labelled_df, max_model_bytes=5 << 20
    )
    assert [table.weights[:-1].nbytes for table in compact_model.scripts.values()] == [
        300 << 14
    ]
    held_out_texts = [generate_text(2, 60, letters) for letters in alphabets.values()]
    for model in (full_model, compact_model):
        predictions = identify(spark, model, *held_out_texts)
        assert [row.lang_pred for row in predictions] == list(alphabets)
        assert min(row.score for row in predictions) > 2 * language.MIN_SCORE


def test_long_text_does_not_allocate_word_by_language_matrix(many_languages):
    alphabets, _, model = many_languages
    text = f"{generate_text(3, 90_000, alphabets['l007'])} {generate_text(4, 2000)} {'abc' * 50_000}"
    tracemalloc.start()
    [prediction] = language.label_texts([text.encode()], model).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert prediction["lang_pred"] == "l007" and peak_bytes < 64 * len(text)
