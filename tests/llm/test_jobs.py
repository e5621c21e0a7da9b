"""End-to-end tests of the CLI commands. All documents and chat turns are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from kithstar.llm import language_model
from kithstar.llm.__main__ import main
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text

TEXTS = [generate_text(n, 30) for n in range(5)] + [
    generate_text(0, 30),
    "Licensed under the MIT License.",
]
DOCS = [
    {
        "doc_id": n,
        "text": f"menu\n{text}",
        "lang": "aa",
        "source": "ab"[n % 2],
        "size": "own",
    }
    for n, text in enumerate(TEXTS)
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a command on paths or lists of rows and returns its output directory."""

    def run_command(name, *inputs, options=()):
        paths = list(inputs)
        for i, rows in enumerate(inputs):
            if isinstance(rows, list):
                paths[i] = tmp_path / f"{name}-{i}.parquet"
                pq.write_table(pa.Table.from_pylist(rows), paths[i])
        main([name, *map(str, paths), str(tmp_path / name), *options])
        return tmp_path / name

    return run_command


def read_column(path, name, order_by="doc_id"):
    return pq.read_table(path).sort_by(order_by)[name].to_pylist()


def test_format_chats_writes_text_and_does_not_overwrite(run):
    turns = [{"conv_id": 1, "turn": 0, "role": "user", "text": "hi"}]
    output_dir = run("format-chats", turns, options=["--role-tags"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("format-chats", turns)
    assert read_column(output_dir, "text", "conv_id") == ["<|user|>hi<|end|>"]


def test_cleaning_and_labelling_commands(run):
    options = ["--site", "source", "--count-copies-once"]
    assert read_column(run("drop-boilerplate", DOCS, options=options), "text") == TEXTS
    assert read_column(run("deduplicate", DOCS), "doc_id") == [0, 1, 2, 3, 4, 6]
    assert read_column(run("scan-licenses", DOCS), "licenses") == [[]] * 6 + [["MIT"]]
    quality_dir = run("judge-quality", DOCS, [{"doc_id": 0, "quality": 1}])
    assert read_column(quality_dir / "documents/kept=false", "doc_id") == [6]


def test_mix_shard_and_pack_commands(run):
    mixed_dir = run("mix", DOCS, options=["--weights", '{"b": 1}', "--epochs", "3"])
    assert set(read_column(mixed_dir, "source")) == {"b"}
    sharded_dir = run("shard", DOCS, options=["--shards", "3"])
    shards = read_column(sharded_dir, "shard")
    assert set(shards) == {0, 1, 2} and shards[0] == shards[5]
    assert read_column(sharded_dir, "size") == ["own"] * len(DOCS)
    assert sum(
        map(len, read_column(run("pack", DOCS), "piece_offsets", "sequence_id"))
    ) == len(DOCS)


def test_saved_index_returns_nearest_neighbours_for_new_queries(run):
    vectors = np.random.default_rng(0).normal(size=(201, 8))
    rows = [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]
    output_dir = run(
        "search", run("index-vectors", rows[:-1]), rows[-1:], options=["--k", "3"]
    )
    assert (
        read_column(output_dir, "vec_id", "rank")
        == np.argsort(-vectors[:-1] @ vectors[-1])[:3].tolist()
    )


def test_saved_language_model_labels_new_documents(run):
    other_lang_doc = {
        "doc_id": 9,
        "text": generate_text(9, 200, "uvwxyz"),
        "lang": "bb",
    }
    texts = [generate_text(10, 20, "uvwxyz"), generate_text(11, 20), None]
    new_docs = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    output_dir = run(
        "identify-languages", run("learn-languages", [*DOCS, other_lang_doc]), new_docs
    )
    assert read_column(output_dir, "lang_pred") == ["bb", "aa", "und"]


def test_empty_language_model_round_trips(spark, tmp_path):
    model = language_model.train_language_model(
        spark.createDataFrame([], DOCUMENTS_SCHEMA)
    )
    language_model.write_model(spark, model, f"{tmp_path}/model")
    loaded_model = language_model.read_model(spark, f"{tmp_path}/model")
    assert loaded_model == model == language_model.LanguageModel([], {})


def test_saved_components_whiten_embeddings(run):
    vectors = np.random.default_rng(0).normal(size=(50, 5)) * [9, 5, 3, 2, 1]
    rows = [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]
    model_dir = run("fit-whitening", rows, options=["--components", "3"])
    whitened = np.array(
        read_column(run("whiten", model_dir, rows), "whitened", "vec_id")
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(3))


def test_similar_documents_are_grouped(run):
    assert read_column(run("group-similar", DOCS), "component_id") == [
        0,
        1,
        2,
        3,
        4,
        0,
        6,
    ]


def test_similar_documents_are_dropped(run):
    assert read_column(run("drop-similar", DOCS), "doc_id") == [0, 1, 2, 3, 4, 6]


def test_align_tokens_link_counts_match_alignment_groups(run):
    output_dir = run("align-tokens", DOCS)
    num_groups = sum(
        len(alignment["a_cuts"])
        for alignment in read_column(output_dir / "documents", "alignment")
    )
    assert sum(read_column(output_dir / "links", "count", "b_id")) == num_groups > 0
