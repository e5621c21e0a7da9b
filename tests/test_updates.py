"""Test keyed stores and their update jobs for retries, ordering and interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kithstar.operators import friends
from kithstar.session import STORE_BUCKETS_KEY
from kithstar.sources import store as store_module
from kithstar.sources.store import KeyedStore, TableSpec
from kithstar.sources.text import parse_businesses, parse_reviews
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.datasets import frame

KEY_VALUE_SCHEMA = "key string, value bigint"
TABLES = {"numbers": TableSpec(KEY_VALUE_SCHEMA, ["key"])}


@pytest.fixture
def first_merge_stops(monkeypatch, tmp_path):
    """Fail the first attempt at version 1 between writing its rows and its commit marker."""
    create_marker = store_module.create_marker

    def failing_create_marker(spark, path, text):
        if path == f"{tmp_path}/_commits/{1:012d}":
            monkeypatch.undo()
            raise InterruptedError
        create_marker(spark, path, text)

    monkeypatch.setattr(store_module, "create_marker", failing_create_marker)


def test_upserts_and_deletes_across_commits(spark, configure, tmp_path):
    configure({STORE_BUCKETS_KEY: "1"})
    expected = {}
    for version in range(6):
        rows = [
            (f"k{version % 4}", version, False),
            (f"k{(version + 2) % 4}", None, version % 3 != 0),
        ]
        store = KeyedStore(spark, str(tmp_path), TABLES)
        store.merge(
            {"numbers": frame(spark, f"{KEY_VALUE_SCHEMA}, removed boolean", rows)}
        )
        for key, value, removed in rows:
            expected[key] = value
            if removed:
                del expected[key]
        assert store.version == version
        assert_rows_equal(store.read("numbers"), expected.items())
    # There is only one bucket, so every commit rewrites it.
    assert len(store.superseded_folders()) == 5


def test_table_files_contain_only_current_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES)
    store.replace(
        {"numbers": frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)])}
    )
    changes = frame(
        spark,
        f"{KEY_VALUE_SCHEMA}, removed boolean",
        [("a", 9, False), ("b", None, True)],
    )
    store.merge({"numbers": changes})
    store.merge({"numbers": changes.limit(0)})
    files = store.read("numbers").inputFiles()
    rows = [
        row
        for file in files
        for row in pq.read_table(file, partitioning=None).to_pylist()
    ]
    assert sorted(tuple(row.values()) for row in rows) == [("a", 9), ("c", 3)]


def test_version_cannot_be_committed_twice(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), TABLES)
    assert store.read("numbers").isEmpty()
    store.replace({"numbers": frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])}, version=4)
    with pytest.raises(ValueError, match="already at version 4"):
        store.merge({"numbers": frame(spark, KEY_VALUE_SCHEMA, [("a", 2)])}, version=4)


def test_concurrent_writer_of_same_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        KeyedStore(spark, str(tmp_path), TABLES) for _ in range(2)
    )
    first_writer.merge({"numbers": frame(spark, KEY_VALUE_SCHEMA, [("a", 1)])})
    with pytest.raises(FileExistsError):
        second_writer.merge({"numbers": frame(spark, KEY_VALUE_SCHEMA, [("a", 2)])})
    assert_rows_equal(
        KeyedStore(spark, str(tmp_path), TABLES).read("numbers"), [("a", 1)]
    )


def test_single_key_lookup_and_upsert_touch_one_bucket(spark, configure, tmp_path):
    configure({STORE_BUCKETS_KEY: "16"})
    store = KeyedStore(spark, str(tmp_path), TABLES)
    store.replace(
        {"numbers": spark.range(50_000).selectExpr("id AS key", "id AS value")}
    )
    initial_files = set(tmp_path.rglob("*.parquet"))

    for value in (-1, -2, -3):
        change = frame(spark, KEY_VALUE_SCHEMA, [("7", value)])
        store.merge({"numbers": change})
    configure({STORE_BUCKETS_KEY: "5"})
    actual = KeyedStore(spark, str(tmp_path), TABLES).lookup("numbers", change)
    assert_rows_equal(actual, [("7", -3)])
    assert "EqualTo(key,7)" in get_physical_plan(actual)
    assert len(actual.inputFiles()) == 1
    touched_files = [
        *map(Path, actual.inputFiles()),
        *(set(tmp_path.rglob("*.parquet")) - initial_files),
    ]
    assert len({file.parent.name for file in touched_files}) == 1
    assert store.read("numbers").count() == 50_000
