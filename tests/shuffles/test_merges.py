"""Tests that a merge shuffles only changed rows rather than the full table."""

from kithstar.sources.store import KeyedStore, TableSpec
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_unchanged_rows_are_not_shuffled(spark, tmp_path):
    store = KeyedStore(
        spark, f"{tmp_path}/store", {"t": TableSpec("id bigint, n bigint", ["id"])}
    )
    store.replace({"t": spark.range(5000).selectExpr("id", "0 AS n")})
    changes = [(key, 1, key % 2 == 0) for key in range(4950, 5010)]
    with traffic(spark, tmp_path) as shuffle_metrics:
        store.merge(
            {"t": frame(spark, "id bigint, n bigint, removed boolean", changes)}
        )
    expected = dict.fromkeys(range(4950), 0) | dict.fromkeys(range(4951, 5010, 2), 1)
    assert sorted(store.read("t").collect()) == sorted(expected.items())
    assert shuffle_metrics.rows < 500
