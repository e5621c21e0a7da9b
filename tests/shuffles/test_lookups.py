"""Tests that a lookup shuffles only candidate rows rather than the full table."""

from kithstar.sources.store import KeyedStore, TableSpec
from tests.support.traffic import traffic


def test_lookup_filters_rows_before_shuffle(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = KeyedStore(
        spark, f"{tmp_path}/store", {"t": TableSpec("id bigint", ["id"])}
    )
    store.replace({"t": spark.range(20_000)})
    with traffic(spark, tmp_path) as shuffle_metrics:
        actual = store.lookup("t", spark.range(0, 30_000, 20)).collect()
    assert sorted(row.id for row in actual) == list(range(0, 20_000, 20))
    assert shuffle_metrics.rows < 10_000
