"""Tests that MinHash signatures are computed without shuffling each list's hash values."""

from kithstar.operators.lookalikes import candidate_pairs
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_minhash_values_are_shuffled_only_for_sharded_lists(spark, tmp_path):
    rows = [
        (f"u{user}", 8, [str(8 * user + n) for n in range(8)]) for user in range(500)
    ]
    rows += [("hub", 8, list("0123")), ("hub", 8, list("4567"))]
    shards_df = frame(spark, "user_id string, size bigint, entries array<string>", rows)
    with traffic(spark, tmp_path) as shuffle_metrics:
        assert candidate_pairs(shards_df, 0.8, 0.002).collect() == [("hub", "u0", 16)]
    assert shuffle_metrics.bytes < 1500 * len(rows)
