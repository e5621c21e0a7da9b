"""Business-to-business paths are shuffled without the full business IDs."""

from random import Random

from kithstar import schemas
from kithstar.operators.suggestions import similar_businesses
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_shuffle_bytes_per_path_are_below_id_length(spark, tmp_path):
    rng = Random(1)
    ids = [rng.randbytes(32).hex() for _ in range(1000)]
    rows = [
        ("r", str(user), id_, 4.0) for user in range(30) for id_ in rng.sample(ids, 100)
    ]
    with traffic(spark, tmp_path) as metrics:
        assert similar_businesses(
            frame(spark, schemas.REVIEWS_SCHEMA, rows), k=1
        ).collect()
    path_count = 100 * len(rows)
    assert metrics.bytes < path_count * len(ids[0]) / 4
