"""Tests that a high-degree user's category votes are aggregated across multiple tasks."""

from kithstar import schemas
from kithstar.learning.categories import infer_business_category
from kithstar.session import HUB_SIZE_KEY
from tests.support.datasets import frame
from tests.support.traffic import traffic


def test_hub_votes_are_distributed_across_tasks(
    spark, as_if_large, configure, tmp_path
):
    configure(
        {HUB_SIZE_KEY: "160", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(f"{n}x", "", f"List(Trade {n % 40})") for n in range(41)]
    rows += [(f"{n}y", "", None) for n in range(400)]
    reviews_df = frame(
        spark, schemas.REVIEWS_SCHEMA, [("r", "hub", row[0], 4.0) for row in rows]
    )
    with traffic(spark, tmp_path) as shuffle_metrics:
        businesses_df = frame(spark, schemas.BUSINESSES_SCHEMA, rows)
        predictions_df = infer_business_category(
            businesses_df, reviews_df, str(tmp_path)
        )
    assert [row.predicted_category for row in predictions_df.collect()] == [
        "Trade 0"
    ] * 400
    assert shuffle_metrics.widest_task < 40 * 400 / 3
