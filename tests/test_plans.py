"""Test the physical plan and scratch storage properties that matter on a cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kithstar.plans import friends, ratings, reviewers
from kithstar.plans.catalog import all_queries
from kithstar.session import BROADCAST_ROWS_KEY
from kithstar.sources import scratch
from tests.support.answers import parametrize_queries
from tests.support.compare import get_physical_plan

EMPTY_INPUT_RESULTS = {
    "friend_graph_summary": [(0, 0, 0, None, 0, 0, None)],
    "approx_triangle_count": [(0, 0, None)],
    "postal_area_ratings": [(None, None, 0, 0, None)],
    "approx_separation_profile": [(hops, 0) for hops in range(1, 7)],
}


@parametrize_queries(all_queries(), "empty_data")
def test_every_query_runs_on_empty_tables(answer):
    assert answer.rows == EMPTY_INPUT_RESULTS.get(answer.name, [])


def test_user_filter_is_pushed_down_to_scan(spark, small_data):
    assert "In(user_id, [0,4])" in get_physical_plan(
        friends.mutual_friends(spark, small_data)
    )


def test_average_rating_uses_column_pruning_and_partial_aggregation(spark, small_data):
    plan = get_physical_plan(ratings.average_rating(spark, small_data))
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert "partial_avg" in plan


@pytest.mark.parametrize(
    "query", [ratings.top_rated_in_locality, ratings.top_rated_businesses]
)
def test_global_top_k_avoids_full_sort(spark, small_data, query):
    assert "TakeOrderedAndProject" in get_physical_plan(query(spark, small_data))


@pytest.mark.parametrize(
    "query, tables",
    [(ratings.attach_business_details, 2), (reviewers.reviewer_profiles, 1)],
)
def test_each_table_is_scanned_once(spark, small_data, query, tables):
    result = query(spark, small_data)
    result.collect()
    assert (
        get_physical_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == tables
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        ratings.top_rated_per_category(spark, small_data)
    )


def test_scratch_table_is_broadcast_only_within_row_limit(spark, configure):
    configure({BROADCAST_ROWS_KEY: "10", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_count, expected in ((10, True), (11, False)):
        joined = spark.range(100).join(
            scratch.save(spark.range(row_count)).join_side, "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) is expected


def test_scratch_table_over_byte_limit_is_not_broadcast(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "_MAX_BROADCAST_BYTES", 20_000)
    wide_table = scratch.save(
        spark.range(1000).selectExpr("id", "sha2(string(id), 512)")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(100).join(wide_table.join_side, "id")
    )


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_tables_use_shared_dir_and_are_cleaned_up(spark):
    shared_dir = Path(urlparse(scratch.get_shared_dir(spark)).path)
    unscoped_files = list_input_files(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        original = scratch.save(spark.range(3))
        replaced_files = list_input_files(original.frame)
        scoped_files = list_input_files(
            scratch.save(original.frame, replacing=original).frame
        )
        assert not any(path.exists() for path in replaced_files)
        assert all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert all(
        path.exists() and path.is_relative_to(shared_dir) for path in unscoped_files
    )


def test_missing_observed_metrics_are_recomputed_from_written_table(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_observed", lambda _: None)
    saved = scratch.save(spark.range(4), total=F.sum("id"))
    assert (saved.rows, saved.metrics) == (4, {"total": 6})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
