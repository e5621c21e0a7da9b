"""Test that streaming jobs match batch results despite out-of-order rows, crashes and restarts."""

import hashlib
import re
import shutil
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kithstar import schemas
from kithstar.sources.tables import read_tables
from kithstar.streaming import feed, friends, reviews
from kithstar.streaming.sinks import OutputConfig
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_reference_sql,
    get_physical_plan,
)
from tests.support.datasets import (
    START_TIME,
    to_arrow_table,
    read_output_lines,
    read_table_rows,
    write_lines,
)

# Maps each job name to its function, streaming source table and static tables.
JOBS = {
    "stream_top_rated_businesses": (reviews.top_rated_businesses, "reviews"),
    "stream_locality_ratings": (reviews.locality_ratings, "reviews", "businesses"),
    "stream_current_ratings": (feed.current_ratings, "review_feed"),
    "stream_daily_ratings": (feed.daily_ratings, "review_feed"),
    "stream_low_star_bursts": (feed.low_star_bursts, "review_feed"),
    "stream_reviewer_sessions": (feed.reviewer_sessions, "review_feed"),
    "stream_mutual_friend_requests": (
        friends.mutual_friend_requests,
        "pair_requests",
        "adjacency",
    ),
    "stream_friend_counts": (friends.friend_counts, "friend_changes", "adjacency"),
    "stream_returned_adds": (friends.returned_adds, "friend_changes"),
}
APPEND_JOBS = {
    "stream_locality_ratings",
    "stream_mutual_friend_requests",
    "stream_returned_adds",
}
UPSERT_JOBS = [name for name in JOBS if name not in APPEND_JOBS]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


class LandingDir:
    """A landing directory that feeds one table's rows to a stream as Parquet files."""

    def __init__(self, spark, path: Path, table: str):
        path.mkdir()
        self._folder = path
        self._schema = schemas.TABLE_SCHEMAS[table]
        self.stream = spark.readStream.schema(self._schema).parquet(str(path))

    def deliver(self, rows):
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(
            to_arrow_table(self._schema, rows), self._folder / f".{filename}"
        )
        (self._folder / f".{filename}").rename(self._folder / filename)


def simulate_crash_before_commit(output: OutputConfig, batch_id: int) -> None:
    """Delete a batch's checkpoint commits to force a replay, as if it crashed after writing output."""
    for commits_dir in Path(output.path).glob("checkpoints/*/commits"):
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, awkward_data, tmp_path, name
):
    job, source_name, *static_names = JOBS[name]
    landing = LandingDir(spark, tmp_path / "in", source_name)
    output = OutputConfig(str(tmp_path / "out"))
    rows = read_table_rows(awkward_data, source_name)
    tables = read_tables(spark, awkward_data, *static_names)

    landing.deliver(rows[::2])
    job(landing.stream, *tables, output).finish()
    simulate_crash_before_commit(output, 0)
    landing.deliver(rows[1::2])
    result = job(landing.stream, *tables, output).finish()
    if job is reviews.top_rated_businesses:
        # Also simulate a crash while the batch's files are being published.
        simulate_crash_before_commit(output, 1)
        for marker in Path(output.path).glob("*/batch=1/_SUCCESS"):
            marker.unlink()
        result = job(landing.stream, output).finish()

    assert_matches_sql(result.drop("star_sum"), name, awkward_data)
    if job is feed.daily_ratings:
        late_events_sql = "SELECT event_id FROM new_reviews WHERE received_at > changed_at + INTERVAL 24 HOURS"
        late_events = spark.read.parquet(f"{output.path}/late").select("event_id")
        assert_rows_equal(late_events, run_reference_sql(late_events_sql, awkward_data))


def test_ingest_stores_each_review_and_malformed_line_once(
    spark, awkward_data, tmp_path
):
    lines = [line for (line,) in read_table_rows(awkward_data, "review_lines")]
    input_dir = tmp_path / "in"
    output = OutputConfig(str(tmp_path / "out"))

    write_lines(input_dir / "first", lines[::2])
    reviews.ingest_reviews(spark, str(input_dir), output).finish()
    simulate_crash_before_commit(output, 0)
    write_lines(input_dir / "second", lines[1::2])
    ingested = reviews.ingest_reviews(spark, str(input_dir), output).finish()

    assert_matches_sql(ingested, "stream_ingest_reviews", awkward_data)
    malformed = run_reference_sql(
        "SELECT raw_line FROM review_fields WHERE stars IS NULL", awkward_data
    )
    assert sorted(read_output_lines(f"{output.path}/quarantine")) == sorted(
        row[0] for row in malformed
    )


def make_review_event(
    event_id, stars=1.0, minutes=0, event_type="new", review="r", business="b"
):
    event_time = START_TIME + timedelta(minutes=minutes)
    return event_id, review, "u", business, stars, event_type, event_time, event_time


@pytest.fixture
def running(spark, tmp_path):
    """Yield a feed job launcher, which returns a function that sends events and reads the result."""
    landing = LandingDir(spark, tmp_path / "in", "review_feed")
    jobs = []

    def start_job(job_function):
        job = job_function(
            landing.stream,
            OutputConfig(str(tmp_path / "out"), interval="50 milliseconds"),
        )
        jobs.append(job)

        def process_events(*events):
            landing.deliver(events)
            job.queries[0].processAllAvailable()
            return job.result()

        return process_events

    yield start_job
    for job in jobs:
        job.stop()


@pytest.mark.parametrize(
    "name", ["stream_top_rated_businesses", "stream_locality_ratings"]
)
def test_existing_output_without_checkpoint_is_rejected(
    spark, awkward_data, tmp_path, name
):
    job, source_name, *static_names = JOBS[name]
    landing = LandingDir(spark, tmp_path / "in", source_name)
    tables = read_tables(spark, awkward_data, *static_names)
    landing.deliver(read_table_rows(awkward_data, source_name))
    job(landing.stream, *tables, OutputConfig(str(tmp_path / "out"))).finish()

    shutil.copytree(
        tmp_path / "out", tmp_path / "copy", ignore=lambda *_: ["checkpoints"]
    )
    with pytest.raises((ValueError, StreamingQueryException), match="was filled by"):
        job(landing.stream, *tables, OutputConfig(str(tmp_path / "copy"))).finish()


def test_business_is_removed_when_its_last_review_is_moved_or_deleted(running):
    process_events = running(feed.current_ratings)
    assert_rows_equal(process_events(make_review_event(1, 4.0)), [("b", 1, 4.0)])
    assert_rows_equal(
        process_events(make_review_event(2, 2.0, 10, "edit", business="c")),
        [("c", 1, 2.0)],
    )
    assert_rows_equal(
        process_events(
            make_review_event(3, None, 30, "delete", business=None),
            make_review_event(4, 5.0, 20, "edit"),
        ),
        [],
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    landing = LandingDir(spark, tmp_path / "in", "review_feed")
    landing.deliver([make_review_event(1)] * 50_000 + [make_review_event(2, 3.0)])
    job = feed.daily_ratings(landing.stream, OutputConfig(str(tmp_path / "out")))
    assert_rows_equal(job.finish(), [("b", START_TIME.date(), 2, 2.0)])
    state_operators = job.queries[0].recentProgress[0].stateOperators
    assert (
        0
        < sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 20
    )


def test_review_versions_are_tracked_without_python_state_operator(spark, tmp_path):
    landing = LandingDir(spark, tmp_path / "in", "review_feed")
    edits = [make_review_event(n, n % 5 + 1.0, n, "edit") for n in range(1000)]
    landing.deliver([*edits, make_review_event(1000, 2.0, review="other")])
    job = feed.current_ratings(landing.stream, OutputConfig(str(tmp_path / "out")))
    assert_rows_equal(job.finish(), [("b", 2, 3.5)])
    state_operators = job.queries[0].recentProgress[0].stateOperators
    assert {op.operatorName for op in state_operators} == {"stateStoreSave"}


def test_late_positive_reviews_retract_alert(running):
    process_events = running(feed.low_star_bursts)
    assert (
        process_events(*(make_review_event(event_id) for event_id in range(5))).count()
        == 6
    )
    assert (
        process_events(
            *(make_review_event(event_id, 5.0) for event_id in range(5, 11))
        ).count()
        == 0
    )


def test_late_review_merges_two_sessions(running):
    process_events = running(feed.reviewer_sessions)
    assert (
        process_events(make_review_event(1), make_review_event(2, minutes=60)).count()
        == 2
    )
    merged_session = ("u", START_TIME, START_TIME + timedelta(hours=1), 3, 2.0, 6.0)
    assert_rows_equal(
        process_events(make_review_event(3, 4.0, minutes=30)), [merged_session]
    )


def test_retracted_stars_leave_no_rounding_error(running):
    process_events = running(feed.current_ratings)
    extreme_events = [
        make_review_event(n, stars, review=f"r{n}")
        for n, stars in enumerate([0.1, 1e8 + 0.7, 1e300])
    ]
    assert process_events(*extreme_events).collect() == [("b", 3, 1e300 / 3)]
    deletes = [
        make_review_event(10 + n, None, 1, "delete", f"r{n}", None) for n in (1, 2)
    ]
    assert process_events(*deletes).collect() == [("b", 1, 0.1)]


def test_top_k_is_correct_after_each_batch_when_candidate_buffer_is_exhausted(running):
    process_events = running(partial(reviews.top_rated_businesses, k=2, reserves=1))
    ratings = defaultdict(list)
    for batch in ["a5 b4 c3 d2 e1", "a1 a1 a1", "b0 b0 c0", "e5 e5 f3"]:
        for business, stars in batch.split():
            ratings[business].append(float(stars))
        actual = process_events(
            *(
                make_review_event(0, float(stars), business=name)
                for name, stars in batch.split()
            )
        )
        expected_ranking = sorted(
            ratings, key=lambda name: (mean(ratings[name]), name), reverse=True
        )
        assert [
            row.business_id for row in sorted(actual.collect())
        ] == expected_ranking[:2]


def test_date_filter_prunes_day_partitions(spark, running, tmp_path):
    running(feed.reviewer_sessions)(
        make_review_event(1), make_review_event(2, minutes=3 * 24 * 60)
    )
    since = (START_TIME + timedelta(days=2)).date()
    recent = OutputConfig(str(tmp_path / "out")).read(spark, feed.SESSIONS, since)
    assert recent.count() == 1 and re.search(
        r"PartitionFilters: .*day#\d+ >=", get_physical_plan(recent)
    )


def test_empty_change_stream_returns_initial_friend_counts(spark, tmp_path):
    landing = LandingDir(spark, tmp_path / "in", "friend_changes")
    adjacency = spark.createDataFrame(
        [("a", ["b", "c"]), ("b", ["a"])], schemas.ADJACENCY_SCHEMA
    )
    counts = friends.friend_counts(
        landing.stream, adjacency, OutputConfig(str(tmp_path / "out"))
    ).finish()
    assert_rows_equal(counts, [("a", 1), ("b", 1)])


def make_distinct_key_rows(source_name, ids):
    """Yield synthetic rows with distinct keys. The review feed has five rows per business."""
    for n in ids:
        key = hashlib.md5(b"%d" % n).hexdigest()
        yield {
            "reviews": (key, key, key, n % 5 + 1.0),
            "review_feed": (
                n,
                key,
                key,
                f"b{n // 5}",
                1.0,
                "new",
                START_TIME,
                START_TIME,
            ),
            "friend_changes": (n, f"u{n}", f"u{n ^ 1}", "add", START_TIME, START_TIME),
        }[source_name]


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_bytes_written_per_batch_do_not_scale_with_history(spark, tmp_path, name):
    job, source_name, *static_names = JOBS[name]

    def measure_bytes_written(history_size):
        landing = LandingDir(spark, tmp_path / f"in{history_size}", source_name)
        output_dir = tmp_path / str(history_size)
        users = spark.range(history_size)
        adjacency = users.selectExpr(
            "string(id) AS user_id", "array(string(id ^ 1)) AS friends"
        )
        sizes = []
        for ids in (range(1000, 1000 + history_size), range(1000)):
            landing.deliver(list(make_distinct_key_rows(source_name, ids)))
            job(
                landing.stream,
                *[adjacency] * len(static_names),
                OutputConfig(str(output_dir)),
            ).finish()
            sizes.append(
                sum(
                    file.stat().st_size
                    for file in output_dir.rglob("*")
                    if file.is_file()
                )
            )
        return sizes[1] - sizes[0]

    assert 0 < measure_bytes_written(12_000) < 1.2 * measure_bytes_written(1200)
