"""CLI tests for the file-to-file jobs: exact output, ordering, reruns and failures.

All input lines, including the malformed ones, are synthetic.
"""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from kithstar import cli, schemas
from kithstar.jobs import transfer
from kithstar.jobs.review_updates import RATING_TABLES
from kithstar.sources import text
from kithstar.sources.store import KeyedStore
from kithstar.sources.tables import read_tables
from kithstar.streaming.reviews import TOP_RATED
from kithstar.streaming.sinks import OutputConfig
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.datasets import read_output_lines, frame, write_dataset, write_lines

ADJACENCY_LINES = [
    "1\t2,3,10,4",
    "2\t10,3,1",
    "3\t1,2",
    "4\t1",
    "10\t1,2,9",
    "9\t10,3",
    "5\t",
    "6",
    "7\t1,2",
]
BUSINESS_LINES = [
    "b1::1 Oak StSte 2Palo Alto, CA 94301::List(Food, Cafes)",
    "b1::1 Oak StSte 2Palo Alto, CA 94301::List(Food, Cafes)",
    "b2::9 PALO ALTO AveAustin, TX 78701::List(Shopping)",
    'b3::5 "Elm" St|RearTroy, NY 12180::',
    "b4::8 Pine StPalo Alto, CA 94301::List(Arts)",
    "b4::7 Pine StIthaca, NY 14850::List(Toys)",
    "b5::2 Ash StPalo Alto, CA 94304::List(Doctors)",
]
REVIEW_LINES = [
    "r1::u1::b1::5.0",
    "r2::u2::b1::4",
    "r3::u1::b2::5.0",
    "r4::u3::b3::5.0",
    "r5::u3::b4::1.0",
    "r6::u2::b4::2.0",
    "r7::u2::b4::2.0",
    "r8::u4::b9::5.0",
]
MALFORMED_REVIEW_LINES = ["", "r9::u1::b1", "r9::u1::b1::NaN", "r9::u1::elsewhere::4,5"]

EXPECTED_B1_LINE = "b1\t1 Oak StSte 2Palo Alto, CA 94301\tList(Food, Cafes)\t4.5"
EXPECTED_B2_LINE = "b2\t9 PALO ALTO AveAustin, TX 78701\tList(Shopping)\t5.0"
B3 = 'b3\t5 "Elm" St|RearTroy, NY 12180\t\t5.0'


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands "@name" to `tmp_path/name` and returns @out's lines."""
    inputs = {
        "lists": ADJACENCY_LINES,
        "reviews": REVIEW_LINES,
        "dirty_reviews": MALFORMED_REVIEW_LINES + REVIEW_LINES,
        "businesses": BUSINESS_LINES,
        "dirty_businesses": ["b0", *BUSINESS_LINES],
    }
    for name, lines in inputs.items():
        write_lines(tmp_path / name, lines)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return read_output_lines(tmp_path / "out")

    return run_command


@pytest.mark.parametrize(
    "users, expected",
    [
        ("1 2", ["1,2\t10,3"]),
        ("2 10", ["10,2\t1"]),
        ("4 1", ["1,4\t"]),
        ("3 10", []),
        ("1 7", []),
        ("1 1", []),
        ("1 99", []),
    ],
)
def test_mutual_friends_of_two_users(run, users, expected):
    assert run(f"mutual-friends @lists @out {users}") == expected


def test_batch_deduplicates_pair_requests(run, spark, tmp_path):
    requests = [
        ("2", "1"),
        ("1", "2"),
        ("1", "4"),
        ("3", "10"),
        ("1", "1"),
        (None, "1"),
        ("", "2"),
    ]
    frame(spark, schemas.PAIR_REQUESTS_SCHEMA, requests).write.parquet(
        str(tmp_path / "requests")
    )
    assert sorted(run("mutual-friends-batch @lists @requests @out")) == [
        "1,2\t10,3",
        "1,4\t",
    ]


def test_top_pairs_are_sorted_by_rank_and_truncate_ties_at_k(run):
    assert run("top-mutual-friends @lists @out --k 3") == [
        "1,2\t2",
        "1,10\t1",
        "1,3\t1",
    ]


def test_top_pairs_when_longest_lists_have_low_overlap(run, tmp_path):
    def pad_list(user, entries):
        return f"{user}\t{entries}," + ",".join(f"{user}{n}" for n in range(20))

    lines = [
        pad_list("x", "y,s"),
        pad_list("y", "x,s"),
        "a\tb,s,t",
        "b\ta,s,t",
        "c\td,s",
        "d\tc,s",
    ]
    write_lines(tmp_path / "lists", lines)
    assert run("top-mutual-friends @lists @out --k 1") == ["a,b\t2"]
    assert run("top-mutual-friends @lists @out --k 2") == ["a,b\t2", "c,d\t1"]


def test_top_rated_writes_ranking_and_details(run, tmp_path):
    b4 = "b4\t7 Pine StIthaca, NY 14850\tList(Toys)\t1.6666666666666667"
    assert run("top-rated @dirty_reviews @dirty_businesses @ranking @out") == [
        EXPECTED_B1_LINE,
        EXPECTED_B2_LINE,
        B3,
        b4,
    ]
    ranking = ["b9\t5.0", "b3\t5.0", "b2\t5.0", "b1\t4.5", "b4\t1.6666666666666667"]
    assert read_output_lines(tmp_path / "ranking") == ranking


def test_top_rated_does_not_replace_unmatched_business_and_removes_stale_files(
    run, tmp_path
):
    for output_dir in ("ranking", "out"):
        write_lines(tmp_path / output_dir / "part-leftover", ["from a stopped run"])
    assert run("top-rated @reviews @businesses @ranking @out --k 2 --strict") == [B3]
    assert read_output_lines(tmp_path / "ranking") == ["b9\t5.0", "b3\t5.0"]


def test_locality_ratings_are_sorted_by_user(run):
    expected = ["u1\t5.0", "u1\t5.0", "u2\t2.0", "u2\t2.0", "u2\t4.0", "u3\t1.0"]
    assert run("locality-ratings @reviews @businesses @out") == expected
    assert run("locality-ratings @reviews @businesses @out --locality TROY") == [
        "u3\t5.0"
    ]


def test_top_rated_in_locality_uses_matching_address(run):
    b4 = "b4\t8 Pine StPalo Alto, CA 94301\tList(Arts)\t1.6666666666666667"
    assert run("top-rated-in-locality @reviews @businesses @out") == [
        EXPECTED_B1_LINE,
        EXPECTED_B2_LINE,
        b4,
    ]


@pytest.mark.parametrize(
    "command, error",
    [
        (
            "top-rated @dirty_reviews @businesses @ranking @out --strict",
            text.MalformedLineError,
        ),
        (
            "locality-ratings @reviews @dirty_businesses @out --strict",
            text.MalformedLineError,
        ),
        (
            "top-rated-in-locality @dirty_reviews @businesses @out --strict",
            text.MalformedLineError,
        ),
        ("load-reviews @dirty_reviews @table @out --strict", text.MalformedLineError),
        (
            "load-businesses @dirty_businesses @table @out --strict",
            text.MalformedLineError,
        ),
        ("mutual-friends @missing @out 1 2", AnalysisException),
        ("top-rated @reviews @missing @ranking @out", AnalysisException),
        ("load-adjacency @missing @out", AnalysisException),
        ("top-mutual-friends @out/part-0 @out", ValueError),
        ("top-rated @reviews @businesses @out @out", ValueError),
        ("mutual-friends @lists @out 1", SystemExit),
        ("mutual-friends @lists @out 1 2 3", SystemExit),
        ("top-rated @reviews @businesses @out", SystemExit),
    ],
)
def test_failed_validation_preserves_previous_output(run, tmp_path, command, error):
    write_lines(tmp_path / "out" / "part-0", ["earlier"])
    with pytest.raises(error):
        run(command)
    assert read_output_lines(tmp_path / "out") == ["earlier"]


def test_loading_twice_quarantines_each_malformed_line_once(run, spark, tmp_path):
    for _ in range(2):
        assert run("load-reviews @dirty_reviews @table @out") == MALFORMED_REVIEW_LINES
    table = spark.read.parquet(str(tmp_path / "table"))
    assert_rows_equal(
        table,
        [(*line.split("::")[:3], float(line.split("::")[3])) for line in REVIEW_LINES],
    )


def test_load_adjacency_preserves_entry_order_and_duplicates(spark, tmp_path):
    path = write_lines(tmp_path / "lists", ["07\t2,,2,1,\textra", "", " \t1", "6"])
    table = transfer.load_adjacency(spark, path, str(tmp_path / "table"))
    assert_rows_equal(table, [("07", ["2", "2", "1"]), ("6", [])])


def test_saved_ratings_round_trip_without_precision_loss(spark, tmp_path):
    stars = [
        ("a", 5.0),
        (" a", 1 / 3),
        ("", 1e-12),
        ("big", 1e22),
        ("tab\t", 1.0),
        ("a\nb", 1.0),
    ]
    reviews = frame(spark, "business_id string, stars double", stars)
    out = str(tmp_path / "out")
    saved = transfer.save_ratings(reviews, out).collect()
    assert sorted(saved) == [("", 1e-12), ("a", 1 / 3), ("a", 5.0), ("big", 1e22)]
    assert "a\t5.0" in read_output_lines(out)
    with pytest.raises(AnalysisException, match="already exists"):
        transfer.save_ratings(reviews, out)
    assert transfer.save_ratings(reviews.limit(1), out, overwrite=True).count() == 1


def test_malformed_saved_ratings_fail_unless_dropped(spark, tmp_path):
    path = write_lines(tmp_path / "ratings", ["a", "b\tNaN", " c \t 4 \textra"])
    with pytest.raises(text.MalformedLineError):
        text.read_ratings(spark, path)
    with pytest.raises(ValueError, match="on_malformed"):
        text.read_ratings(spark, path, on_malformed="ignore")
    assert_rows_equal(text.read_ratings(spark, path, on_malformed="drop"), [("c", 4.0)])


def test_exported_lists_are_sorted_by_user_across_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    adjacency = frame(
        spark, schemas.ADJACENCY_SCHEMA, [(str(n), ["2", "10", "2"]) for n in range(50)]
    )
    expected = sorted(f"{n}\t10,2" for n in range(50))
    out = str(tmp_path / "out")

    transfer.export_friend_lists(adjacency, out)
    assert (
        read_output_lines(out) == expected and len(list(Path(out).glob("part-*"))) > 1
    )
    with pytest.raises(AnalysisException, match="already exists"):
        transfer.export_friend_lists(adjacency, out)
    transfer.export_friend_lists(adjacency, out, overwrite=True, single_file=True)
    assert (
        read_output_lines(out) == expected and len(list(Path(out).glob("part-*"))) == 1
    )


def test_nulls_are_written_as_empty_tsv_fields(spark, tmp_path):
    schema = "a string, list array<string>, b string, n double"
    df = frame(spark, schema, [("x", None, "y", None)])
    text.write_tsv(df, str(tmp_path / "out"), pair_key=["a", "b"])
    assert read_output_lines(tmp_path / "out") == ["x,y\t\t"]


def test_locality_read_uses_partition_pruning(spark, awkward_data, tmp_path):
    tables = read_tables(spark, awkward_data, "reviews", "businesses", "localities")
    stored = transfer.store_reviews_by_locality(*tables, str(tmp_path)).collect()
    for locality in ("Évora", "10%", " TR"):
        actual = transfer.read_reviews_by_locality(spark, str(tmp_path), locality)
        assert_rows_equal(
            actual, [row for row in stored if row.locality == locality.lower()]
        )
        assert not actual.isEmpty()
        assert "PartitionFilters: [isnotnull(locality_key" in get_physical_plan(actual)


def test_long_thai_locality_name_round_trips(spark, tmp_path):
    locality = ("อำเภอเมืองนครศรีธรรมราช" * 5)[:100]
    transfer.store_reviews_by_locality(
        frame(
            spark,
            schemas.REVIEWS_SCHEMA,
            [("r1", "u", "far", 4.0), ("r2", "u", "near", 2.0)],
        ),
        frame(
            spark,
            schemas.BUSINESSES_SCHEMA,
            [("far", f"1 {locality}", ""), ("near", "Troy", "")],
        ),
        frame(spark, schemas.LOCALITIES_SCHEMA, [(locality,), ("Troy",)]),
        str(tmp_path),
    )
    actual = transfer.read_reviews_by_locality(spark, str(tmp_path), locality)
    assert_rows_equal(actual, [(locality, "r1", "u", "far", 4.0)])


def test_writers_reject_overwriting_input_tables(spark, tmp_path):
    (tmp_path / "my tables").mkdir()
    data_dir = write_dataset(tmp_path / "my tables", {})
    adjacency, *tables = read_tables(
        spark, data_dir, "adjacency", "reviews", "businesses", "localities"
    )
    for output in (data_dir, str(tmp_path), f"{data_dir}/reviews.parquet"):
        with pytest.raises(ValueError, match="would replace"):
            transfer.store_reviews_by_locality(*tables, output)
    with pytest.raises(ValueError, match="would replace"):
        transfer.save_ratings(tables[0], data_dir, overwrite=True)
    with pytest.raises(ValueError, match="would replace"):
        transfer.export_friend_lists(adjacency, data_dir, overwrite=True)


def test_catalog_query_result_can_be_saved(run, spark, small_data, tmp_path):
    run(f"query top_ratings {small_data} --save-to @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_loaded_tables_are_valid_merge_and_stream_inputs(run, spark, tmp_path):
    run("load-reviews @reviews @table @quarantine")
    write_lines(tmp_path / "delivery", [REVIEW_LINES[0], "r10::u1::b1::3", "cut off"])
    run("refresh-ratings @table @delivery @store")
    totals = KeyedStore(spark, str(tmp_path / "store"), RATING_TABLES).read("totals")
    assert ("b1", 3, 12.0) in totals.collect()

    run("stream-top-rated @table @live --k 1")
    published = OutputConfig(str(tmp_path / "live")).read(spark, TOP_RATED)
    assert_rows_equal(published, [(1, "b9", 1, 5.0)])
