"""Test small boundary cases against hand-computed results."""

from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import pytest

from kithstar.plans.catalog import all_queries
from tests.support.compare import assert_rows_equal
from tests.support.datasets import START_TIME, make_symmetric_adjacency, write_dataset

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_dataset(tmp_path, tables)
    )


def make_review_event(event_id, user, event_time, stars=3.0):
    return event_id, f"r{event_id}", user, "b", stars, "new", event_time, START_TIME


def make_friend_change(event_id, user, friend, event_type, hours):
    return event_id, user, friend, event_type, START_TIME + hours * HOUR, START_TIME


def test_friend_review_must_be_strictly_earlier_and_within_720_hours(run):
    feed = [
        make_review_event(1, "lead", START_TIME),
        make_review_event(2, "lead", START_TIME),
        make_review_event(3, "same time", START_TIME),
        make_review_event(4, "just in", START_TIME + 720 * HOUR),
        make_review_event(5, "just out", START_TIME + 720 * HOUR + MICROSECOND),
        make_review_event(6, "stranger", START_TIME + HOUR),
    ]
    adjacency = make_symmetric_adjacency(
        ("lead", user) for user in ("same time", "just in", "just out")
    )
    actual = run("reviews_after_a_friend", adjacency=adjacency, review_feed=feed)
    assert_rows_equal(actual, [(4, "just in", "b", 1, 2, "lead")])


def test_connection_degree_counts_shortest_paths(run):
    adjacency = make_symmetric_adjacency(["ab", "ac", "bd", "cd", "de", "ef"]) + [
        ("a", ["f"])
    ]
    requests = [*map(tuple, ["ba", "ab", "ad", "ea", "af", "aa", "az"]), ("a", None)]
    expected = [("a", "b", 1, 1), ("a", "d", 2, 2), ("a", "e", 3, 2)]
    expected += [("a", "f", None, 0), ("a", "z", None, 0)]
    assert_rows_equal(
        run("request_connection_degree", adjacency=adjacency, pair_requests=requests),
        expected,
    )


def test_median_of_even_count_averages_two_middle_values(run):
    reviews = [("r", "u", "even", stars) for stars in (-1.0, 2.5, 3.5, 7.0, None)]
    reviews += [("r", "u", "flat", 4.1)] * 3
    expected = [
        ("even", 4, 1, 1, 1, 0, 1, 3.0, 8.125**0.5),
        ("flat", 3, 0, 0, 0, 3, 0, 4.1, 0.0),
    ]
    assert_rows_equal(run("business_star_profile", reviews=reviews), expected)


def test_clique_of_four_five_star_reviewers_forms_four_rings(run):
    reviews = [("r", user, "b", 5.0) for user in "aabcdz"] + [("r", "e", "b", 4.5)]
    actual = run(
        "review_rings",
        adjacency=make_symmetric_adjacency(combinations("abcde", 2)),
        reviews=reviews,
    )
    assert_rows_equal(actual, [("b", 4, 4, 5, 0.8)])


def test_business_is_counted_once_per_subtotal(run):
    actual = run(
        "locality_category_ratings",
        reviews=[("r", "u", "p", 1.0), ("r", "u", "p", 2.0), ("r", "u", "q", 4.5)],
        businesses=[
            ("p", "1 Elm, NEW TROY", "List(Tea, Cake)"),
            ("q", "Troy", "List(Tea)"),
        ],
        localities=[("Troy",), ("troy",), ("New Troy",)],
    )
    p_only_keys = [
        ("new troy", "Tea"),
        ("new troy", "Cake"),
        ("new troy", None),
        ("troy", "Cake"),
    ]
    shared_keys = [("troy", "Tea"), ("troy", None), (None, "Tea")]
    expected = [(*key, 1, 2, 1.5) for key in [*p_only_keys, (None, "Cake")]]
    assert_rows_equal(actual, expected + [(*key, 2, 3, 2.5) for key in shared_keys])


def test_month_after_gap_has_null_previous_mean(run):
    february = datetime(2024, 2, 1, tzinfo=UTC)
    april = datetime(2024, 4, 9, tzinfo=UTC)
    ratings = [
        (february - MICROSECOND, 1.0),
        (february, 2.0),
        (february, 3.0),
        (april, 5.0),
    ]
    feed = [
        make_review_event(event_id, "u", *rating)
        for event_id, rating in enumerate(ratings)
    ]
    expected = [
        ("b", date(2024, 1, 1), 1, 1.0, 1.0, None),
        ("b", date(2024, 2, 1), 2, 2.5, 2.0, 1.0),
        ("b", date(2024, 4, 1), 1, 5.0, 2.75, None),
    ]
    assert_rows_equal(
        run("monthly_rating_trend", review_feed=feed + feed[:1]), expected
    )


def test_friend_list_audit_assigns_each_entry_to_one_category(run):
    adjacency = [("a", ["a", "b", "b", "", None]), ("a", ["b", "c", "ghost"])]
    adjacency += [("b", ["a"]), ("c", None)]
    expected = [
        ("a", 2, 4, 2, True, 1, 1, 1),
        ("b", 1, 1, 0, False, 0, 0, 1),
        ("c", 1, 0, 0, False, 0, 0, 0),
    ]
    assert_rows_equal(run("friend_list_audit", adjacency=adjacency), expected)
