"""Models against exact solutions, held-out data and planted cases."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithstar import schemas
from kithstar.learning import categories, fraud, links, offsets, segments
from kithstar.operators import directory
from kithstar.sources.tables import read_table, read_tables
from tests.support.compare import assert_rows_equal
from tests.support.datasets import (
    START_TIME,
    read_output_lines,
    frame,
    make_symmetric_adjacency,
    read_table_rows,
)


def read_report(folder):
    return [json.loads(line) for line in read_output_lines(folder / "report")]


def split(data):
    """The training reviews and the held-out ones."""
    rows = {
        row
        for row in read_table_rows(data, "reviews")
        if None not in row and 1 <= row[3] <= 5
    }
    held_out = {row for row in rows if row[0][-1:].isdigit()}
    return rows - held_out, held_out


def area_under_roc(positives, negatives):
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
def test_bias_adjusted_ratings_solve_the_ridge_regression(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    rows = [
        r[1:]
        for r in read_table_rows(data, "reviews")
        if None not in r[1:] and np.isfinite(r[3])
    ]
    nodes = sorted({(side, row[side]) for row in rows for side in (0, 1)})
    design = np.array(
        [[row[side] == name for side, name in nodes] for row in rows], float
    )
    stars = np.array([row[2] for row in rows])
    normal = design.T @ design + 5 * np.eye(len(nodes))
    solution = stars.mean() + np.linalg.solve(normal, design.T @ (stars - stars.mean()))
    expected = {
        name: value for (side, name), value in zip(nodes, solution, strict=True) if side
    }

    found = offsets.bias_adjusted_ratings(read_table(spark, data, "reviews")).collect()
    assert {r.business_id: r.adjusted_stars for r in found} == pytest.approx(
        expected, rel=1e-3
    )
    assert {r.business_id: r.review_count for r in found} == Counter(
        row[1] for row in rows
    )


def test_star_model_beats_the_mean_and_scores_again_when_loaded(
    spark, medium_data, tmp_path
):
    training, held_out = split(medium_data)
    found = offsets.predict_review_stars(
        read_table(spark, medium_data, "reviews"), str(tmp_path)
    )
    rows = found.collect()
    assert sorted(row[:4] for row in rows) == sorted(held_out)
    stars, predicted = np.array([row[3:] for row in rows]).T
    assert 1 <= predicted.min() <= predicted.max() <= 5

    mean = np.mean([row[3] for row in training])
    error, baseline = (
        np.sqrt(np.mean((stars - guess) ** 2)) for guess in (predicted, mean)
    )
    assert error <= 0.85 * baseline
    figures = {
        "held_out_rows": len(rows),
        "model_rmse": error,
        "training_mean_rmse": baseline,
    }
    assert read_report(tmp_path) == [pytest.approx(figures)]

    model = offsets.OffsetModel.load(spark, str(tmp_path / "model"))
    assert_rows_equal(model.predict(found.drop("predicted_stars")), rows)
    strangers = frame(spark, "user_id string, business_id string", [("new", "new")])
    assert model.predict(strangers).first().predicted_stars == model.mean


def test_held_out_stars_do_not_reach_the_star_model(spark, awkward_data, tmp_path):
    reviews = read_table(spark, awkward_data, "reviews")
    stars = F.col("stars")
    mirrored = F.when(F.col("review_id").rlike("[0-9]$"), 6 - stars).otherwise(stars)
    plain, altered = (
        offsets.predict_review_stars(rows, f"{tmp_path}/{run}").drop("stars")
        for run, rows in enumerate([reviews, reviews.withColumn("stars", mirrored)])
    )
    assert_rows_equal(altered, plain.collect())


def check_recommendations(found, training):
    visited = defaultdict(set)
    for _, user, business, _ in training:
        visited[user].add(business)
    offered = defaultdict(list)
    for user, place, business in sorted(found.collect()):
        offered[user].append(business)
        assert place == len(offered[user])
    known = {row[2] for row in training}
    assert offered.keys() <= visited.keys()
    for user, seen in visited.items():
        assert set(offered[user]) <= known - seen
        assert (
            len(offered[user]) == len(set(offered[user])) == min(10, len(known - seen))
        )
    return visited, offered


def test_held_out_adds_do_not_reach_the_link_model(spark, small_data, tmp_path):
    *tables, log = read_tables(
        spark, small_data, "adjacency", "pair_requests", "friend_changes"
    )
    hidden = log.where(~F.greatest("user_id", "friend_id").rlike("[012]$"))
    told, untold = (
        sorted(links.predict_new_links(*tables, rows, f"{tmp_path}/{run}").collect())
        for run, rows in enumerate([log, hidden])
    )
    assert any(row.was_added for row in told) and not any(
        row.was_added for row in untold
    )
    assert [row.probability for row in told] == pytest.approx(
        [row.probability for row in untold]
    )


def test_link_model_ranks_future_adds_first(spark, medium_data, tmp_path):
    tables = read_tables(
        spark, medium_data, "adjacency", "pair_requests", "friend_changes"
    )
    found = links.predict_new_links(*tables, str(tmp_path))
    rows = found.collect()

    adjacency, changes = (
        read_table_rows(medium_data, name) for name in ("adjacency", "friend_changes")
    )
    listed = {
        frozenset((user, entry))
        for user, entries in adjacency
        for entry in entries or []
    }
    added = {frozenset(row[1:3]) for row in changes if row[3] == "add"}
    asked = {
        frozenset(row)
        for row in read_table_rows(medium_data, "pair_requests")
        if all(row)
    }
    held_out = [
        pair for pair in asked - listed if len(pair) == 2 and max(pair)[-1] in "012"
    ]
    assert_rows_equal(
        found.drop("probability"), [(*sorted(pair), pair in added) for pair in held_out]
    )

    area = area_under_roc(
        [row.probability for row in rows if row.was_added],
        [row.probability for row in rows if not row.was_added],
    )
    assert area >= 0.68
    figures = {"held_out_pairs": len(rows), "area_under_roc": area}
    assert read_report(tmp_path) == [pytest.approx(figures)]
    rescored = links.score_pairs(
        found.drop("probability"), tables[0], str(tmp_path / "model")
    )
    assert_rows_equal(rescored, rows)


def test_segments_are_tight(spark, medium_data, tmp_path):
    reviews = read_table(spark, medium_data, "reviews")
    users = segments.reviewer_segments(reviews, str(tmp_path)).toPandas()
    shares = users[segments.SHARE_COLUMNS]
    assert np.allclose(shares.sum(axis=1), 1)
    assert set(users.segment) == set(range(8))
    assert users.groupby(segments.SHARE_COLUMNS).segment.nunique().max() == 1
    within = (
        ((shares - shares.groupby(users.segment).transform("mean")) ** 2).sum().sum()
    )
    assert within <= 0.35 * ((shares - shares.mean()) ** 2).sum().sum()
    assert {
        row["segment"]: row["user_count"] for row in read_report(tmp_path)
    } == Counter(users.segment)


def test_segments_of_very_few_users(spark, tmp_path):
    stars = [
        ("a", 1.5),
        ("a", 5.0),
        ("a", 0.0),
        ("", 3.0),
        (None, 3.0),
        ("b", float("nan")),
    ]
    reviews = frame(spark, "user_id string, stars double", stars)
    found = segments.reviewer_segments(reviews, str(tmp_path))
    assert_rows_equal(
        found.drop("segment"), [("a", 0.5, 0, 0, 0, 0.5), ("", 0, 0, 1, 0, 0)]
    )
    assert len({row.segment for row in found.collect()}) == 2


def test_categories_beat_the_commonest_and_ignore_held_out_ones(
    spark, medium_data, tmp_path
):
    businesses, reviews = read_tables(spark, medium_data, "businesses", "reviews")
    truth = set(map(tuple, directory.business_categories(businesses).collect()))
    training = {row for row in truth if not row[0][-1:].isdigit()}
    commonest = Counter(category for _, category in training).most_common(1)[0][0]

    rows = categories.infer_business_category(
        businesses, reviews, str(tmp_path)
    ).collect()
    listed = {row[0] for row in read_table_rows(medium_data, "businesses")} - {None}
    assert sorted(row.business_id for row in rows) == sorted(
        listed - dict(training).keys()
    )
    tested = [row for row in rows if row.held_out]
    assert {row.business_id for row in tested} == dict(truth - training).keys()
    right = np.mean(
        [(row.business_id, row.predicted_category) in truth for row in tested]
    )
    baseline = np.mean([(row.business_id, commonest) in truth for row in tested])
    assert right >= 1.3 * baseline
    assert list(read_report(tmp_path)[0].values()) == pytest.approx(
        [len(tested), right, baseline]
    )

    is_tested = F.col("business_id").isin([row.business_id for row in tested])
    masked = F.when(is_tested, "List(Masked)").otherwise(F.col("categories"))
    altered = businesses.withColumn("categories", masked)
    again = categories.infer_business_category(
        altered, reviews, str(tmp_path / "again")
    )
    assert_rows_equal(again, rows)


def test_planted_fraud_is_flagged_and_kept_out_of_the_ranking(spark):
    # All accounts and their misdeeds are made up for the test.
    honest = [f"honest{n}" for n in range(12)]
    ring = ["ring0", "ring1", "ring2"]
    reviews = [("r", user, f"b{n}", 4.0) for user in honest for n in range(8)]
    reviews += [("r", user, "pushed", 2.5) for user in honest[:4]]
    reviews += [("r", user, "pushed", 5.0) for user in ring for _ in range(15)]
    events = [
        (f"mob{n}", "b0", 1.0, START_TIME + timedelta(minutes=n)) for n in range(6)
    ]
    events += [
        ("bot", f"b{n}", 5.0, START_TIME + timedelta(days=9, minutes=n))
        for n in range(8)
    ]
    events += [
        (user, "b1", 3.0, START_TIME + timedelta(days=n + 1))
        for n, user in enumerate(honest)
    ]
    feed = [
        (n, "r", *event[:3], "new", event[3], event[3])
        for n, event in enumerate(events)
    ]
    pairs = [*combinations(ring, 2), *((honest[0], user) for user in honest[1:-1])]

    stored = frame(spark, schemas.REVIEWS_SCHEMA, reviews)
    scores = fraud.fake_reviewer_scores(
        stored,
        frame(spark, schemas.REVIEW_FEED_SCHEMA, feed),
        frame(spark, schemas.ADJACENCY_SCHEMA, make_symmetric_adjacency(pairs)),
    )
    rows = scores.collect()
    assert all(0 <= row.fraud_score <= 1 for row in rows)
    assert {row.user_id for row in rows if not row.suspect} == set(honest)
    assert len(rows) == len(honest) + len(ring) + 7
    assert (
        fraud.trusted_top_businesses(stored, scores).collect()[-1].business_id
        == "pushed"
    )
