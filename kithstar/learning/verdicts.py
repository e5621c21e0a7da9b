"""Train a fraud classifier on moderator verdicts to prioritise accounts for moderation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import is_valid_id
from kithstar.learning.classifier import area_under_roc, fit_and_save, with_probability
from kithstar.learning.fraud import SIGN_WEIGHTS
from kithstar.learning.holdout import ends_in, write_report
from kithstar.operators import friends
from kithstar.sources.scratch import materialize

_FEATURE_COLUMNS = [*SIGN_WEIGHTS, "log_reviews", "log_entries", "unreturned"]
_HOLDOUT_SUFFIXES = "012"


def predict_fraud_verdicts(
    scores: DataFrame, adjacency: DataFrame, verdicts: DataFrame, output_path: str
) -> DataFrame:
    """Return (user_id, is_fraud, held_out, probability) per account with reviews or listed friends.

    `scores` is the output of `fake_reviewer_scores`, and `verdicts` has one (user_id, is_fraud) row
    per labelled account; `is_fraud` is null for the others. Holdout accounts are excluded from
    training. The `model` is saved, and the `report` compares its holdout ROC AUC with that of the
    heuristic score.
    """
    accounts = materialize(
        scores.filter(is_valid_id("user_id"))
        .withColumn("log_reviews", F.log1p("review_count"))
        .join(_compute_friend_list_features(adjacency), "user_id", "full")
        .fillna(0)
        .join(verdicts, "user_id", "left")
        .withColumn("held_out", ends_in("user_id", _HOLDOUT_SUFFIXES))
    )
    labelled = accounts.filter(F.isnotnull("is_fraud"))
    training = labelled.filter(~F.col("held_out"))
    model = fit_and_save(training, "is_fraud", _FEATURE_COLUMNS, f"{output_path}/model")

    scored_holdout = with_probability(
        model, labelled.filter("held_out"), ["is_fraud", "fraud_score"]
    )
    auc_exprs = [
        F.lit(area_under_roc(scored_holdout, "is_fraud", score_column))
        .cast("double")
        .alias(name)
        for name, score_column in (
            ("area_under_roc", "probability"),
            ("hand_set_area", "fraud_score"),
        )
    ]
    write_report(
        scored_holdout.agg(F.count("*").alias("held_out_accounts"), *auc_exprs),
        output_path,
    )
    return with_probability(model, accounts, ["user_id", "is_fraud", "held_out"])


def _compute_friend_list_features(adjacency: DataFrame) -> DataFrame:
    """Compute each friend list's log length and its unreciprocated share (`unreturned`).

    A copied friend list is mostly unreciprocated.
    """
    pairs = friends.linked_pairs(friends.explode_friend_lists(adjacency))
    source_users = [
        F.when(F.col(f"{a}_lists_{b}"), F.col(f"user_{a}")) for a, b in ("ab", "ba")
    ]
    one_way = (F.col("a_lists_b") != F.col("b_lists_a")).cast("double").alias("one_way")
    return (
        pairs.select(F.explode(F.array(*source_users)).alias("user_id"), one_way)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.log1p(F.count("*")).alias("log_entries"),
            F.avg("one_way").alias("unreturned"),
        )
    )
