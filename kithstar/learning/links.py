"""Link prediction: use graph features to predict which unconnected users will add each other."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS, unordered_pair
from kithstar.learning.classifier import area_under_roc, fit_and_save, with_probability
from kithstar.learning.holdout import ends_in, write_report
from kithstar.operators import friends, network
from kithstar.sources.scratch import materialize

_FEATURE_COLUMNS = [
    "common_count",
    "adamic_adar",
    "jaccard",
    "walks_3",
    "fewer_friends",
    "more_friends",
]
_HOLDOUT_SUFFIXES = "012"


def add_pair_features(pairs: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add log-scaled graph features to distinct (user_a, user_b) rows."""
    index = network.FriendIndex.build(adjacency)
    degree_columns = ["friend_count_a", "friend_count_b"]
    return (
        network.overlap_scores(pairs, index)
        .join(network.count_short_walks(pairs, index), PAIR_COLUMNS)
        .withColumns(
            {
                "fewer_friends": F.least(*degree_columns),
                "more_friends": F.greatest(*degree_columns),
            }
        )
        .select(
            *pairs.columns, *(F.log1p(name).alias(name) for name in _FEATURE_COLUMNS)
        )
    )


def score_pairs(pairs: DataFrame, adjacency: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's link `probability` to distinct (user_a, user_b) rows."""
    model = PipelineModel.load(model_path)
    return with_probability(model, add_pair_features(pairs, adjacency), pairs.columns)


def predict_new_links(
    adjacency: DataFrame,
    requests: DataFrame,
    friend_changes: DataFrame,
    output_path: str,
) -> DataFrame:
    """Train on unlinked requested pairs, labelled by later add events, and score the holdout set.

    The logistic regression is saved as `model`, and its ROC AUC is written to `report`.
    """
    candidates = materialize(
        _label_candidate_pairs(adjacency, requests, friend_changes)
    )
    examples = materialize(add_pair_features(candidates, adjacency))
    is_holdout = ends_in("user_b", _HOLDOUT_SUFFIXES)

    model = fit_and_save(
        examples.filter(~is_holdout),
        "was_added",
        _FEATURE_COLUMNS,
        f"{output_path}/model",
    )
    scored = materialize(
        with_probability(model, examples.filter(is_holdout), candidates.columns)
    )

    auc = (
        F.lit(area_under_roc(scored, "was_added"))
        .cast("double")
        .alias("area_under_roc")
    )
    write_report(scored.agg(F.count("*").alias("held_out_pairs"), auc), output_path)
    return scored


def _label_candidate_pairs(
    adjacency: DataFrame, requests: DataFrame, friend_changes: DataFrame
) -> DataFrame:
    """Label requested pairs with no link either way: `was_added` if either user added the other."""
    add_events = friend_changes.filter(F.col("change_type") == "add")
    added_pairs = add_events.select(
        *unordered_pair(*LINK_COLUMNS), F.lit(True).alias("was_added")
    ).distinct()
    return (
        friends.requested_pairs(requests)
        .select(*PAIR_COLUMNS)
        .join(
            friends.linked_pairs(friends.explode_friend_lists(adjacency)),
            PAIR_COLUMNS,
            "left_anti",
        )
        .join(added_pairs, PAIR_COLUMNS, "left")
        .fillna(False)
    )
