"""Infer a business's category from its reviewers' category affinities.

A user's affinity (`taste`) for a category is its share of the labelled businesses they reviewed.
Each reviewer's votes are weighted by squared affinity, so users who focus on one category outweigh
those who review broadly. The category with the highest vote total is predicted.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.learning.holdout import ends_in, write_report
from kithstar.operators import directory
from kithstar.operators.lists import ShardedLists
from kithstar.operators.reviewers import distinct_visits
from kithstar.operators.skew import flag_keys, skew_join
from kithstar.sources.scratch import materialize
from kithstar.sources.tables import write_table

# Smoothing pseudo-count added to each user's visits, so one review does not give an affinity of 1.
_PRIOR_VISITS = 2


def infer_business_category(
    businesses: DataFrame, reviews: DataFrame, output_path: str
) -> DataFrame:
    """Write category `predictions` for businesses that are unlabelled or `held_out`.

    Businesses without votes fall back to the most common category. The `report` compares holdout
    accuracy with the baseline of always predicting that category.
    """
    categories = materialize(directory.business_categories(businesses))
    training = categories.filter(~ends_in("business_id", string.digits))
    category_counts = (
        training.groupBy("category").count().orderBy(F.desc("count"), "category")
    )
    majority_class = F.lit(
        next((row.category for row in category_counts.take(1)), None)
    ).cast("string")

    targets = directory.distinct_business_ids(businesses).join(
        training, "business_id", "left_anti"
    )
    visits = materialize(distinct_visits(reviews))
    target_visits = materialize(skew_join(visits, targets, "business_id", "left_semi"))
    # Very active users cause skew (one vote per business and category), so shard them across tasks.
    targets_by_user = ShardedLists.build(target_visits, "user_id", "business_id")
    top_categories = (
        targets_by_user.expand(
            _compute_category_affinities(visits, training), "user_id", "business_id"
        )
        .groupBy("business_id", "category")
        .agg(F.round(F.sum(F.col("taste") ** 2), 9).alias("votes"))
        .groupBy("business_id")
        .agg(F.max(F.struct("votes", "category"))["category"].alias("winner"))
    )
    predictions = (
        flag_keys(
            targets,
            directory.distinct_business_ids(categories),
            "business_id",
            "held_out",
        )
        .join(top_categories, "business_id", "left")
        .withColumn("predicted_category", F.coalesce("winner", majority_class))
        .drop("winner")
    )
    predictions = write_table(predictions, f"{output_path}/predictions")

    holdout_count = F.count_distinct("business_id")
    predictions_by_metric = {
        "model_accuracy": F.col("predicted_category"),
        "commonest_accuracy": majority_class,
    }
    accuracies = [
        F.try_divide(F.count_if(F.col("category") == prediction), holdout_count).alias(
            name
        )
        for name, prediction in predictions_by_metric.items()
    ]
    labelled_predictions = predictions.join(categories, "business_id")
    write_report(
        labelled_predictions.agg(
            holdout_count.alias("held_out_businesses"), *accuracies
        ),
        output_path,
    )
    return predictions


def _compute_category_affinities(visits: DataFrame, training: DataFrame) -> DataFrame:
    """Return (user_id, category, taste): each user's smoothed affinity per reviewed category."""
    labelled_visits = skew_join(
        visits, directory.distinct_business_ids(training), "business_id"
    )
    totals = labelled_visits.groupBy("user_id").agg(
        (F.count("*") + _PRIOR_VISITS).alias("total")
    )
    counts = (
        skew_join(visits, training, "business_id")
        .groupBy("user_id", "category")
        .count()
    )
    affinity = (F.col("count") / F.col("total")).alias("taste")
    return counts.join(totals, "user_id").select("user_id", "category", affinity)
