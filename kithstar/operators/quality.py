"""Data quality reports on input issues that would distort results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, is_valid_id
from kithstar.functions.text import (
    is_blank,
    null_to_empty,
    parse_decimal,
    strip_padding,
)
from kithstar.operators import directory, friends
from kithstar.operators.skew import flag_keys, union_by_name
from kithstar.sources.text import FIELD_SEPARATOR, LIST_SEPARATOR, TAB


def input_line_report(
    adjacency_lines: DataFrame, review_lines: DataFrame, business_lines: DataFrame
) -> DataFrame:
    """Count the lines of the three text inputs by the first quality check that each fails."""
    fields = F.col("fields")
    field_count = F.array_size(fields)
    has_no_friends = (
        F.btrim(null_to_empty(F.get(fields, 1)), F.lit(LIST_SEPARATOR)) == ""
    )
    adjacency_checks = {
        "no_user": is_blank(F.get(fields, 0)),
        "no_friends": has_no_friends,
        "extra_fields": field_count > 2,
    }
    review_checks = {
        "too_few_fields": field_count < 4,
        "bad_stars": F.isnull(parse_decimal(F.get(fields, 3))),
        "extra_fields": field_count > 4,
    }
    business_checks = {
        "too_few_fields": field_count < 3,
        "extra_fields": field_count > 3,
    }
    classified = [
        _classify_lines("adjacency_lines", adjacency_lines, TAB, adjacency_checks),
        _classify_lines("review_lines", review_lines, FIELD_SEPARATOR, review_checks),
        _classify_lines(
            "business_lines", business_lines, FIELD_SEPARATOR, business_checks
        ),
    ]
    return (
        union_by_name(classified)
        .groupBy("input_name", "verdict")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("raw_line").alias("distinct_lines"),
        )
    )


def _classify_lines(
    name: str, lines: DataFrame, separator: str, checks: dict[str, Column]
) -> DataFrame:
    verdict = F.when(is_blank("raw_line"), "blank")
    for issue, condition in checks.items():
        verdict = verdict.when(condition, issue)
    return lines.withColumn("fields", F.split("raw_line", separator)).select(
        F.lit(name).alias("input_name"),
        verdict.otherwise("ok").alias("verdict"),
        "raw_line",
    )


def friend_list_audit(adjacency: DataFrame) -> DataFrame:
    """Break down each user's entries into duplicates, self-links, unknown ids, one-way links and friends."""
    non_empty_entries = F.array_remove(F.array_compact("friends"), "")
    row_stats = adjacency.filter(is_valid_id("user_id")).select(
        "user_id",
        F.lit(True).alias("is_row"),
        F.array_size(non_empty_entries).alias("entries"),
        F.array_contains("friends", F.col("user_id")).alias("has_self"),
    )

    a_lists_b = F.col("a_lists_b")
    b_lists_a = F.col("b_lists_a")
    link_exists = F.when(F.col("user_id") < F.col("friend_id"), a_lists_b).otherwise(
        b_lists_a
    )
    links = (
        friends.symmetrize_pairs(
            friends.linked_pairs(friends.explode_friend_lists(adjacency))
        )
        .filter(link_exists)
        .select(*LINK_COLUMNS, (a_lists_b & b_lists_a).alias("returned"))
    )
    links = flag_keys(
        links,
        friends.distinct_user_ids(adjacency).toDF("friend_id"),
        "friend_id",
        "known",
    )

    is_known = F.col("known")
    is_reciprocated = F.col("returned")
    lists_self = F.count_if("has_self") > 0
    listed_count = F.count("friend_id") + lists_self.cast("long")
    return (
        union_by_name([row_stats, links])
        .groupBy("user_id")
        .agg(
            F.count("is_row").alias("row_count"),
            listed_count.alias("listed_count"),
            (F.zeroifnull(F.sum("entries")) - listed_count).alias("repeated_count"),
            lists_self.alias("lists_self"),
            F.count_if(~is_known).alias("unknown_count"),
            F.count_if(is_known & ~is_reciprocated).alias("one_way_count"),
            F.count_if(is_reciprocated).alias("friend_count"),
        )
    )


def unmatched_review_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return reviewed business ids missing from the directory, with review count and likely `cause`."""
    trimmed = strip_padding("business_id")
    normalized_ids = {"trimmed": trimmed, "folded": F.lower(trimmed)}
    directory_ids = directory.distinct_business_ids(businesses)
    unmatched = (
        reviews.filter(F.isnotnull("business_id"))
        .groupBy("business_id")
        .agg(F.count("*").alias("review_count"))
        .join(directory_ids, "business_id", "left_anti")
        .withColumns(normalized_ids)
    )
    for name, normalized_id in normalized_ids.items():
        known_ids = directory_ids.select(normalized_id.alias(name)).distinct()
        unmatched = flag_keys(unmatched, known_ids, name, f"{name}_matches")
    cause = (
        F.when(F.col("trimmed_matches"), "padding")
        .when(F.col("folded_matches"), "case")
        .otherwise("unknown")
    )
    return unmatched.select("business_id", "review_count", cause.alias("cause"))
