"""Streaming jobs over mutual-friend requests and friend-list changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import LINK_COLUMNS, PAIR_COLUMNS, unordered_pair
from kithstar.functions.numbers import hash_bucket
from kithstar.functions.times import DAY, to_microseconds, time_bucket
from kithstar.operators import changes, friends, mutual
from kithstar.operators.lists import ShardedLists
from kithstar.operators.skew import drop_copies, skew_join, union_by_name
from kithstar.session import get_num_store_buckets
from kithstar.sources.filesystem import exists
from kithstar.sources.scratch import materialize_bucketed, materialize, scratch_path
from kithstar.sources.store import (
    REMOVED_COL,
    KeyedStore,
    TableSpec,
    get_buckets_and_key_filter,
)
from kithstar.sources.text import join_array_columns
from kithstar.streaming.sinks import OutputConfig, ResultTable, StreamJob
from kithstar.streaming.state import track_value_changes

MUTUAL_FRIENDS_SCHEMA = "user1 string, user2 string, mutual_friends string"
FRIEND_COUNTS = ResultTable(
    "counts", "user_id string, friend_count bigint", ["user_id"]
)

_DIRECTION_COLS = ["a_lists_b", "b_lists_a"]
_INITIAL_TABLES = {
    "counts": TableSpec(FRIEND_COUNTS.schema, FRIEND_COUNTS.keys),
    "pairs": TableSpec(
        "user_a string, user_b string, a_lists_b boolean, b_lists_a boolean",
        PAIR_COLUMNS,
    ),
}


def mutual_friend_requests(
    requests: DataFrame, adjacency: DataFrame, output: OutputConfig
) -> StreamJob:
    """Append the mutual friends for each incoming (user1, user2) request to the `answers` output.

    `mutual_friends` is null unless the two users are friends. It is a comma-separated string
    because a long, frequently requested list is much cheaper to repeat as a string than an array.

    Friend lists are merged and bucketed once at startup. Each micro-batch reads only the buckets
    of the requested users.
    """
    spark = adjacency.sparkSession
    shards_df = ShardedLists.build(
        friends.explode_friend_lists(adjacency), *LINK_COLUMNS
    ).shards
    bucket_expr = hash_bucket(get_num_store_buckets(spark), "user_id")
    path = scratch_path(spark, "lists")
    merged_df = shards_df.selectExpr("string(_owner)", "CAST(entries AS array<string>)")
    bucketed_df = merged_df.toDF("user_id", "friends").withColumn("bucket", bucket_expr)
    sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "user_id"
    )
    sorted_df.write.parquet(path, partitionBy="bucket")
    lookup_df = spark.read.schema(bucketed_df.schema).parquet(path)

    def process_batch(batch_df: DataFrame) -> DataFrame:
        pairs_df = batch_df.select("user1", "user2", *unordered_pair("user1", "user2"))
        user_ids_df = friends.requested_users(batch_df).select(
            F.col("user_id").cast("string")
        )
        bucket_ids, key_filter = get_buckets_and_key_filter(user_ids_df, bucket_expr)
        pruned_df = lookup_df.filter(
            F.col("bucket").isin(bucket_ids) & key_filter
        ).drop("bucket")
        friend_lists_df = pruned_df.join(user_ids_df, "user_id", "left_semi")
        mutual_df = join_array_columns(
            mutual.mutual_friends_for_pairs(friend_lists_df, batch_df)
        )
        return skew_join(pairs_df, mutual_df, PAIR_COLUMNS, "left").drop(*PAIR_COLUMNS)

    return output.append_batches(
        requests, "answers", MUTUAL_FRIENDS_SCHEMA, process_batch
    )


def friend_counts(
    friend_changes: DataFrame, adjacency: DataFrame, output: OutputConfig
) -> StreamJob:
    """Maintain friend counts for users with at least one friend, initialized from `adjacency`.

    The initial snapshot is written on the first run and never rewritten. State holds only the
    links changed since then and the net change in friend count for their users.
    """
    spark = adjacency.sparkSession
    initial_store = KeyedStore(spark, f"{output.path}/start", _INITIAL_TABLES)
    if initial_store.is_empty:
        pairs_df = materialize(
            friends.linked_pairs(friends.explode_friend_lists(adjacency))
        )
        counts_df = friends.friend_counts(
            pairs_df.filter(" AND ".join(_DIRECTION_COLS))
        )
        initial_store.replace({"counts": counts_df, "pairs": pairs_df})

    def are_friends(state_col: str) -> Column:
        a_lists_b, b_lists_a = (
            F.coalesce(
                F.col(state_col)[part].cast("boolean"), initial_col, F.lit(False)
            )
            for part, initial_col in enumerate(_DIRECTION_COLS)
        )
        return (a_lists_b & b_lists_a).cast("long")

    def add_initial_counts(deltas_df: DataFrame, batch_id: int) -> DataFrame:
        initial_df = (
            initial_store.lookup("counts", deltas_df)
            if batch_id
            else initial_store.read("counts")
        )
        total = F.sum("friend_count")
        by_user = union_by_name([initial_df, deltas_df]).groupBy("user_id")
        return by_user.agg(total.alias("friend_count"), (total == 0).alias(REMOVED_COL))

    def read_result() -> DataFrame:
        has_run = exists(spark, f"{output.path}/{FRIEND_COUNTS.name}")
        return (
            output.read(spark, FRIEND_COUNTS)
            if has_run
            else initial_store.read("counts")
        )

    user_id, friend_id = map(F.col, LINK_COLUMNS)
    links_df = changes.link_changes(friend_changes).filter(user_id != friend_id)
    versions_df = links_df.select("*", *unordered_pair(*LINK_COLUMNS)).withColumns(
        {
            "part": (user_id > friend_id).cast("int"),
            "value": F.col("listed").cast("string"),
        }
    )
    pair_deltas_df = (
        track_value_changes(versions_df, PAIR_COLUMNS, changes.LINK_ORDER)
        .join(
            materialize_bucketed(
                initial_store.read("pairs"), PAIR_COLUMNS, get_num_store_buckets(spark)
            ),
            PAIR_COLUMNS,
            "left",
        )
        .select(
            *PAIR_COLUMNS, (are_friends("after") - are_friends("before")).alias("gain")
        )
        .filter(F.col("gain") != 0)
    )
    by_user = friends.symmetrize_pairs(pair_deltas_df).groupBy("user_id")
    user_deltas_df = by_user.agg(F.sum("gain").alias("friend_count"))
    return StreamJob(
        output.revise(user_deltas_df, FRIEND_COUNTS, add_initial_counts).queries,
        read_result,
    )


def returned_adds(
    friend_changes: DataFrame, output: OutputConfig, within: timedelta = 7 * DAY
) -> StreamJob:
    """Pair each friend add with reciprocal adds up to `within` later and append them to `matches`.

    The stream is self-joined on the two users and a time bucket, so each add is compared only
    with adds in the same or the next bucket.
    """
    adds_df = (
        changes.link_changes(friend_changes)
        .filter(F.col("listed") & (F.col("user_id") != F.col("friend_id")))
        .transform(drop_copies, ["change_id"])
        .select(
            "change_id",
            *LINK_COLUMNS,
            F.unix_micros("changed_at"),
            time_bucket("changed_at", within),
        )
    )
    first_adds_df = adds_df.toDF(
        "first_change_id", *LINK_COLUMNS, "first_at", "slot"
    ).withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    reciprocal_adds_df = adds_df.toDF(
        "return_change_id", *reversed(LINK_COLUMNS), "return_at", "slot"
    )
    delay_micros = F.col("return_at") - F.col("first_at")
    is_ordered = (delay_micros > 0) | (
        F.col("first_change_id") < F.col("return_change_id")
    )
    matches_df = (
        first_adds_df.join(reciprocal_adds_df, [*LINK_COLUMNS, "slot"])
        .filter(delay_micros.between(0, to_microseconds(within)) & is_ordered)
        .withColumn("wait_seconds", F.floor(delay_micros / 1e6))
        .select("first_change_id", "return_change_id", *LINK_COLUMNS, "wait_seconds")
    )
    return output.append(matches_df, "matches")
