"""Stateful operators that convert event streams into change streams.

State is kept in Spark's state store, so a batch reads and writes only the keys it contains.
Events are pre-aggregated map-side, so a hot key is reduced to a few rows before the shuffle.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from kithstar.functions.times import to_microseconds

_VERSION_COLS = ["part", "moment", "number", "value"]
_BEFORE_AFTER_COLS = ["before", "after"]
_SESSION_COLS = ["first_at", "last_at", "review_count", "star_sum"]


def track_value_changes(
    versions_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit (*keys, before, after) whenever a batch changes a key's current values.

    Each row of `versions_df` assigns a nullable string `value` to one numbered `part` of its key.
    A part's current value is the latest by `order_by`, which names a timestamp column and a
    sequence number column. `before` and `after` map each part assigned so far to its value.

    The state is a native aggregation, so there is no per-key Python call and the query must run in
    update mode. It collects a key's versions, at most one per part and Arrow batch, each tagged
    with its micro-batch. Excluding the current micro-batch's versions gives the previous values.
    """
    keys, (timestamp_col, sequence_col) = list(keys), order_by
    df = versions_df.select(
        *keys, "part", F.unix_micros(timestamp_col), sequence_col, "value"
    )
    df = df.toDF(*keys, *_VERSION_COLS)

    def keep_latest_versions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(_VERSION_COLS[1:3]).drop_duplicates(
                [*keys, "part"], keep="last"
            )

    # In a streaming query this is the batch timestamp, which is stable across replays.
    batch_tag = {"batch": F.current_timestamp()}
    history_df = (
        df.mapInPandas(keep_latest_versions, df.schema)
        .withColumns(batch_tag)
        .groupBy(*keys)
        .agg(
            F.collect_list(
                F.struct("part", "moment", "number", "batch", "value")
            ).alias("seen")
        )
        .withColumns(batch_tag)
    )
    previous_versions = F.filter(
        "seen", lambda version: version["batch"] != F.col("batch")
    )
    changes_df = history_df.select(
        *keys,
        _latest_part_values(previous_versions),
        _latest_part_values(F.col("seen")),
    ).toDF(*keys, *_BEFORE_AFTER_COLS)
    changes_df = changes_df.where(F.col("before") != F.col("after"))
    return changes_df.withColumns(
        {name: F.map_from_entries(name) for name in _BEFORE_AFTER_COLS}
    )


def _latest_part_values(versions: Column) -> Column:
    """Return (part, value) for the latest version of each part, sorted by part."""

    def get_latest_entry(part: Column) -> Column:
        latest = F.array_max(
            F.filter(versions, lambda version: version["part"] == part)
        )
        return F.struct(part.alias("part"), latest["value"].alias("value"))

    return F.transform(
        F.sort_array(F.array_distinct(versions["part"])), get_latest_entry
    )


def track_session_changes(reviews_df: DataFrame, gap: timedelta) -> DataFrame:
    """Emit (user_id, first_at, last_at, review_count, star_sum, removed) per changed session.

    A session is a user's sequence of reviews with no inactivity longer than `gap`. It is marked
    `removed` when it no longer starts at `first_at`. A user's state has one entry per session, so
    its size is bounded by the time span of their reviews, regardless of the review count.
    """
    gap_micros = to_microseconds(gap)

    def pre_aggregate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Reviews in the same gap-sized time bucket always belong to the same session.
        for batch in batches:
            buckets = batch.groupby(
                ["user_id", (batch["moment"] // gap_micros).rename("slot")]
            )
            partials = buckets.agg(
                {"moment": ["min", "max"], "stars": ["count", "sum"]}
            )
            yield partials.set_axis(_SESSION_COLS, axis=1).droplevel(
                "slot"
            ).reset_index()

    def merge_sessions(new_rows: list[tuple], state: GroupState) -> list[Sequence]:
        existing = (
            {tuple(session) for session in state.get[0]} if state.exists else set()
        )
        partials = [(*row[:-1], float(row[-1])) for row in new_rows]
        sessions = []
        for start, end, count, stars in sorted([*existing, *partials]):
            if sessions and start - sessions[-1][1] <= gap_micros:
                start, prev_end, prev_count, prev_stars = sessions.pop()
                end = max(end, prev_end)
                count = prev_count + count
                stars = prev_stars + stars
            sessions.append((start, end, count, stars))
        state.update((sessions,))
        starts = {session[0] for session in sessions}
        upserts = [(*session, False) for session in sessions if session not in existing]
        return upserts + [
            (*session, True) for session in existing if session[0] not in starts
        ]

    session_schema = (
        "first_at bigint, last_at bigint, review_count bigint, star_sum double"
    )
    df = reviews_df.select(
        "user_id", F.unix_micros("changed_at").alias("moment"), "stars"
    )
    changes_df = _apply_with_state(
        df.mapInPandas(pre_aggregate, f"user_id string, {session_schema}"),
        ["user_id"],
        merge_sessions,
        f"{session_schema}, removed boolean",
        f"sessions array<struct<{session_schema}>>",
        "update",
    )
    return changes_df.withColumns(
        {name: F.timestamp_micros(name) for name in _SESSION_COLS[:2]}
    )


def _apply_with_state(
    df: DataFrame,
    keys: list[str],
    update_fn: Callable[[list[tuple], GroupState], list[Sequence]],
    result_schema: str,
    state_schema: str,
    output_mode: str,
) -> DataFrame:
    """Apply `update_fn` to each key's non-key columns and state, returning results with the key.

    Spark builds a pandas Series for every key and column, which costs far more than `update_fn`.
    To limit this overhead, the key, the non-key columns and each result are each serialized as one
    JSON string. Non-finite numbers therefore reach `update_fn` as strings.
    """
    fields = StructType.fromDDL(result_schema).names
    output_cols = pd.Index(["change"])

    def process_group(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        json_rows = (text for batch in batches for text in batch["row"].tolist())
        if results := update_fn(
            [tuple(json.loads(text).values()) for text in json_rows], state
        ):
            changes = [
                json.loads(key[0]) | dict(zip(fields, row, strict=True))
                for row in results
            ]
            serialized = np.array([[json.dumps(change)] for change in changes], object)
            yield pd.DataFrame(serialized, columns=output_cols, dtype=object)

    def as_json(columns: list[str]) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    output_schema = f"{df.select(keys).schema.toDDL()}, {result_schema}"
    return (
        df.select(
            as_json(keys).alias("key"), as_json(df.drop(*keys).columns).alias("row")
        )
        .groupBy("key")
        .applyInPandasWithState(
            process_group,
            "change string",
            state_schema,
            output_mode,
            GroupStateTimeout.NoTimeout,
        )
        .select(F.inline(F.array(F.from_json("change", output_schema))))
    )
