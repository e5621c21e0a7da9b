"""Skew-resistant joins and running totals for data with hot keys."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kithstar.session import get_hub_threshold
from kithstar.sources.scratch import save


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split the left side's hot keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    later step reuses the partitioning. A join to a per-key aggregate, the usual way to look up a
    degree or a mean, does not qualify and sends the hot key through one task. A null-safe
    comparison gives the join its own shuffle, which makes it eligible. `right` must not have null
    keys, unless they are meant to match.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null key occurs in `lookup`.

    The distinct keys are counted first. A small key set is broadcast, so `rows` is only scanned;
    without the count, Spark would shuffle `rows` before discovering that it could broadcast.
    """
    keys = save(lookup.select(key).dropna().distinct())
    return skew_join(rows, keys.join_side, key, "left_semi")


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by replaces an outer join and gets partial aggregation before its
    single shuffle, so hot keys cost nothing extra.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, over a batch DataFrame or the entire history of a stream.

    Spark partially deduplicates batch data before the shuffle, but sends every streaming duplicate
    to the task holding its key's state. Streams are therefore deduplicated map-side first.
    """
    return (
        deduplicate_within_batches(rows, keys) if rows.isStreaming else rows
    ).dropDuplicates(list(keys))


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without a shuffle or state."""
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(groups["_at_min"].combine_chunks())

    return rows.mapInArrow(keep_first_per_key, rows.schema)


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return (key, `size`) for keys with more rows than the hub threshold, or None if there are none.

    The result is ready to join: it has been counted, and has a broadcast hint only if small.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("size"))
    hot_keys = save(
        key_counts.filter(F.col("size") > get_hub_threshold(rows.sparkSession))
    )
    return hot_keys.join_side if hot_keys.rows else None


def flag_keys(
    rows: DataFrame, lookup: DataFrame | None, key: str, flag: str
) -> DataFrame:
    """Add a boolean column `flag` for whether the row's key is in `lookup`, which must have unique keys."""
    if lookup is None:
        return rows.withColumn(flag, F.lit(False))
    joined = skew_join(rows, lookup.select(key, F.lit(True).alias(flag)), key, "left")
    return joined.withColumn(flag, F.col(flag).isNotNull())


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    bucket_expr: Column,
    order: Sequence[Column | str],
    **totals: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows of each row's group.

    Each total is `name=(F.sum, value)`, or the same with `F.min` or `F.max`, and is null for a
    group's first row. A plain window would sort a whole group in one task. Here `bucket_expr`, which
    must be non-decreasing in `order`, splits each group into independently sorted buckets, each
    seeded with one row that aggregates the preceding buckets.
    """
    values = {name: value for name, (_, value) in totals.items()}
    bucketed = rows.withColumns({"_band": bucket_expr, **values})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding)
            for name, (agg_func, _) in totals.items()
        }

    seed_rows = (
        bucketed.groupBy(*keys, "_band")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_band")))
        .withColumn("_carried", F.lit(True))
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(
        F.desc("_carried"), *order
    )
    return (
        union_by_name([bucketed, seed_rows])
        .withColumns(aggregate_preceding(bucket_window))
        .filter(F.isnull("_carried"))
        .drop("_band", "_carried")
    )
