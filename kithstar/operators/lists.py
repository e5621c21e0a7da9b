"""One set of entries per owner, sharded into arrays of bounded length.

Arrays make the common case cheap: two short lists are joined into one row and intersected there,
instead of shuffling a row per entry. The list of a hub (hot key) is too large to fit in a row or to
replicate per friend, so it is hash-partitioned into small shards. Each entry on the other side of a
pair then probes the one shard that could contain it, so the cost scales with the shorter list.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.operators.skew import find_hot_keys, skew_join
from kithstar.session import broadcast_rows, get_hub_threshold
from kithstar.sources.scratch import materialize

# The target shard size is the hub threshold divided by this factor.
_SHARDS_PER_HUB_SIZE = 16

# A row joined to a hub's full list is replicated across at most this many salted join keys.
_MAX_SALTS = 1024


@dataclass(frozen=True)
class ShardedLists:
    """Per-owner sets of entries, with large sets split into shards.

    `shards` has columns (_owner, _shard, entries); `hubs` has (_owner, _shards), or is None.
    """

    shards: DataFrame
    hubs: DataFrame | None

    @classmethod
    def build(cls, df: DataFrame, owner_col: str, entry_col: Column | str) -> Self:
        """Build deduplicated lists from non-null (owner, entry) rows. `df` is read twice."""
        entries = df.select(owner_col, entry_col).toDF("_owner", "_entry")
        hubs = find_hot_keys(entries, "_owner")
        if hubs is not None:
            shard_size = max(
                1, get_hub_threshold(df.sparkSession) // _SHARDS_PER_HUB_SIZE
            )
            hubs = hubs.select(
                "_owner", F.ceil(F.col("size") / shard_size).alias("_shards")
            )
        shard_id = F.lit(0) if hubs is None else hash_bucket(F.col("_shards"), "_entry")
        shards = (
            _with_shard_count(entries, hubs, "_owner", "_shards")
            .groupBy("_owner", shard_id.cast("long").alias("_shard"))
            .agg(F.collect_set("_entry").alias("entries"))
        )
        return cls(shards, hubs)

    def stored(self) -> Self:
        """Return a copy with the shards materialized for reuse."""
        return replace(self, shards=materialize(self.shards))

    def attach(self, df: DataFrame, owner_col: str, how: str = "inner") -> DataFrame:
        """Join each row to every shard of its owner's list, adding the shard as `entries`."""
        shards = self.shards.withColumnRenamed("_owner", owner_col)
        if self.hubs is None:
            return skew_join(df, shards.drop("_shard"), owner_col, how)
        salts = F.sequence(F.lit(0), F.least("_shards", F.lit(_MAX_SALTS)) - 1)
        salted_rows = _with_shard_count(df, self.hubs, owner_col, "_shards").select(
            *df.columns, F.explode(salts).alias("_lane")
        )
        salted_shards = shards.select(
            owner_col, (F.col("_shard") % _MAX_SALTS).alias("_lane"), "entries"
        )
        return skew_join(salted_rows, salted_shards, [owner_col, "_lane"], how).drop(
            "_lane"
        )

    def expand(self, df: DataFrame, owner_col: str, name: str) -> DataFrame:
        """Explode each row into one row per entry of its owner's list, with the entry as `name`."""
        return self.attach(df, owner_col).select(
            *df.columns, F.explode("entries").alias(name)
        )

    def fan_out(
        self, df: DataFrame, owner_col: str, name: str, row_count: int
    ) -> DataFrame:
        """Like `expand`, but broadcast `df` if it is small, to avoid shuffling stored lists."""
        if row_count > broadcast_rows(df.sparkSession):
            return self.expand(df, owner_col, name)
        joined = self.shards.withColumnRenamed("_owner", owner_col).join(
            F.broadcast(df), owner_col
        )
        return joined.select(*df.columns, F.explode("entries").alias(name))

    def listing(self, df: DataFrame, owner_col: str, entry_col: str) -> DataFrame:
        """Filter to rows whose entry is in their owner's list. Each row probes only one shard."""
        with_counts = _with_shard_count(df, self.hubs, owner_col, "_shards")
        probes = with_counts.withColumn(
            "_shard", hash_bucket(F.col("_shards"), entry_col)
        )
        shards = self.shards.withColumnRenamed("_owner", owner_col)
        joined = skew_join(probes, shards, [owner_col, "_shard"])
        return joined.filter(F.array_contains("entries", F.col(entry_col))).select(
            *df.columns
        )

    def shared_entries(
        self, pairs: DataFrame, owner_cols: list[str], name: str
    ) -> DataFrame:
        """Explode each pair into one row per entry common to both owners' lists, as `name`."""
        overlaps = self._overlaps(pairs, *owner_cols)
        # With a plain explode, Spark adds a non-empty filter and would intersect three times.
        entries = overlaps.select(
            *pairs.columns, F.explode_outer("_shared").alias(name)
        )
        return entries.filter(F.isnotnull(name))

    def shared_count(
        self, pairs: DataFrame, owner_cols: list[str], name: str
    ) -> DataFrame:
        """Add the intersection size of both owners' lists as `name`. Pairs must be distinct."""
        size = F.coalesce(F.array_size("_shared"), F.lit(0)).cast("long")
        overlaps = self._overlaps(pairs, *owner_cols)
        if self.hubs is None:
            return overlaps.select(*pairs.columns, size.alias(name))
        return overlaps.groupBy(*pairs.columns).agg(F.sum(size).alias(name))

    def shared_list(
        self, pairs: DataFrame, owner_cols: list[str], name: str
    ) -> DataFrame:
        """Add the sorted intersection of both owners' lists as `name`. Pairs must be distinct."""
        overlaps = self._overlaps(pairs, *owner_cols)
        if self.hubs is not None:
            partials = F.collect_list(
                F.when(F.array_size("_shared") > 0, F.col("_shared"))
            )
            overlaps = overlaps.groupBy(*pairs.columns).agg(
                F.flatten(partials).alias("_shared")
            )
        intersection = F.sort_array(F.coalesce("_shared", F.array()))
        return overlaps.select(*pairs.columns, intersection.alias(name))

    def _overlaps(self, pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
        """Return each pair's intersection, split across one or more nullable `_shared` arrays."""
        if self.hubs is None:
            probes = self.attach(pairs, first_col, "left").withColumnRenamed(
                "entries", "_probe"
            )
            joined = self.attach(probes, second_col, "left")
        else:
            probes = self._probes(pairs, first_col, second_col)
            joined = skew_join(probes, self.shards, ["_owner", "_shard"], "left")
        return joined.select(
            *pairs.columns, F.array_intersect("entries", "_probe").alias("_shared")
        )

    def _probes(self, pairs: DataFrame, first_col: str, second_col: str) -> DataFrame:
        """Key each pair's shorter list by the longer list's shards, exploding it to probe a hub."""
        with_counts = _with_shard_count(pairs, self.hubs, first_col, "_first_shards")
        with_counts = _with_shard_count(
            with_counts, self.hubs, second_col, "_second_shards"
        )
        should_swap = F.col("_first_shards") > F.col("_second_shards")
        oriented = with_counts.select(
            *pairs.columns,
            F.when(should_swap, F.col(second_col))
            .otherwise(F.col(first_col))
            .alias("_shorter"),
            F.when(should_swap, F.col(first_col))
            .otherwise(F.col(second_col))
            .alias("_longer"),
            F.greatest("_first_shards", "_second_shards").alias("_longer_shards"),
        )
        shorter_lists = self.attach(oriented, "_shorter", "left")
        return explode_entries_where(shorter_lists, F.col("_longer_shards") > 1).select(
            *pairs.columns,
            F.col("_longer").alias("_owner"),
            hash_bucket(F.col("_longer_shards"), F.get("entries", 0)).alias("_shard"),
            F.col("entries").alias("_probe"),
        )


def explode_entries_where(df: DataFrame, condition: Column) -> DataFrame:
    """Explode `entries` into single-element arrays for rows that match the condition."""
    exploded = df.withColumn(
        "_single", F.explode_outer(F.when(condition, F.col("entries")))
    )
    entries = F.when(F.isnull("_single"), F.col("entries")).otherwise(
        F.array("_single")
    )
    return exploded.withColumn("entries", entries).drop("_single")


def _with_shard_count(
    df: DataFrame, hubs: DataFrame | None, owner_col: str, name: str
) -> DataFrame:
    if hubs is None:
        return df.withColumn(name, F.lit(1))
    joined = skew_join(df, hubs.toDF(owner_col, name), owner_col, "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(1)))
