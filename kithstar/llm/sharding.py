"""Sharding by minimax contiguous partitioning.

Rows that must be co-located form a group, and groups are ordered by a hash of their key. That order
is split into contiguous shards so as to minimize the largest shard: a binary search finds the
smallest capacity at which greedy packing fits every group.

The search runs on the total sizes of hash ranges, never on the full list of groups. Assuming that a
multi-group range can be split anywhere gives a lower bound on the capacity. Spark then subdivides
only the ranges that contain a shard boundary. Once every boundary lies between groups, the bound is
tight and the capacity is exactly optimal. Rows are processed only by built-in Spark functions.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.llm.columns import pack_row
from kithstar.operators.skew import with_preceding_aggregates
from kithstar.sources.scratch import save, scratch_scope

_POSITION_BITS = 60
# Each pass splits a range into at most 2 ** 10 subranges.
_STEP_BITS = 10
# Slots are numbered in chunks of at most about 2 ** 20 rows.
_RUN_BITS = 20


class _PositionRange(NamedTuple):
    """The groups at hash positions `first` to `last`, which differ only in the low `free_bits`."""

    first: int
    last: int
    size: int
    free_bits: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: str,
    group_col: str,
    id_col: str = "doc_id",
    tolerance: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` ID and `slot`, a consecutive zero-based row number per shard.

    Rows with equal `group_col` share a shard. The largest shard by total `size` is minimal among
    contiguous partitions; for thousands of shards, set a `tolerance` such as 0.01 to save passes.
    Shards are balanced within that capacity, and are empty only if there are too few groups. Slots
    are ordered by a hash of `id_col`, so a very large group is numbered by many tasks.

    Null keys form one group, a null or negative size counts as 0, and duplicate rows and null IDs
    each get a slot. Existing `shard` and `slot` columns are replaced. Empty input returns no rows.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("There must be at least one shard, and no negative tolerance")
    keyed = rows.select(
        pack_row(rows, "shard", "slot"),
        group_position(F.col(group_col)).alias("position"),
        F.greatest(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(id_col, group_col).alias("draw"),
    )
    with scratch_scope(rows.sparkSession):
        sizes = save(keyed.select("position", "size"))
        starts = _find_shard_boundaries(sizes.frame, shards, tolerance)

    chunk_bits = max(4, sizes.rows.bit_length() - _RUN_BITS)
    numbered = with_preceding_aggregates(
        keyed.withColumn(
            "shard", _lookup_shard(F.col("position"), starts, 0, len(starts))
        ),
        ["shard"],
        F.shiftright("draw", 64 - chunk_bits),
        ["draw", "size"],
        before=(F.sum, F.lit(1)),
    )
    return numbered.select("row.*", "shard", F.zeroifnull("before").alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by `shard` and `part`, and sorted by `slot`.

    A part holds `rows_per_file` consecutive slots, so a large shard is written by many tasks. An
    existing `part` column is preserved, and the partition column takes the first unused `part_N`.
    """
    existing_names = {name.lower() for name in sharded.columns}
    candidates = ["part", *(f"part_{i + 1}" for i in range(len(existing_names)))]
    part_col = next(name for name in candidates if name not in existing_names)
    parts = sharded.withColumn(part_col, F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", part_col).sortWithinPartitions(
        "shard", part_col, "slot"
    )
    ordered.write.partitionBy("shard", part_col).parquet(path)


def group_position(group_key: Column) -> Column:
    """Hash a group key to its position in the sharding order."""
    return F.shiftrightunsigned(F.xxhash64(group_key), 64 - _POSITION_BITS)


def _find_shard_boundaries(
    sizes: DataFrame, shards: int, tolerance: float
) -> list[int]:
    """Return the start position of every shard after shard 0."""
    ranges = _break_up(sizes, [_PositionRange(0, 0, 0, _POSITION_BITS)])
    while ranges:
        offsets = [0, *accumulate(r.size for r in ranges)]
        splittable = {i for i, r in enumerate(ranges) if r.first != r.last}
        lower_bound = _min_feasible_capacity(offsets, splittable, shards)
        capacity = _min_feasible_capacity(offsets, set(), shards)
        if capacity - lower_bound > lower_bound * tolerance:
            boundary_indices = [
                bisect_right(offsets, end) - 1
                for end in _greedy_boundaries(offsets, splittable, shards, lower_bound)
            ]
            # Boundaries shift slightly as the lower bound rises, so split adjacent ranges too.
            to_split = {
                i + delta for i in boundary_indices for delta in (-1, 0, 1)
            } & splittable
        elif splittable and len(ranges) < shards:
            to_split = splittable
        else:
            return [
                ranges[i].first for i in _balanced_boundaries(offsets, shards, capacity)
            ]
        unchanged = [r for i, r in enumerate(ranges) if i not in to_split]
        ranges = sorted(unchanged + _break_up(sizes, [ranges[i] for i in to_split]))
    return []


def _break_up(
    sizes: DataFrame, ranges: Iterable[_PositionRange]
) -> list[_PositionRange]:
    """Return the sorted non-empty subranges: at most 1024 per range, regardless of data size."""
    prefixes_by_bits = defaultdict(list)
    for r in ranges:
        prefixes_by_bits[r.free_bits].append(r.first >> r.free_bits)
    position = F.col("position")
    cases = [
        F.when(F.shiftright(position, bits).isin(prefixes), bits - _STEP_BITS)
        for bits, prefixes in prefixes_by_bits.items()
    ]
    subranges = (
        sizes.withColumn("free_bits", F.coalesce(*cases))
        .filter(F.isnotnull("free_bits"))
        .groupBy("free_bits", F.expr("shiftright(position, free_bits)"))
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            F.sum("size").alias("size"),
        )
    )
    return sorted(
        _PositionRange(*row)
        for row in subranges.select(*_PositionRange._fields).collect()
    )


def _greedy_boundaries(
    offsets: list[int], splittable: set[int], shards: int, capacity: int
) -> list[int]:
    """Return the cumulative size at the end of each shard under greedy packing."""
    ends = [0]
    for _ in range(shards):
        max_end = ends[-1] + capacity
        index = bisect_right(offsets, max_end) - 1
        ends.append(max_end if index in splittable else offsets[index])
    return ends[1:]


def _min_feasible_capacity(
    offsets: list[int], splittable: set[int], shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return (
            _greedy_boundaries(offsets, splittable, shards, capacity)[-1] == offsets[-1]
        )

    return bisect_left(range(offsets[-1] + 1), True, key=is_feasible)


def _balanced_boundaries(offsets: list[int], shards: int, capacity: int) -> list[int]:
    """Choose each boundary to divide the remaining size as evenly as the capacity allows."""
    num_ranges = len(offsets) - 1
    shards = min(shards, num_ranges)
    # With n shards remaining, a boundary before earliest[n] would put them over capacity.
    earliest = [num_ranges]
    for _ in range(shards - 1):
        earliest.append(bisect_left(offsets, offsets[earliest[-1]] - capacity))
    boundaries = [0]
    for remaining in range(shards - 1, 0, -1):
        assigned_size = offsets[boundaries[-1]]
        target = assigned_size + (offsets[-1] - assigned_size) // (remaining + 1)
        upper_index = max(1, bisect_left(offsets, target))
        nearest = min(
            upper_index - 1, upper_index, key=lambda i: abs(offsets[i] - target)
        )
        latest = min(
            bisect_right(offsets, assigned_size + capacity) - 1, num_ranges - remaining
        )
        boundaries.append(
            min(max(nearest, earliest[remaining], boundaries[-1] + 1), latest)
        )
    return boundaries[1:]


def _lookup_shard(position: Column, starts: list[int], low: int, high: int) -> Column:
    """Build a binary search expression for the shard ID, known to be between `low` and `high`."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    left = _lookup_shard(position, starts, low, middle)
    right = _lookup_shard(position, starts, middle + 1, high)
    return F.when(position < starts[middle], left).otherwise(right)
