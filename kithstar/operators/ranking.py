"""Ordering and top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithstar.functions.numbers import hash_bucket
from kithstar.operators.skew import with_preceding_aggregates
from kithstar.sources.scratch import ScratchTable, save

DEFAULT_K = 10

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024

Order = Sequence[Column | str]


def order_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys` in ascending order, keeping duplicates.

    The remaining columns break ties, making the output deterministic. Identical rows are ordered
    by input partition id, so the range partitioner can split any number of duplicates.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    return df.orderBy(*keys, *non_key_columns, F.spark_partition_id())


def add_global_index(df: DataFrame, order: Order, name: str) -> ScratchTable:
    """Add a consecutive zero-based index `name` in a total order, without a single-task sort."""
    # A total order keeps row positions deterministic across task retries.
    position = F.monotonically_increasing_id().alias(name)
    sparse = save(df.orderBy(*order).select(position, "*"), last=F.max(name))
    if not sparse.rows or sparse.metrics["last"] == sparse.rows - 1:
        return sparse
    # The ids have gaps between partitions; counting the preceding rows makes them consecutive.
    dense = with_preceding_aggregates(
        sparse.frame, [], index_bucket(name), [name], _before=(F.sum, F.lit(1))
    )
    return save(
        dense.select(F.zeroifnull("_before").alias(name), *df.columns), replacing=sparse
    )


def index_bucket(name: str) -> Column:
    """Bucket an `add_global_index` column into ranges of at most 2^20 values for running totals."""
    return F.shiftright(name, 20)


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top k rows, ranked from 1 in `place`. Each task emits at most k rows."""
    rank = F.row_number().over(Window.orderBy(*order)).alias("place")
    return df.orderBy(*order).limit(k).select(rank, "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1 in `place`.

    Spark limits each group to k rows per task before the shuffle, so a huge group never lands in
    one partition. That only applies to small k; above the threshold, a salted first pass does it.
    """
    non_key_columns = [column for column in df.columns if column not in keys]
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = _filter_top_ranked(
            df, [*keys, hash_bucket(_NUM_SALTS, *non_key_columns)], order, k
        )
    return _filter_top_ranked(df, keys, order, k).select(
        *keys, "place", *non_key_columns
    )


def _filter_top_ranked(df: DataFrame, keys: Order, order: Order, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
