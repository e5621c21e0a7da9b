"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share of the mixture exceeds its share of the corpus, and
downsampled if it is lower. Both happen in one step: each document's copy count is sampled from a
Poisson distribution whose mean is its source's repetition rate. Sampling applies the inverse CDF to
a hash of the document, so a retried task produces the same copies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.llm.columns import pack_row, utf8_size
from kithstar.llm.distributions import poisson_upper_bound, poisson_quantile
from kithstar.operators.ranking import index_bucket
from kithstar.operators.skew import skew_join, with_preceding_aggregates
from kithstar.sources.scratch import materialize, save

Weights = Mapping[str | None, float]

PARTITION_BYTES = 128 << 20
# Maximum number of rows that a task generates from a single input row.
FAN_OUT = 64


def repetition_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return (source, size, target_share, rate), where `rate` is the mean copies per document.

    Sizes and shares are measured in UTF-8 bytes of text, and the mixture is `epochs` times the size
    of the corpus. Shares are proportional to `weights`, where missing sources default to 0. Without
    weights they are proportional to size ** (1 / temperature), so a temperature above 1 favours
    small sources.

    Null is treated as a regular source. A source with no text gets a zero share, and the remaining
    weights are renormalized.
    """
    weight_values = list((weights or {}).values())
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *weight_values]
    ):
        raise ValueError(
            "Weights and epochs must be finite and not negative, temperature positive"
        )
    size = F.col("size")
    weight = (
        F.pow(size, 1 / temperature) if weights is None else _source_weight(weights)
    )
    doc_sizes = docs.select(
        F.col(source).alias("source"), utf8_size(text).alias("size")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum(size).alias("size"))
    sources = save(
        source_sizes.withColumn("weight", F.when(size > 0, weight).otherwise(0.0)),
        size=F.sum(size),
        weight=F.sum("weight"),
    )
    share = F.col("weight") / (sources.metrics["weight"] or 1.0)
    rate = F.when(size > 0, share * epochs * sources.metrics["size"] / size).otherwise(
        0.0
    )
    return sources.frame.select(
        "source", size, share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    temperature: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    partition_bytes: int = PARTITION_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Resample documents to the target mixture and return them in a global random order.

    See `repetition_rates` for the targets. Adds `copy`, a zero-based index, and `shuffle_key`, a
    number in [0, 1) by which the result is sorted. Input columns with these names are replaced.

    Copies are shuffled once by their random key, so a dominant source causes no skew. A document
    that may get more than `fan_out` copies is first split into blocks and repartitioned, so that
    its copies are generated across many tasks. The partition count starts from the session's
    setting and is increased until the expected text per partition is at most `partition_bytes`.
    Neither `fan_out` nor `partition_bytes` affects the result.

    Sampling depends on the seed, id and text; null ids and null or empty texts are sampled like any
    other. Rows in the same source with identical id and text are numbered and sampled
    independently, so even heavily duplicated rows meet their target and are spread across all
    partitions. Empty input produces empty output.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    source_rates = repetition_rates(docs, weights, temperature, epochs, source, text)
    rates = save(
        source_rates.filter(F.col("rate") > 0).select(
            _source_key("source"), "rate", "size"
        ),
        mixed_bytes=F.sum(F.col("rate") * F.col("size")),
        most_copies=F.max(poisson_upper_bound(F.col("rate"))),
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((rates.metrics["mixed_bytes"] or 0) / partition_bytes),
    )
    rows = docs.select(
        pack_row(docs, "copy", "shuffle_key"),
        _source_key(source),
        F.xxhash64(doc_id).alias("id_hash"),
        F.xxhash64(F.lit(seed), doc_id, text).alias("draw"),
    )
    rows_with_rates = skew_join(
        _resolve_draw_collisions(rows), rates.join_side, "source_key"
    )
    within_fan_out = poisson_upper_bound(F.col("rate")) <= fan_out
    copies = _copies(
        rows_with_rates.filter(within_fan_out), fan_out, fan_out, partitions
    )
    if (max_copies := rates.metrics["most_copies"] or 0) > fan_out:
        copies = copies.union(
            _copies(
                rows_with_rates.filter(~within_fan_out), max_copies, fan_out, partitions
            )
        )
    shuffle_key = _hash_to_uniform(F.xxhash64("draw", "copy")).alias("shuffle_key")
    return (
        copies.select("row.*", "copy", shuffle_key)
        .repartitionById(
            partitions, F.floor(F.col("shuffle_key") * partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def _copies(rated: DataFrame, most: int, fan_out: int, partitions: int) -> DataFrame:
    """Return (row, draw, copy) for every sampled copy, assuming at most `most` copies per row.

    Each intermediate row represents a block of copies starting at index `copy`. Each step explodes
    it into at most `fan_out` smaller blocks and repartitions them, until each block is one copy.
    """
    num_copies = poisson_quantile(_hash_to_uniform(F.col("draw")), F.col("rate"))
    blocks = rated.select(
        "row", "draw", F.lit(0).cast("long").alias("copy"), num_copies.alias("end")
    )
    block_size = 1
    start = F.col("copy")
    end = F.col("end")
    while block_size * fan_out < most:
        block_size *= fan_out
    while block_size:
        block_starts = F.when(
            start < end, F.sequence(start, end - 1, F.lit(block_size))
        )
        blocks = blocks.withColumn("copy", F.explode(block_starts))
        if block_size > 1:
            blocks = blocks.withColumn("end", F.least(start + block_size, end))
            blocks = blocks.repartition(partitions, "draw", "copy")
        block_size //= fan_out
    return blocks.drop("end")


def _resolve_draw_collisions(rows: DataFrame) -> DataFrame:
    """Rehash `draw` for every row that collides with an earlier row from the same source.

    Only id hashes are counted, and only rows with a duplicate id are numbered. Their order is
    materialized first so that the numbering is deterministic across task retries.
    """
    duplicate_ids = save(
        rows.groupBy("id_hash").count().filter(F.col("count") > 1).select("id_hash")
    )
    if not duplicate_ids.rows:
        return rows
    duplicate_rows = skew_join(rows, duplicate_ids.join_side, "id_hash", "left_semi")
    indexed = materialize(
        duplicate_rows.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_preceding_aggregates(
        indexed,
        ["source_key", "draw"],
        index_bucket("serial"),
        ["serial"],
        before=(F.sum, F.lit(1)),
    )
    salted_draw = F.when(F.isnull("before"), F.col("draw")).otherwise(
        F.xxhash64("draw", "before")
    )
    unique_rows = skew_join(rows, duplicate_ids.join_side, "id_hash", "left_anti")
    return unique_rows.union(
        numbered.withColumn("draw", salted_draw).select(rows.columns)
    )


def _source_weight(weights: Weights) -> Column:
    source_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = F.lit(list(source_weights)).cast("array<string>")
    weight_map = F.map_from_arrays(
        names, F.lit(list(source_weights.values())).cast("array<double>")
    )
    weight_col = F.coalesce(
        F.try_element_at(weight_map, F.col("source").cast("string")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(weight_col)


def _source_key(source: str) -> Column:
    """Build a fixed-width join key, so the number of sources bounds the size of the rate table."""
    return F.unhex(F.md5(F.col(source).cast("string"))).alias("source_key")


def _hash_to_uniform(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 12) / float(1 << 52)
