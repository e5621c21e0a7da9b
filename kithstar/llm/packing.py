"""Best-fit packing of documents into training sequences of several permitted lengths.

A document is split into chunks only if it exceeds the longest sequence. Chunks are packed longest
first, each into the open sequence, of any length, with the tightest fit. If none has room, a new
sequence is opened at the length with the lowest cost per token. Finally, every sequence is shrunk
to the cheapest length that holds its contents. Sorting by length would undo any earlier shuffle, so
sequences are numbered in a seeded random order, and duplicate chunks go to different sequences.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kithstar.llm.tokens import token_count, token_ids
from kithstar.operators.skew import skew_join
from kithstar.sources.scratch import save

# Training cost of a sequence of each permitted length, in units of one token's compute: a fixed
# overhead, a linear term for the tokens, and a quadratic term for attention.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}
POOL_SIZE = 20_000

_PLACEMENT_COLUMNS = ["sequence_id", "capacity", "filled", "offset"]
_LONGEST_FIRST = [
    ("length", "descending"),
    ("draw", "ascending"),
    ("copy", "ascending"),
]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
# A sequence id is its pool id, followed by this many bits for its position in the pool.
_POSITION_BITS = 32


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    pool_size: int = POOL_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Pack documents by token count, separating duplicates; see `pack_lengths` and `token_ids`.

    Documents are keyed by `doc_id` and `text_hash`. Each ends in an end-of-text token, so a null or
    empty text counts as one token. Only keys and token counts are shuffled, never the texts.
    """
    lengths = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        token_count(docs.sparkSession, text, vocabulary).alias("n_tokens"),
    )
    return pack_lengths(
        lengths, _DOCUMENT_KEY, "n_tokens", costs, pool_size, seed, copies_apart=True
    )


def pack_lengths(
    items: DataFrame,
    keys: Sequence[str],
    length: str,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_size: int = POOL_SIZE,
    seed: int = 0,
    copies_apart: bool = False,
) -> DataFrame:
    """Return one row per chunk: (sequence_id, capacity, filled, offset, *keys, copy, start, length).

    A chunk covers `length` tokens of its item from `start`, and is placed at `offset` in a sequence
    that uses `filled` of its `capacity` tokens. `costs` gives the cost of each permitted capacity.

    Chunks are hash-partitioned into pools of about `pool_size`, which are packed independently; each
    pool wastes about one sequence. Sorting by `sequence_id` gives a random training order, which
    depends on the seed and not on how the input is partitioned.

    Duplicate rows are all packed, numbered by `copy` and spread over the pools. With `copies_apart`
    no sequence contains a chunk twice, which adds padding once a chunk has more copies than there
    are sequences with room. Keys may be null, and length ties are broken by a seeded hash. Items with
    a null or non-positive length are dropped. Other columns are ignored; empty input gives no rows.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "At least one length is needed, and lengths and costs must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    total = F.col("total")
    copies = F.col("copies")
    start = F.col("start")
    item_lengths = items.select(
        F.struct(*keys).alias("key"), F.col(length).cast("long").alias("total")
    )
    distinct = save(
        item_lengths.groupBy("key", total)
        .agg(F.count_if(total > 0).alias("copies"))
        .filter(copies > 0),
        pieces=F.sum(copies * F.ceil(total / max_length)),
    )
    num_pools = max(1, math.ceil((distinct.metrics["pieces"] or 0) / pool_size))

    # Assign copies to pools round-robin. Shuffle one row per pool and explode the copies afterwards.
    chunk_hash = F.xxhash64(F.lit(seed).cast("long"), "key", total, start)
    step = F.lit(max_length)
    chunks = (
        distinct.frame.withColumn(
            "start", F.explode(F.sequence(F.lit(0), total - 1, step))
        )
        .withColumn(
            "turn",
            F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(num_pools)) - 1)),
        )
        .withColumn(
            "pool", (F.pmod(chunk_hash, F.lit(num_pools)) + F.col("turn")) % num_pools
        )
        .repartition("pool")
        .withColumn("copy", F.explode(F.sequence("turn", copies - 1, F.lit(num_pools))))
        .select(
            "pool",
            "key",
            "copy",
            total,
            start,
            F.least(total - start, step).alias("length"),
        )
        .withColumns({"draw": chunk_hash, "copy_draw": F.xxhash64(chunk_hash, "copy")})
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(_LONGEST_FIRST)
        hashes = pool["draw"].to_numpy()
        duplicate_mask = np.r_[False, hashes[1:] == hashes[:-1]] & copies_apart
        bins, offsets, capacities, loads = pack_best_fit(
            pool["length"].to_pylist(), costs, duplicate_mask
        )
        # Order sequences by the seeded hash of their first chunk.
        positions = np.argsort(np.argsort(pool["copy_draw"].to_numpy()[offsets == 0]))
        ids = (pool["pool"][0].as_py() << _POSITION_BITS) + positions[bins]
        for name, values in zip(
            _PLACEMENT_COLUMNS, (ids, capacities[bins], loads[bins], offsets)
        ):
            pool = pool.append_column(name, pa.array(values, pa.int64()))
        return pool.take(np.lexsort((offsets, ids)))

    schema = StructType(
        [
            *chunks.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    placements = chunks.groupBy("pool").applyInArrow(pack_pool, schema)
    return placements.select(*_PLACEMENT_COLUMNS, "key.*", "copy", "start", "length")


def fill_sequences(
    placements: DataFrame,
    docs: DataFrame,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Turn the result of `pack_documents` into (sequence_id, capacity, token_ids, piece_offsets).

    Token ids are not padded. `piece_offsets` marks the start of each chunk, for the attention mask.
    Duplicate documents are tokenized only once. Each pool's sequences are contiguous and sorted in
    the output, so files can be read sequentially.
    """
    texts = docs.select(F.col(doc_id), F.xxhash64(text), F.col(text)).toDF(
        *_DOCUMENT_KEY, "text"
    )
    ids = token_ids(docs.sparkSession, "text", vocabulary).alias("ids")
    chunk = F.struct(
        "offset", F.slice("ids", F.col("start") + 1, F.col("length")).alias("ids")
    )
    pool = F.shiftright("sequence_id", _POSITION_BITS).alias("pool")
    return (
        skew_join(
            placements,
            texts.dropDuplicates(_DOCUMENT_KEY).select(*_DOCUMENT_KEY, ids),
            _DOCUMENT_KEY,
        )
        .select(pool, "sequence_id", "capacity", chunk.alias("piece"))
        .repartition("pool")
        .groupBy("pool", "sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .sortWithinPartitions("pool", "sequence_id")
        .select(
            "sequence_id",
            "capacity",
            F.flatten("pieces.ids").alias("token_ids"),
            F.col("pieces.offset").alias("piece_offsets"),
        )
    )


def pack_best_fit(
    lengths: Sequence[int],
    costs: Mapping[int, float],
    duplicate_mask: Iterable[bool] | None = None,
) -> tuple[np.ndarray, ...]:
    """Pack one pool in order; return each chunk's bin and offset, and each bin's capacity and load.

    `duplicate_mask` flags chunks that duplicate the previous one. Duplicates never share a bin.
    """
    sizes = sorted(costs)
    fitting_sizes = [sizes[i:] for i in range(len(sizes))]
    initial_sizes = [
        min(options, key=lambda size: costs[size] / size) for options in fitting_sizes
    ]
    final_sizes = np.array([min(options, key=costs.get) for options in fitting_sizes])

    bins, offsets, loads = [], [], []
    gaps = []
    bins_by_gap = defaultdict(list)
    excluded_bins = []
    for length, is_duplicate in zip(
        lengths, repeat(False) if duplicate_mask is None else duplicate_mask
    ):
        while excluded_bins and not is_duplicate:
            bin_id, gap = excluded_bins.pop()
            if not bins_by_gap[gap]:
                insort(gaps, gap)
            bins_by_gap[gap].append(bin_id)
        best_fit_idx = bisect_left(gaps, length)
        if best_fit_idx == len(gaps):
            bin_id = len(loads)
            gap = initial_sizes[bisect_left(sizes, length)]
            loads.append(0)
        else:
            gap = gaps[best_fit_idx]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[best_fit_idx]
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        excluded_bins.append((bin_id, gap - length))
    capacities = final_sizes[np.searchsorted(sizes, loads)]
    return np.array(bins), np.array(offsets), capacities, np.array(loads)
