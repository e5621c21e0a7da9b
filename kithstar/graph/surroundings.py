"""HyperLogLog neighbourhood sketches, expanded one hop at a time on a block-partitioned graph.

A sketch is an array of registers, and the union of two is their element-wise maximum. A user d hops
from the highest-degree user, the *centre*, reaches in h hops everyone the centre reaches in h - d.
The centre's sketches therefore give a lower bound, or baseline, for all others, and nodes send only
the registers that exceed it. This is lossless: the result is identical to sending full sketches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import PAIR_COLUMNS
from kithstar.graph.blocks import Arrays, BlockGraph, tell_all
from kithstar.graph.numbering import (
    EDGE_COLUMNS,
    add_reverse_edges,
    find_collision_free_hash,
)
from kithstar.operators import friends
from kithstar.sources.scratch import ScratchTable, materialize, save

# Block sizing weights for an arc and a node that carry a sketch, relative to a plain arc.
_ARC_WEIGHT, _NODE_WEIGHT = 8, 32
_SKETCHES_PER_BATCH = 512


def estimate_pairs_within_hops(
    pairs: ScratchTable, max_hops: int, precision: int
) -> list[int]:
    """Estimate the number of user pairs that the friendships connect in 1 to `max_hops` hops."""
    users = save(
        friends.friend_counts(pairs.frame)
        .groupBy("user_id", "friend_count")
        .agg(*_entry(precision)),
        centre=F.max_by("user_id", "friend_count"),
    )
    hash_id = find_collision_free_hash(users.frame, "user_id")
    distance = F.when(F.col("user_id") == users.metrics["centre"], 0).otherwise(
        max_hops + 1
    )
    nodes = users.frame.withColumns({"node": hash_id("user_id"), "distance": distance})
    arcs = add_reverse_edges(
        pairs.frame.select(*map(hash_id, PAIR_COLUMNS)).toDF(*EDGE_COLUMNS)
    )
    total_weight = _ARC_WEIGHT * 2 * pairs.rows + _NODE_WEIGHT * users.rows
    graph = BlockGraph.build(nodes.drop("user_id", "friend_count"), arcs, total_weight)

    distances = graph.update(None, lambda block, *_: {"distance": block["distance"]})
    for _ in range(max_hops):
        distances = graph.update(
            graph.send(distances, tell_all), _update_centre_distances
        )
    distances = materialize(distances)
    centre_sketches = _centre_sketches(graph, distances, max_hops, precision)

    messages = graph.send(distances, tell_all)
    for hops in range(max_hops + 1):
        messages = graph.exchange(
            messages, partial(_expand_sketches, centre_sketches, hops)
        )
    reach_counts = graph.rows(
        messages,
        lambda _, own, __: {"step": np.arange(max_hops), "others": own["others"]},
        "step bigint, others double",
    )
    totals = (
        reach_counts.groupBy("step")
        .agg(F.round(F.sum("others") / 2).cast("long"))
        .collect()
    )
    return [pairs.rows, *(total for step, total in sorted(totals) if step)]


def _entry(precision: int) -> list[Column]:
    """Extract the `register` and `rank` from Spark's built-in sketch of a single-user group.

    In the DataSketches format, a single entry follows an eight-byte header. It is a little-endian
    word with the rank in the top six bits and the register index in the lowest bits.
    """
    sketch = F.hll_sketch_agg("user_id", precision)
    hex_digits = F.hex(
        F.concat(*(F.substring(sketch, pos, 1) for pos in (12, 11, 10, 9)))
    )
    word = F.conv(hex_digits, 16, 10).cast("long")
    return [
        (word % (1 << precision)).alias("register"),
        F.shiftright(word, 26).alias("rank"),
    ]


def _update_centre_distances(block: Arrays, own: Arrays, heard: Arrays) -> Arrays:
    np.minimum.at(own["distance"], block["dst"], heard["distance"][block["src"]] + 1)
    return own


def _centre_sketches(
    graph: BlockGraph, state: DataFrame, max_hops: int, precision: int
) -> np.ndarray:
    """Return the centre's sketches: row h covers users within h hops, the last row all users."""
    shape = max_hops + 2, 1 << precision

    def compute_max_ranks(block: Arrays, own: Arrays, _: Arrays) -> Arrays:
        ranks = np.zeros(shape, np.int64)
        np.maximum.at(ranks, (own["distance"], block["register"]), block["rank"])
        return {"cell": np.arange(ranks.size), "rank": ranks.ravel()}

    cells = (
        graph.rows(state, compute_max_ranks, "cell bigint, rank bigint")
        .groupBy("cell")
        .max("rank")
    )
    ranks = np.array([rank for _, rank in sorted(cells.collect())], np.uint8)
    return np.maximum.accumulate(ranks.reshape(shape))


def _expand_sketches(
    around_centre: np.ndarray,
    hops: int,
    block: Arrays,
    own: Arrays,
    heard: list[Arrays],
) -> tuple[Arrays, list[Arrays]]:
    """Build the block's sketches for `hops` and the register updates for each neighbouring block.

    `others` accumulates one total per hop: the estimated number of other users reached, summed
    over the block's nodes.
    """
    distance = own["distance"]
    incoming_arcs = _get_incoming_arcs(block, heard)
    sketches = _build_baseline_sketches(around_centre, hops)[distance]
    own_registers = np.arange(len(distance)), block["register"]
    sketches[own_registers] = np.maximum(sketches[own_registers], block["rank"])
    reach_totals = np.zeros(0)
    if hops:
        for message, (src, dst) in zip(heard, incoming_arcs, strict=True):
            received = _decompress_sketches(message, sketches.shape[1])
            for batch in _batch_slices(len(src)):
                _merge_sketches(sketches, dst[batch], received[src[batch]])
        reach_totals = np.append(
            own["others"], np.sum(_estimate_cardinalities(sketches) - 1)
        )

    outgoing_messages = []
    if hops + 2 < len(around_centre):
        baselines = _build_baseline_sketches(around_centre, hops + 1)
        for message, (src, dst) in zip(heard, incoming_arcs, strict=True):
            senders, offsets = np.unique(dst, return_index=True)
            max_distance = np.maximum.reduceat(message["distance"][src], offsets)
            payload = _compress_sketches(sketches, senders, baselines, max_distance)
            outgoing_messages.append(payload | {"distance": distance[senders]})
    return {"distance": distance, "others": reach_totals}, outgoing_messages


def _build_baseline_sketches(around_centre: np.ndarray, hops: int) -> np.ndarray:
    """For each distance from the centre, build the sketch of users reachable via it in `hops`."""
    baselines = np.zeros_like(around_centre)
    baselines[: hops + 1] = around_centre[hops::-1]
    return baselines


def _get_incoming_arcs(
    block: Arrays, heard: list[Arrays]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each sending block's arcs as (indices into its senders, sorted destination nodes)."""
    sizes = [len(message["distance"]) for message in heard]
    src_block = np.repeat(np.arange(len(sizes)), sizes)[block["src"]]
    order = np.argsort(src_block, kind="stable")
    groups = np.split(order, np.searchsorted(src_block[order], range(1, len(sizes))))
    offsets = np.cumsum(sizes) - sizes
    return [
        (block["src"][g] - offset, block["dst"][g])
        for g, offset in zip(groups, offsets, strict=True)
    ]


def _merge_sketches(
    sketches: np.ndarray, nodes: np.ndarray, received: np.ndarray
) -> None:
    """Tree-reduce `received` per node and merge it into `sketches`. `nodes` must be sorted."""
    position = np.arange(len(nodes)) - np.searchsorted(nodes, nodes)
    stride = 1
    while len(right_idx := np.flatnonzero(position % (2 * stride) == stride)):
        received[right_idx - stride] = np.maximum(
            received[right_idx - stride], received[right_idx]
        )
        stride *= 2
    is_first = position == 0
    sketches[nodes[is_first]] = np.maximum(
        sketches[nodes[is_first]], received[is_first]
    )


def _compress_sketches(
    sketches: np.ndarray,
    senders: np.ndarray,
    baselines: np.ndarray,
    distance: np.ndarray,
) -> Arrays:
    """Compress each sender's registers above the baseline at `distance` as a bitmap and ranks."""
    bitmap, ranks = bytearray(), bytearray()
    for batch in _batch_slices(len(senders)):
        batch_sketches = sketches[senders[batch]]
        above_baseline = batch_sketches > baselines[distance[batch]]
        bitmap += np.packbits(above_baseline).data
        ranks += batch_sketches.take(np.flatnonzero(above_baseline)).data
    buffers = {"marks": bitmap, "ranks": ranks}
    compressed = {
        n: np.frombuffer(pa.compress(raw, "zstd"), np.uint8)
        for n, raw in buffers.items()
    }
    return compressed | {"count": np.array(len(ranks))}


def _decompress_sketches(part: Arrays, num_registers: int) -> np.ndarray:
    """Decode the output of `_compress_sketches`, filling omitted registers with 0."""
    sketches = np.zeros((len(part["distance"]), num_registers), np.uint8)
    bitmap, ranks = (
        np.frombuffer(pa.decompress(part[name], size, "zstd"), np.uint8)
        for name, size in (("marks", sketches.size // 8), ("ranks", int(part["count"])))
    )
    bitmap = bitmap.reshape(-1, num_registers // 8)
    for batch in _batch_slices(len(sketches)):
        indices = np.flatnonzero(np.unpackbits(bitmap[batch]).view(bool))
        sketches[batch].ravel()[indices], ranks = np.split(ranks, [len(indices)])
    return sketches


def _estimate_cardinalities(sketches: np.ndarray) -> np.ndarray:
    """Estimate each sketch's cardinality, using an estimator suited to all sizes (Ertl, 2017)."""
    num_registers = sketches.shape[1]
    powers = 2.0 ** np.arange(1, 64)
    fractions = np.arange(num_registers) / num_registers
    zero_corrections = num_registers * (
        fractions + np.sum(fractions[:, None] ** powers * powers / 2, axis=1)
    )
    rank_weights = np.append(0, 1 / powers)
    sums = np.zeros(len(sketches))
    for batch in _batch_slices(len(sketches)):
        zero_counts = np.sum(sketches[batch] == 0, axis=1, dtype=np.int32)
        sums[batch] = zero_corrections[zero_counts] + rank_weights.take(
            sketches[batch]
        ).sum(axis=1)
    return np.rint(num_registers**2 / (2 * np.log(2)) / sums)


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _SKETCHES_PER_BATCH)
        for start in range(0, count, _SKETCHES_PER_BATCH)
    ]
