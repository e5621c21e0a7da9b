"""The dense parts of the network, found by peeling away whatever lacks support."""

from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithstar.functions.ids import PAIR_COLUMNS
from kithstar.graph.blocks import Arrays, BlockGraph, sum_per_node, tell_all
from kithstar.graph.components import component_labels
from kithstar.graph.numbering import (
    EDGE_COLUMNS,
    NumberedGraph,
    add_reverse_edges,
    find_collision_free_hash,
)
from kithstar.operators import friends
from kithstar.operators.skew import skew_join
from kithstar.operators.triangles import VERTEX_COLUMNS, find_triangles
from kithstar.session import broadcast_rows
from kithstar.sources.scratch import ScratchTable, broadcast_if_small, materialize, save

_TRIANGLE_EDGE_COLUMNS = ["first_side", "second_side", "third_side"]
_STEPS_PER_JOB = 8
# A search for chains costs several jobs, so only a cascade that outlasts this many gets one.
_JOBS_PER_SEARCH = 3


def user_core_numbers(adjacency: DataFrame) -> DataFrame:
    """Each user's `core_number`: the largest k of a group where all have k friends inside it.

    Each user has a `level` that starts at their number of friends. A step lowers it to the highest
    h such that h friends are at level h or above, and once none falls, the levels are the core
    numbers (Montresor, De Pellegrini and Miorandi, 2013). Friendships stay in their blocks, and
    only levels travel. Long cascades are cut short by letting whole chains fall together.
    """
    pairs = save(friends.friendships(adjacency))
    users = materialize(friends.users_with_friend_counts(adjacency, pairs.frame))
    number = find_collision_free_hash(users, "user_id")
    users = users.withColumns(
        {"node": number("user_id"), "level": F.col("friend_count")}
    )
    arcs = add_reverse_edges(
        pairs.frame.select(*map(number, PAIR_COLUMNS)).toDF(*EDGE_COLUMNS)
    )
    graph = BlockGraph.build(users.select("node"), arcs, 2 * pairs.rows)

    parcels = graph.send_rows(users.select("node", "level"))
    state = None
    jobs, pause = 0, _JOBS_PER_SEARCH
    while True:
        for _ in range(_STEPS_PER_JOB):
            lowered = graph.update(parcels, _lower, ["fallen"])
            parcels = graph.send(lowered, tell_all)
        state = save(lowered, replacing=state, fallen=F.sum("fallen"))
        jobs = jobs + 1
        if not state.metrics["fallen"]:
            break
        parcels = graph.send(state.frame, tell_all)
        if jobs == pause:
            levels = _lower_tight_components(graph, parcels)
            # A search that does no more than as many plain steps is put off for longer next time.
            paid = (
                levels.metrics["fallen"]
                > state.metrics["fallen"] * jobs * _STEPS_PER_JOB
            )
            jobs = 0
            pause = _JOBS_PER_SEARCH if paid else 4 * pause
            parcels = graph.send_rows(levels.frame.select("node", "level"))
    cores = graph.rows(state.frame, _with_node_ids, "node bigint, level bigint")
    core_number = F.col("level").cast("int").alias("core_number")
    return (
        users.drop("level")
        .join(materialize(cores), "node")
        .select("user_id", core_number)
    )


def _with_node_ids(block: Arrays, own: Arrays, _: Arrays) -> Arrays:
    return {"node": block["node"]} | own


def _with_slack(block: Arrays, own: Arrays, heard: Arrays) -> Arrays:
    """Add each node's `slack`: how many more friends are at its level or above than it needs."""
    supports = heard["level"][block["src"]] >= own["level"][block["dst"]]
    return own | {
        "slack": sum_per_node(block, supports).astype(np.int64) - own["level"]
    }


def _lower(block: Arrays, own: Arrays, heard: Arrays) -> Arrays:
    """Bring every node with negative slack down to the level that its friends uphold."""
    falling = _with_slack(block, own, heard)["slack"] < 0
    arcs = np.flatnonzero(falling[block["dst"]])
    dst = block["dst"][arcs]
    theirs = heard["level"][block["src"][arcs]]
    # The arcs are in the order of their nodes, so this sorts each node's friends, highest first.
    offsets = dst * (theirs.max(initial=0) + 1)
    theirs = offsets - np.sort(offsets - theirs)
    place = np.arange(len(dst)) - np.searchsorted(dst, dst)
    upheld = np.bincount(dst[theirs > place], minlength=len(falling))
    return {"level": np.where(falling, upheld, own["level"]), "fallen": falling.sum()}


def _lower_tight_components(graph: BlockGraph, parcels: DataFrame) -> ScratchTable:
    """(node, level), one lower for all that a chain without slack ties to a falling node.

    Each of those would fall in its turn. As connected components within a level they are found in
    a number of steps that is logarithmic in the length of the chain.
    """
    measured = materialize(graph.update(parcels, _with_slack))
    nodes = save(
        graph.rows(measured, _with_node_ids, "node bigint, level bigint, slack bigint")
    )
    falling = nodes.frame.filter("slack < 0")
    unsettled = falling.agg(F.collect_set("level")).first()[0]
    tight = graph.send(
        graph.update(measured, partial(_mask_tight_nodes, unsettled)), tell_all
    )
    chains = component_labels(
        save(graph.rows(tight, _tight_edges, "src bigint, dst bigint"))
    )
    broken = chains.join(falling, "node").select("label").distinct()
    doomed = skew_join(chains, broken, "label", "left_semi")
    falls = F.isnotnull("label")
    levels = nodes.frame.join(doomed, "node", "left")
    levels = levels.withColumn("level", F.col("level") - falls.cast("long"))
    return save(levels, replacing=nodes, fallen=F.count_if(falls))


def _mask_tight_nodes(
    unsettled: list[int], block: Arrays, own: Arrays, _: Arrays
) -> Arrays:
    """The nodes without slack at the unsettled levels; all others become zeros."""
    tight = (own["slack"] <= 0) & np.isin(own["level"], unsettled)
    return {"node": block["node"] * tight, "level": own["level"] * tight}


def _tight_edges(block: Arrays, own: Arrays, heard: Arrays) -> Arrays:
    level = own["level"][block["dst"]]
    arcs = np.flatnonzero((level > 0) & (level == heard["level"][block["src"]]))
    src = heard["node"][block["src"][arcs]]
    dst = own["node"][block["dst"][arcs]]
    return {"src": src[src < dst], "dst": dst[src < dst]}


def mutual_friend_truss(adjacency: DataFrame, min_support: int = 3) -> DataFrame:
    """The largest set of friendships in which each lies in `min_support` triangles of the set.

    Triangles are listed once, as the numbers of their three sides. While many sides are weak, a
    step drops their triangles for good, so the next reads less. Once few are, their cascade is
    followed by scanning what is left, without shuffling it.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    graph = NumberedGraph.of_friendships(adjacency)
    base = max(1, graph.nodes.rows)
    sides = (
        F.least(*ends) * base + F.greatest(*ends)
        for ends in combinations(VERTEX_COLUMNS, 2)
    )
    standing = save(
        find_triangles(graph.edges.frame.toDF(*PAIR_COLUMNS))
        .select(*sides)
        .toDF(*_TRIANGLE_EDGE_COLUMNS)
    )

    is_weak = F.col("support_count") < min_support
    counts = None
    while True:
        counted = _count_triangles_per_edge(standing.frame, "support_count")
        counts = save(counted, replacing=counts, weak=F.count_if(is_weak))
        if not counts.metrics["weak"]:
            break
        weak = _propagate_edge_removals(standing, counts, min_support)
        left = standing.frame
        for side in _TRIANGLE_EDGE_COLUMNS:
            left = left.join(weak, F.col(side) == F.col("side"), "left_anti")
        standing = save(left, replacing=standing)

    ends = f"side DIV {base} AS node_a", f"side % {base} AS node_b"
    backbone = counts.frame.selectExpr(*ends, "support_count")
    for node, user in zip(["node_a", "node_b"], PAIR_COLUMNS, strict=True):
        backbone = skew_join(backbone, graph.nodes.join_side.toDF(node, user), node)
    return backbone.select(*PAIR_COLUMNS, "support_count")


def _propagate_edge_removals(
    standing: ScratchTable, counts: ScratchTable, min_support: int
) -> DataFrame:
    """The weak `side`s and those that they bring down, for as long as they can be broadcast."""
    weak = counts.frame.filter(F.col("support_count") < min_support).select("side")
    before = 0
    size = counts.metrics["weak"]
    fallen = None
    # A falling side breaks fewer than `min_support` triangles, so few other sides lose one.
    while before < size <= broadcast_rows(weak.sparkSession) // (2 * min_support - 1):
        marked = standing.frame
        for side in _TRIANGLE_EDGE_COLUMNS:
            mark = F.broadcast(weak.toDF(f"weak_{side}"))
            marked = marked.join(mark, F.col(side) == F.col(f"weak_{side}"), "left")
        broken = marked.dropna(
            "all", subset=[f"weak_{side}" for side in _TRIANGLE_EDGE_COLUMNS]
        )
        losses = F.broadcast(_count_triangles_per_edge(broken, "lost"))
        left = counts.frame.join(losses, "side").filter(
            f"support_count - lost < {min_support}"
        )
        fallen = save(left.select("side"), replacing=fallen)
        weak = fallen.frame
        before = size
        size = fallen.rows
    return broadcast_if_small(weak, size)


def _count_triangles_per_edge(sides: DataFrame, name: str) -> DataFrame:
    each = sides.select(F.explode(F.array(*_TRIANGLE_EDGE_COLUMNS)).alias("side"))
    return each.groupBy("side").agg(F.count("*").alias(name))
